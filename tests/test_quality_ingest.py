import hashlib
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.functions.fingerprint import fingerprint_bytes
from shopstream.operators import quality
from shopstream.sources import ingest, writers


def test_avg_session_length_bounds(spark):
    df = spark.createDataFrame([("a",)] * 3 + [("b",)] * 5, "session_id_hash string")
    ok = quality.run_checks(df, [quality.avg_session_length("session_id_hash", 4)]).first()
    strict = quality.run_checks(df, [quality.avg_session_length("session_id_hash", 4, strict_min=True)]).first()
    assert ok.observed_value == 4.0 and ok.success and not strict.success


def test_checks_pass_and_fail(spark):
    df = spark.createDataFrame([("a", "pageview", 1), (None, "bogus", -1), ("b", None, 3)],
                               "s string, t string, n int")
    res = {(r.check, r.column): r for r in quality.run_checks(df, [
        quality.not_null("s"), quality.in_set("t", ["pageview"]), quality.between("n", 0, None),
        quality.type_in("s", ("string",)), quality.columns_ordered(["s", "t", "n"]),
        quality.column_exists("zz")]).collect()}
    assert res[("not_null", "s")].unexpected_count == 1 and not res[("not_null", "s")].success
    assert res[("in_set", "t")].unexpected_count == 1
    assert res[("between", "n")].unexpected_count == 1
    assert res[("type_in", "s")].success and res[("columns_ordered", None)].success
    assert not res[("column_exists", "zz")].success
    assert all(r.element_count == 3 for r in res.values())


def test_own_checks(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,)], "price double")
    res = {r.check: r for r in quality.run_checks(df, [
        quality.measured("mean_price", "price", F.avg, 1, 2),
        quality.measured("mean_price_strict", "price", F.avg, 1, 2, strict_max=True),
        quality.measured("missing", "zz", F.avg, 1, 2)]).collect()}
    assert res["mean_price"].success and res["mean_price"].observed_value == 2.0
    assert not res["mean_price_strict"].success and not res["missing"].success
    with pytest.raises(ValueError, match="unknown check"):
        quality.run_checks(df, [quality.Check("no_such_check", "price")])


@pytest.fixture
def odd_exports(spark):
    search = spark.createDataFrame(
        [("s", "[0.5, , 1e-7]", "['a', 'b']", 1000), ("s", "[1.0]", "[]", 2000), (None, None, None, 3000),
         ("s", "[]", "['it\\'s \"c\"']", 4000), ("s", " [ 2 ,x] ", "['N', 'None']", 5000)],
        "session_id_hash string, query_vector string, product_skus_hash string, server_timestamp_epoch_ms bigint")
    catalog = spark.createDataFrame(
        [("a", "[1, 2.5]", "[]", "7.5"), ("b", None, "[0.1, , 3]", ""), (None, "[]", None, None), ("a", "[x]", "", "n/a")],
        "product_sku_hash string, description_vector string, image_vector string, price_bucket string")
    return search, catalog


def _sorted(df):
    return sorted(map(str, df.collect()))


def test_raw_tables_flatten_to_the_rows_they_were_made_from(odd_exports):
    search, catalog = odd_exports
    back = ingest.with_search_fields(ingest.search_raw_table(search)).drop("raw_search_event")
    assert back.dtypes == ingest.search_results_flat(search).dtypes
    assert _sorted(back) == _sorted(ingest.search_results_flat(search))
    back = ingest.with_catalog_fields(ingest.catalog_raw_table(catalog)).select(
        "product_sku_hash", "organization_id", "ingestion_timestamp", "item_vector", "image_vector", "price_bucket")
    assert back.dtypes == ingest.content_flattened(catalog).dtypes
    assert _sorted(back) == _sorted(ingest.content_flattened(catalog))


def test_payloads_in_python_form_give_the_same_columns(spark, odd_exports):
    as_python = F.udf(lambda text: repr(json.loads(text.replace('"NaN"', "NaN"))))
    for raw, column, flatten in [(ingest.search_raw_table(odd_exports[0]), "raw_search_event", ingest.with_search_fields),
                                 (ingest.catalog_raw_table(odd_exports[1]), "metadata", ingest.with_catalog_fields)]:
        rewritten = raw.withColumn(column, as_python(column))
        assert rewritten.where(F.col(column).startswith("{'")).count() == raw.count()
        assert _sorted(flatten(rewritten).drop(column)) == _sorted(flatten(raw).drop(column))
    # Deliberately broken payloads, and one with numbers instead of text.
    odd = spark.createDataFrame([(t,) for t in ["{'rank': '1', ", None, "[]", '{"rank": 3, "query_vector": [1, "NaN"]}']],
                                "raw_search_event string")
    assert [(r.rank, len(r.query_vector)) for r in ingest.with_search_fields(odd).collect()] == [
        (None, 0), (None, 0), (None, 0), (3, 2)]


def test_search_payloads_hold_the_text_of_the_export(odd_exports):
    payloads = [json.loads(r.raw_search_event) for r in ingest.search_raw_table(odd_exports[0]).collect()]
    assert all(set(p) == {"product_sku_hash", "rank", "query", "query_vector"} for p in payloads)
    assert [(p["rank"], p["query_vector"]) for p in payloads] == [
        ("1", "[0.5, , 1e-7]"), ("2", "[0.5, , 1e-7]"), ("", "[1.0]"), ("", None), ("1", "[]"),
        ("1", " [ 2 ,x] "), ("2", " [ 2 ,x] ")]


def test_files_by_date_are_not_split_over_tasks(spark, tmp_path):
    day = 86_400_000
    rows = spark.range(4000).select((F.col("id") % 5 * day).alias("server_timestamp_epoch_ms")).repartition(8)
    back = writers.write_browsing_by_date(rows, str(tmp_path / "dated"))
    assert back.count() == 4000
    assert len(list((tmp_path / "dated").glob("event_date=*/*.parquet"))) == 5


def test_fingerprints():
    assert fingerprint_bytes([0.5, 1.0]) == "79eefa853821e579e1cb3a257a43dedb028c59cfcb82bf0cbbd8c398ad268f12"
    assert fingerprint_bytes([]) == hashlib.sha256(b"").hexdigest()
    assert fingerprint_bytes([float("nan")]) == hashlib.sha256(bytes.fromhex("000000000000f87f")).hexdigest()


def test_search_rows_and_vectors(spark):
    search = spark.createDataFrame([("s", "[0.5, 1.0]", "['a', 'b']", 1000), ("s", "[1.0, , 2]", "[]", 2000),
                                    ("s", None, None, 3000)],
                                   "session_id_hash string, query_vector string, product_skus_hash string, server_timestamp_epoch_ms bigint")
    rows = ingest.search_results_flat(search).orderBy("server_timestamp", "rank").collect()
    assert [(r.product_sku_hash, r.rank) for r in rows] == [("a", 1), ("b", 2), ("", None), ("", None)]
    assert rows[0].query_string == fingerprint_bytes([0.5, 1.0])
    v = rows[2].query_vector
    assert v[0] == 1.0 and np.isnan(v[1]) and v[2] == 2.0 and list(rows[3].query_vector) == []


def test_price_bucket_rounding(spark):
    cat = spark.createDataFrame([("a", "7.5"), ("b", ""), ("c", None), ("d", "3")],
                                "product_sku_hash string, price_bucket string")
    cat = cat.withColumn("description_vector", F.lit("[1, 2]")).withColumn("image_vector", F.lit("[]"))
    got = {r.product_sku_hash: r.price_bucket for r in ingest.content_flattened(cat).collect()}
    assert {k: (None if v is None else int(v)) for k, v in got.items()} == {"a": 8, "b": None, "c": None, "d": 3}


def test_raw_load_keeps_nulls_as_json_null(spark):
    b = spark.createDataFrame([("s", "pageview", None, None, 1547510400000, "u")],
                              "session_id_hash string, event_type string, product_action string, product_sku_hash string, server_timestamp_epoch_ms bigint, hashed_url string")
    row = ingest.warehouse_raw_load(b).first()
    assert json.loads(row.raw_browsing_event) == {"event_type": "pageview", "product_action": None,
                                                  "product_sku_hash": None, "hashed_url": "u"}
