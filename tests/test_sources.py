import json
import tempfile

from shopstream.operators.encoding import intent_query_tokens
from shopstream.sources.tables import BROWSING_SCHEMA, csv_to_parquet, read_csv, read_scoring_file


def test_csv_read_by_header_and_converted(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up export rows for the test, with columns in another order and one extra column.
    with open(f"{folder}/browsing_train.csv", "w") as f:
        f.write("server_timestamp_epoch_ms,extra,session_id_hash,event_type,product_action,product_sku_hash,hashed_url\n")
        f.write('1547510400000,x,s1,pageview,,,"u1"\n')
        f.write("1547510401000,y,s1,event_product,add,k1,u2\n")
    df = read_csv(spark, f"{folder}/browsing_train.csv", BROWSING_SCHEMA)
    assert df.columns[0] == "session_id_hash" and df.count() == 2
    assert dict(df.dtypes)["server_timestamp_epoch_ms"] == "bigint"
    out = csv_to_parquet(spark, f"{folder}/browsing_train.csv", f"{folder}/out", BROWSING_SCHEMA,
                         partition_by=["event_type"])
    back = spark.read.parquet(out)
    assert back.count() == 2 and "event_type" in back.columns


def test_scoring_file_is_numbered_in_order(spark):
    folder = tempfile.mkdtemp(prefix="scoring-")
    # Made-up scoring requests for the test.
    payload = [{"query": [{"event_type": "pageview", "product_action": None},
                          {"event_type": "event_product", "product_action": "add"}]},
               {"query": []},
               {"query": [{"event_type": "search", "product_action": None}]}]
    with open(f"{folder}/queries.json", "w") as f:
        json.dump(payload, f)
    queries = read_scoring_file(spark, f"{folder}/queries.json")
    got = {r.query_id: list(r.ids) for r in intent_query_tokens(queries).collect()}
    assert got == {1: [0, 6, 2, 1], 2: [0, 1], 3: [0, 1]}


def test_raw_load_with_a_one_to_many_shaper(spark):
    from pyspark.sql import functions as F

    from shopstream.plans.reports import load_raw_table
    from shopstream.plans.tables import publish
    from shopstream.sources.tables import SEARCH_SCHEMA
    folder = tempfile.mkdtemp(prefix="raw-")
    # Made-up search export rows for the test.
    with open(f"{folder}/search.csv", "w") as f:
        f.write("session_id_hash,query_vector,product_skus_hash,server_timestamp_epoch_ms\n")
        f.write("s1,\"[0.5, 1.0]\",\"['a', 'b']\",1000\n")
        f.write("s2,[],[],2000\n")
    from shopstream.sources.ingest import search_results_flat
    out = load_raw_table(spark, f"{folder}/search.csv", SEARCH_SCHEMA, search_results_flat, f"{folder}/raw")
    rows = spark.read.parquet(out).orderBy("server_timestamp", "rank").collect()
    assert [(r.product_sku_hash, r.rank) for r in rows] == [("a", 1), ("b", 2), ("", None)]
    view = publish(spark.read.parquet(out).where(F.col("rank").isNotNull()), "search_results_view")
    assert spark.table("search_results_view").count() == view.count() == 2
