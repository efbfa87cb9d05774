import random

import pytest
from pyspark.sql import functions as F

from shopstream.sources.tables import BROWSING_SCHEMA
from shopstream.streaming import open_carts

IDS = {"add": 2, "remove": 3, "detail": 5, "view": 6}


class LengthModel:
    """Stands for a trained model: the probability follows from the number of steps."""

    def score(self, df, ids_col="tokens"):
        p = 1 / F.size(ids_col)
        return df.withColumn("probability", p).withColumn("predicted", (p > 0.5).cast("int"))


@pytest.fixture
def events():
    draw = random.Random(2)
    return [(draw.choice(["a", "b", "c", "d", "e", None]) if i % 9 else f"single{i}", draw.choice(["pageview", "event_product"]),
             draw.choice([None, "", "add", "remove", "detail", " add", "click"] + ["purchase"] * (i % 40 == 0)), "sku",
             draw.randrange(60), "url") for i in range(300)]


def expected(events):
    out = {}
    for session in {e[0] for e in events} - {None}:
        steps = sorted((at, kind, action or "") for s, kind, action, _, at, _ in events if s == session)
        tokens = [action or ("view" if kind == "pageview" else None) for _, kind, action in steps]
        if "add" in tokens and "purchase" not in tokens:
            out[session] = [0, *(IDS[t] for t in tokens if t in IDS), 1]
    return out


@pytest.mark.parametrize("cuts", [[300], [40, 41, 150, 151, 300]])
def test_scores_do_not_depend_on_batches_or_restarts(spark, tmp_path, events, cuts):
    random.Random(7).shuffle(events)
    inbox, first = f"{tmp_path}/in/browsing_train.parquet", 0
    for cut in cuts:
        spark.createDataFrame(events[first:cut], BROWSING_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        first = cut
        result = open_carts.open_cart_stream(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/state",
                                             LengthModel(), max_files=1)
        rows = result.collect()
        assert {row.session_id_hash: row.ids for row in rows} == expected(events[:cut])
        assert len(rows) == len(expected(events[:cut]))
    assert all(row.probability == pytest.approx(1 / len(row.ids)) for row in rows)
    assert result.columns == ["session_id_hash", "ids", "probability", "predicted"]


def test_stream_does_not_read_tables_with_longer_names(spark, tmp_path):
    for name in ("browsing_train", "browsing_train_raw", "browsing_train_2019-01", "browsing_train-2"):
        spark.createDataFrame([("s", "pageview", None, None, 1, name)], BROWSING_SCHEMA).write.parquet(
            f"{tmp_path}/{name}.parquet")
    from shopstream.streaming.jobs import table_stream
    query = (table_stream(spark, str(tmp_path), "browsing_train").writeStream.format("memory").queryName("names_read")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert {row.hashed_url for row in spark.table("names_read").collect()} == {
        "browsing_train", "browsing_train_2019-01", "browsing_train-2"}


def test_a_batch_updates_its_sessions_without_a_call_for_each(spark, tmp_path):
    steps = open_carts.session_steps(spark.createDataFrame(
        [("s", "event_product", "add", "sku", 2, "url"), ("s", "pageview", None, None, 1, "url")], BROWSING_SCHEMA))
    changed = open_carts.with_new_steps(steps, open_carts.session_table(spark, str(tmp_path)), 0)
    assert [(row.added, row.bought, len(row.steps)) for row in changed.collect()] == [(True, False, 2)]
    plan = changed._jdf.queryExecution().executedPlan().toString()
    assert "InPandas" not in plan and "EvalPython" not in plan
