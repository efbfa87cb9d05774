"""Physical-plan properties that matter on large inputs."""

import pytest

from shopstream.operators import intent_prep, rec_prep
from shopstream.operators import warehouse as wh
from shopstream.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["distinct_events", "session_stats", "sessions", "cart_labels"])
def test_warehouse_models_never_gather_rows_into_one_partition(spark, sf0001, name):
    models = wh.warehouse_models(read_table(spark, sf0001, "browsing_train_raw"))
    assert "SinglePartition" not in plan_of(models[name])


def test_sequences_never_gather_rows_into_one_partition(spark, sf0001):
    browsing = read_table(spark, sf0001, "browsing_train")
    for df in [intent_prep.action_sequences(browsing), rec_prep.item_sequences(rec_prep.detail_events(browsing))]:
        assert "SinglePartition" not in plan_of(df)


def test_detail_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = plan_of(rec_prep.detail_events(read_table(spark, sf0001, "browsing_train")))
    assert "PushedFilters: [IsNotNull(product_action), EqualTo(product_action,detail)]" in plan
    assert "ReadSchema: struct<session_id_hash:string,product_action:string,product_sku_hash:string," in plan
    assert "hashed_url" not in plan and "event_type" not in plan


def test_deduplication_and_stats_share_no_python(spark, sf0001):
    models = wh.warehouse_models(read_table(spark, sf0001, "browsing_train_raw"))
    plan = plan_of(models["session_stats"])
    assert "Python" not in plan and "ArrowEval" not in plan
