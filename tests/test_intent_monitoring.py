"""Intent models for open sessions and over time, by what must hold for any trained model."""

import math

import pytest

from shopstream.operators import intent_model, intent_prep
from shopstream.plans import intent_job, intent_monitoring
from shopstream.sources.tables import read_table

EVENTS = "session_id_hash string, event_type string, product_action string, server_timestamp_epoch_ms long"


def session(name, *actions):
    """Made-up events of one session, a second apart; None is a page view."""
    return [(name, "event_product" if action else "pageview", action, 1000 * at) for at, action in enumerate(actions)]


def clipped_loss(label, probability):
    p = min(max(probability, 1e-7), 1 - 1e-7)
    return -math.log(p if label else 1 - p)


def test_sequences_stop_at_the_first_add(spark):
    rows = [*session("buys", None, "add", "detail", "purchase"), *session("leaves", "click", "detail", "add", "add"),
            *session("bought first", "purchase", "add", "purchase"), *session("only looks", None, "detail"),
            *session(None, "add", "purchase"), *session("adds at once", "add", None)]
    got = intent_prep.sequences_to_first_add(spark.createDataFrame(rows + rows[:2], EVENTS)).collect()
    assert {row.session_id_hash: (row.label, row.tokens) for row in got} == {
        "buys": (1, [0, 6, 6, 2]), "leaves": (0, [0, 5, 2]), "adds at once": (0, [0, 2])}


def test_unknown_tokens_are_listed_in_order(spark):
    rows = [*session("a", "click", "add", "bogus", None, "click"), *session("b", "add", "purchase")]
    left_out = intent_prep.sessions_with_unknown_tokens(spark.createDataFrame(rows, EVENTS)).collect()
    assert [tuple(row) for row in left_out] == [("a", ["click", "bogus", "click"])]


def test_early_model_beats_the_share_of_buyers(spark, sf001):
    rows = intent_monitoring.early_intent_training(spark, sf001, run_id="early-test").collect()
    split = intent_prep.random_split(intent_monitoring.sequences_to_first_add(spark, sf001)).collect()
    assert {row.session_id_hash for row in rows} == {row.session_id_hash for row in split if row.split == "test"}
    assert all(row.ids[0] == 0 and row.ids.index(2) == len(row.ids) - 1 for row in rows)
    by_ids = {}
    for row in rows:
        assert row.predicted == int(row.probability > 0.5)
        assert by_ids.setdefault(tuple(row.ids), row.probability) == pytest.approx(row.probability)
    train = [row.label for row in split if row.split == "train"]
    share = sum(train) / len(train)
    loss = sum(clipped_loss(row.label, row.probability) for row in rows)
    assert loss < sum(clipped_loss(row.label, share) for row in rows)
    path = intent_job.model_path(spark, "early_intent_model/early-test")
    assert intent_model.IntentModel.load(spark, path).max_length > 2


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backtest_uses_earlier_months_only(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = sorted(intent_monitoring.intent_backtest(spark, root, run_id=f"backtest-{folder}").collect())
    labelled = intent_job.labelled_intent_set(spark, root)
    browsing = read_table(spark, root, "browsing_train")
    first = {row[0]: row[1] for row in browsing.groupBy("session_id_hash").agg(
        {"server_timestamp_epoch_ms": "min"}).selectExpr(
            "session_id_hash", "date_format(timestamp_millis(`min(server_timestamp_epoch_ms)`), 'yyyy-MM')").collect()}
    labels = [(first[row.session_id_hash], row.label) for row in labelled.collect()]
    expected = []
    for month in sorted({month for month, _ in labels}):
        earlier = [label for at, label in labels if at < month]
        own = [label for at, label in labels if at == month]
        if len(set(earlier)) == 2:
            share = sum(earlier) / len(earlier)
            expected.append((month, len(earlier), len(own), sum(own),
                             pytest.approx(sum(clipped_loss(label, share) for label in own) / len(own))))
    assert [(*row[:4], row.baseline_log_loss) for row in rows] == expected
    if sum(row.test_sessions for row in rows) >= 100:
        assert sum(row.test_sessions * (row.log_loss - row.baseline_log_loss) for row in rows) < 0
