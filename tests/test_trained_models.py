"""Queries that train, save or use models, by what must hold for any trained model."""

import math

import pytest
from pyspark.sql import functions as F

from shopstream.operators import encoding
from shopstream.plans import intent_job, rec_job
from shopstream.sources.tables import read_table


def test_sweep_keeps_the_best_of_all_settings(spark, sf001):
    rows = rec_job.item_model_sweep(spark, sf001, configs=((8, 2), (4, 2), (8, 5)), run_id="sweep-test").collect()
    assert sorted((row.dimension, row.window) for row in rows) == [(4, 2), (8, 2), (8, 5)]
    assert len({(row.sessions, row.scored) for row in rows}) == 1
    assert all(row.hit_rate == row.hits / row.sessions for row in rows)
    best = min(rows, key=lambda row: (-row.hit_rate, row.dimension, row.window))
    assert [row for row in rows if row.chosen] == [best]
    from shopstream.operators.embeddings import load_item_model
    from shopstream.plans.steps import RunSteps
    vectors, vocabulary = load_item_model(spark, RunSteps(spark, "item_model_sweep", "sweep-test").path("model"))
    assert vectors.select(F.size("vector")).distinct().collect() == [(best.dimension,)]
    assert vectors.count() == vocabulary.count() == rec_job.item_vocabulary(spark, sf001).count()


def test_saved_vectors_are_read_by_another_session(spark, sf001):
    model = rec_job.saved_item_model(spark, sf001)
    assert model.sparkSession is not spark
    assert all(math.isclose(sum(x * x for x in row.vector), 1, abs_tol=1e-6) or not any(row.vector)
               for row in model.collect())


def test_intent_scores_follow_from_the_steps(spark, sf001):
    scored = intent_job.score_intent_queries(spark, sf001)
    tokens = encoding.intent_query_tokens(read_table(spark, sf001, "intent_queries"))
    rows = scored.join(tokens, "query_id").collect()
    assert len(rows) == tokens.count()
    by_steps = {}
    for row in rows:
        assert 0 <= row.probability <= 1 and row.predicted == int(row.probability > 0.5)
        assert by_steps.setdefault(tuple(row.ids), row.probability) == pytest.approx(row.probability)
    assert len(set(by_steps.values())) > 1


def test_prediction_profile_counts_every_request_once_per_feature(spark, sf001):
    rows = intent_job.prediction_profile(spark, sf001).collect()
    requests = read_table(spark, sf001, "intent_requests").count()
    for feature in ("seq_length", "label"):
        own = [row for row in rows if row.feature == feature]
        assert sum(row["rows"] for row in own) == requests
        assert sum(row.share for row in own) == pytest.approx(1)
    positive = intent_job.score_intent_requests(spark, sf001).where("predicted = 1").count()
    assert sum(row["rows"] for row in rows if (row.feature, row.value) == ("label", "1")) == positive


def test_warehouse_model_scores_held_out_sessions_of_each_tenant(spark, sf001):
    rows = intent_job.warehouse_intent_training(spark, sf001).collect()
    assert rows and len({(row.session_id_hash, row.organization_id) for row in rows}) == len(rows)
    assert all(0 <= row.probability <= 1 and row.predicted == int(row.probability > 0.5) for row in rows)
    from shopstream.plans import warehouse_job
    labels = {(row.session_id_hash, row.organization_id): row.label
              for row in warehouse_job.warehouse_cart_labels(spark, sf001).collect()}
    assert all(labels[row.session_id_hash, row.organization_id] == row.label for row in rows)
    assert 0.05 < len(rows) / len(labels) < 0.4


def test_changed_data_gives_a_new_model(spark, sf0001, tmp_path):
    events = read_table(spark, sf0001, "browsing_train")
    events.write.parquet(f"{tmp_path}/browsing_train.parquet")
    first = intent_job.saved_intent_model(spark, str(tmp_path))
    assert intent_job.saved_intent_model(spark, str(tmp_path)).pipeline.uid == first.pipeline.uid
    events.limit(10).write.mode("append").parquet(f"{tmp_path}/browsing_train.parquet")
    assert intent_job.saved_intent_model(spark, str(tmp_path)).pipeline.uid != first.pipeline.uid
