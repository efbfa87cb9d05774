import tempfile

from pyspark.sql import functions as F

from shopstream.operators import quality
from shopstream.plans import intent_job, rec_job, reports, streaming_jobs, warehouse_job
from shopstream.plans.steps import RunSteps
from shopstream.sources.tables import read_table
from tests.conftest import rows_of_spark


def test_intent_job_resumes_from_finished_steps(spark, sf001):
    run = "resume-" + tempfile.mkdtemp(prefix="r").rsplit("/", 1)[-1]
    first = intent_job.run_intent_job(spark, sf001, run, on_failure="warn").first()
    steps = RunSteps(spark, "intent", run)
    assert all(steps.done(s) for s in ["intent_events", "intent_event_checks", "labelled_intent_set",
                                       "random_split", "model", "metrics"])
    again = intent_job.run_intent_job(spark, sf001, run, on_failure="warn").first()
    assert first == again
    assert first.log_loss < 0.69 and first.train_sessions + first.test_sessions > 0


def test_intent_job_stops_when_checks_fail(spark, sf001):
    import pytest
    with pytest.raises(quality.SuiteFailed):
        intent_job.run_intent_job(spark, sf001, "strict-" + tempfile.mkdtemp(prefix="s").rsplit("/", 1)[-1])


def test_prepared_events_are_written_in_session_time_order(spark, sf0001):
    run = "order-" + tempfile.mkdtemp(prefix="o").rsplit("/", 1)[-1]
    intent_job.run_intent_job(spark, sf0001, run, on_failure="warn")
    back = spark.read.parquet(RunSteps(spark, "intent", run).path("intent_events") + "/data").collect()
    keys = [(r.session_id_hash or "", r.server_timestamp_epoch_ms) for r in back]
    assert keys == sorted(keys)


def test_warehouse_job_writes_models_and_labels(spark, sf0001):
    run = "wh-" + tempfile.mkdtemp(prefix="w").rsplit("/", 1)[-1]
    labels = warehouse_job.run_warehouse_job(spark, sf0001, run)
    assert rows_of_spark(labels) == rows_of_spark(warehouse_job.warehouse_cart_labels(spark, sf0001))
    steps = RunSteps(spark, "warehouse", run)
    assert steps.done("left_out_sessions") and steps.done("model_contracts")
    starts = [r.start_time for r in spark.read.parquet(steps.path("sessions") + "/data").collect()]
    assert starts == sorted(starts)


def test_validation_history_is_idempotent_per_run(spark, sf0001):
    path = tempfile.mkdtemp(prefix="hist-") + "/history"
    a = reports.validation_history(spark, sf0001, "f", "r1", history=path).count()
    reports.validation_history(spark, sf0001, "f", "r2", history=path)
    b = reports.validation_history(spark, sf0001, "f", "r1", history=path).count()
    assert a == b == 11
    assert spark.read.parquet(path).count() == 22


def test_daily_write_round_trip(spark, sf0001):
    path = tempfile.mkdtemp(prefix="daily-") + "/by_date"
    browsing = read_table(spark, sf0001, "browsing_train")
    back = reports.browsing_daily_write(spark, sf0001, path)
    assert rows_of_spark(back.drop("event_date")) == rows_of_spark(browsing)
    assert back.where(F.col("event_date") != F.to_date(F.timestamp_millis("server_timestamp_epoch_ms"))).count() == 0
    again = reports.browsing_daily_write(spark, sf0001, path)
    assert again.count() == browsing.count()


def test_quarantine_split_is_complete(spark, sf0001):
    base = tempfile.mkdtemp(prefix="q-")
    flagged = intent_job.quarantine_bad_events(spark, sf0001)
    quality.write_quarantine(flagged, base + "/ok", base + "/bad")
    ok = spark.read.parquet(base + "/ok").count()
    bad = spark.read.parquet(base + "/bad")
    assert ok + bad.count() == read_table(spark, sf0001, "browsing_train").count()
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_streaming_scoring_equals_batch_scoring(spark, sf0001):
    streamed = streaming_jobs.streaming_intent_scoring(spark, sf0001)
    batch = intent_job.score_intent_requests(spark, sf0001)
    assert rows_of_spark(streamed) == rows_of_spark(batch)


def test_saved_item_model_serves_identical_recommendations(spark, sf001):
    from shopstream.operators import embeddings, rec_prep, recommend
    training = rec_job.training_sessions(spark, sf001)
    vocab = rec_prep.item_vocabulary(training)
    vectors = embeddings.train_item_vectors(training, vocab).cache()
    path = tempfile.mkdtemp(prefix="items-") + "/model"
    embeddings.save_item_model(vectors, vocab, path)
    back, _ = embeddings.load_item_model(spark, path)
    req = read_table(spark, sf001, "rec_requests")

    def top(v):
        units = v.select("product_sku_hash", F.col("vector").alias("unit"))
        return recommend.recommend_top10(recommend.session_context_vectors(req, units), units)

    assert rows_of_spark(top(vectors)) == rows_of_spark(top(back))
