"""Intent job: browsing export → prepared events → checks → action sequences
→ labelled cart sessions → repeatable split → classifier → metrics, plus the
batch scoring of queries and requests with the fitted model."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import encoding, intent_prep, quality
from ..operators import intent_model as im
from ..operators import warehouse as wh
from ..session import work_path
from ..sources.files import content_tag, path_exists
from ..sources.tables import read_table, table_path
from .steps import RunSteps
from .tables import materialize

log = logging.getLogger("shopstream")


def _browsing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "browsing_train")


def intent_events(spark: SparkSession, root: str, run_id: str | None = None,
                  on_failure: str = "warn") -> DataFrame:
    """Prepared intent events, written sorted by session and time under the
    run's folder and validated with the intent suite before use."""
    steps = RunSteps(spark, "intent", run_id or uuid.uuid4().hex[:12])
    events = steps.step("intent_events", lambda: intent_prep.intent_events(_browsing(spark, root)),
                        sort_by=["session_id_hash", "server_timestamp_epoch_ms"])
    quality.enforce(steps.record("intent_event_checks",
                                 quality.run_checks(events, quality.INTENT_EVENT_SUITE)),
                    "intent_events", on_failure)
    return events


def intent_event_checks(spark: SparkSession, root: str, flow: str = "intent",
                        run_id: str | None = None, on_failure: str = "raise") -> DataFrame:
    """The intent suite's results, stored under flow, run id and table."""
    from .reports import store_check_results
    results = quality.run_checks(intent_prep.intent_events(_browsing(spark, root)),
                                 quality.INTENT_EVENT_SUITE)
    stored = store_check_results(spark, results, flow, run_id or uuid.uuid4().hex[:12], "intent_events")
    quality.enforce(stored, "intent_events", on_failure)
    return stored


def quarantine_bad_events(spark: SparkSession, root: str) -> DataFrame:
    """Every row with its first broken rule; accepted and quarantined rows are
    also written apart."""
    flagged = quality.quarantine_reason(_browsing(spark, root))
    from .tables import table_location
    quality.write_quarantine(flagged, table_location(spark, "accepted_events", "quarantine"),
                             table_location(spark, "quarantined_events", "quarantine"))
    return flagged


def action_sequences(spark: SparkSession, root: str) -> DataFrame:
    return intent_prep.action_sequences(_browsing(spark, root))


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return intent_prep.labelled_from_browsing(_browsing(spark, root))


def labelled_intent_set(spark: SparkSession, root: str) -> DataFrame:
    """Labelled sessions; sessions left out for unknown tokens are written as
    a side table and their number is logged."""
    left_out = materialize(intent_prep.sessions_with_unknown_tokens(_browsing(spark, root)),
                           "left_out_sessions", "intent")
    log.warning("labelled intent set: %d sessions left out for unknown tokens", left_out.count())
    return _labelled(spark, root)


def random_split(spark: SparkSession, root: str) -> DataFrame:
    return intent_prep.random_split(_labelled(spark, root))


def padded_one_hot(spark: SparkSession, root: str) -> DataFrame:
    return intent_prep.padded_one_hot(_labelled(spark, root))


def intent_tensor_shapes(spark: SparkSession, root: str) -> DataFrame:
    return intent_prep.intent_tensor_shapes(padded_one_hot(spark, root))


def intent_query_tokens(spark: SparkSession, root: str) -> DataFrame:
    return encoding.intent_query_tokens(read_table(spark, root, "intent_queries"))


def intent_request_encoding(spark: SparkSession, root: str) -> DataFrame:
    return encoding.intent_request_encoding(read_table(spark, root, "intent_requests"))


def fit_intent_model(spark: SparkSession, root: str, seed: str = "0"):
    """Fit the classifier on the local labelled set; returns (model, split)."""
    split = random_split(spark, root).cache()
    model, _ = im.train_intent_model(split, seed=seed)
    return model, split


def model_path(spark: SparkSession, name: str = "intent_model") -> str:
    return work_path(spark, "models", name)


def _data_tag(spark: SparkSession, root: str) -> str:
    """Names the data that a model was fitted on; changed files give another name."""
    return content_tag(spark, table_path(root, "browsing_train"))


def saved_intent_model(spark: SparkSession, root: str) -> im.IntentModel:
    """The classifier saved by :func:`train_intent` for this data folder,
    fitted and saved first when there is none yet."""
    path = model_path(spark, f"intent_model/{_data_tag(spark, root)}")
    if path_exists(spark, path + "/meta/_SUCCESS"):
        return im.IntentModel.load(spark, path)
    model, _ = fit_intent_model(spark, root)
    im.save_model(model, spark, path)
    return model


def train_intent(spark: SparkSession, root: str) -> DataFrame:
    """Test-row probabilities of the classifier; the model is saved for scoring jobs."""
    model, split = fit_intent_model(spark, root)
    im.save_model(model, spark, model_path(spark, f"intent_model/{_data_tag(spark, root)}"))
    test = split.where(F.col("split") == "test")
    return model.score(test).select("session_id_hash", "label", "probability", "predicted")


def intent_training_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole intent job for a fresh run id, reporting failed checks as
    warnings (the exports hold null session ids and ``click`` actions, which
    the intent suite rejects). Use :func:`run_intent_job` to stop on failure."""
    return run_intent_job(spark, root, uuid.uuid4().hex[:12], on_failure="warn")


def run_intent_job(spark: SparkSession, root: str, run_id: str,
                   on_failure: str = "raise") -> DataFrame:
    """Whole intent job with resumable steps under the run's folder.

    Prepared events are written sorted by session and time; the check results,
    labelled set, split, model and metrics are stored under the run id, and a
    rerun of the same run id resumes after the last finished step.
    """
    steps = RunSteps(spark, "intent", run_id)
    events = steps.step("intent_events", lambda: intent_prep.intent_events(_browsing(spark, root)),
                        sort_by=["session_id_hash", "server_timestamp_epoch_ms"])
    quality.enforce(steps.record("intent_event_checks",
                                 quality.run_checks(events, quality.INTENT_EVENT_SUITE)),
                    "intent_events", on_failure)
    labelled = steps.step("labelled_intent_set",
                          lambda: intent_prep.labelled_from_browsing(_browsing(spark, root)))
    split = steps.step("random_split", lambda: intent_prep.random_split(labelled))
    path = steps.path("model")
    if steps.done("model"):
        model = im.IntentModel.load(spark, path)
    else:
        model, _ = im.train_intent_model(split)
        im.save_model(model, spark, path)
        steps.record("model", spark.createDataFrame([(path,)], "path string"))
    scored = model.score(split.where(F.col("split") == "test"))
    metrics = im.evaluate(scored)
    counts = split.agg(F.count_if(F.col("split") == "train").alias("train_sessions"),
                       F.count_if(F.col("split") == "test").alias("test_sessions"),
                       F.count_if(F.col("label") == 1).alias("positives"))
    row_counts = counts.first()
    row_metrics = metrics.first()
    summary = spark.createDataFrame(
        [(row_counts["train_sessions"], row_counts["test_sessions"], row_counts["positives"],
          row_metrics["log_loss"], row_metrics["accuracy"])],
        "train_sessions bigint, test_sessions bigint, positives bigint, log_loss double, accuracy double")
    return steps.record("metrics", summary)


def _saved_or_fitted(spark: SparkSession, root: str) -> im.IntentModel:
    return saved_intent_model(spark, root)


def score_intent_queries(spark: SparkSession, root: str, model: im.IntentModel | None = None) -> DataFrame:
    model = model or _saved_or_fitted(spark, root)
    tokens = encoding.intent_query_tokens(read_table(spark, root, "intent_queries"))
    return model.score(tokens.select("query_id", F.col("ids").alias("tokens"))).select(
        "query_id", "probability", "predicted")


def score_requests(model: im.IntentModel, encoded: DataFrame) -> DataFrame:
    """Score one-hot encoded requests; unknown steps contribute nothing."""
    ids = encoded.select("request_id", "unknown", im.one_hot_to_ids("one_hot").alias("tokens"))
    return model.score(ids).select("request_id", "probability", "predicted", "unknown")


def score_intent_requests(spark: SparkSession, root: str, model: im.IntentModel | None = None) -> DataFrame:
    model = model or _saved_or_fitted(spark, root)
    encoded = encoding.intent_request_encoding(read_table(spark, root, "intent_requests"))
    return score_requests(model, encoded)


def prediction_profile(spark: SparkSession, root: str) -> DataFrame:
    """Shares of sequence length and predicted label over all scored requests."""
    encoded = encoding.intent_request_encoding(read_table(spark, root, "intent_requests"))
    model = _saved_or_fitted(spark, root)
    scored = score_requests(model, encoded).join(encoded.select("request_id", "n_steps"), "request_id")
    rows = scored.select(F.explode(F.array(
        F.struct(F.lit("seq_length").alias("feature"), F.col("n_steps").cast("string").alias("value")),
        F.struct(F.lit("label").alias("feature"), F.col("predicted").cast("string").alias("value"))))
        .alias("_f"), F.lit(1).alias("_one"))
    total = encoded.count()
    return (rows.groupBy(F.col("_f.feature").alias("feature"), F.col("_f.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("share", F.col("rows") / F.lit(float(max(total, 1)))))


def warehouse_intent_training(spark: SparkSession, root: str, run_id: str | None = None,
                              on_failure: str = "raise") -> DataFrame:
    """Classifier trained on the warehouse labelled set, keyed by session and
    tenant; runs only after the warehouse checks pass."""
    raw = read_table(spark, root, "browsing_train_raw")
    events = wh.distinct_events(wh.browsing_flattened(raw))
    quality.enforce(quality.run_checks(wh.session_stats(events), quality.SESSION_STATS_SUITE),
                    "session_stats", on_failure)
    labels = wh.cart_labels(wh.cart_sessions(wh.sessions(events)))
    key = F.concat_ws(":", "organization_id", "session_id_hash")
    split = (intent_prep.random_split(labels, key=key)
             .withColumn("_key", key).cache())
    model, _ = im.train_intent_model(split.withColumn("session_id_hash", F.col("_key")))
    im.save_model(model, spark, model_path(spark, f"warehouse_intent_model/{run_id or uuid.uuid4().hex[:12]}"))
    test = split.where(F.col("split") == "test")
    return model.score(test).select("session_id_hash", "organization_id", "label", "probability",
                                    "predicted")
