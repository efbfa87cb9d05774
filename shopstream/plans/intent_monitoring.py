"""How early the intent model can predict, how it keeps up over time, and what it is asked."""

from __future__ import annotations

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import intent_model, intent_prep, monitoring
from ..sources.tables import read_table
from .intent_job import model_path
from .steps import RunSteps

BACKTEST_SCHEMA = ("month string, train_sessions bigint, test_sessions bigint, positives bigint, "
                   "log_loss double, accuracy double, baseline_log_loss double")


def serving_drift(spark: SparkSession, root: str) -> DataFrame:
    labelled = intent_prep.labelled_from_browsing(read_table(spark, root, "browsing_train"))
    return monitoring.serving_drift(labelled, read_table(spark, root, "intent_requests"))


def sequences_to_first_add(spark: SparkSession, root: str) -> DataFrame:
    return intent_prep.sequences_to_first_add(read_table(spark, root, "browsing_train"))


def early_intent_training(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Test-row probabilities of a model that sees sessions up to their first ``add``.

    The sequences, the split and the model are stored under the run id. Scoring
    jobs load the model from ``early_intent_model/<run id>``.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    steps = RunSteps(spark, "early_intent", run_id)
    split = steps.step("split", lambda: intent_prep.random_split(sequences_to_first_add(spark, root)))
    # Few steps say little about the outcome, so strong regularization is tried as well.
    model, _ = intent_model.train_intent_model(split, regs=(0.003, 0.03, 0.3, 3.0))
    intent_model.save_model(model, spark, model_path(spark, f"early_intent_model/{run_id}"))
    return model.score(split.where("split = 'test'")).select(
        "session_id_hash", "label", F.col("tokens").alias("ids"), "probability", "predicted")


def intent_backtest(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Metrics of monthly retraining: fitted on all earlier months, tested on the next.

    Each month's metrics are stored under the run id as soon as they are known; a
    run that was stopped goes on with the next month. Months whose earlier months
    lack one of the labels are left out.
    """
    steps = RunSteps(spark, "intent_backtest", run_id or uuid.uuid4().hex[:12])
    browsing = read_table(spark, root, "browsing_train")
    labelled = steps.step("labelled_by_month", lambda: monitoring.with_first_month(
        intent_prep.labelled_from_browsing(browsing), browsing))
    months = labelled.groupBy("month").agg(F.count(F.lit(1)).alias("sessions"), F.sum("label").alias("positives"))
    tested = [spark.createDataFrame([], BACKTEST_SCHEMA)]
    sessions = positives = 0
    for month in sorted(months.collect()):
        if 0 < positives < sessions:
            tested.append(steps.step(f"metrics-{month.month}", partial(monitoring.tested_month, labelled, month.month)))
        sessions += month.sessions
        positives += month.positives
    return reduce(DataFrame.unionByName, tested)
