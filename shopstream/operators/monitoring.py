"""Does the intent model still meet the sessions it was made for?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.actions import lookup_id
from .analytics import utc_day
from .encoding import INTENT_REQUEST_ENCODING_SQL, REQUEST_TOKEN_IDS, request_tokens
from .intent_model import log_loss, measures, train_intent_model
from .intent_prep import LABELLED_INTENT_SET_SQL


def _value_counts(sequences: DataFrame, steps: F.Column, side: str) -> DataFrame:
    """How often each sequence length and each action occurs, with its share."""
    def value(feature: str, text: F.Column) -> F.Column:
        return F.struct(F.lit(feature).alias("feature"), text.alias("value"))

    values = F.concat(F.array(value("seq_length", F.size(steps).cast("string"))),
                      F.transform(steps, lambda step: value("action", step)))
    count = F.col(f"{side}_count")
    return (sequences.select(F.explode(values).alias("_v")).groupBy("_v.feature", "_v.value")
            .agg(F.count(F.lit(1)).alias(f"{side}_count"))
            .withColumn(f"{side}_share", count / F.sum(count).over(Window.partitionBy("feature"))))


def serving_drift(labelled: DataFrame, requests: DataFrame) -> DataFrame:
    """Lengths and actions of scored sessions beside those of the training sessions.

    Both sides are counted before they meet, so the join has one row per value.
    """
    known = F.transform("tokens", lambda token: F.coalesce(lookup_id(REQUEST_TOKEN_IDS, token).cast("string"),
                                                           F.lit("unknown")))
    training = _value_counts(labelled, F.col("tokens").cast("array<string>"), "training")
    serving = _value_counts(request_tokens(requests), known, "serving")
    columns = ["training_count", "serving_count", "training_share", "serving_share"]
    return training.join(serving, ["feature", "value"], "full").fillna(0, columns).select("feature", "value", *columns)


def with_first_month(labelled: DataFrame, browsing: DataFrame) -> DataFrame:
    """Adds the UTC month (``yyyy-MM``) of each session's earliest event."""
    first = browsing.groupBy("session_id_hash").agg(F.min("server_timestamp_epoch_ms").alias("_first"))
    month = F.date_format(utc_day(F.timestamp_millis("_first")), "yyyy-MM")
    return labelled.join(first, "session_id_hash").withColumn("month", month).drop("_first")


def tested_month(labelled: DataFrame, month: str) -> DataFrame:
    """One row: how a model fitted on all earlier months does on ``month``."""
    earlier = labelled.where(F.col("month") < month).withColumn("split", F.lit("train"))
    model, _ = train_intent_model(earlier)
    train = earlier.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("share")).first()
    baseline = F.avg(log_loss(F.lit(train["share"]), F.col("label").cast("double")))
    return (model.score(labelled.where(F.col("month") == month))
            .agg(F.lit(month).alias("month"), F.lit(train["n"]).cast("bigint").alias("train_sessions"),
                 F.count(F.lit(1)).alias("test_sessions"), F.sum("label").alias("positives"), *measures(),
                 baseline.alias("baseline_log_loss")))


# Reference SQL (DuckDB) over ``browsing_train`` and ``intent_requests``.
SERVING_DRIFT_SQL = f"""
WITH t AS (SELECT tokens FROM ({LABELLED_INTENT_SET_SQL})),
r AS (SELECT one_hot, n_steps FROM ({INTENT_REQUEST_ENCODING_SQL})),
v AS (
  SELECT 'seq_length' AS feature, CAST(len(tokens) AS VARCHAR) AS value, 1 AS t, 0 AS s FROM t
  UNION ALL SELECT 'action', CAST(unnest(tokens) AS VARCHAR), 1, 0 FROM t
  UNION ALL SELECT 'seq_length', CAST(n_steps AS VARCHAR), 0, 1 FROM r
  UNION ALL SELECT 'action', coalesce(CAST(list_position(x, 1) - 1 AS VARCHAR), 'unknown'), 0, 1
            FROM (SELECT unnest(one_hot) AS x FROM r)),
c AS (SELECT feature, value, sum(t) AS t, sum(s) AS s FROM v GROUP BY 1, 2)
SELECT feature, value, CAST(t AS BIGINT) AS training_count, CAST(s AS BIGINT) AS serving_count,
  coalesce(t / nullif(sum(t) OVER f, 0), 0.0) AS training_share,
  coalesce(s / nullif(sum(s) OVER f, 0), 0.0) AS serving_share
FROM c WINDOW f AS (PARTITION BY feature)
"""
