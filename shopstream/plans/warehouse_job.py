"""Warehouse job: raw tables → flattened models → de-duplicated events →
session statistics and sessions → checks → cart sessions → labelled set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics, approx, journeys, quality
from ..operators import warehouse as wh
from ..sources.ingest import CONTENT_FLATTENED_SQL, content_flattened, search_results_flat
from ..sources.tables import read_table
from .steps import RunSteps
from .tables import materialize


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "browsing_train_raw")


def browsing_flattened(spark: SparkSession, root: str) -> DataFrame:
    return wh.browsing_flattened(_raw(spark, root))


def _events(spark: SparkSession, root: str) -> DataFrame:
    return wh.distinct_events(wh.browsing_flattened(_raw(spark, root)))


def distinct_events(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated events, materialized as the ``distinct_events`` table
    (replaced on each run)."""
    return materialize(_events(spark, root), "distinct_events")


def session_stats(spark: SparkSession, root: str, on_failure: str = "raise") -> DataFrame:
    """Session statistics after their range checks pass."""
    stats = wh.session_stats(_events(spark, root)).cache()
    quality.enforce(quality.run_checks(stats, quality.SESSION_STATS_SUITE), "session_stats", on_failure)
    return stats


def sessions(spark: SparkSession, root: str) -> DataFrame:
    """Ordered sessions, materialized as the ``sessions`` table sorted by start time."""
    return materialize(wh.sessions(_events(spark, root)), "sessions", sort_by=["start_time"])


def cart_sessions(spark: SparkSession, root: str) -> DataFrame:
    return wh.cart_sessions(wh.sessions(_events(spark, root)))


def warehouse_cart_labels(spark: SparkSession, root: str) -> DataFrame:
    """The whole warehouse job for a fresh run id (see :func:`run_warehouse_job`)."""
    import uuid
    return run_warehouse_job(spark, root, uuid.uuid4().hex[:12])


def cart_labels_view(spark: SparkSession, root: str) -> DataFrame:
    """Labelled cart sessions computed without the job's writes and gates."""
    return wh.cart_labels(cart_sessions(spark, root))


def session_stats_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.run_checks(wh.session_stats(_events(spark, root)), quality.SESSION_STATS_SUITE)


def content_checks(spark: SparkSession, root: str) -> DataFrame:
    """Existence checks of the flattened catalog columns; failures only warn."""
    cf = content_flattened(read_table(spark, root, "sku_to_content"))
    results = quality.run_checks(cf, quality.CONTENT_SUITE).cache()
    quality.enforce(results, "content_flattened", "warn")
    return results


def model_contracts(spark: SparkSession, root: str) -> DataFrame:
    m = wh.warehouse_models(_raw(spark, root))
    models = {name: m[name] for name in
              ["browsing_flattened", "distinct_events", "session_stats", "sessions", "cart_sessions"]}
    models["search_flattened"] = search_results_flat(read_table(spark, root, "search_train"))
    models["content_flattened"] = content_flattened(read_table(spark, root, "sku_to_content"))
    return quality.null_contracts(models)


def raw_payload_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.raw_payload_checks(_raw(spark, root))


def daily_funnel(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_funnel(_events(spark, root))


def abandonment_by_day(spark: SparkSession, root: str) -> DataFrame:
    labels = wh.cart_labels(cart_sessions(spark, root), carry=["start_time"])
    return analytics.abandonment_by_day(labels)


def session_funnel_paths(spark: SparkSession, root: str) -> DataFrame:
    return journeys.session_funnel_paths(_events(spark, root))


def abandoned_cart_items(spark: SparkSession, root: str) -> DataFrame:
    return journeys.abandoned_cart_items(_events(spark, root))


def tenant_summary(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    sess = wh.sessions(wh.distinct_events(wh.browsing_flattened(raw)))
    return analytics.tenant_summary(raw, sess, wh.cart_labels(wh.cart_sessions(sess)))


def approx_session_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_session_length_quantiles(wh.session_stats(_events(spark, root)))


def run_warehouse_job(spark: SparkSession, root: str, run_id: str, on_failure: str = "raise",
                      out_root: str | None = None) -> DataFrame:
    """The whole warehouse job with its writes.

    Writes the flattened browsing, search and content models; materializes
    ``distinct_events`` and ``sessions`` (ordered by start time) as tables,
    replaced on each run; runs the session-statistics and content checks
    (stopping on failure unless ``on_failure='warn'``); enforces the not-null
    contracts; writes sessions left out for unknown actions as a side output;
    and returns the labelled cart sessions.
    """
    steps = RunSteps(spark, "warehouse", run_id, out_root)
    raw = _raw(spark, root)
    flat = steps.step("browsing_flattened", lambda: wh.browsing_flattened(raw))
    searches = steps.step("search_flattened", lambda: search_results_flat(read_table(spark, root, "search_train")))
    content = steps.step("content_flattened",
                         lambda: content_flattened(read_table(spark, root, "sku_to_content")))
    events = steps.step("distinct_events", lambda: wh.distinct_events(flat))
    sess = steps.step("sessions", lambda: wh.sessions(events), sort_by=["start_time"])
    stats = steps.step("session_stats", lambda: wh.session_stats(events))
    quality.enforce(steps.record("session_stats_checks",
                                 quality.run_checks(stats, quality.SESSION_STATS_SUITE)),
                    "session_stats", on_failure)
    quality.enforce(steps.record("content_checks", quality.run_checks(content, quality.CONTENT_SUITE)),
                    "content_flattened", "warn")
    cart = wh.cart_sessions(sess)
    contracts = steps.record("model_contracts", quality.null_contracts({
        "browsing_flattened": flat, "distinct_events": events, "session_stats": stats,
        "sessions": sess, "cart_sessions": cart, "search_flattened": searches,
        "content_flattened": content}))
    quality.enforce(contracts.select(F.lit("not_null").alias("check"),
                                     F.concat_ws(".", "model", "column").alias("column"), "success"),
                    "model_contracts", "warn")
    steps.step("left_out_sessions", lambda: wh.cart_sessions_left_out(cart))
    return steps.step("cart_labels", lambda: wh.cart_labels(cart))



_SEARCH_FLATTENED_NULLS_SQL = r"""
WITH s AS (
  SELECT session_id_hash, server_timestamp_epoch_ms, query_vector,
    CASE WHEN product_skus_hash IS NULL OR trim(product_skus_hash, '[] ') = '' THEN [NULL]::VARCHAR[]
         ELSE list_transform(string_split(trim(product_skus_hash, '[] '), ','), lambda x: trim(x, ' '''))
    END AS res,
    product_skus_hash IS NULL OR trim(product_skus_hash, '[] ') = '' AS empty
  FROM search_train),
u AS (SELECT *, unnest(res) AS sku, generate_subscripts(res, 1) AS i FROM s)
SELECT session_id_hash, 'org0' AS organization_id, make_timestamp(server_timestamp_epoch_ms * 1000) AS server_timestamp,
  sha256(coalesce(query_vector, '')) AS query_string, coalesce(sku, '') AS product_sku_hash,
  CASE WHEN empty THEN NULL ELSE i END AS rank,
  CASE WHEN query_vector IS NULL THEN [] ELSE [0.0] END AS query_vector
FROM u
"""


def _null_count_sql(model: str, sql: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{model}' AS model, '{c}' AS \"column\", count(*) AS rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS success FROM ({sql})" for c in columns)


MODEL_CONTRACTS_SQL = "\nUNION ALL\n".join([
    _null_count_sql("browsing_flattened", wh.BROWSING_FLATTENED_SQL,
                    ["session_id_hash", "organization_id", "server_timestamp", *wh.PAYLOAD_FIELDS]),
    _null_count_sql("distinct_events", wh.DISTINCT_EVENTS_SQL,
                    ["session_id_hash", "server_timestamp", "organization_id", *wh.PAYLOAD_FIELDS,
                     "normalized_action"]),
    _null_count_sql("session_stats", wh.SESSION_STATS_SQL,
                    ["session_id_hash", "organization_id", "start_time", "end_time", "session_time",
                     "session_action_count", "add_action_count"]),
    _null_count_sql("sessions", wh.SESSIONS_SQL,
                    ["session_id_hash", "organization_id", "events", "start_time", "add_action_count",
                     "session_action_count"]),
    _null_count_sql("cart_sessions", wh.CART_SESSIONS_SQL,
                    ["session_id_hash", "organization_id", "events", "start_time", "add_action_count",
                     "session_action_count"]),
    _null_count_sql("search_flattened", _SEARCH_FLATTENED_NULLS_SQL,
                    ["session_id_hash", "organization_id", "server_timestamp", "query_string",
                     "product_sku_hash", "rank", "query_vector"]),
    _null_count_sql("content_flattened", CONTENT_FLATTENED_SQL,
                    ["product_sku_hash", "organization_id", "ingestion_timestamp", "item_vector",
                     "image_vector", "price_bucket"]),
])
