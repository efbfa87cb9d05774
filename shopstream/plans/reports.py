"""Loads, reports and profiles over a folder of exports."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics, approx, merchandising, quality, rec_prep, recommend
from ..operators.intent_prep import INTENT_EVENTS_SQL as _INTENT_EVENTS_SQL
from ..operators.intent_prep import LABELLED_INTENT_SET_SQL as _LABELLED_SQL
from ..operators.ranking import first_rows
from ..operators.rec_prep import DETAIL_EVENTS_SQL as _DETAIL_EVENTS_SQL
from ..operators.rec_prep import TRAINING_SESSIONS_SQL as _TRAINING_SQL
from ..operators.table_checks import BROWSING_CHECKS, TableCheck, run_table_checks
from ..operators.warehouse import SESSION_STATS_SQL as _SESSION_STATS_SQL
from ..session import work_path
from ..sources import ingest
from ..sources.tables import INPUT_TABLES, read_table
from ..sources.writers import replace_partitions, write_browsing_by_date


def _browsing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "browsing_train")


def warehouse_raw_load(spark: SparkSession, root: str, org: str = ingest.DEFAULT_ORG) -> DataFrame:
    """Raw warehouse rows of the browsing export, replacing the
    ``browsing_train_raw`` table of the ``raw`` schema folder."""
    from .tables import materialize
    return materialize(ingest.warehouse_raw_load(_browsing(spark, root), org), "browsing_train_raw", "raw")


def load_raw_table(spark: SparkSession, csv_path: str, schema: str,
                   shaper, target: str) -> str:
    """CSV export → any raw table: read by header name against ``schema``,
    apply ``shaper`` (a DataFrame → DataFrame function that may emit one row,
    several or none per input row, e.g. with ``explode``), replace ``target``."""
    from ..sources.tables import read_csv
    shaper(read_csv(spark, csv_path, schema)).write.mode("overwrite").parquet(target)
    return target


def load_raw_browsing(spark: SparkSession, csv_path: str, target: str,
                      org: str = ingest.DEFAULT_ORG) -> str:
    """CSV export → raw warehouse rows in the folder ``target``, overwritten.

    The CSV is read by header name against the declared schema. Use
    :func:`warehouse_raw_load` for a table that readers use meanwhile.
    """
    from ..sources.tables import BROWSING_SCHEMA, read_csv
    rows = ingest.warehouse_raw_load(read_csv(spark, csv_path, BROWSING_SCHEMA), org)
    rows.write.mode("overwrite").parquet(target)
    return target


def search_raw_load(spark: SparkSession, root: str, org: str = ingest.DEFAULT_ORG) -> DataFrame:
    """Replaces the raw search table and reads each stored payload back into columns."""
    from .tables import materialize
    raw = materialize(ingest.search_raw_table(read_table(spark, root, "search_train"), org), "search_train_raw", "raw")
    return ingest.with_search_fields(raw)


def search_results_flat(spark: SparkSession, root: str) -> DataFrame:
    """One row per ranked result; the raw search table is replaced first, and the
    ``search_flattened`` model is built from it."""
    from .tables import materialize
    return materialize(search_raw_load(spark, root).drop("raw_search_event"), "search_flattened")


def catalog_raw_load(spark: SparkSession, root: str, org: str = ingest.DEFAULT_ORG,
                     ingestion_time: dt.datetime = ingest.DEFAULT_INGESTION_TIME) -> DataFrame:
    """Replaces the raw catalog table and reads each stored payload back into columns."""
    from .tables import materialize
    catalog = read_table(spark, root, "sku_to_content")
    raw = materialize(ingest.catalog_raw_table(catalog, org, ingestion_time), "sku_to_content_raw", "raw")
    return ingest.with_catalog_fields(raw)


def content_flattened(spark: SparkSession, root: str) -> DataFrame:
    """Parsed catalog rows, built from the raw catalog table, which is replaced
    first; warns when a flattened column is missing."""
    flat = catalog_raw_load(spark, root).drop("metadata")
    quality.enforce(quality.run_checks(flat, quality.CONTENT_SUITE), "content_flattened", "warn")
    return flat


def browsing_daily_write(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    path = target or work_path(spark, "tables", "browsing_by_date")
    return write_browsing_by_date(_browsing(spark, root), path)


def event_head_cap(spark: SparkSession, root: str, k: int = 300000) -> DataFrame:
    order = [F.col(c).asc_nulls_first() for c in
             ["server_timestamp_epoch_ms", "session_id_hash", "event_type", "product_action",
              "product_sku_hash", "hashed_url"]]
    return first_rows(_browsing(spark, root), order, k, probe="server_timestamp_epoch_ms")


def ordered_event_positions(spark: SparkSession, root: str) -> DataFrame:
    return rec_prep.event_positions(_browsing(spark, root))


def sku_activity(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sku_activity(_browsing(spark, root), read_table(spark, root, "sku_to_content"))


def top_viewed_skus(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_viewed_skus(_browsing(spark, root))


def approx_top_skus(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_skus(_browsing(spark, root))


def approx_daily_sessions(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_sessions(_browsing(spark, root))


def search_query_stats(spark: SparkSession, root: str) -> DataFrame:
    return analytics.search_query_stats(read_table(spark, root, "search_train"),
                                        read_table(spark, root, "sku_to_content"))


def search_result_views(spark: SparkSession, root: str) -> DataFrame:
    flat = ingest.search_results_flat(read_table(spark, root, "search_train"))
    return analytics.search_result_views(flat, _browsing(spark, root))


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    catalog = read_table(spark, root, "sku_to_content")
    units = recommend.catalog_unit_vectors(ingest.content_flattened(catalog))
    return analytics.catalog_coverage(_browsing(spark, root), catalog, units)


def cart_affinity(spark: SparkSession, root: str) -> DataFrame:
    return merchandising.cart_affinity(_browsing(spark, root))


def category_price_funnel(spark: SparkSession, root: str) -> DataFrame:
    return merchandising.category_price_funnel(_browsing(spark, root), read_table(spark, root, "sku_to_content"))


def search_to_purchase(spark: SparkSession, root: str) -> DataFrame:
    return merchandising.search_to_purchase(read_table(spark, root, "search_train"), _browsing(spark, root))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_profile({name: read_table(spark, root, name) for name in INPUT_TABLES})


def store_check_results(spark: SparkSession, results: DataFrame, flow: str, run_id: str,
                        table_name: str, history: str | None = None) -> DataFrame:
    """Store one suite's results in the history under (flow, run id, table);
    rewriting the same key replaces it. Returns the stored rows."""
    path = history or work_path(spark, "check_results")
    rows = results.select(F.lit(flow).alias("flow"), F.lit(run_id).alias("run_id"),
                          F.lit(table_name).alias("table_name"), "*")
    replace_partitions(rows, path, ["flow", "run_id", "table_name"])
    back = (spark.read.schema(rows.schema).parquet(path)
            .where((F.col("flow") == flow) & (F.col("run_id") == run_id) & (F.col("table_name") == table_name)))
    return back.select(*results.columns)


def user_defined_checks(spark: SparkSession, root: str, checks: list[TableCheck] | None = None, flow: str = "browsing",
                        run_id: str | None = None, on_failure: str = "raise") -> DataFrame:
    """Holds measures of the browsing export, also ones of your own, against their
    bounds; the results are stored under flow, run id and table, and a failed check
    stops the job unless ``on_failure`` is ``"warn"``."""
    results = run_table_checks(_browsing(spark, root), BROWSING_CHECKS if checks is None else checks)
    stored = store_check_results(spark, results, flow, run_id or uuid.uuid4().hex[:12], "browsing_train",
                                 work_path(spark, "table_check_results"))
    quality.enforce(stored, "browsing_train", on_failure)
    return stored


def validation_history(spark: SparkSession, root: str, flow: str = "checks", run_id: str = "latest",
                       history: str | None = None) -> DataFrame:
    """Append both suites' results to the history and read back this run.

    The history is partitioned by flow and run id and written with dynamic
    partition overwrite, so rerunning a run id replaces its rows and no others.
    """
    from ..operators import intent_prep, rec_prep
    path = history or work_path(spark, "validation_history")
    browsing = _browsing(spark, root)
    intent = quality.run_checks(intent_prep.intent_events(browsing), quality.INTENT_EVENT_SUITE)
    detail = quality.run_checks(rec_prep.detail_events(browsing), quality.DETAIL_EVENT_SUITE)
    results = (intent.withColumn("table_name", F.lit("intent_events"))
               .unionByName(detail.withColumn("table_name", F.lit("detail_events"))))
    rows = results.select(F.lit(flow).alias("flow"), "table_name", "check", "column", "success",
                          "observed_value", "element_count", "unexpected_count",
                          F.lit(run_id).alias("run_id"))
    replace_partitions(rows, path, ["flow", "run_id"])
    back = (spark.read.schema(rows.schema).parquet(path)
            .where((F.col("flow") == flow) & (F.col("run_id") == run_id)))
    return back.select("flow", "run_id", "table_name", "check", "column", "success",
                       "observed_value", "element_count", "unexpected_count")


# Reference SQL (DuckDB) for the head cap with its default k.
EVENT_HEAD_CAP_SQL = """
SELECT session_id_hash, event_type, product_action, product_sku_hash, server_timestamp_epoch_ms, hashed_url
FROM browsing_train
ORDER BY server_timestamp_epoch_ms, session_id_hash NULLS FIRST, event_type NULLS FIRST,
  product_action NULLS FIRST, product_sku_hash NULLS FIRST, hashed_url NULLS FIRST
LIMIT 300000
"""


INTENT_EVENT_CHECKS_SQL = quality.intent_event_checks_sql(_INTENT_EVENTS_SQL)
DETAIL_EVENT_CHECKS_SQL = quality.detail_event_checks_sql(_DETAIL_EVENTS_SQL)
SESSION_STATS_CHECKS_SQL = quality.session_stats_checks_sql(_SESSION_STATS_SQL)

CORPUS_STATS_SQL = f"""
SELECT 'intent' AS corpus, count(DISTINCT session_id_hash) AS sessions,
  CAST(max(len(tokens)) AS INTEGER) AS max_length,
  (SELECT count(DISTINCT t) FROM (SELECT unnest(tokens) AS t FROM ({_LABELLED_SQL}))) AS distinct_items
FROM ({_LABELLED_SQL})
UNION ALL
SELECT 'recommendation', count(*), CAST(max(len(items)) AS INTEGER),
  (SELECT count(DISTINCT t) FROM (SELECT unnest(items) AS t FROM ({_TRAINING_SQL}) WHERE split = 'train'))
FROM ({_TRAINING_SQL}) WHERE split = 'train'
"""

BROWSING_DAILY_WRITE_SQL = """
SELECT *, CAST(make_timestamp(server_timestamp_epoch_ms * 1000) AS DATE) AS event_date FROM browsing_train
"""

SEARCH_RESULT_VIEWS_SQL = """
WITH s AS (
  SELECT session_id_hash, server_timestamp_epoch_ms AS ts,
    CASE WHEN product_skus_hash IS NULL OR trim(product_skus_hash, '[] ') = '' THEN []::VARCHAR[]
         ELSE list_transform(string_split(trim(product_skus_hash, '[] '), ','), lambda x: trim(x, ' '''))
    END AS res
  FROM search_train),
r AS (SELECT session_id_hash, ts, unnest(res) AS sku, generate_subscripts(res, 1) AS rank FROM s),
v AS (SELECT r.*, EXISTS (SELECT 1 FROM browsing_train b WHERE b.session_id_hash = r.session_id_hash
        AND b.product_sku_hash = r.sku AND b.product_action = 'detail'
        AND b.server_timestamp_epoch_ms >= r.ts) AS viewed FROM r)
SELECT CAST(rank AS INTEGER) AS rank, count(*) AS shown, count(*) FILTER (WHERE viewed) AS viewed,
  count(*) FILTER (WHERE viewed) / count(*) AS view_rate
FROM v GROUP BY rank
"""

CATALOG_COVERAGE_SQL = f"""
WITH u AS ({recommend.CATALOG_UNIT_VECTORS_SQL}),
v AS (SELECT product_sku_hash, count(*) AS n FROM browsing_train WHERE product_sku_hash IS NOT NULL GROUP BY 1),
c AS (SELECT DISTINCT product_sku_hash FROM sku_to_content WHERE product_sku_hash IS NOT NULL)
SELECT (SELECT coalesce(sum(n), 0) FROM v) AS product_rows,
  (SELECT coalesce(sum(n), 0) FROM v WHERE product_sku_hash IN (SELECT product_sku_hash FROM u)) AS with_vector,
  (SELECT count(*) FROM v) AS viewed_skus,
  (SELECT count(*) FROM v WHERE product_sku_hash IN (SELECT product_sku_hash FROM u)) AS viewed_with_vector,
  (SELECT count(*) FROM c) AS catalog_skus,
  (SELECT count(*) FROM c WHERE product_sku_hash NOT IN (SELECT product_sku_hash FROM v)) AS never_viewed
"""

CONTENT_CHECKS_SQL = quality.content_checks_sql()
TABLE_PROFILE_SQL = quality.table_profile_sql(INPUT_TABLES)

VALIDATION_HISTORY_SQL = f"""
SELECT 'checks' AS flow, 'latest' AS run_id, 'intent_events' AS table_name, * FROM ({INTENT_EVENT_CHECKS_SQL})
UNION ALL
SELECT 'checks', 'latest', 'detail_events', * FROM ({DETAIL_EVENT_CHECKS_SQL})
"""
