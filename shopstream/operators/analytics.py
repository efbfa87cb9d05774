"""Reporting queries over the prepared models: funnels, abandonment, product
activity, search effectiveness, tenant summaries and catalog coverage.

Every report aggregates before it joins: per-key counts combine map-side, so a
product on a tenth of all rows or a very large session costs one partial
aggregate per task rather than a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.ingest import PARSED_SEARCH_SQL
from .warehouse import DISTINCT_EVENTS_SQL as _DISTINCT_EVENTS_SQL
from .warehouse import SESSION_KEYS

PRODUCT_ACTIONS = ["detail", "add", "remove", "purchase"]


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(86_400_000_000)))
                                  / F.lit(86_400_000_000)).cast("int"))


def daily_funnel(events: DataFrame) -> DataFrame:
    """Per (start day, tenant): sessions, and those that viewed a product in
    detail, added to the cart and purchased."""
    na = F.col("normalized_action")
    per_session = events.groupBy(*SESSION_KEYS).agg(
        F.min("server_timestamp").alias("start_time"),
        F.max(F.coalesce(na == "detail", F.lit(False))).alias("_detail"),
        F.max(F.coalesce(na.contains("add"), F.lit(False))).alias("_cart"),
        F.max(F.coalesce(na == "purchase", F.lit(False))).alias("_purchase"))
    return (per_session.groupBy(utc_day(F.col("start_time")).alias("day"), "organization_id")
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if("_detail").alias("detail_sessions"),
                 F.count_if("_cart").alias("cart_sessions"),
                 F.count_if("_purchase").alias("purchase_sessions")))


def abandonment_by_day(labels_with_start: DataFrame) -> DataFrame:
    """Per (start day, tenant): labelled cart sessions, purchased, abandoned and
    the abandoned share. Input: cart labels carrying ``start_time``."""
    return (labels_with_start.groupBy(utc_day(F.col("start_time")).alias("day"), "organization_id")
            .agg(F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("label") == 1).alias("purchased"),
                 F.count_if(F.col("label") == 0).alias("abandoned"))
            .withColumn("abandon_rate", F.col("abandoned") / F.col("labelled")))


def tenant_summary(raw: DataFrame, sessions_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Per tenant: raw rows, de-duplicated events, sessions, cart sessions,
    labelled outcomes and mean events per session."""
    raw_rows = raw.groupBy("organization_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    sess = sessions_df.groupBy("organization_id").agg(
        F.sum("session_action_count").alias("events"), F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("add_action_count") > 0).alias("cart_sessions"))
    lab = labels.groupBy("organization_id").agg(
        F.count_if(F.col("label") == 1).alias("purchased"),
        F.count_if(F.col("label") == 0).alias("abandoned"))
    out = raw_rows.join(sess, "organization_id", "left").join(lab, "organization_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "organization_id", "raw_rows",
        F.coalesce(F.col("events"), zero).cast("bigint").alias("events"),
        F.coalesce(F.col("sessions"), zero).alias("sessions"),
        F.coalesce(F.col("cart_sessions"), zero).alias("cart_sessions"),
        F.coalesce(F.col("purchased"), zero).alias("purchased"),
        F.coalesce(F.col("abandoned"), zero).alias("abandoned"),
        F.try_divide(F.col("events"), F.col("sessions")).cast("double").alias("mean_actions"))


def catalog_skus(catalog: DataFrame) -> DataFrame:
    return catalog.select("product_sku_hash").where(F.col("product_sku_hash").isNotNull()).distinct()


def sku_activity(browsing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per SKU: rows per exact action, distinct detail-viewing sessions and
    whether the catalog lists it."""
    action = F.col("product_action")
    per = (browsing.where(F.col("product_sku_hash").isNotNull())
           .groupBy("product_sku_hash")
           .agg(*[F.count_if(action == a).alias(f"{a}s" if a != "detail" else "details")
                  for a in PRODUCT_ACTIONS],
                F.count_distinct(F.when(action == "detail", F.col("session_id_hash")))
                .alias("detail_sessions")))
    listed = catalog_skus(catalog).withColumn("in_catalog", F.lit(True))
    return (per.join(listed, "product_sku_hash", "left")
            .select("product_sku_hash", "details", "adds", "removes", "purchases", "detail_sessions",
                    F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")))


def detail_counts(browsing: DataFrame) -> DataFrame:
    return (browsing.where((F.col("product_action") == "detail") & F.col("product_sku_hash").isNotNull())
            .groupBy("product_sku_hash").agg(F.count(F.lit(1)).alias("count")))


def top_viewed_skus(browsing: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` SKUs with most detail rows, ties by SKU; rank 1..k.

    The ``limit`` after the sort is planned as a per-partition top-k followed
    by a merge of at most ``k`` rows per partition.
    """
    top = detail_counts(browsing).orderBy(F.col("count").desc(), F.col("product_sku_hash")).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("product_sku_hash"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_sku_hash", "count")


def search_query_stats(search: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per query fingerprint: searches, sessions, result rows, results listed
    in the catalog and searches without results."""
    from ..sources.ingest import search_raw

    raw = search_raw(search)
    per_search = raw.groupBy("query_string").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("session_id_hash").alias("sessions"),
        F.sum(F.size("results")).alias("results"),
        F.count_if(F.size("results") == 0).alias("empty_searches"))
    results = raw.select("query_string", F.explode("results").alias("product_sku_hash"))
    listed = (results.join(catalog_skus(catalog), "product_sku_hash", "left_semi")
              .groupBy("query_string").agg(F.count(F.lit(1)).alias("in_catalog")))
    return (per_search.join(listed, "query_string", "left")
            .select("query_string", "searches", "sessions",
                    F.coalesce("results", F.lit(0)).cast("bigint").alias("results"),
                    F.coalesce("in_catalog", F.lit(0)).cast("bigint").alias("in_catalog"),
                    "empty_searches"))


def search_result_views(flat_results: DataFrame, browsing: DataFrame) -> DataFrame:
    """Per result rank: results shown and those the session later viewed in detail.

    Detail views are first reduced to the latest view time per (session, SKU),
    so the join is an equi-join on a pre-aggregated table: a result row is
    viewed when that latest time is at or after the search.
    """
    last_view = (browsing.where((F.col("product_action") == "detail")
                                & F.col("session_id_hash").isNotNull()
                                & F.col("product_sku_hash").isNotNull())
                 .groupBy("session_id_hash", "product_sku_hash")
                 .agg(F.max("server_timestamp_epoch_ms").alias("_last_ms")))
    shown = (flat_results.where(F.col("rank").isNotNull())
             .select("session_id_hash", "product_sku_hash", "rank",
                     F.unix_millis("server_timestamp").alias("_search_ms")))
    joined = shown.join(last_view, ["session_id_hash", "product_sku_hash"], "left")
    viewed = F.coalesce(F.col("_last_ms") >= F.col("_search_ms"), F.lit(False))
    return (joined.groupBy("rank").agg(F.count(F.lit(1)).alias("shown"), F.count_if(viewed).alias("viewed"))
            .withColumn("view_rate", F.col("viewed") / F.col("shown")))


def catalog_coverage(browsing: DataFrame, catalog: DataFrame, units: DataFrame) -> DataFrame:
    """How much browsing the catalog's unit vectors cover, and how much of the
    catalog is never browsed. One row."""
    viewed = (browsing.where(F.col("product_sku_hash").isNotNull())
              .groupBy("product_sku_hash").agg(F.count(F.lit(1)).alias("_rows")))
    with_vec = units.select("product_sku_hash", F.lit(True).alias("_vec"))
    listed = catalog_skus(catalog).withColumn("_listed", F.lit(True))
    allk = (viewed.join(with_vec, "product_sku_hash", "full")
            .join(listed, "product_sku_hash", "full"))
    has_rows = F.col("_rows").isNotNull()
    vec = F.coalesce(F.col("_vec"), F.lit(False))
    return allk.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("product_rows"),
        F.coalesce(F.sum(F.when(vec, F.col("_rows"))), F.lit(0)).cast("bigint").alias("with_vector"),
        F.count_if(has_rows).alias("viewed_skus"),
        F.count_if(has_rows & vec).alias("viewed_with_vector"),
        F.count_if(F.coalesce(F.col("_listed"), F.lit(False))).alias("catalog_skus"),
        F.count_if(F.coalesce(F.col("_listed"), F.lit(False)) & ~has_rows).alias("never_viewed"))


# Reference SQL (DuckDB) over the exports.
SKU_ACTIVITY_SQL = """
WITH a AS (
  SELECT product_sku_hash,
    count(*) FILTER (WHERE product_action = 'detail') AS details,
    count(*) FILTER (WHERE product_action = 'add') AS adds,
    count(*) FILTER (WHERE product_action = 'remove') AS removes,
    count(*) FILTER (WHERE product_action = 'purchase') AS purchases,
    count(DISTINCT session_id_hash) FILTER (WHERE product_action = 'detail') AS detail_sessions
  FROM browsing_train WHERE product_sku_hash IS NOT NULL GROUP BY 1)
SELECT a.*, a.product_sku_hash IN (SELECT product_sku_hash FROM sku_to_content WHERE product_sku_hash IS NOT NULL) AS in_catalog
FROM a
"""

TOP_VIEWED_SKUS_SQL = """
WITH c AS (SELECT product_sku_hash, count(*) AS count FROM browsing_train
           WHERE product_action = 'detail' AND product_sku_hash IS NOT NULL GROUP BY 1)
SELECT CAST(rank AS INTEGER) AS rank, product_sku_hash, count FROM (
  SELECT row_number() OVER (ORDER BY count DESC, product_sku_hash) AS rank, * FROM c)
WHERE rank <= 100
"""

# Reference SQL (DuckDB) for the daily funnel, over ``browsing_train_raw``.


DAILY_FUNNEL_SQL = f"""
WITH d AS ({_DISTINCT_EVENTS_SQL}),
s AS (SELECT session_id_hash, organization_id, min(server_timestamp) AS start_time,
        bool_or(coalesce(normalized_action = 'detail', false)) AS det,
        bool_or(coalesce(contains(normalized_action, 'add'), false)) AS cart,
        bool_or(coalesce(normalized_action = 'purchase', false)) AS pur
      FROM d GROUP BY 1, 2)
SELECT CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS day, organization_id, count(*) AS sessions,
  count(*) FILTER (WHERE det) AS detail_sessions, count(*) FILTER (WHERE cart) AS cart_sessions,
  count(*) FILTER (WHERE pur) AS purchase_sessions
FROM s GROUP BY 1, 2
"""


SEARCH_QUERY_STATS_SQL = f"""
WITH p AS ({PARSED_SEARCH_SQL}),
cat AS (SELECT DISTINCT product_sku_hash FROM sku_to_content WHERE product_sku_hash IS NOT NULL),
r AS (SELECT query_string, unnest(res) AS sku FROM p),
ic AS (SELECT query_string, count(*) AS in_catalog FROM r WHERE sku IN (SELECT product_sku_hash FROM cat)
       GROUP BY 1)
SELECT p.query_string, count(*) AS searches, count(DISTINCT session_id_hash) AS sessions,
  sum(len(res)) AS results, coalesce(max(ic.in_catalog), 0) AS in_catalog,
  count(*) FILTER (WHERE empty) AS empty_searches
FROM p LEFT JOIN ic USING (query_string) GROUP BY p.query_string
"""
