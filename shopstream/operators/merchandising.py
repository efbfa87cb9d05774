"""Which products sell, together with what, and after which searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.ingest import PARSED_SEARCH_SQL, search_raw, whole_price

FUNNEL_STEPS = {"view_sessions": "detail", "cart_sessions": "add", "purchase_sessions": "purchase"}


def cart_affinity(browsing: DataFrame) -> DataFrame:
    """Products that share carts: how many, how surely, and how much more often than by chance.

    A cart is the set of products that a session added. Each unordered pair is
    counted once and mirrored afterwards, which halves what is shuffled.
    """
    added = (browsing.where("product_action = 'add' and session_id_hash is not null and product_sku_hash is not null")
             .select("session_id_hash", "product_sku_hash").distinct())
    carts = float(added.select("session_id_hash").distinct().count())
    held = added.groupBy("product_sku_hash").agg(F.count(F.lit(1)).cast("double").alias("_carts"))
    other = added.withColumnRenamed("product_sku_hash", "other_sku_hash")
    pairs = (added.join(other, "session_id_hash").where("product_sku_hash < other_sku_hash")
             .groupBy("product_sku_hash", "other_sku_hash").agg(F.count(F.lit(1)).alias("carts_together")))
    both_ways = pairs.select(F.explode(F.array(
        F.struct("product_sku_hash", "other_sku_hash", "carts_together"),
        F.struct(F.col("other_sku_hash").alias("product_sku_hash"),
                 F.col("product_sku_hash").alias("other_sku_hash"), "carts_together"))).alias("_pair")).select("_pair.*")
    held_by_other = held.select(F.col("product_sku_hash").alias("other_sku_hash"), F.col("_carts").alias("_others"))
    return (both_ways.join(held, "product_sku_hash").join(held_by_other, "other_sku_hash")
            .select("product_sku_hash", "other_sku_hash", "carts_together",
                    (F.col("carts_together") / F.col("_carts")).alias("confidence"),
                    (F.col("carts_together") * F.lit(carts) / (F.col("_carts") * F.col("_others"))).alias("lift")))


def category_price_funnel(browsing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sessions that viewed, added and bought, by category and price bucket, with subtotals.

    A session counts once in each group. Rows shrink to one per session and
    product before the join, and to one per session and group before counting, so
    neither a popular product nor the grand total gathers in one task.
    """
    products = catalog.groupBy("product_sku_hash").agg(
        F.min("category_hash").alias("category_hash"),
        F.max(whole_price(F.col("price_bucket"))).alias("price_bucket"))
    reached = [F.max(F.col("product_action") == action).alias(name) for name, action in FUNNEL_STEPS.items()]
    again = [F.max(name).alias(name) for name in FUNNEL_STEPS]
    steps = (browsing.where(F.col("product_action").isin(*FUNNEL_STEPS.values()))
             .where("session_id_hash is not null and product_sku_hash is not null")
             .groupBy("session_id_hash", "product_sku_hash").agg(*reached)
             .join(products, "product_sku_hash", "left")
             .groupBy("session_id_hash", "category_hash", "price_bucket").agg(*again))

    def group(level: str, category: bool, price: bool) -> F.Column:
        return F.struct(F.lit(level).alias("level"),
                        F.when(F.lit(category), F.col("category_hash")).alias("category_hash"),
                        F.when(F.lit(price), F.col("price_bucket")).alias("price_bucket"))

    groups = F.array(group("category_price", True, True), group("category", True, False),
                     group("price", False, True), group("all", False, False))
    keys = ["level", "category_hash", "price_bucket"]
    return (steps.select("session_id_hash", *FUNNEL_STEPS, F.explode(groups).alias("_group"))
            .select("session_id_hash", *FUNNEL_STEPS, "_group.*")
            .groupBy("session_id_hash", *keys).agg(*again)
            .groupBy(*keys).agg(*(F.count_if(F.col(name)).alias(name) for name in FUNNEL_STEPS)))


def search_to_purchase(search: DataFrame, browsing: DataFrame) -> DataFrame:
    """Per query, the share of searches with a result that the same session buys later.

    The last purchase of a product in a session decides whether one followed a
    search, so purchases shrink to one row per session and product before the join.
    A result is looked up with a hash of the list that it comes from, not with the
    list itself, and only bought results are grouped back into searches. Equal
    searches give equal rows for a result, so their number is that of the searches.
    """
    bought = (browsing.where("product_action = 'purchase'")
              .groupBy("session_id_hash", F.col("product_sku_hash").alias("_result"))
              .agg(F.max(F.timestamp_millis("server_timestamp_epoch_ms")).alias("_bought_at")))
    searches = search_raw(search)
    one_search = ["session_id_hash", "server_timestamp", "query_string", "_results"]
    followed = (searches.select("session_id_hash", "server_timestamp", "query_string",
                                F.xxhash64("results").alias("_results"),
                                F.explode(F.array_distinct("results")).alias("_result"))
                .join(bought, ["session_id_hash", "_result"]).where("_bought_at >= server_timestamp")
                .groupBy(*one_search, "_result").agg(F.count(F.lit(1)).alias("_searches"))
                .groupBy(*one_search).agg(F.max("_searches").alias("_searches")))
    return (searches.groupBy("query_string").agg(F.count(F.lit(1)).alias("searches"))
            .withColumn("purchased", F.lit(0).cast("long"))
            .unionByName(followed.select("query_string", F.lit(0).cast("long").alias("searches"),
                                         F.col("_searches").alias("purchased")))
            .groupBy("query_string").agg(F.sum("searches").alias("searches"), F.sum("purchased").alias("purchased"))
            .withColumn("purchase_rate", F.col("purchased") / F.col("searches")))


# Reference SQL (DuckDB) over ``browsing_train``, ``sku_to_content`` and ``search_train``.
CART_AFFINITY_SQL = """
WITH a AS (SELECT DISTINCT session_id_hash AS s, product_sku_hash AS p FROM browsing_train
           WHERE product_action = 'add' AND session_id_hash IS NOT NULL AND product_sku_hash IS NOT NULL),
h AS (SELECT p, count(*) AS n FROM a GROUP BY p)
SELECT x.p AS product_sku_hash, y.p AS other_sku_hash, count(*) AS carts_together,
  count(*) / any_value(hx.n) AS confidence,
  count(*) * (SELECT count(DISTINCT s) FROM a) / (any_value(hx.n) * any_value(hy.n)) AS lift
FROM a x JOIN a y ON x.s = y.s AND x.p <> y.p JOIN h hx ON hx.p = x.p JOIN h hy ON hy.p = y.p
GROUP BY x.p, y.p
"""

CATEGORY_PRICE_FUNNEL_SQL = """
WITH c AS (SELECT product_sku_hash, min(category_hash) AS category_hash,
             max(CAST(round(TRY_CAST(trim(price_bucket) AS DECIMAL(38, 10))) AS DECIMAL(38, 0))) AS price_bucket
           FROM sku_to_content GROUP BY 1),
e AS (SELECT b.session_id_hash AS s, b.product_action AS a, c.category_hash, c.price_bucket
      FROM browsing_train b LEFT JOIN c USING (product_sku_hash)
      WHERE b.session_id_hash IS NOT NULL AND b.product_sku_hash IS NOT NULL
        AND b.product_action IN ('detail', 'add', 'purchase'))
SELECT CASE grouping(category_hash, price_bucket) WHEN 0 THEN 'category_price' WHEN 1 THEN 'category'
            WHEN 2 THEN 'price' ELSE 'all' END AS level, category_hash, price_bucket,
  count(DISTINCT s) FILTER (WHERE a = 'detail') AS view_sessions,
  count(DISTINCT s) FILTER (WHERE a = 'add') AS cart_sessions,
  count(DISTINCT s) FILTER (WHERE a = 'purchase') AS purchase_sessions
FROM e GROUP BY CUBE (category_hash, price_bucket) HAVING count(*) > 0
"""

SEARCH_TO_PURCHASE_SQL = f"""
WITH p AS (SELECT *, row_number() OVER () AS n FROM ({PARSED_SEARCH_SQL})),
hit AS (SELECT DISTINCT p.n FROM p JOIN browsing_train b ON b.session_id_hash = p.session_id_hash
        AND b.product_action = 'purchase' AND b.server_timestamp_epoch_ms >= p.server_timestamp_epoch_ms
        AND list_contains(p.res, b.product_sku_hash))
SELECT query_string, count(*) AS searches, count(hit.n) AS purchased, count(hit.n) / count(*) AS purchase_rate
FROM p LEFT JOIN hit USING (n) GROUP BY query_string
"""
