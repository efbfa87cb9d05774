"""What sessions do before they buy, and what they leave in the cart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranking import with_global_rank
from .warehouse import DISTINCT_EVENTS_SQL, SESSION_KEYS, SESSIONS_SQL, sessions


def purchase_paths(events: DataFrame) -> DataFrame:
    """Actions of each purchasing session before its first purchase, in order.

    Only the events of sessions that bought something are gathered into lists, so
    long sessions of bots never are.
    """
    bought = events.where("normalized_action = 'purchase'").select(*SESSION_KEYS).distinct()
    actions = F.transform("events", lambda event: event["normalized_action"])
    before = F.slice(actions, 1, F.array_position(actions, F.lit("purchase")).cast("int") - 1)
    return (sessions(events.join(bought, SESSION_KEYS, "left_semi"))
            .select(*SESSION_KEYS, F.filter(before, lambda action: action != "").alias("path")))


def session_funnel_paths(events: DataFrame) -> DataFrame:
    """How many purchases each ordered path of actions led to, ranked within each tenant.

    The ranks come from one sort of all paths, spread over the cluster, so a tenant
    with most of the paths is no bottleneck.
    """
    counts = purchase_paths(events).groupBy("organization_id", "path").agg(F.count(F.lit(1)).alias("sessions"))
    ranked = with_global_rank(counts, [F.col("organization_id"), F.col("sessions").desc(), F.col("path")], "_place")
    tenants = ranked.groupBy("organization_id").agg(F.min("_place").alias("_first"), F.sum("sessions").alias("_all"))
    return ranked.join(tenants, "organization_id").select(
        "organization_id", (F.col("_place") - F.col("_first") + 1).cast("int").alias("rank"), "path", "sessions",
        (F.col("sessions") / F.col("_all")).alias("share"))


def abandoned_cart_items(events: DataFrame) -> DataFrame:
    """Products that sessions without a purchase added more often than they removed."""
    action = F.col("normalized_action")
    products = (events.where(action.isin("add", "remove", "purchase"))
                .groupBy(*SESSION_KEYS, "product_sku_hash")
                .agg((F.count_if(action == "add") - F.count_if(action == "remove")).alias("quantity"),
                     F.max(F.when(action == "add", F.col("server_timestamp"))).alias("last_added"),
                     F.count_if(action == "purchase").alias("_bought")))
    bought = F.sum("_bought").over(Window.partitionBy(*SESSION_KEYS))
    return (products.withColumn("_bought", bought)
            .where("_bought = 0 and quantity > 0 and product_sku_hash is not null").drop("_bought"))


# Reference SQL (DuckDB) over ``browsing_train_raw``.
SESSION_FUNNEL_PATHS_SQL = f"""
WITH s AS (SELECT organization_id, list_transform(events, lambda e: e.normalized_action) AS a FROM ({SESSIONS_SQL})),
p AS (SELECT organization_id, list_filter(a[1:list_position(a, 'purchase') - 1], lambda x: x <> '') AS path
      FROM s WHERE list_contains(a, 'purchase')),
c AS (SELECT organization_id, path, count(*) AS sessions FROM p GROUP BY 1, 2)
SELECT organization_id, CAST(row_number() OVER (PARTITION BY organization_id ORDER BY sessions DESC, path) AS INTEGER)
    AS rank, path, sessions, sessions / sum(sessions) OVER (PARTITION BY organization_id) AS share
FROM c
"""

ABANDONED_CART_ITEMS_SQL = f"""
WITH d AS ({DISTINCT_EVENTS_SQL}),
b AS (SELECT DISTINCT session_id_hash, organization_id FROM d WHERE normalized_action = 'purchase')
SELECT session_id_hash, organization_id, product_sku_hash,
  count(*) FILTER (WHERE normalized_action = 'add') - count(*) FILTER (WHERE normalized_action = 'remove') AS quantity,
  max(server_timestamp) FILTER (WHERE normalized_action = 'add') AS last_added
FROM d ANTI JOIN b USING (session_id_hash, organization_id)
WHERE product_sku_hash IS NOT NULL
GROUP BY 1, 2, 3 HAVING quantity > 0
"""
