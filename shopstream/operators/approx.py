"""One-pass approximate reports for very large event volumes.

All three use mergeable sketches that Spark combines map-side, so each task
ships one small sketch per group instead of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.writers import event_date


def approx_daily_sessions(browsing: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC day: estimates of distinct sessions and SKUs from HLL sketches.

    The DataSketches HLL sketch keeps exact coupons while a day is small and
    switches to 2**lg_config_k registers when it grows (about 0.8% standard
    error at the default), so small days are exact and large days stay well
    inside a 5% error; per-task sketches merge map-side.
    """
    day = event_date(F.col("server_timestamp_epoch_ms")).alias("day")
    sketches = browsing.groupBy(day).agg(
        F.hll_sketch_agg("session_id_hash", lg_config_k).alias("_s"),
        F.hll_sketch_agg("product_sku_hash", lg_config_k).alias("_p"))
    return sketches.select("day", F.hll_sketch_estimate("_s").cast("bigint").alias("sessions"),
                           F.hll_sketch_estimate("_p").cast("bigint").alias("products"))


def approx_session_length_quantiles(stats: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                    accuracy: int = 10000) -> DataFrame:
    """Quantiles of events per session and of session seconds (rank error
    about 1/accuracy of the session count)."""
    qs = list(quantiles)
    agg = stats.agg(F.percentile_approx("session_action_count", qs, accuracy).alias("_a"),
                    F.percentile_approx("session_time", qs, accuracy).alias("_s"))
    rows = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_a").alias("actions"),
                        F.col("_s").alias("seconds"))
    return agg.select(F.inline(rows)).select(F.col("q").cast("double"), F.col("actions").cast("bigint"),
                                             F.col("seconds").cast("bigint"))


def approx_top_skus(browsing: DataFrame, k: int = 100, max_items_tracked: int = 10000) -> DataFrame:
    """Most viewed SKUs by detail rows from a frequent-items sketch.

    ``approx_top_k`` keeps a mergeable sketch of ``max_items_tracked``
    counters per task and merges them, so the report is a single scan whose
    shuffle is one sketch per task. With 10,000 counters the count error is
    well under 0.1% of the detail rows. Ranks follow the estimated counts,
    ties by SKU.
    """
    details = browsing.where((F.col("product_action") == "detail") & F.col("product_sku_hash").isNotNull())
    top = details.agg(F.expr(f"approx_top_k(product_sku_hash, {int(k)}, {int(max_items_tracked)})")
                      .alias("_top"))
    rows = top.select(F.inline("_top")).select(F.col("item").alias("product_sku_hash"),
                                               F.col("count").cast("bigint").alias("count"))
    w = Window.orderBy(F.col("count").desc(), F.col("product_sku_hash"))
    return rows.select(F.row_number().over(w).cast("int").alias("rank"), "product_sku_hash", "count")
