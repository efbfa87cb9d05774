"""Exact global ranks without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by Spark, each row gets
``monotonically_increasing_id()`` (partition index in the upper bits, position
in the lower 33), the sorted result is checkpointed to the shared checkpoint
folder so that later reads see the same partitions, and a table with one row
per partition — bounded by the partition count, so safe to broadcast — gives
each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def with_global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """``df`` plus a 1-based rank in ``order`` (which should be a total order)."""
    checkpoint_root(df.sparkSession)
    ordered = (df.orderBy(*order).withColumn("_mono", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    part = F.shiftright(F.col("_mono"), 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    ranked = (ordered.withColumn("_part", part)
              .join(F.broadcast(offsets), "_part")
              .withColumn(rank_col, (F.col("_offset") + F.col("_mono").bitwiseAND(F.lit(_LOW_BITS))
                                     + 1).cast("bigint")))
    return ranked.drop("_part", "_offset", "_mono")


def first_rows(df: DataFrame, order: list[Column], k: int, probe: str | None = None) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, exactly.

    When ``probe`` names the leading numeric sort column, an approximate
    quantile first finds a cut that keeps at least ``k`` rows, so only those
    rows are sorted and ranked.
    """
    work = df
    if probe is not None:
        total = df.count()
        if k >= total:
            return df
        fraction = min(1.0, k / total + 0.02)
        cut = df.approxQuantile(probe, [fraction], 0.001)[0]
        narrowed = df.where(F.col(probe) <= F.lit(cut))
        if fraction < 1.0 and narrowed.count() >= k:
            work = narrowed
    ranked = with_global_rank(work, order, "_head_rank")
    return ranked.where(F.col("_head_rank") <= k).drop("_head_rank")


def with_position_in_group(df: DataFrame, group: str, order: list[Column],
                           position_col: str = "position") -> DataFrame:
    """1-based position of each row within ``group`` in ``order``, exact.

    Unlike ``row_number()`` over a window partitioned by ``group``, a group
    holding a large share of all rows is not moved into one task: the rows are
    range-partitioned on (group, order), which can split one group across
    partitions, and each (partition, group) pair learns how many rows of its
    group sit in earlier partitions. That table has one row per pair, so it
    grows with the number of groups, not with their size.
    """
    checkpoint_root(df.sparkSession)
    ordered = (df.where(F.col(group).isNotNull()).orderBy(F.col(group), *order)
               .withColumn("_mono", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    part = F.shiftright(F.col("_mono"), 33)
    index = F.col("_mono").bitwiseAND(F.lit(_LOW_BITS))
    pieces = (ordered.groupBy(part.alias("_part"), F.col(group))
              .agg(F.min(index).alias("_first"), F.count(F.lit(1)).alias("_n")))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    placed = ordered.withColumn("_part", part).join(offsets.drop("_n"), ["_part", group])
    return (placed.withColumn(position_col, (F.col("_before") + index - F.col("_first") + 1).cast("int"))
            .drop("_part", "_mono", "_first", "_before"))
