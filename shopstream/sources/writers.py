"""Writers: replaced tables, date-partitioned exports and per-run folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  sort_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing what was there.

    With ``sort_by`` the rows are range-partitioned and sorted on those
    columns, so the files read back in that order. Otherwise ``partition_by``
    gathers each partition's rows in as few tasks as their size allows, so that
    not every task writes a file for every partition.
    """
    out = df
    if sort_by:
        out = out.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    elif partition_by:
        out = out.hint("rebalance", *partition_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> str:
    """Overwrite only the partitions present in ``df`` (idempotent per key)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return path


def write_processed(frames: dict[str, DataFrame], run_folder: str,
                    sort_by: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Write each prepared frame under the run's folder; returns name → path."""
    paths = {}
    for name, frame in frames.items():
        paths[name] = replace_table(frame, f"{run_folder.rstrip('/')}/{name}",
                                    sort_by=(sort_by or {}).get(name))
    return paths


def event_date(epoch_ms: F.Column) -> F.Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(epoch_ms / F.lit(86400000)).cast("int"))


def write_browsing_by_date(browsing: DataFrame, path: str) -> DataFrame:
    """Write the browsing export partitioned by ``event_date`` and read it back.

    Every row is kept unchanged (copies and nulls too); rerunning replaces the
    folder instead of appending to it.
    """
    dated = browsing.withColumn("event_date", event_date(F.col("server_timestamp_epoch_ms")))
    replace_table(dated, path, partition_by=["event_date"])
    spark = browsing.sparkSession
    back = spark.read.parquet(path)
    return back.select(*browsing.columns, "event_date")
