"""Idempotent appends: the rows of micro-batch ``n`` go to ``<table>/batch_id=n``.

A batch that is repeated after a failure replaces its own folder instead of
adding rows. For tables with keys, whose rows change, see ``store``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_changes(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))
