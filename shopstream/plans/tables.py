"""Named tables under the shared working folder, replaced on each write."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import work_path
from ..sources.files import point_to
from ..sources.writers import replace_table


def table_location(spark: SparkSession, name: str, schema: str = "warehouse") -> str:
    """``<checkpoint dir>/shopstream/<schema>/<name>``; the schema folder is
    created by the first write."""
    return work_path(spark, schema, name)


def materialize(df: DataFrame, name: str, schema: str = "warehouse",
                sort_by: list[str] | None = None) -> DataFrame:
    """Replace table ``name`` with ``df`` (optionally range-sorted) and read it back.

    The rows go to a folder of their own; one rename then makes it the current
    version, so readers see the old table or the new one.
    """
    spark = df.sparkSession
    location = table_location(spark, name, schema)
    version = f"{location}/version-{uuid.uuid4().hex[:12]}"
    replace_table(df, version, sort_by=sort_by)
    point_to(spark, f"{location}/_CURRENT", version)
    return spark.read.parquet(version)


def read_materialized(spark: SparkSession, name: str, schema: str = "warehouse") -> DataFrame:
    """The current version of a table written by :func:`materialize`."""
    pointer = f"{table_location(spark, name, schema)}/_CURRENT"
    return spark.read.parquet(spark.read.text(pointer, wholetext=True).first()[0])


def publish(df: DataFrame, name: str, as_view: bool = True, schema: str = "warehouse") -> DataFrame:
    """Publish a model under ``name``: a temporary view (recomputed on each
    read) or a table replaced under the shared folder."""
    if as_view:
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    return materialize(df, name, schema)
