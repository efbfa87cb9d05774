"""Merging batches into stored tables instead of rebuilding them.

Each merge stores the new rows of the keys it touches (see ``store``) and reads
only the buckets of those keys, as they were before its own batch id, so a retried
batch recomputes exactly the same rows: applying a batch twice leaves the table as
if applied once. Applied batch ids are recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import warehouse as wh
from ..sources.files import path_exists
from .changes import write_changes
from .store import KeyedTable

SESSIONS_SCHEMA = ("session_id_hash string, organization_id string, events array<struct<"
                   "normalized_action:string,event_type:string,product_action:string,"
                   "product_sku_hash:string,hashed_url:string,server_timestamp:timestamp>>, "
                   "start_time timestamp, add_action_count bigint, session_action_count bigint")
CATALOG_SCHEMA = ("product_sku_hash string, item_vector array<double>, image_vector array<double>, "
                  "price_bucket decimal(38,0)")


def _record_batch(spark: SparkSession, table: str, batch_id: int, rows: int) -> None:
    (spark.createDataFrame([(int(batch_id), int(rows))], "batch_id bigint, input_rows bigint")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
     .parquet(f"{table}/_applied"))


def _is_applied(spark: SparkSession, table: str, batch_id: int) -> bool:
    return path_exists(spark, f"{table}/_applied/batch_id={int(batch_id)}")


def applied_batches(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(f"{table}/_applied")


def session_table(spark: SparkSession, table: str) -> KeyedTable:
    return KeyedTable(spark, f"{table}/changes", tuple(wh.SESSION_KEYS), SESSIONS_SCHEMA)


def stored_sessions(spark: SparkSession, table: str) -> DataFrame:
    return session_table(spark, table).read()


def merge_raw_events(spark: SparkSession, table: str, raw_batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of raw browsing rows into the stored sessions.

    Touched sessions are rebuilt from their stored events plus the new rows:
    keeping only stored winners is enough, because a row that lost to a
    simultaneous event can never win once more rows arrive. A batch that was
    applied before is left alone.
    """
    if _is_applied(spark, table, batch_id):
        return
    flat = wh.browsing_flattened(raw_batch)
    sessions = session_table(spark, table)
    touched = flat.where(F.col("session_id_hash").isNotNull()).select(*wh.SESSION_KEYS).distinct()
    previous = (sessions.read(touched, before=batch_id)
                .select(*wh.SESSION_KEYS, F.explode("events").alias("e"))
                .select("session_id_hash", "organization_id", F.col("e.server_timestamp").alias("server_timestamp"),
                        *[F.col(f"e.{f}").alias(f) for f in wh.PAYLOAD_FIELDS]))
    rebuilt = wh.sessions(wh.distinct_events(flat.unionByName(previous)))
    sessions.write(rebuilt, batch_id)
    _record_batch(spark, table, batch_id, raw_batch.count())


def merge_catalog(spark: SparkSession, table: str, content: DataFrame, batch_id: int) -> DataFrame:
    """Merge a flattened catalog export keyed by SKU; returns SKUs that came
    with conflicting values in the export.

    The export's row wins over the stored one; among an export's rows for one
    SKU the smallest (vectors, then price) is kept, so merging the same export
    again changes nothing.
    """
    rows = content.select("product_sku_hash", "item_vector", "image_vector", "price_bucket")
    picked = (rows.groupBy("product_sku_hash")
              .agg(F.min(F.struct("item_vector", "image_vector", "price_bucket")).alias("_v"),
                   F.count_distinct(F.to_json(F.struct("item_vector", "image_vector", "price_bucket")))
                   .alias("_versions"))
              .cache())
    catalog_table(spark, table).write(picked.select("product_sku_hash", "_v.*"), batch_id)
    conflicts = picked.where(F.col("_versions") > 1).select("product_sku_hash", "_versions")
    write_changes(conflicts, f"{table}/conflicts", batch_id)
    _record_batch(spark, table, batch_id, content.count())
    picked.unpersist()
    return conflicts


def catalog_table(spark: SparkSession, table: str) -> KeyedTable:
    return KeyedTable(spark, f"{table}/changes", ("product_sku_hash",), CATALOG_SCHEMA)


def stored_catalog(spark: SparkSession, table: str) -> DataFrame:
    return catalog_table(spark, table).read()
