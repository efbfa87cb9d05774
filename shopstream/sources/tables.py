"""Declared schemas of the exports and a reader by table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROWSING_SCHEMA = ("session_id_hash string, event_type string, product_action string, "
                   "product_sku_hash string, server_timestamp_epoch_ms bigint, hashed_url string")
SEARCH_SCHEMA = ("session_id_hash string, query_vector string, product_skus_hash string, "
                 "server_timestamp_epoch_ms bigint")
CATALOG_SCHEMA = ("product_sku_hash string, description_vector string, image_vector string, "
                  "price_bucket string, category_hash string")
RAW_BROWSING_SCHEMA = ("session_id_hash string, server_timestamp timestamp, organization_id string, "
                       "raw_browsing_event string")
INTENT_REQUEST_SCHEMA = "request_id bigint, session string"
INTENT_QUERY_SCHEMA = "query_id bigint, query array<struct<event_type:string,product_action:string>>"
REC_REQUEST_SCHEMA = "request_id bigint, session string"

INPUT_TABLES = {
    "browsing_train": BROWSING_SCHEMA,
    "browsing_train_raw": RAW_BROWSING_SCHEMA,
    "search_train": SEARCH_SCHEMA,
    "sku_to_content": CATALOG_SCHEMA,
    "intent_requests": INTENT_REQUEST_SCHEMA,
    "intent_queries": INTENT_QUERY_SCHEMA,
    "rec_requests": REC_REQUEST_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``, selecting the declared columns by name.

    Extra columns in the files are ignored and the declared order is kept, so
    exports that add or reorder columns still load.
    """
    df = spark.read.parquet(table_path(root, name))
    schema = INPUT_TABLES.get(name)
    if schema is None:
        return df
    names = [f.name for f in spark.createDataFrame([], schema).schema.fields]
    return df.select(*names)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Scan a CSV export with a header; quoted fields may hold list text.

    Columns are matched to the declared schema by header name, so real exports
    with more columns or another order load the same way.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("quote", '"')
           .option("multiLine", False).option("enforceSchema", False)
           .csv(path))
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    types = [part.strip().split(" ", 1)[1] for part in schema.split(",")]
    return raw.select(*[F.col(n).try_cast(t).alias(n) if t != "string" else F.col(n)
                        for n, t in zip(names, types)])


def csv_to_parquet(spark: SparkSession, csv_path: str, target: str, schema: str,
                   partition_by: list[str] | None = None) -> str:
    """Convert a CSV export to Parquet at ``target`` (replaced), optionally
    partitioned; columns are matched to ``schema`` by header name."""
    writer = read_csv(spark, csv_path, schema).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


SCORING_FILE_SCHEMA = "query array<struct<event_type:string,product_action:string>>"


def read_scoring_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON scoring file: one array of ``{"query": [event, ...]}`` objects.

    Returns ``(query_id, query)`` with ids numbered from 1 in file order, the
    shape of the ``intent_queries`` table, so the same encoders score it.
    """
    rows = spark.read.schema(SCORING_FILE_SCHEMA).option("multiLine", True).json(path)
    numbered = rows.withColumn("_pos", F.monotonically_increasing_id())
    from ..operators.ranking import with_global_rank
    ranked = with_global_rank(numbered, [F.col("_pos")], "query_id")
    return ranked.select(F.col("query_id").cast("bigint"), F.coalesce("query", F.array().cast(
        "array<struct<event_type:string,product_action:string>>")).alias("query"))
