"""Exact de-duplication with keyed streaming state.

Every document arrives in a stream as the digest of its text without white
space. The stream's state, kept on disk by RocksDB and never expired, holds for
each digest the identifier and the file position of the document that stays and
the number of documents seen. Documents that hit a digest already held are
compared byte for byte.

Defined results: a null text is an empty text; documents without any visible
character are copies of one another; of equal texts the longest original stays,
then the smallest id, then the first row in the files, so that of fully
repeated rows exactly one stays. An empty table gives an empty result. Other
columns are not looked at.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Steps of a plan that give each row of a file at most once.
_ROW_BY_ROW = {"Project", "Filter", "Relation", "SubqueryAlias"}
_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def visible_text(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def with_positions(docs: DataFrame) -> DataFrame:
    """``docs`` plus the file (``_file``) and the row in it (``_row``) of each row.

    Rows that do not come straight from files are written to the shared folder
    first, so that each has a position that stays the same. So are those that
    Spark may have repeated after reading, as in a join.
    """
    place = {"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
    plan = docs._jdf.queryExecution().analyzed().toString()
    if set(re.findall(r"^[\s:+|-]*'?([A-Z]\w*)", plan, re.MULTILINE)) <= _ROW_BY_ROW:
        return docs.withColumns(place)
    path = work_path(docs.sparkSession, "documents", unique=True)
    docs.write.parquet(path)
    return docs.sparkSession.read.parquet(path).withColumns(place)


def _keyed_state(spark: SparkSession, arrivals: str, schema, folder: str) -> DataFrame:
    """Runs all arrivals through the keyed state and returns what it then holds."""
    stream_session = spark.newSession()
    for key, value in {
        "spark.sql.streaming.stateStore.providerClass": _STATE_STORE,
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
        "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
        "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "64",
        "spark.sql.streaming.stateStore.unloadOnCommit": "true",
        "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions"),
        "spark.sql.session.timeZone": "UTC",
    }.items():
        stream_session.conf.set(key, value)
    held = (stream_session.readStream.schema(schema).parquet(arrivals)
            .groupBy("digest")
            .agg(F.min(F.struct("shorter", "doc_id", "_file", "_row")).alias("keep"),
                 F.count(F.lit(1)).alias("group_size")))
    (held.writeStream.outputMode("update").format("noop").trigger(availableNow=True)
     .option("checkpointLocation", folder).start().awaitTermination())
    value = F.col("value")
    return spark.read.format("statestore").load(folder).select(
        F.col("key.digest").alias("digest"), value["min"].alias("keep"),
        value["count"].alias("group_size"))


def _is_kept(keep: Column) -> Column:
    return (F.col("_file") == keep["_file"]) & (F.col("_row") == keep["_row"])


def exact_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: its position, the document that stays, and whether it is that one.

    Returns _file, _row, doc_id, digest, keep_id, group_size, kept.
    """
    spark = docs.sparkSession
    texts = (with_positions(docs.select("doc_id", "text"))
             .select("doc_id", "_file", "_row", visible_text(F.col("text")).alias("visible"),
                     (-F.coalesce(F.length("text"), F.lit(0))).alias("shorter"))
             .withColumn("digest", digest(F.col("visible"))))
    folder = work_path(spark, "exact-dedup", unique=True)
    texts.drop("visible").write.parquet(folder + "/arrivals")
    arrivals = spark.read.parquet(folder + "/arrivals")
    state = _keyed_state(spark, folder + "/arrivals", arrivals.schema, folder + "/state")

    # Texts that hit the same digest are equal if the smallest and the largest are; copies
    # combine before the shuffle, so a very large group costs no more than a small one.
    differing = (texts.groupBy("digest").agg(F.min("visible").alias("low"), F.max("visible").alias("high"))
                 .where("low != high").select("digest"))
    grouped = arrivals.join(state, "digest")
    if not differing.isEmpty():
        unequal = texts.join(differing, "digest")
        by_text = unequal.groupBy("digest", "visible").agg(
            F.min(F.struct("shorter", "doc_id", "_file", "_row")).alias("keep"),
            F.count(F.lit(1)).alias("group_size"))
        grouped = (grouped.join(differing, "digest", "left_anti")
                   .unionByName(unequal.join(by_text, ["digest", "visible"]).drop("visible")))
    return grouped.select("_file", "_row", "doc_id", "digest", F.col("keep.doc_id").alias("keep_id"),
                          "group_size", _is_kept(F.col("keep")).alias("kept"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose text another one already has."""
    placed = with_positions(docs)
    kept = exact_groups(placed.drop("_file", "_row")).where("kept").select("_file", "_row")
    return placed.join(kept, ["_file", "_row"], "left_semi").select(*docs.columns)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which of each group stays."""
    groups = exact_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
