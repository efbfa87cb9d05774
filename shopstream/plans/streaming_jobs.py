"""Streaming and merge jobs over a folder of exports, each in a fresh output
and checkpoint folder under the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.ingest import content_flattened as flatten_catalog
from ..sources.tables import read_table
from ..streaming import jobs, open_carts, upserts


def _fresh(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_path(spark, "streams", name, unique=True)
    return f"{base}/out", f"{base}/checkpoint"


def streaming_raw_flatten(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _fresh(spark, "raw_flatten")
    return jobs.flatten_stream(spark, root, out, ckpt)


def _session_models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    out, ckpt = _fresh(spark, "sessions")
    jobs.session_stream(spark, root, out, ckpt)
    return jobs.current_models(spark, out)


def streaming_distinct_events(spark: SparkSession, root: str) -> DataFrame:
    return _session_models(spark, root)["distinct_events"]


def streaming_session_stats(spark: SparkSession, root: str) -> DataFrame:
    return _session_models(spark, root)["session_stats"]


def streaming_cart_labels(spark: SparkSession, root: str) -> DataFrame:
    return _session_models(spark, root)["cart_labels"]


def streaming_intent_scoring(spark: SparkSession, root: str) -> DataFrame:
    from .intent_job import saved_intent_model
    model = saved_intent_model(spark, root)
    out, ckpt = _fresh(spark, "intent_scoring")
    return jobs.scoring_stream(spark, root, out, ckpt, model)


def open_cart_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Purchase probability of every session with something added and nothing bought."""
    from .intent_job import saved_intent_model
    out, ckpt = _fresh(spark, "open_carts")
    return open_carts.open_cart_stream(spark, root, out, ckpt, saved_intent_model(spark, root))


def sessions_upsert(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Apply the raw table as ``batches`` batches, dealt by row hash (the second
    one twice, as a retry would) and return the stored sessions."""
    table = work_path(spark, "tables", "sessions_upsert", unique=True)
    raw = read_table(spark, root, "browsing_train_raw")
    part = F.pmod(F.xxhash64(*raw.columns), F.lit(batches))
    order = list(range(batches))
    if batches > 1:
        order.insert(2, 1)
    for b in order:
        upserts.merge_raw_events(spark, table, raw.where(part == b), b)
    return upserts.stored_sessions(spark, table)


def catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the catalog export twice (the second merge changes nothing) and
    return the stored catalog."""
    table = work_path(spark, "tables", "catalog", unique=True)
    content = flatten_catalog(read_table(spark, root, "sku_to_content"))
    upserts.merge_catalog(spark, table, content, 0)
    upserts.merge_catalog(spark, table, content, 1)
    return upserts.stored_catalog(spark, table)
