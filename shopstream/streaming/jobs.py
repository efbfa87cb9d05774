"""Streaming jobs over arriving export files.

Sources are file streams over a folder (one table selected by a file-name
glob), so new files are picked up as they land and the offsets live in the
checkpoint. Every sink is idempotent per micro-batch (see ``changes``), so a
stop and restart from the checkpoint neither loses nor repeats rows.

Session models are kept by merging: each micro-batch is de-duplicated together
with the stored events of the instants it touches, however old they are, and
the sessions it touches are rebuilt from the stored events. A late product event
so removes a pageview logged earlier at the same instant, and a late purchase
turns an abandoned cart into a purchase. No state expires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import warehouse as wh
from ..sources.tables import INPUT_TABLES
from .changes import write_changes
from .store import KeyedTable

INSTANT = (*wh.SESSION_KEYS, "server_timestamp")


def table_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """New files of a table, which may be a folder of part files or single files, also with numbers or dates.

    Tables whose names go on with a word are other tables.
    """
    reader = spark.readStream.schema(INPUT_TABLES[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{table}{{,[-_.][0-9]*}}.parquet")


def start(writer, processing_time: str | None):
    """Start a query: drain what is available and stop (default), or keep
    running with a fixed micro-batch interval such as ``'1 minute'``."""
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def flatten_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                   processing_time: str | None = None) -> DataFrame:
    """Flatten raw browsing payloads as files arrive.

    Parsed rows go to ``out/flattened``; payloads that do not parse also go to
    ``out/quarantine`` with their raw text. Returns the flattened table.
    """
    raw = table_stream(spark, folder, "browsing_train_raw")

    def sink(batch: DataFrame, batch_id: int) -> None:
        flat = wh.browsing_flattened(batch)
        write_changes(flat, f"{out}/flattened", batch_id)
        bad = batch.where(~wh.payload_parsed(F.col("raw_browsing_event")))
        write_changes(bad, f"{out}/quarantine", batch_id)

    start(raw.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint), processing_time)
    return spark.read.parquet(f"{out}/flattened").drop("batch_id")


def session_tables(spark: SparkSession, out: str) -> dict[str, KeyedTable]:
    """The stored session models, each in buckets by session."""
    models = wh.warehouse_models(spark.createDataFrame([], INPUT_TABLES["browsing_train_raw"]))

    def table(name: str, keys: tuple[str, ...] = tuple(wh.SESSION_KEYS), live: str | None = None) -> KeyedTable:
        columns = [f"`{field.name}` {field.dataType.simpleString()}" for field in models[name].schema]
        return KeyedTable(spark, f"{out}/{name}", keys, ", ".join(columns + [f"{live} boolean"] * bool(live)),
                          bucket_by=tuple(wh.SESSION_KEYS), live=live)
    return {"distinct_events": table("distinct_events", INSTANT), "session_stats": table("session_stats"),
            "sessions": table("sessions"), "cart_labels": table("cart_labels", live="live")}


def session_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                   max_files: int | None = None, processing_time: str | None = None):
    """Maintain de-duplicated events, statistics, sessions and cart labels.

    Each micro-batch stores the instants and sessions it touched under ``out``;
    read them with :func:`current_models`.
    """
    raw = table_stream(spark, folder, "browsing_train_raw", max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        tables = session_tables(batch.sparkSession, out)
        flat = (wh.browsing_flattened(batch)
                .where(F.col("session_id_hash").isNotNull() & F.col("server_timestamp").isNotNull()
                       & F.col("event_type").isNotNull())).cache()
        again = tables["distinct_events"].read(flat.select(*INSTANT).distinct(), before=batch_id)
        tables["distinct_events"].write(
            wh.distinct_events(flat.unionByName(again.select(*flat.columns))), batch_id)

        touched = flat.select(*wh.SESSION_KEYS).distinct()
        events = tables["distinct_events"].read(touched, before=batch_id + 1).cache()
        tables["session_stats"].write(wh.session_stats(events), batch_id)
        sess = wh.sessions(events)
        tables["sessions"].write(sess, batch_id)
        labelled = wh.cart_labels(wh.cart_sessions(sess)).withColumn("live", F.lit(True))
        gone = (touched.join(labelled.select(*wh.SESSION_KEYS), wh.SESSION_KEYS, "left_anti")
                .select(*wh.SESSION_KEYS, F.lit(None).cast("int").alias("label"),
                        F.lit(None).cast("array<int>").alias("tokens"), F.lit(False).alias("live")))
        tables["cart_labels"].write(labelled.unionByName(gone), batch_id)
        events.unpersist()
        flat.unpersist()

    return start(raw.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint), processing_time)


def current_models(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """Current distinct events, statistics, sessions and cart labels."""
    return {name: table.read() for name, table in session_tables(spark, out).items()}


def scoring_stream(spark: SparkSession, folder: str, out: str, checkpoint: str, model,
                   processing_time: str | None = None) -> DataFrame:
    """Score intent requests as files arrive with an already loaded model."""
    from ..operators.encoding import intent_request_encoding
    from ..plans.intent_job import score_requests

    requests = table_stream(spark, folder, "intent_requests")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_changes(score_requests(model, intent_request_encoding(batch)), out, batch_id)

    start(requests.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint),
           processing_time)
    return spark.read.parquet(out).drop("batch_id")
