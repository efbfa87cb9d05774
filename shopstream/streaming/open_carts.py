"""Purchase probabilities of open carts, kept up to date while events arrive.

A stored table holds, for every session, the steps seen so far and whether a product
was added or bought. A micro-batch adds its steps to the sessions it touches, all at
once. A purchase closes the session for good: its steps leave the table, its row
leaves the result, and whatever arrives later changes nothing. Steps take their place
by time, so the result does not depend on how the events were batched. Nothing
expires, as events may come days late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.actions import END_ID, LABEL_TOKEN_IDS, START_ID, local_action_token, lookup_id
from .jobs import start, table_stream
from .store import KeyedTable

STEP = ["at", "event_type", "product_action", "id"]
SESSIONS = ("session_id_hash string, steps array<struct<at: bigint, event_type: string, product_action: string, id: int>>, "
            "added boolean, bought boolean, was_open boolean")
SCORES = "session_id_hash string, ids array<int>, probability double, predicted int, open boolean"


def session_steps(browsing: DataFrame) -> DataFrame:
    """The events that give a step of the intent model, with what orders them."""
    token = local_action_token(F.col("product_action"), F.col("event_type"))
    return (browsing.select("session_id_hash", F.col("server_timestamp_epoch_ms").alias("at"),
                            F.coalesce("event_type", F.lit("")).alias("event_type"),
                            F.coalesce("product_action", F.lit("")).alias("product_action"),
                            lookup_id(LABEL_TOKEN_IDS, token).alias("id"))
            .where("session_id_hash is not null and at is not null and id is not null"))


def open_cart_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ("session_id_hash",), SCORES, live="open")


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Steps and state of every session; ``was_open`` tells whether its cart was open before the last change."""
    return KeyedTable(spark, f"{path}/sessions", ("session_id_hash",), SESSIONS)


def with_new_steps(batch: DataFrame, sessions: KeyedTable, batch_id: int) -> DataFrame:
    """The sessions that a micro-batch touches, as they are after it."""
    def has(action: str) -> F.Column:
        return F.max(F.col("id") == LABEL_TOKEN_IDS[action])
    new = batch.groupBy("session_id_hash").agg(
        F.collect_list(F.struct(*STEP)).alias("_steps"), has("add").alias("_added"), has("purchase").alias("_bought"))
    known = sessions.read(batch.select("session_id_hash").distinct(), before=batch_id)
    was_added, was_bought = (F.coalesce(name, F.lit(False)) for name in ("added", "bought"))
    bought = was_bought | F.col("_bought")
    return new.join(known, "session_id_hash", "left").select(
        "session_id_hash",
        F.when(~bought, F.concat(F.coalesce("steps", F.array().cast(known.schema["steps"].dataType)), "_steps"))
        .alias("steps"),
        (was_added | F.col("_added")).alias("added"), bought.alias("bought"),
        (was_added & ~was_bought).alias("was_open"))


def open_cart_stream(spark: SparkSession, folder: str, out: str, checkpoint: str, model,
                     max_files: int | None = None, processing_time: str | None = None) -> DataFrame:
    """Scores open carts with a saved model as files of browsing events arrive.

    Only sessions that a micro-batch changes are scored again. Started again with
    the same folders, it goes on where it stopped.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        sessions = session_table(batch.sparkSession, out)
        sessions.write(with_new_steps(batch, sessions, batch_id), batch_id)
        changed = sessions.changes(batch_id)
        ids = F.concat(F.array(F.lit(START_ID)), F.transform(F.array_sort("steps"), lambda step: step["id"]),
                       F.array(F.lit(END_ID)))
        scored = model.score(changed.where("added and not bought").select(
            "session_id_hash", ids.alias("tokens"), F.lit(True).alias("open")))
        closed = changed.where("was_open and bought").select(
            "session_id_hash", F.lit(None).cast("array<int>").alias("ids"),
            F.lit(None).cast("double").alias("probability"), F.lit(None).cast("int").alias("predicted"),
            F.lit(False).alias("open"))
        open_cart_table(batch.sparkSession, out).write(
            scored.withColumnRenamed("tokens", "ids").unionByName(closed), batch_id)

    steps = session_steps(table_stream(spark, folder, "browsing_train", max_files))
    start(steps.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint), processing_time)
    return open_cart_table(spark, out).read()
