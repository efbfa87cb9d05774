"""Rendering logged conversations, without the snapshots that later ones contain.

Chat logs often hold a conversation once per turn, each time longer. A running
hash over the turns identifies every beginning of every conversation; one whose
whole hash is the beginning of a longer one is left out, and of equal ones the
smallest id stays. Only what is left is put into the chat template.

Defined results: fully repeated rows count once; turns with the same number keep
all their rows, in order of role and text; a null turn number comes last; a null
role is written as ``unknown`` and a null text is empty; rows without a
conversation id are left out. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TEMPLATE = "<|{role}|>\n{text}\n<|end|>\n"
MARK, BROKEN_MARK = "<|", "< |"


def _turn_hash(seed: int) -> Column:
    """A turn's hash with its position, so that the turns' XOR identifies their sequence."""
    return F.xxhash64(F.lit(seed), "position", "role", "text")


def with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Ordered turns with a 128-bit hash of the conversation up to each of them."""
    ordered = Window.partitionBy("conv_id").orderBy(
        F.col("turn").asc_nulls_last(), "role", "text")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (turns.where("conv_id is not null")
            .select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
            .distinct()
            .withColumn("position", F.row_number().over(ordered))
            .withColumn("prefix_a", F.bit_xor(_turn_hash(1)).over(running))
            .withColumn("prefix_b", F.bit_xor(_turn_hash(2)).over(running)))


def maximal_conversations(hashed: DataFrame) -> DataFrame:
    """Conversations that no longer one begins with: conv_id, n_turns, n_logged."""
    key = ["position", "prefix_a", "prefix_b"]
    light = hashed.select("conv_id", *key)
    whole = light.groupBy("conv_id").agg(F.max(F.struct(*key)).alias("end"))
    beginnings = (light.withColumn("next", F.lead("position").over(
        Window.partitionBy("conv_id").orderBy("position"))).where("next is not null").select(*key).distinct())
    return (whole.groupBy("end").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_logged"))
            .select("conv_id", "n_logged", "end.*")
            .join(beginnings, key, "left_anti")
            .select("conv_id", F.col("position").cast("long").alias("n_turns"), "n_logged"))


def render(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One text per conversation: its turns in order, each in ``template``.

    Where the template uses ``MARK``, it is broken up in roles and texts, so that
    no text can end its turn or begin another.
    """
    def safe(column: str) -> Column:
        return F.replace(F.col(column), F.lit(MARK), F.lit(BROKEN_MARK)) if MARK in template else F.col(column)
    before, rest = template.split("{role}")
    between, after = rest.split("{text}")
    line = F.concat(F.lit(before), safe("role"), F.lit(between), safe("text"), F.lit(after))
    lines = F.array_sort(F.collect_list(F.struct("position", line.alias("line"))))
    return turns.groupBy("conv_id").agg(F.array_join(F.transform(lines, lambda x: x["line"]), "").alias("text"))


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Every conversation that is not the beginning of another, as one training text.

    Returns conv_id, n_turns, n_logged (how many equal conversations it stands for), text.
    """
    hashed = with_prefix_hashes(turns)
    kept = maximal_conversations(hashed)
    return (kept.join(render(hashed.join(kept.select("conv_id"), "conv_id", "left_semi"), template), "conv_id"))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All logged conversations as training texts, each snapshot chain only once."""
    return format_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
