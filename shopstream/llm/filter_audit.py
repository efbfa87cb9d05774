"""How text filters overlap, for every order in which they could be applied.

Each document is reduced to the set of filters it fails, as a bit mask, and the
masks are counted per source. A filter order is a permutation, and its inverse
gives each filter's position. The position at which a document goes is the
smallest one among the filters it fails: a product of the mask matrix and the
position matrix with minimum in place of the sum. Counts scattered by that
position tell what every filter removes at every place, so the documents are read
once, however many orders there are.

The filters are: A, too few words; B, too few distinct words; C, too many capital
letters; D, characters of markup or code; E, the text of an earlier document.

Defined results: a null text is an empty text; documents without a source share
the part ``''``; documents of equal text and equal id are not earlier than one
another; a document without an id is never an earlier one and never has one.
Repeated labels of a document count once; documents without a label are neither
good nor toxic. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
MARKUP = "[#$%&*|]"
SPACE = r"[\x20\x09-\x0D]+"

AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, a digest of the text, and ``mask``: which of A to D each document fails."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    fails = [F.size(words) < MIN_WORDS,
             100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
             100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS_PERCENT * F.length(text),
             text.rlike(MARKUP)]
    mask = sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(fails)), F.lit(0))
    return docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                       F.unhex(F.sha2(text, 256)).alias("digest"), mask.alias("mask"))


def count_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by source and failed filters: ``part``, ``mask``, ``n``, ``good``, ``toxic``.

    Equal texts are combined before each shuffle, so a text that very many
    documents share costs no more than others.
    """
    labelled = (labels.where("doc_id is not null").groupBy("doc_id")
                .agg(F.max(F.col("quality") == 1).alias("is_good"), F.max(F.col("toxic") == 1).alias("is_toxic")))
    alike = ["digest", "part", "mask", "is_good", "is_toxic"]
    rows = (text_filters(docs).join(labelled, "doc_id", "left")
            .na.fill(False, ["is_good", "is_toxic"])
            .groupBy("doc_id", *alike).agg(F.count(F.lit(1)).alias("n")))
    texts = rows.groupBy(*alike).agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("without_id"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"))
    first_id = F.min("first.doc_id").over(Window.partitionBy("digest"))
    is_first = F.coalesce(F.col("first.doc_id") == first_id, F.lit(False))
    original = F.col("without_id") + F.when(is_first, F.col("first.n")).otherwise(0)
    repeats = 1 << FILTERS.index("E")
    counted = (texts.withColumn("original", original)
               .withColumn("cell", F.explode(F.array(
                   F.struct(F.col("mask"), F.col("original").alias("n")),
                   F.struct((F.col("mask") + repeats).alias("mask"), (F.col("n") - F.col("original")).alias("n"))))))
    return (counted.groupBy("part", "cell.mask")
            .agg(F.sum("cell.n").alias("n"),
                 F.sum(F.when(F.col("is_good"), F.col("cell.n")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("is_toxic"), F.col("cell.n")).otherwise(0)).alias("toxic")))


def removal_steps(positions: np.ndarray, fails: np.ndarray) -> np.ndarray:
    """For each order and mask, the position of the first filter that fails; the filter count if none.

    ``positions`` holds each filter's place by order, ``fails`` each mask's filters.
    """
    never = fails.shape[1]
    return np.where(fails[None, :, :], positions[:, None, :], never).min(axis=2)


def audit_orders(filters: str):
    """A function over batches of ``part`` and its ``cells`` that returns the audit's rows."""
    size = len(filters)
    orders = np.array([*permutations(range(size))])
    fails = (np.arange(1 << size)[:, None] >> np.arange(size) & 1).astype(bool)
    positions = np.argsort(orders, axis=1)
    steps = removal_steps(positions, fails)
    names = ["".join(filters[f] for f in order) for order in orders]
    row = np.arange(len(orders))[:, None]

    def audit(cells: list[dict]) -> dict[str, np.ndarray]:
        counts = np.zeros((3, 1 << size), np.int64)
        for cell in cells:
            counts[:, cell["mask"]] += cell["n"], cell["good"], cell["toxic"]
        lost = np.zeros((3, len(orders), size + 1), np.int64)
        for kind in range(3):
            np.add.at(lost[kind], (row, steps), counts[kind])
        removed, good, toxic = lost[:, :, :size]
        failing = counts[0] @ fails
        alone = counts[0][1 << np.arange(size)]
        by_filter = np.take_along_axis(removed, positions, axis=1).sum(axis=0)
        return {"kept": counts[0].sum() - removed.cumsum(axis=1), "removed": removed,
                "redundant": failing[orders] - removed, "unique_fails": alone[orders],
                "good_lost": good, "toxic_lost": toxic, "shapley": by_filter[orders]}

    def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                columns = {name: values.ravel() for name, values in audit(part["cells"]).items()}
                yield pa.RecordBatch.from_pydict({
                    "part": [part["part"]] * orders.size, "filter_order": np.repeat(names, size).tolist(),
                    "step": np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders)), **columns})
    return over_batches


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each place of every order, by source."""
    cells = count_masks(docs, labels).groupBy("part").agg(
        F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    return cells.mapInArrow(audit_orders(FILTERS), AUDIT)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """How the five text filters overlap on all documents, in all 120 orders."""
    return audit_filters(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/labels.parquet"))
