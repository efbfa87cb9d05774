"""Text quality: logistic regression on hashed word n-grams.

A document is the sparse vector of its words and word pairs, hashed into a
fixed number of cells. Words also count by their form (kinds of characters, last
character, whether the word before is the same), so that a word never seen in
training still says something. Training follows the regularised leader (FTRL-
Proximal), one document after the other; scoring is one sparse dot product.

``train`` learns from at most ``max_documents`` labelled documents, chosen by a
hash of their ids; everything else works on all rows and whole texts.

Defined results: null and empty texts get the score of a document without
words. Rows with a null label are not learned from; without any labelled row
every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import mix, return_memory, sequence_hashes, text_chunks, word_hashes, word_spans

CELLS = 1 << 18
MAX_TRAINING_DOCUMENTS = 8_000
KEEP_FROM = 0.3
_KINDS = np.array([1 if 48 <= b < 58 else 2 if 65 <= b < 91 else 4 if 97 <= b < 123 or b >= 128 else 8
                   for b in range(256)], np.uint8)


def _cells(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
           rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and cell of every n-gram in a run of texts."""
    words = word_hashes(data, starts, ends)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    same = np.zeros(len(words), np.uint64)
    same[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    kinds = np.bitwise_or.reduceat(_KINDS[data], starts) if len(starts) else np.zeros(0, np.uint8)
    last = np.where(_KINDS[data[ends - 1]] == 8, data[ends - 1], 0)
    form = mix(kinds.astype(np.uint64) * np.uint64(512) + last.astype(np.uint64) * np.uint64(2) + same)
    pairs = np.flatnonzero(row[1:] == row[:-1])
    grams = [(row, words), (row, form)]
    for tokens in (words, form):
        if len(pairs):
            grams.append((row[pairs], sequence_hashes(tokens, 2)[pairs]))
    return (np.concatenate([r for r, _ in grams]),
            np.concatenate([g for _, g in grams]) & np.uint64(CELLS - 1))


def vectors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cells and values of each text; the values' squares add up to one per kind of n-gram."""
    for _, data, bounds in text_chunks(texts):
        starts, ends, rows = word_spans(data, bounds)
        row, cell = _cells(data, starts, ends, rows)
        keys, counts = np.unique(row * CELLS + cell.astype(np.int64), return_counts=True)
        edges = np.searchsorted(keys, np.arange(len(rows)) * CELLS)
        for i in range(len(rows) - 1):
            own = slice(edges[i], edges[i + 1])
            yield keys[own] - i * CELLS, np.sqrt(counts[own] / max(1, rows[i + 1] - rows[i]))


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 3,
                      rate: float = 0.3, l1: float = 0.02, l2: float = 1.0) -> np.ndarray:
    """Weights by FTRL-Proximal; the last one is the intercept."""
    z, n, w = np.zeros(CELLS + 1), np.zeros(CELLS + 1), np.zeros(CELLS + 1)
    for _ in range(passes):
        for cells, values, label in examples:
            cells, values = np.append(cells, CELLS), np.append(values, 1.0)
            old, squares = z[cells], n[cells]
            weight = np.where(np.abs(old) <= l1, 0.0,
                              (np.sign(old) * l1 - old) / ((1 + np.sqrt(squares)) / rate + l2))
            gradient = (1 / (1 + np.exp(-np.clip(weight @ values, -35, 35))) - label) * values
            grown = squares + gradient * gradient
            z[cells] = old + gradient - (np.sqrt(grown) - np.sqrt(squares)) / rate * weight
            n[cells] = grown
    used = np.abs(z) > l1
    w[used] = (np.sign(z[used]) * l1 - z[used]) / ((1 + np.sqrt(n[used])) / rate + l2)
    return w.astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> np.ndarray:
    """Learns ``quality`` of the labelled ``docs``; both frames have ``doc_id``."""
    labelled = (labels.where("doc_id is not null and quality is not null")
                .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
                .withColumn("_draw", F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_007))))
    share = max_documents / max(1, labelled.count())
    chosen = labelled.where(F.col("_draw") < share * 1_000_000_007)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(row["_draw"], row["doc_id"], np.frombuffer(row["cells"], np.uint32),
                     np.frombuffer(row["amounts"], np.float32), row["quality"])
                    for batch in batches for row in batch.to_pylist()]
        examples.sort(key=lambda e: e[:2])
        yield pa.RecordBatch.from_pydict(
            {"weights": [follow_the_leader([e[2:] for e in examples]).tobytes()]})

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [*vectors(batch.column("text"))]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "_draw": batch.column("_draw"),
                "quality": batch.column("quality"),
                "cells": [c.astype(np.uint32).tobytes() for c, _ in both],
                "amounts": [v.astype(np.float32).tobytes() for _, v in both]})

    examples = (docs.select("doc_id", "text").join(chosen, "doc_id")
                .select("doc_id", "_draw", "quality", "text")
                .mapInArrow(vectorise, "doc_id long, _draw long, quality int, cells binary, amounts binary"))
    row = examples.repartition(1).mapInArrow(learn, "weights binary").first()
    return np.frombuffer(row["weights"], np.float32) if row else np.zeros(CELLS + 1, np.float32)


def scorer(weights: np.ndarray):
    """A column function: how likely a text is of good quality, from 0 to 1."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sums = np.array([weights[cells] @ values for cells, values in vectors(texts)])
            yield pa.array(1 / (1 + np.exp(-(sums + weights[CELLS]))), pa.float64())
        return_memory()
    return score


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that is not learned from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)) == fold, F.lit(False))


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    weights = train(docs, labels.where(~held_out(F.col("doc_id"), 5, 0)))
    scores = docs.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"),
                         scorer(weights)("text").alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` without those that a classifier trained on ``labels`` scores lower than ``keep_from``."""
    return docs.where(scorer(train(docs, labels))("text") >= keep_from)
