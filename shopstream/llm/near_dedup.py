"""Near-duplicate documents by min-max hashing.

A document is its set of word shingles. Each hash function gives two signature
values, the smallest and the largest hash in the set, so half as many functions
fill the signature. Documents with an equal band of four values may be similar;
groups of such documents are then compared on their full sets, so every reported
link is exact. With 32 bands, a pair at a similarity of 0.75 is missed with a
probability of about 5 in a million.

Documents with equal sets are one node from the start. Every node is first compared
with the smallest one in each of its bands, which settles most groups: the texts of
a large group of near copies are sent about once. Only where that leaves a group in
several classes, all members outside of its largest class are compared with the
whole group, in pairs of parts of at most ``PART`` members. A task returns at most
one link per member.

Defined results: null texts and texts without words have an empty set and are
linked with nothing. Rows that share an id are one document. A row without an
id is linked with nothing and stays. Similarities of 0.75 itself are links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from .components import connected_components
from .words import mix, return_memory, sequence_hashes, text_chunks, word_hashes, word_spans

SHINGLE = 5
SIMILAR_PERCENT = 75
FUNCTIONS = 64
BAND = 4
PART = 512
_SLICE = 8192
_FACTORS = mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; A-Z count as a-z."""
    for _, data, bounds in text_chunks(texts):
        starts, ends, rows = word_spans(data, bounds)
        words = word_hashes(data, starts, ends, lower=True)
        for first, last in zip(rows[:-1], rows[1:], strict=True):
            yield np.unique(sequence_hashes(words[first:last], max(1, min(SHINGLE, last - first))))


def bands(shingles: np.ndarray) -> np.ndarray:
    """Hashes of the bands of a set's signature."""
    low = np.full(FUNCTIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(FUNCTIONS, np.uint64)
    for first in range(0, len(shingles), _SLICE):
        hashed = _FACTORS[:, None] * shingles[first:first + _SLICE]
        hashed ^= hashed >> np.uint64(29)
        hashed *= _FACTORS[::-1, None]
        low, high = np.minimum(low, hashed.min(axis=1)), np.maximum(high, hashed.max(axis=1))
    signature = np.stack([low, high], axis=1).reshape(-1, BAND)
    out = np.arange(len(signature), dtype=np.uint64)
    for k in range(BAND):
        out = mix(out ^ signature[:, k])
    return out


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [*shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_key": [np.array([mix(s).sum(), np.bitwise_xor.reduce(s)], np.uint64).tobytes() for s in sets],
            "bands": pa.array([bands(s).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64()))})
    return_memory()


def _linked(sizes: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of these sets are similar enough."""
    owner = np.repeat(np.arange(len(sets)), sizes)
    distinct, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, len(distinct), _SLICE):
        part = slice(*np.searchsorted(column, [first, first + _SLICE]))
        has = np.zeros((len(sets), _SLICE), np.float32)
        has[owner[part], column[part] - first] = 1
        common += has @ has.T
    return 100 * common >= SIMILAR_PERCENT * (sizes[:, None] + sizes[None, :] - common)


def _compare(table: pa.Table) -> pa.Table:
    """Links a group's similar members to the smallest ones that they reach within it."""
    table = table.combine_chunks()
    sets = [*shingle_sets(pa.concat_arrays(table.column("text").chunks))]
    nodes = table.column("node").to_numpy()
    linked = _linked(np.array([len(s) for s in sets]), sets)
    reached = nodes.copy()
    while True:
        lower = np.where(linked, reached[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (lower >= reached).all():
            break
        reached = np.minimum(lower, reached)
    far = reached != nodes
    return pa.table({"a": nodes[far], "b": reached[far]})


def _compare_with_first(table: pa.Table) -> pa.Table:
    """Links members to the smallest one, ``b``, if they are similar to it."""
    table = table.combine_chunks()
    sets = [*shingle_sets(pa.concat_arrays(table.column("text").chunks))]
    nodes, first = table.column("node").to_numpy(), table.column("b")[0].as_py()
    base = sets[int(np.flatnonzero(nodes == first)[0])]
    common = np.array([np.intersect1d(base, own, assume_unique=True).size for own in sets])
    either = len(base) + np.array([len(own) for own in sets]) - common
    linked = (100 * common >= SIMILAR_PERCENT * either) & (nodes != first)
    return pa.table({"a": nodes[linked], "b": np.full(linked.sum(), first)})


def _texts_of_pairs(pairs: DataFrame, texts: DataFrame, path: str) -> DataFrame:
    """The texts of the nodes in ``pairs``, stored under ``path``.

    Most documents share a band with no other one. They are left behind here, in one
    pass over all texts, and the comparisons move only what they compare.
    """
    spark = pairs.sparkSession
    (pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
     .write.parquet(path + "-nodes"))  # stored, so that Spark knows the size when it plans the join
    texts.join(spark.read.parquet(path + "-nodes"), "doc_id", "left_semi").write.parquet(path + "-texts")
    return spark.read.parquet(path + "-texts")


def _links_to_first(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Which of the ``pairs`` of a node ``a`` and the smallest node ``b`` of a band are similar."""
    parts = pairs.groupBy("b").agg(F.floor((F.count(F.lit(1)) - 1) / PART).cast("int").alias("parts"))
    members = pairs.join(parts, "b").select(
        F.col("a").alias("node"), "b", F.pmod(F.xxhash64("a"), F.col("parts") + 1).cast("int").alias("part"))
    firsts = parts.select(F.col("b").alias("node"), "b", F.explode(F.sequence(F.lit(0), F.col("parts"))).alias("part"))
    dealt = members.unionByName(firsts)
    return (texts.join(dealt, texts["doc_id"] == dealt["node"]).drop("doc_id")
            .groupBy("b", "part").applyInArrow(_compare_with_first, "a long, b long"))


def _unsettled_groups(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Nodes of classes that share a band with another class: ``node``, ``class`` and their common ``component``."""
    def class_of(column: str) -> DataFrame:
        return classes.select(F.col("node").alias(column), F.col("component").alias(f"class_{column}"))
    apart = (pairs.join(class_of("a"), "a", "left").join(class_of("b"), "b", "left")
             .select(F.coalesce("class_a", "a").alias("a"), F.coalesce("class_b", "b").alias("b")).where("a != b"))
    together = connected_components(apart).select(F.col("node").alias("class"), "component")
    members = classes.select("node", F.col("component").alias("class"))
    return (together.join(members, "class", "left")
            .select(F.coalesce("node", "class").alias("node"), "class", "component"))


def _remaining_links(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the classes of each group.

    ``groups`` has ``node``, its ``component`` and its ``class``. Members of a
    component's largest class are compared with the others only.
    """
    classes = groups.groupBy("component", "class").agg(F.count(F.lit(1)).alias("n"))
    largest = (classes.groupBy("component").agg(F.max(F.struct("n", "class")).alias("main"), F.sum("n").alias("members"))
               .select("component", F.col("main.class").alias("main"), F.col("main.n").alias("in_main"),
                       (F.col("members") - F.col("main.n")).alias("others"))
               .where("others > 0 and others + in_main > 2"))  # two nodes have been compared
    other_parts, main_parts = F.ceil(F.col("others") / PART), F.ceil(F.col("in_main") / PART)
    in_main = F.col("class") == F.col("main")
    own = F.when(in_main, other_parts + F.pmod(F.xxhash64("node"), main_parts)).otherwise(
        F.pmod(F.xxhash64("node"), other_parts))
    last = F.when(in_main, other_parts).otherwise(other_parts + main_parts) - 1
    dealt = (groups.join(largest, "component").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
             .select("node", "component", F.least("own", "other").alias("part"),
                     F.greatest("own", "other").alias("with_part")))
    return (texts.join(dealt, texts["doc_id"] == dealt["node"]).drop("doc_id")
            .groupBy("component", "part", "with_part").applyInArrow(_compare, "a long, b long"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    path = work_path(spark, "near-dedup", unique=True)
    texts.mapInArrow(_signatures, "doc_id long, n_shingles long, set_key binary, bands array<long>"
                     ).write.parquet(path)
    signed = spark.read.parquet(path)

    linkable = signed.where("doc_id is not null and n_shingles > 0")
    nodes = linkable.groupBy("set_key").agg(F.min("doc_id").alias("node"))
    copies = (linkable.join(nodes, "set_key").where("doc_id != node")
              .select(F.col("doc_id").alias("a"), F.col("node").alias("b")))
    banded = (linkable.join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti")
              .select(F.col("doc_id").alias("a"), F.explode("bands").alias("band")))
    shared = banded.groupBy("band").agg(F.min("a").alias("b"), F.max("a").alias("top")).where("b < top")
    pairs = banded.join(shared, "band").where("a != b").select("a", "b").distinct()
    pairs.write.parquet(path + "-pairs")
    pairs = spark.read.parquet(path + "-pairs")
    texts = _texts_of_pairs(pairs, texts, path)
    _links_to_first(pairs, texts).write.parquet(path + "-links")
    links = spark.read.parquet(path + "-links")

    groups = _unsettled_groups(pairs, connected_components(links))
    reached = connected_components(links.unionByName(_remaining_links(groups, texts)).unionByName(copies))
    return (signed.join(reached, signed["doc_id"] == reached["node"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones."""
    dropped = similar_groups(docs).where("not kept").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
