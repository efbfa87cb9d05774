"""Near-duplicate embeddings by comparing all vectors in blocks.

Distinct vectors are dealt into parts, and every pair of parts is one task: a
matrix product in single precision finds the pairs that may reach the threshold,
and their cosines are then computed in double precision. A vector is sent once for
each part. Parts are as large as a task's memory allows, so there are few of them:
what is shuffled grows with the input up to about a million vectors of 64
components. The comparisons themselves grow with the square of the distinct vectors.

Equal vectors are one node with a count. A task returns sums and one link per
vector for each slice of pairs, never all pairs.

Defined results: vectors that are null, zero, or hold null or non-finite
components are linked with nothing; vectors of different lengths are not
compared; rows with equal ids are one vector for components; a row without an id
is linked with nothing and stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from .components import connected_components

THRESHOLD = 0.95
PART = 1 << 17
PART_BYTES = 1 << 25
SPREAD = 8  # parts of a table that would fit in fewer, so that all tasks get work
_SPREAD_ROWS = 2048
_ROWS, _COLUMNS = 1024, 2048
_PAIRS = 1 << 20


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.sqrt(np.einsum("ij,ij->i", wide, wide))[:, None]


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids and 32-bit components of the vectors that can have a cosine."""
    for batch in batches:
        kept = []
        for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding"), strict=True):
            if vec_id is None or not vector.is_valid or vector.values.null_count or not len(vector.values):
                continue
            values = vector.values.to_numpy(zero_copy_only=False)
            if np.isfinite(values).all() and values.any():
                kept.append((vec_id, values.astype(np.float32).tobytes()))
        yield pa.RecordBatch.from_pydict({"vec_id": pa.array([k for k, _ in kept], pa.int64()),
                                          "vector": pa.array([v for _, v in kept], pa.binary())})


def _components(vectors: pa.ChunkedArray, dims: int) -> np.ndarray:
    """The vectors of a group, which all have ``dims`` components, as one matrix without a copy of each."""
    values = pa.concat_arrays(vectors.chunks)
    _, bounds, data = values.buffers()
    first = np.frombuffer(bounds, np.int64 if pa.types.is_large_binary(values.type) else np.int32)[values.offset]
    return np.frombuffer(data, np.uint8)[first:first + 4 * dims * len(values)].view(np.float32).reshape(-1, dims)


def _lowest_reached(a: np.ndarray, b: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The smallest node that each node reaches by these links."""
    reached = nodes.copy()
    while True:
        before = reached.copy()
        low = np.minimum(reached[a], reached[b])
        np.minimum.at(reached, a, low)
        np.minimum.at(reached, b, low)
        if (before == reached).all():
            return reached


def _close_pairs(raw: np.ndarray, left: np.ndarray, right: np.ndarray,
                 threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a row in ``left`` and one in ``right`` with a cosine of at least ``threshold``.

    If both are the same rows, each pair comes once.
    """
    unit = np.empty(raw.shape, np.float32)
    for first in range(0, len(raw), _ROWS):
        unit[first:first + _ROWS] = _unit(raw[first:first + _ROWS])
    maybe = threshold - 1e-6 - 1.2e-7 * raw.shape[1]  # more than single precision can be off
    same = left is right
    others = unit[right]
    for first in range(0, len(left), _ROWS):
        rows = left[first:first + _ROWS]
        own = unit[rows]
        for start in range(first // _COLUMNS * _COLUMNS if same else 0, len(right), _COLUMNS):
            near = own @ others[start:start + _COLUMNS].T >= maybe
            if not near.any():
                continue
            a = rows[near.any(axis=1)]
            b = right[start:start + _COLUMNS][near.any(axis=0)]
            i, j = np.nonzero(_unit(raw[a]) @ _unit(raw[b]).T >= threshold)
            i, j = a[i], b[j]
            yield (i[i < j], j[i < j]) if same else (i, j)


def _links(threshold: float):
    """Finds the close pairs between two parts."""
    def find(key: tuple, table: pa.Table) -> pa.Table:
        size, part, with_part = (k.as_py() for k in key)
        nodes, copies, own = (table.column(name).to_numpy() for name in ("node", "copies", "own"))
        left = np.flatnonzero(own == part)
        right = left if part == with_part else np.flatnonzero(own == with_part)
        out, found, waiting = [(np.zeros(0, np.int64),) * 3], [], 0

        def add_up() -> None:
            i, j = map(np.concatenate, zip(*found, strict=True))
            count = (np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))).astype(np.int64)
            linked = np.flatnonzero(count)
            out.append((nodes[linked], count[linked], _lowest_reached(i, j, nodes)[linked]))

        for pairs in _close_pairs(_components(table.column("vector"), size // 4), left, right, threshold):
            found.append(pairs)
            waiting += len(pairs[0])
            if waiting >= _PAIRS:
                add_up()
                found, waiting = [], 0
        if waiting:
            add_up()
        node, n_links, reached = map(np.concatenate, zip(*out, strict=True))
        return pa.table({"node": node, "n_links": n_links, "reached": reached})
    return find


def dealt_vectors(classes: DataFrame) -> DataFrame:
    """A row of each distinct vector for every part that its own part is compared with."""
    classes = classes.withColumn("size", F.octet_length("vector"))
    members = F.count(F.lit(1))
    parts = classes.groupBy("size").agg(F.greatest(
        F.ceil(members / PART), F.ceil(members * F.col("size") / PART_BYTES),
        F.least(F.lit(SPREAD), F.ceil(members / _SPREAD_ROWS))).cast("int").alias("parts"))
    return (classes.join(F.broadcast(parts), "size")  # one row for each length of vectors
            .withColumn("own", F.pmod(F.xxhash64("node"), "parts").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("size", F.least("own", "other").alias("part"), F.greatest("own", "other").alias("with_part"),
                    "own", "node", "copies", "vector"))


def similar_vectors(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector."""
    spark = embeddings.sparkSession
    ids = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    path = work_path(spark, "embedding-dedup", unique=True)
    usable = ids.mapInArrow(_usable, "vec_id long, vector binary")
    usable.write.parquet(path + "/usable")
    usable = spark.read.parquet(path + "/usable")
    classes = usable.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    classes.write.parquet(path + "/classes")
    classes = spark.read.parquet(path + "/classes")

    (dealt_vectors(classes).groupBy("size", "part", "with_part")
     .applyInArrow(_links(threshold), "node long, n_links long, reached long").write.parquet(path + "/links"))
    links = spark.read.parquet(path + "/links")

    members = usable.join(classes, "vector").select("vec_id", "node", "copies")
    reached = connected_components(
        links.select(F.col("node").alias("a"), F.col("reached").alias("b"))
        .unionByName(members.select(F.col("vec_id").alias("a"), F.col("node").alias("b"))))
    linked = (members.join(links.groupBy("node").agg(F.sum("n_links").alias("others")), "node", "left")
              .groupBy("vec_id").agg(F.max(F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")))
    return (ids.select("vec_id").join(linked, "vec_id", "left")
            .join(reached, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95, whatever their labels."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
