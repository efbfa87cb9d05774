"""Exact top-k by dot product, as a blocked matrix product.

Queries are hashed into ``R`` blocks and items into ``S`` shards. Each query
row is copied to every item shard and each item row to every query block, so
the pair (query block, item shard) is a bounded group. Blocks and shards are as
large as a worker's memory allows, because every further one copies the other
side once more. A pandas function multiplies the group's matrices piece by
piece with numpy and keeps only the best ``k`` items per query under the final
order (rounded score descending, then item key ascending). The final
``row_number`` window is partitioned by query over at most ``k × S`` rows, so
no task ever sees all pairs and no side is broadcast whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

# Scores of every query (row) and item (column) of two matrices.
Score = Callable[[np.ndarray, np.ndarray], np.ndarray]
SCORE_DECIMALS = 9
PROBES = 7  # at least
# Recall wanted for the measured products; what holds for all is within a few hundredths of it.
RECALL = 0.95
MEASURED = 1000
MAX_CENTROID_BYTES = 64 * 1024 * 1024
# Vectors of a query block and of an item shard. Shards are larger, as each also returns k rows per query.
QUERY_BLOCK_BYTES = 16 * 1024 * 1024
ITEM_SHARD_BYTES = 32 * 1024 * 1024
# Rows that a worker multiplies at once.
SCORED_QUERIES = 512
SCORED_ITEMS = 4096


def _block_counts(n_queries: int, n_items: int, block_queries: int, block_items: int,
                  parallelism: int) -> tuple[int, int]:
    """Query blocks and item shards: a group for every core, and as few copied rows as that allows."""
    # Every shard costs a query its vector and k results, about three times what a block costs an item.
    blocks = round(math.sqrt(3 * parallelism * n_queries / n_items))
    blocks = max(1, math.ceil(n_queries / block_queries), min(blocks, parallelism, math.ceil(n_queries / 256)))
    shards = max(1, math.ceil(n_items / block_items),
                 min(math.ceil(parallelism / blocks), math.ceil(n_items / 1024)))
    return blocks, shards


def _block_rows(query_length: int, item_length: int) -> tuple[int, int]:
    """Rows of a query block and of an item shard whose vectors have these lengths."""
    return math.ceil(QUERY_BLOCK_BYTES / (8 * query_length)), math.ceil(ITEM_SHARD_BYTES / (8 * item_length))


def _count_and_length(df: DataFrame, vec: str) -> tuple[int, int]:
    """Rows of ``df`` and the length of its longest vector (at least 1)."""
    n, length = df.agg(F.count(F.lit(1)), F.max(F.size(vec))).first()
    return n, max(length or 1, 1)


def top_k_by_dot(queries: DataFrame, items: DataFrame, k: int = 10,
                 query_key: str = "request_id", query_vec: str = "vector",
                 item_key: str = "product_sku_hash", item_vec: str = "unit",
                 exclude_same_key: bool = False, block_queries: int | None = None,
                 block_items: int | None = None, group_col: str | None = None,
                 make_score: Callable[[], Score] | None = None) -> DataFrame:
    """``(query_key, rank, item_key, score)``: the ``k`` best items per query.

    Ties (equal scores after rounding to 9 decimals) go to the smaller item
    key. With ``exclude_same_key`` an item never matches the query of the same
    key (for item-to-item similarity). With ``group_col`` (present on both
    sides) a query is only scored against items of its own groups; a query
    may appear in several groups, an item in one. ``make_score`` loads another
    measure than the dot product, once per task. By default the rows of a block
    follow from the length of the vectors.
    """
    spark = queries.sparkSession
    # Both inputs are read twice (once for block sizing, then for the
    # product); checkpointing them to the shared folder computes each once.
    checkpoint_root(spark)
    extra = [group_col] if group_col else []
    queries = queries.select(query_key, query_vec, *extra).checkpoint(eager=True)
    items = items.select(item_key, item_vec, *extra).checkpoint(eager=True)
    n_q, query_length = _count_and_length(queries, query_vec)
    n_i, item_length = _count_and_length(items, item_vec)
    out_key_type = dict(queries.dtypes)[query_key]
    item_key_type = dict(items.dtypes)[item_key]
    if n_q == 0 or n_i == 0:
        schema = f"`{query_key}` {out_key_type}, rank int, `{item_key}` {item_key_type}, score double"
        return spark.createDataFrame([], schema)
    # Block keys must have the same type on both sides for the cogroup's
    # hash partitioning to bring matching groups together.
    group = F.col(group_col).cast("int") if group_col else F.lit(0)
    q = queries.select(F.col(query_key).alias("_qk"), F.col(query_vec).alias("_qv"), group.alias("_g"))
    it = items.select(F.col(item_key).alias("_ik"), F.col(item_vec).alias("_iv"), group.alias("_g"))
    if group_col:
        block_queries, block_items = block_queries or 2 * SCORED_QUERIES, block_items or SCORED_ITEMS
        # Every group is split by its own size, so only large groups copy rows.
        sizes = (q.groupBy("_g").agg(F.ceil(F.count(F.lit(1)) / block_queries).cast("int").alias("_blocks"))
                 .join(it.groupBy("_g").agg(F.ceil(F.count(F.lit(1)) / block_items).cast("int")
                                            .alias("_shards")), "_g"))
        q, it = q.join(sizes, "_g"), it.join(sizes, "_g")
    else:
        most_queries, most_items = _block_rows(query_length, item_length)
        blocks, shards = _block_counts(n_q, n_i, block_queries or most_queries, block_items or most_items,
                                       spark.sparkContext.defaultParallelism)
        split = {"_blocks": F.lit(blocks), "_shards": F.lit(shards)}
        q, it = q.withColumns(split), it.withColumns(split)
    q = q.select("_g", "_qk", "_qv", F.pmod(F.xxhash64("_qk"), "_blocks").cast("int").alias("_qb"),
                 F.explode(F.sequence(F.lit(0), F.col("_shards") - 1)).alias("_ib"))
    it = it.select("_g", "_ik", "_iv", F.pmod(F.xxhash64("_ik"), "_shards").cast("int").alias("_ib"),
                   F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_qb"))

    loaded: list[Score] = []

    def first_k(rows: np.ndarray, cols: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Places of each row's ``k`` largest keys; of equal keys, the smaller column comes first."""
        order = np.lexsort((cols, -keys, rows))
        rows = rows[order]
        return order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]

    def best(qdf: pd.DataFrame, idf: pd.DataFrame) -> pd.DataFrame:
        if not loaded:
            loaded.append(make_score() if make_score else lambda q, i: q @ i.T)
        qdf = qdf.drop(columns=["_g"], errors="ignore")
        idf = idf.drop(columns=["_g"], errors="ignore")
        empty = pd.DataFrame({"_qk": pd.Series([], dtype=object), "_ik": pd.Series([], dtype=object),
                              "score": pd.Series([], dtype="float64"),
                              "_key": pd.Series([], dtype="float64")})
        if qdf.empty or idf.empty:
            return empty
        idf = idf.sort_values("_ik", kind="stable")
        imat = np.vstack(idf["_iv"].map(lambda v: np.asarray(v, dtype="float64")).to_numpy())
        ikeys = idf["_ik"].to_numpy()
        outs = []
        for start in range(0, len(qdf), SCORED_QUERIES):
            part = qdf.iloc[start:start + SCORED_QUERIES]
            qkeys = part["_qk"].to_numpy()
            qmat = np.vstack(part["_qv"].map(lambda v: np.asarray(v, dtype="float64")).to_numpy())
            found = []
            for at in range(0, len(imat), SCORED_ITEMS):
                scores = loaded[0](qmat, imat[at:at + SCORED_ITEMS])
                if exclude_same_key:
                    same = qkeys[:, None] == ikeys[None, at:at + SCORED_ITEMS]
                    scores = np.where(same, -np.inf, scores)
                rounded = np.round(scores, SCORE_DECIMALS)
                rounded[np.isnan(rounded)] = -np.inf
                take = min(k, rounded.shape[1])
                least = np.partition(rounded, -take, axis=1)[:, -take]
                rows, cols = np.nonzero(rounded >= least[:, None])
                kept = first_k(rows, cols, rounded[rows, cols])
                rows, cols = rows[kept], cols[kept]
                found.append((rows, cols + at, scores[rows, cols], rounded[rows, cols]))
            rows, cols, picked, keys = map(np.concatenate, zip(*found, strict=True))
            kept = first_k(rows, cols, keys)
            kept = kept[np.isfinite(picked[kept])]
            outs.append(pd.DataFrame({"_qk": qkeys[rows[kept]], "_ik": ikeys[cols[kept]],
                                      "score": picked[kept], "_key": keys[kept]}))
        return pd.concat(outs, ignore_index=True) if outs else empty

    schema = f"_qk {out_key_type}, _ik {item_key_type}, score double, _key double"
    cand = (q.groupBy("_g", "_qb", "_ib").cogroup(it.groupBy("_g", "_qb", "_ib"))
            .applyInPandas(best, schema))
    w = Window.partitionBy("_qk").orderBy(F.col("_key").desc(), F.col("_ik").asc())
    return (cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("_qk").alias(query_key), F.col("rank").cast("int"),
                    F.col("_ik").alias(item_key), "score"))


def _cells_needed(measured: DataFrame, units: DataFrame, homes: DataFrame, shared, k: int, key: str,
                  vec: str) -> int | None:
    """How many cells the measured items must probe to find ``RECALL`` of their exact neighbours.

    A neighbour is found once the cell it lives in is probed, so the place of
    that cell in the item's order of cells says how many probes it takes.
    """
    exact = top_k_by_dot(measured.select(key, F.col(vec).alias("_qvec")),
                         units.select(F.col(key).alias("_near"), vec), k, key, "_qvec", "_near", vec,
                         exclude_same_key=True)

    def depth(batches):
        cmat = shared.value
        for pdf in batches:
            places = []
            for vector, home in zip(pdf[vec], pdf["_home"], strict=True):
                scores = cmat @ np.asarray(vector, dtype="float64")
                places.append(int((scores > scores[home]).sum() + (scores[:home] == scores[home]).sum()) + 1)
            yield pd.DataFrame({"depth": places})

    pairs = (exact.join(homes.select(F.col(key).alias("_near"), "_home"), "_near")
             .join(measured.select(key, vec), key).select(vec, "_home").mapInPandas(depth, "depth int"))
    return pairs.agg(F.ceil(F.percentile("depth", F.lit(RECALL)))).first()[0]


def approx_top_k_cells(units: DataFrame, k: int = 10, key: str = "product_sku_hash",
                       vec: str = "unit", cells: int | None = None, probes: int | None = None,
                       seed: int = 11) -> DataFrame:
    """Approximate item-to-item top-k with an inverted-file index.

    MLlib k-means (cosine) splits the items into about sqrt(n) cells; each
    item lives in its nearest cell and probes its ``probes`` nearest cells.
    Exact cosines are computed only between an item and the items of the cells
    it probes, so the work is about ``probes / cells`` of the exact product.
    By default the number of probes is the one by which about ``MEASURED``
    items, chosen by hash, find ``RECALL`` of their exact neighbours.
    The centroid table (cells × dimension) is the only thing shipped to the
    workers whole; there are never more cells than ``MAX_CENTROID_BYTES`` hold.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    spark = units.sparkSession
    checkpoint_root(spark)
    units = units.select(key, vec).checkpoint(eager=True)
    n = units.count()
    if n == 0:
        return spark.createDataFrame([], f"`{key}` string, rank int, similar_sku_hash string, score double")
    dimension = units.select(F.size(vec)).first()[0]
    cells = min(cells or round(math.sqrt(n)), MAX_CENTROID_BYTES // (8 * max(dimension, 1)))
    features = units.select(key, vec, array_to_vector(F.col(vec)).alias("_features"))
    model = KMeans(k=cells, seed=seed, maxIter=20, distanceMeasure="cosine",
                   featuresCol="_features").fit(features)
    centers = np.vstack([c / (np.linalg.norm(c) or 1.0) for c in model.clusterCenters()])
    shared = spark.sparkContext.broadcast(centers)

    def located(take: int) -> DataFrame:
        def assign(batches):
            cmat = shared.value
            for pdf in batches:
                mat = np.vstack(pdf[vec].map(lambda v: np.asarray(v, dtype="float64")).to_numpy())
                order = np.argsort(-(mat @ cmat.T), axis=1, kind="stable")[:, :take]
                yield pdf.assign(_home=order[:, 0].astype("int32"), _probe=[list(map(int, r)) for r in order])

        return units.mapInPandas(assign, f"`{key}` string, `{vec}` array<double>, _home int, _probe array<int>")

    if probes is None:
        probes = PROBES
        if len(centers) > probes:
            measured = units.where(F.pmod(F.xxhash64(key), F.lit(math.ceil(n / MEASURED))) == 0)
            probes = max(probes, _cells_needed(measured, units, located(1), shared, k, key, vec) or 0)
    found = located(min(len(centers), probes))
    queries = found.select(key, F.col(vec).alias("_qvec"), F.explode("_probe").alias("_cell"))
    items = found.select(F.col(key).alias("similar_sku_hash"), vec, F.col("_home").alias("_cell"))
    top = top_k_by_dot(queries, items, k, key, "_qvec", "similar_sku_hash", vec,
                       exclude_same_key=True, group_col="_cell")
    return top.select(key, "rank", "similar_sku_hash", "score")
