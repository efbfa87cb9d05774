"""Item embeddings learned from co-viewed items.

Items that stand near each other in training sessions are counted as pairs, and
``ALS`` (MLlib, implicit feedback) factorises the counts: items seen next to the
same others get similar vectors. Counts and factors stay spread over the cluster
at every size. The vectors are scaled to unit length so that a dot product is a
cosine.
"""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import scale_to_unit
from ..session import checkpoint_root

DIMENSION = 48
# In every pass each item's factors go to every block that holds a neighbour of it, which is nearly
# every block. So there are two, and more only where a block would outgrow a task's memory.
PAIRS_PER_TASK = 100_000
PAIRS_PER_BLOCK = 16_000_000


def item_pairs(sessions: DataFrame, window: int) -> DataFrame:
    """``(item, near, distance, n)``: how often two different items stand so many places apart, up to ``window``."""
    following = F.transform("items", lambda x, i: F.transform(
        F.slice("items", i + 2, F.lit(window)), lambda y, j: F.array(
            F.struct(x.alias("item"), y.alias("near"), (j + 1).alias("distance")),
            F.struct(y.alias("item"), x.alias("near"), (j + 1).alias("distance")))))
    return (sessions.select(F.explode(F.flatten(F.flatten(following))).alias("pair")).select("pair.*")
            .where(F.col("item") != F.col("near"))
            .groupBy("item", "near", "distance").agg(F.count(F.lit(1)).alias("n")))


def numbered_pairs(pairs: DataFrame, vocabulary: DataFrame, window: int) -> DataFrame:
    """``(item_id, near_id, within)``: the pairs of vocabulary items by their ids.

    The n-th element of ``within`` counts how often they stand at most n places
    apart, null if never, so one table serves every window up to ``window``.
    """
    ids = vocabulary.select("product_sku_hash", "id")
    return (pairs.join(ids.toDF("item", "item_id"), "item").join(ids.toDF("near", "near_id"), "near")
            .groupBy("item_id", "near_id")
            .agg(F.array(*[F.sum(F.when(F.col("distance") <= places, F.col("n")))
                           for places in range(1, window + 1)]).alias("within")))


def factor_blocks(pairs: int) -> int:
    """Blocks into which the factors of so many pairs are split."""
    return max(min(2, math.ceil(pairs / PAIRS_PER_TASK)), math.ceil(pairs / PAIRS_PER_BLOCK))


def vectors_from_pairs(pairs: DataFrame, vocabulary: DataFrame, dimension: int = DIMENSION,
                       window: int = 5, passes: int = 15, seed: int = 7) -> DataFrame:
    """``(product_sku_hash, vector)``: unit vectors of the vocabulary items from stored :func:`numbered_pairs`.

    An item without another vocabulary item near it gets zeros.
    """
    checkpoint_root(pairs.sparkSession)
    near = pairs.select("item_id", "near_id", F.col("within")[window - 1].cast("float").alias("n")).dropna()
    blocks = factor_blocks(near.count())
    if blocks:
        factors = ALS(rank=dimension, maxIter=passes, implicitPrefs=True, seed=seed, userCol="item_id",
                      itemCol="near_id", ratingCol="n", numUserBlocks=blocks,
                      numItemBlocks=blocks).fit(near).userFactors
    else:
        factors = pairs.sparkSession.createDataFrame([], "id int, features array<float>")
    return (vocabulary.select("product_sku_hash", "id").join(factors, "id", "left")
            .select("product_sku_hash", F.coalesce(scale_to_unit(F.col("features").cast("array<double>")),
                                                   F.array_repeat(F.lit(0.0), dimension)).alias("vector")))


def train_item_vectors(training: DataFrame, vocabulary: DataFrame, dimension: int = DIMENSION,
                       window: int = 5, passes: int = 15, seed: int = 7) -> DataFrame:
    """Unit vectors of the vocabulary items, learned from the training sessions."""
    checkpoint_root(training.sparkSession)
    pairs = item_pairs(training.where(F.col("split") == "train"), window)
    return vectors_from_pairs(numbered_pairs(pairs, vocabulary, window).checkpoint(), vocabulary,
                              dimension, window, passes, seed)


def save_item_model(vectors: DataFrame, vocabulary: DataFrame, path: str) -> str:
    """Write vocabulary and vectors as two Parquet tables under ``path``."""
    vocabulary.select("product_sku_hash", "id", "count").write.mode("overwrite").parquet(path + "/vocabulary")
    vectors.select("product_sku_hash", "vector").write.mode("overwrite").parquet(path + "/vectors")
    return path


def load_item_model(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """(vectors, vocabulary) as saved by :func:`save_item_model`."""
    return spark.read.parquet(path + "/vectors"), spark.read.parquet(path + "/vocabulary")
