"""Applying a user-supplied masked-item model to request windows.

For catalogs of any size, :func:`score_item_chunks` shows the model a chunk of
items at a time. Where a model scores the whole vocabulary at once,
:func:`score_windows` applies it; it is any function from a ``(batch, 20)`` id array to a ``(batch, V+1)``
score array (scores at the mask position). It runs through
``predict_batch_udf`` on Arrow batches; only the best ``k`` ids per window
leave the Python worker, so no per-item rows are ever materialized.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .knn import Score, top_k_by_dot
from .rec_prep import WINDOW_LENGTH
from .recommend import context_vectors


def window_vectors(windows: DataFrame, items: DataFrame, dimension: int) -> DataFrame:
    """``(request_id, vector)``: the mean vector of each window's items, or zeros if it has none."""
    means = context_vectors(windows, "request_id", "window",
                            items.select(F.col("id").alias("product_sku_hash"), F.col("vector").alias("unit")))
    return windows.select("request_id").join(means, "request_id", "left").select(
        "request_id", F.coalesce("vector", F.array_repeat(F.lit(0.0), dimension)).alias("vector"))


def score_item_chunks(windows: DataFrame, items: DataFrame, make_score: Callable[[], Score] | None = None,
                      k: int = 10, window_col: str = "vector", item_col: str = "vector",
                      block_items: int | None = None) -> DataFrame:
    """``(request_id, rank, product_sku_hash, score)``: the best items by a model's scores.

    ``make_score`` loads the model in a worker: a function from the arrays in
    ``window_col`` of some windows and those in ``item_col`` of some items to
    their scores. By default the score is the dot product. Equal scores go to
    the smaller id.
    """
    top = top_k_by_dot(windows, items, k, "request_id", window_col, "id", item_col,
                       block_items=block_items, make_score=make_score)
    return (top.join(items.select("id", "product_sku_hash"), "id")
            .select("request_id", "rank", "product_sku_hash", "score"))


def score_windows(windows: DataFrame, make_predict: Callable[[], Callable[[np.ndarray], np.ndarray]],
                  vocabulary: DataFrame, k: int = 10, batch_size: int = 512) -> DataFrame:
    """``(request_id, rank, product_sku_hash, score)`` from the model's scores."""

    def make_top_k():
        predict = make_predict()

        def top(windows_batch: np.ndarray):
            scores = np.asarray(predict(windows_batch.reshape(-1, WINDOW_LENGTH)), dtype="float64")
            take = min(k, scores.shape[1] - 1)
            order = np.argsort(-np.round(scores, 9), axis=1, kind="stable")[:, :take]
            picked = np.take_along_axis(scores, order, axis=1)
            return {"ids": order.astype("int32"), "scores": picked}

        return top

    schema = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("scores", T.ArrayType(T.DoubleType()))])
    udf = predict_batch_udf(make_top_k, return_type=schema, batch_size=batch_size,
                            input_tensor_shapes=[[WINDOW_LENGTH]])
    scored = windows.select("request_id", udf(F.col("window").cast("array<int>")).alias("_top"))
    exploded = scored.select("request_id", F.posexplode(F.arrays_zip(F.col("_top.ids").alias("id"),
                                                                      F.col("_top.scores").alias("score")))
                             .alias("_r", "_e"))
    return (exploded.select("request_id", (F.col("_r") + 1).cast("int").alias("rank"),
                            F.col("_e.id").alias("id"), F.col("_e.score").alias("score"))
            .join(vocabulary.select("id", "product_sku_hash"), "id", "left")
            .select("request_id", "rank", F.coalesce("product_sku_hash", F.lit("UNK")).alias("product_sku_hash"),
                    "score"))
