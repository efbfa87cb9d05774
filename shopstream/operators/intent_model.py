"""Purchase-intent classifier: P(label = 1 | ordered action ids).

The model is an MLlib pipeline: token ids become uni-, bi- and tri-grams
(order-aware features), ``CountVectorizer`` builds sparse counts and a
logistic regression gives the probability. The regularization is chosen by
log loss on training rows held out by a seeded hash, so test rows are never
used for fitting. Training and scoring are ordinary distributed MLlib jobs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import md5_fraction, seeded_key

EPS = 1e-7
ROWS_PER_PARTITION = 100_000
UNKNOWN_ID = -1


def _feature_pipeline(min_df: float) -> Pipeline:
    return Pipeline(stages=[
        SQLTransformer(statement="SELECT *, transform(tokens, x -> cast(x AS string)) AS _g1 FROM __THIS__"),
        NGram(n=2, inputCol="_g1", outputCol="_g2"),
        NGram(n=3, inputCol="_g1", outputCol="_g3"),
        SQLTransformer(statement="SELECT *, concat(_g1, _g2, _g3) AS _grams FROM __THIS__"),
        CountVectorizer(inputCol="_grams", outputCol="_features", minDF=min_df),
    ])


def _classifier(reg: float) -> LogisticRegression:
    return LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_prob",
                              rawPredictionCol="_raw", predictionCol="_pred", regParam=reg,
                              elasticNetParam=0.0, maxIter=30, tol=1e-5)


def log_loss(p: F.Column, y: F.Column) -> F.Column:
    q = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    return -(y * F.log(q) + (1 - y) * F.log(1 - q))


@dataclass
class IntentModel:
    pipeline: PipelineModel
    max_length: int

    def score(self, df: DataFrame, ids_col: str = "tokens") -> DataFrame:
        """Add ``probability`` and ``predicted`` (1 only when p > 0.5).

        Sequences longer than any seen in training keep their last tokens.
        """
        ids = F.col(ids_col)
        length = self.max_length
        trimmed = F.when(F.size(ids) > length, F.slice(ids, F.size(ids) - length + 1, length)).otherwise(ids)
        prepared = df.withColumn("_orig_tokens", ids).withColumn("tokens", trimmed)
        out = self.pipeline.transform(prepared)
        p = vector_to_array(F.col("_prob")).getItem(1)
        keep = [c for c in df.columns if c != "tokens"] + (["tokens"] if "tokens" in df.columns else [])
        scored = out.withColumn("probability", p).withColumn(
            "predicted", F.when(F.col("probability") > 0.5, F.lit(1)).otherwise(F.lit(0)))
        if ids_col == "tokens":
            scored = scored.withColumn("tokens", F.col("_orig_tokens"))
        return scored.select(*keep, "probability", "predicted")

    @staticmethod
    def load(spark, path: str) -> "IntentModel":
        pipe = PipelineModel.load(path + "/pipeline")
        meta = spark.read.parquet(path + "/meta").first()
        return IntentModel(pipe, int(meta["max_length"]))


def save_model(model: IntentModel, spark, path: str) -> str:
    model.pipeline.write().overwrite().save(path + "/pipeline")
    spark.createDataFrame([(model.max_length,)], "max_length int").write.mode("overwrite").parquet(
        path + "/meta")
    return path


def train_intent_model(split_df: DataFrame, seed: str = "0", valid_share: float = 0.2,
                       regs=(0.003, 0.03, 0.3), min_df: float = 2.0) -> tuple[IntentModel, dict]:
    """Fit on ``split == 'train'`` rows; choose the regularization on a hashed
    hold-out of them. The n-gram vocabulary is fitted once and the candidate
    classifiers train on the same cached feature vectors."""
    train = (split_df.where(F.col("split") == "train")
             .select("session_id_hash", "tokens", F.col("label").cast("double").alias("_label")))
    features = _feature_pipeline(min_df).fit(train)
    vectors = features.transform(train).select("session_id_hash", "tokens", "_label", "_features")
    hold = md5_fraction(seeded_key(seed + "-select", F.col("session_id_hash"))) < valid_share
    # Each optimizer iteration is one pass over the cached vectors; size the
    # partitions by rows so small sets do not pay per-task overhead.
    rows = train.count()
    parts = max(1, min(train.sparkSession.sparkContext.defaultParallelism * 4,
                       math.ceil(rows / ROWS_PER_PARTITION)))
    vectors = vectors.withColumn("_hold", hold).repartition(parts).cache()
    fit_rows = vectors.where(~F.col("_hold"))
    hold_rows = vectors.where(F.col("_hold"))
    best = None
    p = vector_to_array(F.col("_prob")).getItem(1)
    for reg in regs:
        clf = _classifier(reg).fit(fit_rows)
        loss = clf.transform(hold_rows).agg(F.avg(log_loss(p, F.col("_label")))).first()[0]
        loss = float("inf") if loss is None else loss
        if best is None or loss < best[0]:
            best = (loss, reg)
    final = _classifier(best[1]).fit(vectors)
    max_length = train.agg(F.max(F.size("tokens"))).first()[0] or 1
    vectors.unpersist()
    model = PipelineModel(stages=list(features.stages) + [final])
    return IntentModel(model, int(max_length)), {"reg_param": best[1], "min_df": min_df,
                                                  "selection_log_loss": best[0]}


def measures() -> list[F.Column]:
    """Mean clipped log loss and accuracy, as aggregates over scored labelled rows."""
    y = F.col("label").cast("double")
    return [F.avg(log_loss(F.col("probability"), y)).alias("log_loss"),
            F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy")]


def evaluate(scored: DataFrame) -> DataFrame:
    return scored.agg(*measures())


def one_hot_to_ids(one_hot_col: str = "one_hot") -> F.Column:
    """Ids back from one-hot steps; an all-zero step (unknown token) becomes -1,
    which matches no learned feature and so contributes nothing."""
    return F.transform(one_hot_col, lambda v: F.when(F.array_position(v, 1) > 0,
                                                     F.array_position(v, 1) - 1)
                       .otherwise(F.lit(UNKNOWN_ID))).cast("array<int>")
