"""Language identification: family first, then the languages within it.

A text is the vector of its hashed three-byte sequences. Linear support vector
machines, one for each pair, first choose the language family and then, among
its languages only, the language. So closely related languages are told apart
by machines that have seen nothing else.

``train`` fits on at most ``per_language`` documents of each language, chosen by
a hash of their ids. Defined results: a null text and a text without letters is
``und`` with a score of 0, as is every text if nothing could be learned; a
single known language is always predicted. Null languages are not learned from.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from .quality import held_out
from .words import mix, text_chunks

CELLS = 2048
PER_LANGUAGE = 500
UNKNOWN = "und"
# Language families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"),
}


def family(lang: str) -> str:
    return next((name for name, members in FAMILIES.items() if lang in members), lang)


def profiles(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of each text's byte triples; ASCII letters in lower case."""
    out = np.zeros((len(texts), CELLS), np.float32)
    for first, data, bounds in text_chunks(texts):
        low = np.where((data >= 65) & (data < 91), data + 32, data).astype(np.uint64)
        cells = (mix(low[:-2] | low[1:-1] << np.uint64(8) | low[2:] << np.uint64(16))
                 & np.uint64(CELLS - 1)).astype(np.int64) if len(low) > 2 else np.zeros(0, np.int64)
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if b - a > 2:
                out[first + i] = np.sqrt(np.bincount(cells[a:b - 2], minlength=CELLS) / (b - a - 2))
    return out


@F.arrow_udf(ArrayType(FloatType()))
def profile(texts: pa.Array) -> pa.Array:
    values = profiles(texts)
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * CELLS, values.reshape(-1))


def train(docs: DataFrame, per_language: int = PER_LANGUAGE) -> dict[tuple[str, str], np.ndarray]:
    """Weights and intercept of the machine for each pair of families and of related languages."""
    known = docs.where("lang is not null and text is not null")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_007)) / 1_000_000_007.0
    chosen = F.lit(False)
    for lang, count in counts.items():
        chosen = chosen | ((F.col("lang") == lang) & (draw < per_language / count))
    families = {lang: family(lang) for lang in sorted(counts)}
    pairs = [(F.col("family"), pair) for pair in combinations(sorted({*families.values()}), 2)]
    pairs += [(F.col("lang"), (a, b)) for a, b in combinations(families, 2) if families[a] == families[b]]
    if not pairs:
        return {(lang, lang): np.zeros(CELLS + 1, np.float32) for lang in counts}
    names = F.create_map(*[F.lit(x) for item in families.items() for x in item])
    sample = (known.where(chosen).select("lang", names[F.col("lang")].alias("family"),
                                         array_to_vector(profile("text")).alias("features"))
              .repartition(2).cache())
    machines = {(lang, lang): np.zeros(CELLS + 1, np.float32) for lang in counts}
    for column, (a, b) in pairs:
        rows = sample.where(column.isin(a, b)).withColumn("label", (column == b).cast("double"))
        fitted = LinearSVC(maxIter=20, regParam=1e-4, standardization=False).fit(rows)
        machines[a, b] = np.append(fitted.coefficients.toArray(), fitted.intercept).astype(np.float32)
    sample.unpersist()
    return machines


def _choose(names: list[str], machines: dict, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the name that wins most surely against the others, and how surely at least."""
    support = np.ones((len(names), len(names), len(values)), np.float32)
    for a, b in combinations(range(len(names)), 2):
        weights = machines[names[a], names[b]]
        support[b, a] = 1 / (1 + np.exp(-4 * (values @ weights[:-1] + weights[-1])))
        support[a, b] = 1 - support[b, a]
    best = support.sum(axis=1).argmax(axis=0)
    return best, support.min(axis=1)[best, np.arange(len(values))]


def predictor(machines: dict[tuple[str, str], np.ndarray]):
    """A column function: the language of a text (``lang``) and its certainty (``score``)."""
    langs = sorted({a for a, b in machines if a == b})
    groups = {name: [x for x in langs if family(x) == name] for name in sorted(map(family, langs))}

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        for first in range(0, len(texts) if langs else 0, 1000):
            values = profiles(texts[first:first + 1000])
            chosen, sure = _choose([*groups], machines, values)
            for k, members in enumerate(groups.values()):
                own = np.flatnonzero(chosen == k)
                if len(own):
                    best, within = _choose(members, machines, values[own])
                    lang[first + own] = np.array(members, object)[best]
                    score[first + own] = sure[own] * within
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang", "score"])
    return predict


def identify(docs: DataFrame, machines: dict[tuple[str, str], np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document."""
    guess = predictor(machines)(F.coalesce("text", F.lit("")))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (docs.select("doc_id", lettered.alias("lettered"), guess.alias("guess"))
            .select("doc_id", F.when(F.col("lettered"), F.col("guess.lang")).otherwise(UNKNOWN).alias("lang_pred"),
                    F.when(F.col("lettered"), F.col("guess.score")).otherwise(0.0).alias("score")))


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    aside = held_out(F.col("doc_id"), 4, 2)
    found = identify(docs, train(docs.where(~aside)))
    return found.select("doc_id", aside.alias("held_out"), "lang_pred", "score")
