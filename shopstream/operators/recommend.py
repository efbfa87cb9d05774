"""Nearest-item recommendation: catalog unit vectors, session context vectors,
top-10 by dot product, seeded fallbacks, hit rate and item-to-item similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import md5_prefix_number, seeded_key
from ..functions.vectors import has_nan, mean_of_arrays, norm, scale_to_unit
from .knn import approx_top_k_cells, top_k_by_dot
from .rec_prep import CONTEXT_LENGTH, request_items

TOP_K = 10


def catalog_unit_vectors(content: DataFrame) -> DataFrame:
    """Unit-length description vectors, one per SKU with a usable vector.

    Usable: non-empty, no NaN and of the most common length among non-empty
    vectors. A SKU with several usable vectors takes the smallest in
    element-by-element order. ``norm`` is the length before scaling.
    """
    v = F.col("item_vector")
    candidates = content.where((F.size(v) > 0) & ~has_nan(v))
    common = (content.where(F.size(v) > 0).groupBy(F.size(v).alias("n")).count()
              .orderBy(F.col("count").desc(), F.col("n")).first())
    if common is None:
        return content.sparkSession.createDataFrame(
            [], "product_sku_hash string, unit array<double>, norm double")
    chosen = (candidates.where(F.size(v) == common["n"])
              .groupBy("product_sku_hash").agg(F.min("item_vector").alias("_v")))
    return chosen.select("product_sku_hash", scale_to_unit(F.col("_v")).alias("unit"),
                         norm(F.col("_v")).alias("norm"))


def context_vectors(df: DataFrame, key: str, items_col: str, units: DataFrame,
                    context: int = CONTEXT_LENGTH) -> DataFrame:
    """Mean unit vector of the last ``context`` items that have one.

    Repeats count and the mean is not renormalized; keys with no such item
    have no row.
    """
    exploded = df.select(key, F.posexplode(items_col).alias("_pos", "product_sku_hash"))
    known = exploded.join(units.select("product_sku_hash", "unit"), "product_sku_hash")
    recent = Window.partitionBy(key).orderBy(F.col("_pos").desc())
    last = known.withColumn("_r", F.row_number().over(recent)).where(F.col("_r") <= context)
    grouped = last.groupBy(key).agg(F.collect_list("unit").alias("_units"),
                                    F.count(F.lit(1)).cast("int").alias("n_items"))
    dim = F.size(F.element_at("_units", 1))
    return grouped.select(key, mean_of_arrays(F.col("_units"), dim).alias("vector"), "n_items")


def session_context_vectors(requests: DataFrame, units: DataFrame) -> DataFrame:
    """One context vector per recommendation request with a known item."""
    return context_vectors(request_items(requests), "request_id", "items", units)


def recommend_top10(vectors: DataFrame, units: DataFrame, k: int = TOP_K) -> DataFrame:
    """Ten best catalog SKUs per request by dot product with its context vector.

    Items already in the request are not excluded; requests without a context
    vector are served by :func:`fallback_recommendations`.
    """
    return top_k_by_dot(vectors, units, k, "request_id", "vector", "product_sku_hash", "unit")


def fallback_recommendations(requests: DataFrame, vectors: DataFrame, vocabulary: DataFrame,
                             seed: str = "0", k: int = TOP_K) -> DataFrame:
    """``k`` distinct vocabulary SKUs for requests without a context vector.

    The offset is the seeded MD5 prefix of ``seed:request_id`` modulo the
    vocabulary size V; items are ids ``((offset + j) mod V) + 1``.
    """
    size = vocabulary.count()
    spark = requests.sparkSession
    if size == 0:
        return spark.createDataFrame([], "request_id bigint, rank int, product_sku_hash string")
    take = min(k, size)
    missing = requests.select("request_id").join(vectors.select("request_id"), "request_id", "left_anti")
    offset = F.pmod(md5_prefix_number(seeded_key(seed, F.col("request_id"))), F.lit(size))
    picks = missing.select("request_id", offset.alias("_o"),
                           F.posexplode(F.array_repeat(F.lit(0), take)).alias("_j", "_zero"))
    with_id = picks.select("request_id", (F.col("_j") + 1).cast("int").alias("rank"),
                           (F.pmod(F.col("_o") + F.col("_j"), F.lit(size)) + 1).cast("int").alias("id"))
    return (with_id.join(vocabulary.select("id", "product_sku_hash"), "id")
            .select("request_id", "rank", "product_sku_hash"))


def serve_recommendations(requests: DataFrame, units: DataFrame, vocabulary: DataFrame,
                          seed: str = "0", k: int = TOP_K) -> DataFrame:
    """Recommendations for every request: the top ``k`` by context vector, or
    the seeded fallback when a request has no usable context."""
    vectors = session_context_vectors(requests, units)
    top = recommend_top10(vectors, units, k).withColumn("source", F.lit("similarity"))
    fallback = (fallback_recommendations(requests, vectors, vocabulary, seed, k)
                .withColumn("score", F.lit(None).cast("double")).withColumn("source", F.lit("fallback")))
    return top.unionByName(fallback)


def hit_rate_at_k(training: DataFrame, units: DataFrame, k: int = TOP_K) -> DataFrame:
    """Share of all validation sessions whose last item is in the top ``k`` of
    the earlier items' context vector. Unscored sessions and unknown targets
    are misses."""
    valid = (training.where(F.col("split") == "valid")
             .select("session_id_hash", F.element_at("items", -1).alias("target"),
                     F.slice("items", 1, F.size("items") - 1).alias("_context")))
    vectors = context_vectors(valid, "session_id_hash", "_context", units)
    top = top_k_by_dot(vectors, units, k, "session_id_hash", "vector", "product_sku_hash", "unit")
    hits = (top.join(valid.select("session_id_hash", F.col("target").alias("product_sku_hash")),
                     ["session_id_hash", "product_sku_hash"], "left_semi")
            .select("session_id_hash").distinct().withColumn("_hit", F.lit(1)))
    scored = vectors.select("session_id_hash", F.lit(1).alias("_scored"))
    per = valid.select("session_id_hash").join(scored, "session_id_hash", "left").join(
        hits, "session_id_hash", "left")
    agg = per.agg(F.count(F.lit(1)).alias("sessions"),
                  F.count("_scored").alias("scored"), F.count("_hit").alias("hits"))
    return agg.select("sessions", "scored", "hits",
                      F.when(F.col("sessions") > 0, F.col("hits") / F.col("sessions"))
                      .otherwise(F.lit(0.0)).alias("hit_rate"))


def similar_items(units: DataFrame, k: int = TOP_K) -> DataFrame:
    """For every SKU, the ``k`` most similar other SKUs by cosine similarity."""
    q = units.select("product_sku_hash", F.col("unit").alias("vector"))
    top = top_k_by_dot(q, units.select(F.col("product_sku_hash").alias("similar_sku_hash"), "unit"),
                       k, "product_sku_hash", "vector", "similar_sku_hash", "unit",
                       exclude_same_key=True)
    return top.select("product_sku_hash", "rank", "similar_sku_hash", "score")


def approx_similar_items(units: DataFrame, k: int = TOP_K, probes: int | None = None) -> DataFrame:
    """Approximate :func:`similar_items` through k-means cells; scores are exact
    cosines of the returned pairs. Without ``probes``, as many cells are searched as recall needs."""
    return approx_top_k_cells(units, k, probes=probes)


# Reference SQL (DuckDB) over ``sku_to_content`` and ``rec_requests``.
_PARSED_CATALOG_SQL = """
SELECT product_sku_hash,
  CASE WHEN description_vector IS NULL OR trim(description_vector, '[] ') = '' THEN []::DOUBLE[]
       ELSE list_transform(string_split(trim(description_vector, '[] '), ','),
              lambda x: CASE WHEN trim(x) = '' THEN 'NaN'::DOUBLE ELSE TRY_CAST(trim(x) AS DOUBLE) END)
  END AS v
FROM sku_to_content
"""

CATALOG_UNIT_VECTORS_SQL = f"""
WITH p AS ({_PARSED_CATALOG_SQL}),
ok AS (SELECT * FROM p WHERE len(v) > 0 AND NOT list_bool_or(list_transform(v, lambda x: isnan(x)))),
common AS (SELECT len(v) AS n FROM p WHERE len(v) > 0 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
pick AS (SELECT product_sku_hash, min(v) AS v FROM ok WHERE len(v) = (SELECT n FROM common) GROUP BY 1),
nrm AS (SELECT product_sku_hash, v, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS norm FROM pick)
SELECT product_sku_hash,
  CASE WHEN norm = 0 THEN list_transform(v, lambda x: x * 0.0) ELSE list_transform(v, lambda x: x / norm) END AS unit,
  norm
FROM nrm
"""

RECOMMEND_TOP10_SQL = f"""
WITH u AS ({CATALOG_UNIT_VECTORS_SQL}),
r AS (SELECT request_id, trim(s) AS sku, i FROM rec_requests,
        unnest(string_split(CASE WHEN session IS NULL OR session = '' THEN NULL ELSE session END, ','))
        WITH ORDINALITY AS t(s, i)),
k AS (SELECT r.request_id, r.i, u.unit FROM r JOIN u ON r.sku = u.product_sku_hash WHERE r.sku <> ''),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY i DESC) AS rn FROM k)
         WHERE rn <= 19),
dims AS (SELECT request_id, d, avg(unit[d]) AS x
         FROM last, range(1, 51) g(d) GROUP BY 1, 2),
ctx AS (SELECT request_id, list(x ORDER BY d) AS vec FROM dims GROUP BY 1),
sc AS (SELECT c.request_id, u.product_sku_hash,
         list_sum(list_transform(range(1, 51), lambda d: c.vec[d] * u.unit[d])) AS score FROM ctx c, u)
SELECT request_id, CAST(rank AS INTEGER) AS rank, product_sku_hash, score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, product_sku_hash) AS rank
  FROM sc) WHERE rank <= 10
"""

SESSION_CONTEXT_VECTORS_SQL = f"""
WITH u AS ({CATALOG_UNIT_VECTORS_SQL}),
r AS (SELECT request_id, trim(s) AS sku, i FROM rec_requests,
        unnest(string_split(CASE WHEN session IS NULL OR session = '' THEN NULL ELSE session END, ','))
        WITH ORDINALITY AS t(s, i)),
k AS (SELECT r.request_id, r.i, u.unit FROM r JOIN u ON r.sku = u.product_sku_hash WHERE r.sku <> ''),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY i DESC) AS rn FROM k)
         WHERE rn <= 19),
dims AS (SELECT request_id, d, avg(unit[d]) AS x, count(*) AS n FROM last, range(1, 51) g(d) GROUP BY 1, 2)
SELECT request_id, list(x ORDER BY d) AS vector, CAST(max(n) AS INTEGER) AS n_items FROM dims GROUP BY 1
"""

SIMILAR_ITEMS_SQL = f"""
WITH u AS ({CATALOG_UNIT_VECTORS_SQL}),
sc AS (SELECT a.product_sku_hash, b.product_sku_hash AS similar_sku_hash,
         list_sum(list_transform(range(1, 51), lambda d: a.unit[d] * b.unit[d])) AS score
       FROM u a JOIN u b ON a.product_sku_hash <> b.product_sku_hash)
SELECT product_sku_hash, CAST(rank AS INTEGER) AS rank, similar_sku_hash, score FROM (
  SELECT *, row_number() OVER (PARTITION BY product_sku_hash ORDER BY round(score, 9) DESC, similar_sku_hash) AS rank
  FROM sc) WHERE rank <= 10
"""
