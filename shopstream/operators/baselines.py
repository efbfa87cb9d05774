"""Simple recommenders that a learned model has to beat.

``popularity`` recommends the most viewed products to everyone. ``next_item`` is a
first-order Markov model: it recommends what most often came directly after the
last viewed product. Successors are counted once over all training sessions, and
each product keeps only its first ``k``, so a product that very many others follow
stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .rec_prep import ITEM_VOCABULARY_SQL, TRAINING_SESSIONS_SQL
from .recommend import TOP_K


def top_successors(training: DataFrame, k: int = TOP_K) -> DataFrame:
    """``cue`` and the up to ``k`` items that most often follow it in training sessions, best first."""
    earlier, later = F.slice("items", 1, F.size("items") - 1), F.slice("items", 2, F.size("items") - 1)
    counts = (training.where("split = 'train'")
              .select(F.explode(F.arrays_zip(earlier.alias("cue"), later.alias("item"))).alias("step"))
              .groupBy("step.cue", "step.item").agg(F.count(F.lit(1)).alias("n")))
    place = F.row_number().over(Window.partitionBy("cue").orderBy(F.col("n").desc(), "item"))
    return (counts.withColumn("place", place).where(F.col("place") <= k)
            .groupBy("cue").agg(F.array_sort(F.collect_list(F.struct("place", "item"))).alias("ranked"))
            .select("cue", F.col("ranked.item").alias("successors")))


def recommender_baselines(training: DataFrame, vocabulary: DataFrame, k: int = TOP_K) -> DataFrame:
    """Hit rate of both methods on the last item of the validation sessions.

    Returns method, sessions, hits, hit_rate, and distinct_items: how many products
    a method recommended to anyone. Popular products fill up short lists.
    """
    popular = [row[0] for row in vocabulary.where(F.col("id") <= k).orderBy("id").select("product_sku_hash").collect()]
    popular = F.array(*map(F.lit, popular)).cast("array<string>")
    valid = training.where("split = 'valid'").select(
        F.element_at("items", -1).alias("target"), F.element_at("items", -2).alias("cue"))
    followers = F.coalesce("successors", F.array().cast("array<string>"))
    filled = F.slice(F.concat(followers, F.array_except(popular, followers)), 1, k)
    lists = valid.join(top_successors(training, k), "cue", "left").select("target", F.explode(F.array(
        F.struct(F.lit("popularity").alias("method"), popular.alias("items")),
        F.struct(F.lit("next_item").alias("method"), filled.alias("items")))).alias("list")).select("target", "list.*")
    hits = lists.groupBy("method").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.array_contains("items", F.col("target"))).alias("hits"))
    spread = (lists.select("method", F.explode("items").alias("item"))
              .groupBy("method").agg(F.count_distinct("item").alias("distinct_items")))
    methods = training.sparkSession.createDataFrame([("popularity",), ("next_item",)], "method string")
    return (methods.join(hits, "method", "left").join(spread, "method", "left").na.fill(0)
            .select("method", "sessions", "hits",
                    F.when(F.col("sessions") > 0, F.col("hits") / F.col("sessions")).otherwise(0.0).alias("hit_rate"),
                    "distinct_items"))


# Reference SQL (DuckDB) over ``browsing_train``.
RECOMMENDER_BASELINES_SQL = f"""
WITH t AS ({TRAINING_SESSIONS_SQL}), v AS ({ITEM_VOCABULARY_SQL}),
p AS (SELECT coalesce(list(product_sku_hash ORDER BY id), []) AS popular FROM v WHERE id <= 10),
pairs AS (SELECT items[i] AS cue, items[i + 1] AS item FROM (
  SELECT items, unnest(range(1, len(items))) AS i FROM t WHERE split = 'train')),
ranked AS (SELECT cue, item, row_number() OVER (PARTITION BY cue ORDER BY count(*) DESC, item) AS place
           FROM pairs GROUP BY cue, item),
s AS (SELECT cue, list(item ORDER BY place) AS successors FROM ranked WHERE place <= 10 GROUP BY cue),
val AS (SELECT items[len(items)] AS target, coalesce(successors, []) AS successors, popular
        FROM t LEFT JOIN s ON s.cue = items[len(items) - 1], p WHERE split = 'valid'),
lists AS (
  SELECT 'popularity' AS method, target, popular AS rec FROM val
  UNION ALL
  SELECT 'next_item', target,
    (successors || list_filter(popular, lambda x: NOT list_contains(successors, x)))[1:10] FROM val)
SELECT method, count(*) AS sessions, count(*) FILTER (WHERE list_contains(rec, target)) AS hits,
  count(*) FILTER (WHERE list_contains(rec, target)) / count(*) AS hit_rate,
  (SELECT count(DISTINCT x) FROM (SELECT unnest(rec) AS x FROM lists l WHERE l.method = lists.method)) AS distinct_items
FROM lists GROUP BY method
"""
