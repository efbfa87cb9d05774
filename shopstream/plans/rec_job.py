"""Recommendation job: detail events → checks → item sequences → time split →
vocabulary → item vectors → top-10 and hit rate, plus request serving."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import baselines, embeddings, quality, rec_prep, recommend
from ..operators.next_item import score_item_chunks, window_vectors
from ..session import checkpoint_root, work_path
from ..sources.ingest import content_flattened
from ..sources.tables import read_table
from .steps import RunSteps

# Dimension and window of the item vectors that the sweep compares.
SWEEP_CONFIGS = ((24, 3), (24, 5), (48, 3), (48, 5))


def _browsing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "browsing_train")


def detail_events(spark: SparkSession, root: str, run_id: str | None = None,
                  on_failure: str = "warn") -> DataFrame:
    """Prepared detail events, written sorted by session and time under the
    run's folder and validated with the recommendation suite before use."""
    steps = RunSteps(spark, "recommendation", run_id or uuid.uuid4().hex[:12])
    details = steps.step("detail_events", lambda: rec_prep.detail_events(_browsing(spark, root)),
                         sort_by=["session_id_hash", "server_timestamp_epoch_ms"])
    quality.enforce(steps.record("detail_event_checks",
                                 quality.run_checks(details, quality.DETAIL_EVENT_SUITE)),
                    "detail_events", on_failure)
    return details


def detail_event_checks(spark: SparkSession, root: str, flow: str = "recommendation",
                        run_id: str | None = None, on_failure: str = "raise") -> DataFrame:
    """The recommendation suite's results, stored under flow, run id and table."""
    from .reports import store_check_results
    results = quality.run_checks(rec_prep.detail_events(_browsing(spark, root)), quality.DETAIL_EVENT_SUITE)
    stored = store_check_results(spark, results, flow, run_id or uuid.uuid4().hex[:12], "detail_events")
    quality.enforce(stored, "detail_events", on_failure)
    return stored


def item_sequences(spark: SparkSession, root: str) -> DataFrame:
    return rec_prep.item_sequences(rec_prep.detail_events(_browsing(spark, root)))


def training_sessions(spark: SparkSession, root: str) -> DataFrame:
    details = rec_prep.detail_events(_browsing(spark, root))
    return rec_prep.training_sessions(rec_prep.bounded_item_sequences(details))


def item_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return rec_prep.item_vocabulary(training_sessions(spark, root))


def corpus_stats(spark: SparkSession, root: str) -> DataFrame:
    from .intent_job import _labelled
    return rec_prep.corpus_stats(_labelled(spark, root), training_sessions(spark, root))


def leave_last_out(spark: SparkSession, root: str) -> DataFrame:
    training = training_sessions(spark, root)
    return rec_prep.leave_last_out(training, rec_prep.item_vocabulary(training))


def masked_eval_windows(spark: SparkSession, root: str) -> DataFrame:
    training = training_sessions(spark, root)
    return rec_prep.masked_eval_windows(training, rec_prep.item_vocabulary(training))


def rec_context_windows(spark: SparkSession, root: str, mask_id: int | None = None) -> DataFrame:
    return rec_prep.rec_context_windows(read_table(spark, root, "rec_requests"),
                                        item_vocabulary(spark, root), mask_id)


def masked_item_corpus(spark: SparkSession, root: str) -> DataFrame:
    return rec_prep.masked_item_corpus(training_sessions(spark, root))


def catalog_unit_vectors(spark: SparkSession, root: str) -> DataFrame:
    return recommend.catalog_unit_vectors(content_flattened(read_table(spark, root, "sku_to_content")))


def session_context_vectors(spark: SparkSession, root: str) -> DataFrame:
    return recommend.session_context_vectors(read_table(spark, root, "rec_requests"),
                                             catalog_unit_vectors(spark, root))


def recommend_top10(spark: SparkSession, root: str) -> DataFrame:
    units = catalog_unit_vectors(spark, root)
    vectors = recommend.session_context_vectors(read_table(spark, root, "rec_requests"), units)
    return recommend.recommend_top10(vectors, units)


def serve_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for every request: similarity where the request has known
    items, the seeded fallback otherwise; written as the ``recommendations`` table."""
    from .tables import materialize
    units = catalog_unit_vectors(spark, root)
    served = recommend.serve_recommendations(read_table(spark, root, "rec_requests"), units,
                                             item_vocabulary(spark, root))
    return materialize(served, "recommendations", "serving")


def fallback_recommendations(spark: SparkSession, root: str) -> DataFrame:
    requests = read_table(spark, root, "rec_requests")
    vectors = recommend.session_context_vectors(requests, catalog_unit_vectors(spark, root))
    return recommend.fallback_recommendations(requests, vectors, item_vocabulary(spark, root))


def hit_rate_at_10(spark: SparkSession, root: str) -> DataFrame:
    return recommend.hit_rate_at_k(training_sessions(spark, root), catalog_unit_vectors(spark, root))


def similar_items(spark: SparkSession, root: str) -> DataFrame:
    return recommend.similar_items(catalog_unit_vectors(spark, root))


def approx_similar_items(spark: SparkSession, root: str) -> DataFrame:
    return recommend.approx_similar_items(catalog_unit_vectors(spark, root))


def item_embeddings_train(spark: SparkSession, root: str) -> DataFrame:
    training = training_sessions(spark, root)
    return embeddings.train_item_vectors(training, rec_prep.item_vocabulary(training))


def rec_training_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole recommendation job for a fresh run id, reporting failed
    checks as warnings (detail rows without a SKU fail the not-null check).
    Use :func:`run_rec_job` to stop on failure."""
    return run_rec_job(spark, root, uuid.uuid4().hex[:12], on_failure="warn")


def run_rec_job(spark: SparkSession, root: str, run_id: str, on_failure: str = "raise") -> DataFrame:
    """Whole recommendation job with resumable steps under the run's folder.

    Vocabulary and vectors are saved as tables of the run and the hit rate is
    recorded with the run id; a rerun of the same run id resumes after the
    last finished step.
    """
    steps = RunSteps(spark, "recommendation", run_id)
    details = steps.step("detail_events", lambda: rec_prep.detail_events(_browsing(spark, root)),
                         sort_by=["session_id_hash", "server_timestamp_epoch_ms"])
    quality.enforce(steps.record("detail_event_checks",
                                 quality.run_checks(details, quality.DETAIL_EVENT_SUITE)),
                    "detail_events", on_failure)
    training = steps.step("training_sessions",
                          lambda: rec_prep.training_sessions(rec_prep.bounded_item_sequences(details)))
    vocab = steps.step("vocabulary", lambda: rec_prep.item_vocabulary(training))
    vectors = steps.step("vectors", lambda: embeddings.train_item_vectors(training, vocab))
    units = vectors.select("product_sku_hash", F.col("vector").alias("unit"))
    hr = recommend.hit_rate_at_k(training, units).first()
    counts = training.agg(F.count_if(F.col("split") == "train").alias("t"),
                          F.count_if(F.col("split") == "valid").alias("v")).first()
    summary = spark.createDataFrame(
        [(run_id, counts["t"], counts["v"], vocab.count(), hr["scored"], hr["hit_rate"])],
        "run_id string, train_sessions bigint, valid_sessions bigint, vocabulary bigint, "
        "scored bigint, hit_rate double")
    return steps.record("hit_rate", summary).drop("run_id")


def recommender_baselines(spark: SparkSession, root: str) -> DataFrame:
    training = training_sessions(spark, root)
    return baselines.recommender_baselines(training, rec_prep.item_vocabulary(training))


def item_model_sweep(spark: SparkSession, root: str, configs: tuple[tuple[int, int], ...] = SWEEP_CONFIGS,
                     run_id: str | None = None) -> DataFrame:
    """Trains item vectors for every (dimension, window) and keeps the best model.

    All trainings share one table of pair counts and run at the same time, so
    their stages fill the cluster together. Each setting's hit rate, the chosen
    vectors and the vocabulary are stored under the run id; a rerun of it resumes.
    """
    steps = RunSteps(spark, "item_model_sweep", run_id or uuid.uuid4().hex[:12])
    training = steps.step("training_sessions", lambda: training_sessions(spark, root))
    vocab = steps.step("vocabulary", lambda: rec_prep.item_vocabulary(training))
    widest = max(window for _, window in configs)
    pairs = steps.step("numbered_pairs", lambda: embeddings.numbered_pairs(
        embeddings.item_pairs(training.where(F.col("split") == "train"), widest), vocab, widest))

    @inheritable_thread_target(spark)
    def measure(config: tuple[int, int]) -> tuple:
        dimension, window = config
        vectors = steps.step(f"vectors-{dimension}-{window}",
                             lambda: embeddings.vectors_from_pairs(pairs, vocab, dimension, window))
        units = vectors.select("product_sku_hash", F.col("vector").alias("unit"))
        return (dimension, window, *recommend.hit_rate_at_k(training, units).first())

    with ThreadPoolExecutor(min(4, len(configs))) as threads:
        measured = [*threads.map(measure, configs)]
    best = min(measured, key=lambda row: (-row[-1], *row[:2]))
    embeddings.save_item_model(spark.read.parquet(steps.path(f"vectors-{best[0]}-{best[1]}/data")), vocab,
                               steps.path("model"))
    return steps.record("settings", spark.createDataFrame(
        [(*row, row == best) for row in measured],
        "dimension int, window int, sessions bigint, scored bigint, hits bigint, hit_rate double, chosen boolean"))


def saved_item_model(spark: SparkSession, root: str) -> DataFrame:
    """Learned vectors and vocabulary after a save and a reload in a new session."""
    training = training_sessions(spark, root)
    vocab = rec_prep.item_vocabulary(training)
    vectors = embeddings.train_item_vectors(training, vocab)
    path = work_path(spark, "models", "item_model", unique=True)
    embeddings.save_item_model(vectors, vocab, path)
    back_vectors, back_vocab = embeddings.load_item_model(spark.newSession(), path)
    return back_vocab.join(back_vectors, "product_sku_hash").select(
        "product_sku_hash", "id", "count", "vector")


def score_next_item_model(spark: SparkSession, root: str) -> DataFrame:
    """Rank vocabulary items at the mask position of each request window with a
    masked-item model (here the mean of the window's learned vectors)."""
    training = training_sessions(spark, root)
    vocab = rec_prep.item_vocabulary(training).cache()
    checkpoint_root(spark)
    items = embeddings.train_item_vectors(training, vocab).join(vocab, "product_sku_hash").checkpoint()
    windows = rec_prep.rec_context_windows(read_table(spark, root, "rec_requests"), vocab,
                                           mask_id=vocab.count() + 1)
    return score_item_chunks(window_vectors(windows, items, embeddings.DIMENSION), items)


FALLBACK_RECOMMENDATIONS_SQL = f"""
WITH v AS ({rec_prep.ITEM_VOCABULARY_SQL}), c AS ({recommend.SESSION_CONTEXT_VECTORS_SQL}),
n AS (SELECT count(*) AS size FROM v),
o AS (SELECT request_id, CAST(('0x' || substr(md5('0:' || request_id), 1, 8)) AS UBIGINT) % (SELECT size FROM n) AS off
      FROM rec_requests WHERE request_id NOT IN (SELECT request_id FROM c)),
j AS (SELECT request_id, off, j FROM o, range(0, 10) r(j) WHERE j < (SELECT size FROM n))
SELECT request_id, CAST(j + 1 AS INTEGER) AS rank, v.product_sku_hash
FROM j JOIN v ON v.id = ((j.off + j.j) % (SELECT size FROM n)) + 1
"""

HIT_RATE_AT_10_SQL = f"""
WITH t AS ({rec_prep.TRAINING_SESSIONS_SQL}), u AS ({recommend.CATALOG_UNIT_VECTORS_SQL}),
val AS (SELECT session_id_hash, items FROM t WHERE split = 'valid'),
e AS (SELECT session_id_hash, unnest(items[1:len(items) - 1]) AS sku,
        generate_subscripts(items[1:len(items) - 1], 1) AS i FROM val),
k AS (SELECT e.session_id_hash, e.i, u.unit FROM e JOIN u ON e.sku = u.product_sku_hash),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id_hash ORDER BY i DESC) AS rn FROM k)
         WHERE rn <= 19),
dims AS (SELECT session_id_hash, d, avg(unit[d]) AS x FROM last, range(1, 51) g(d) GROUP BY 1, 2),
ctx AS (SELECT session_id_hash, list(x ORDER BY d) AS vec FROM dims GROUP BY 1),
sc AS (SELECT c.session_id_hash, u.product_sku_hash,
         list_sum(list_transform(range(1, 51), lambda d: c.vec[d] * u.unit[d])) AS score FROM ctx c, u),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id_hash
          ORDER BY round(score, 9) DESC, product_sku_hash) AS rank FROM sc) WHERE rank <= 10),
hit AS (SELECT DISTINCT top.session_id_hash FROM top JOIN val ON top.session_id_hash = val.session_id_hash
        AND top.product_sku_hash = val.items[len(val.items)])
SELECT count(*) AS sessions, (SELECT count(*) FROM ctx) AS scored, (SELECT count(*) FROM hit) AS hits,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE (SELECT count(*) FROM hit) / count(*) END AS hit_rate
FROM val
"""

SERVE_RECOMMENDATIONS_SQL = f"""
SELECT request_id, rank, product_sku_hash, score, 'similarity' AS source FROM ({recommend.RECOMMEND_TOP10_SQL})
UNION ALL
SELECT request_id, rank, product_sku_hash, CAST(NULL AS DOUBLE) AS score, 'fallback' AS source
FROM ({FALLBACK_RECOMMENDATIONS_SQL})
"""
