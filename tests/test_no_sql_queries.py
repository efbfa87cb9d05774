"""Queries without reference SQL: round trips, brute force and model laws."""

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from shopstream.operators import analytics, warehouse as wh
from shopstream.plans import intent_job, rec_job
from shopstream.sources import ingest
from shopstream.sources.tables import read_table
from tests.conftest import rows_of_spark


def test_raw_load_round_trips_through_flattening(spark, odd):
    browsing = read_table(spark, odd, "browsing_train")
    flat = wh.browsing_flattened(ingest.warehouse_raw_load(browsing))
    got = flat.select("session_id_hash", "event_type", "product_action", "product_sku_hash",
                      F.unix_millis("server_timestamp").alias("server_timestamp_epoch_ms"), "hashed_url")
    assert rows_of_spark(got) == rows_of_spark(browsing)


def _plain_vector(text):
    if text is None:
        return []
    body = text.strip("[] ")
    if body == "":
        return []
    return [float("nan") if p.strip() == "" else float(p.strip()) for p in body.split(",")]


def _plain_list(text):
    if text is None or text.strip("[] ") == "":
        return []
    return [p.strip(" '") for p in text.strip("[] ").split(",")]


def test_search_query_stats_match_plain_python(spark, odd):
    search = read_table(spark, odd, "search_train")
    catalog = read_table(spark, odd, "sku_to_content")
    listed = {r.product_sku_hash for r in catalog.collect()}
    want = {}
    for r in search.collect():
        v = np.array(_plain_vector(r.query_vector), dtype="<f8")
        v = np.where(np.isnan(v), np.frombuffer(bytes.fromhex("000000000000f87f"), "<f8")[0], v)
        key = hashlib.sha256(v.astype("<f8").tobytes()).hexdigest()
        res = _plain_list(r.product_skus_hash)
        w = want.setdefault(key, [0, set(), 0, 0, 0])
        w[0] += 1
        if r.session_id_hash is not None:
            w[1].add(r.session_id_hash)
        w[2] += len(res)
        w[3] += sum(1 for s in res if s in listed)
        w[4] += 1 if not res else 0
    got = {r.query_string: [r.searches, r.sessions, r.results, r.in_catalog, r.empty_searches]
           for r in analytics.search_query_stats(search, catalog).collect()}
    assert got == {k: [v[0], len(v[1]), v[2], v[3], v[4]] for k, v in want.items()}


def test_intent_classifier_beats_constant_baselines(spark, sf001):
    scored = intent_job.train_intent(spark, sf001).collect()
    split = intent_job.random_split(spark, sf001)
    share = split.where(F.col("split") == "train").agg(F.avg("label")).first()[0]
    eps = 1e-7

    def loss(p, y):
        p = min(max(p, eps), 1 - eps)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model_loss = sum(loss(r.probability, r.label) for r in scored) / len(scored)
    base_loss = sum(loss(share, r.label) for r in scored) / len(scored)
    positives = sum(r.label for r in scored) / len(scored)
    accuracy = sum(r.predicted == r.label for r in scored) / len(scored)
    assert model_loss < base_loss
    assert accuracy >= max(positives, 1 - positives)
    assert all((r.predicted == 1) == (r.probability > 0.5) for r in scored)


def test_item_vectors_follow_categories_and_hit_rate_beats_chance(spark, sf001):
    vectors = rec_job.item_embeddings_train(spark, sf001)
    cats = (read_table(spark, sf001, "sku_to_content").where(F.col("category_hash").isNotNull())
            .select("product_sku_hash", "category_hash").distinct())
    rows = vectors.join(cats, "product_sku_hash").collect()
    mat = np.array([r.vector for r in rows])
    same = np.array([[a.category_hash == b.category_hash for b in rows] for a in rows])
    sims = mat @ mat.T
    upper = np.triu_indices(len(rows), 1)
    assert sims[upper][same[upper]].mean() - sims[upper][~same[upper]].mean() >= 0.05
    summary = rec_job.rec_training_job(spark, sf001).first()
    assert summary.hit_rate > 10 / summary.vocabulary
