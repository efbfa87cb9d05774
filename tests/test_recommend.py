import math

import numpy as np
from pyspark.sql import functions as F

from shopstream.operators import recommend
from shopstream.operators.knn import top_k_by_dot


def units(spark, rows):
    df = spark.createDataFrame(rows, "product_sku_hash string, item_vector array<double>")
    return recommend.catalog_unit_vectors(df)


def test_scores_of_the_worked_example(spark):
    u = units(spark, [("a", [2.0, 0.0]), ("b", [0.0, 3.0]), ("c", [1.0, 1.0])])
    req = spark.createDataFrame([(1, "a,b")], "request_id bigint, session string")
    vec = recommend.session_context_vectors(req, u)
    top = recommend.recommend_top10(vec, u).orderBy("rank").collect()
    assert [r.product_sku_hash for r in top] == ["c", "a", "b"]
    assert math.isclose(top[0].score, 1 / math.sqrt(2)) and math.isclose(top[1].score, 0.5)


import pytest


@pytest.mark.parametrize("block_items", [128, 100000])
def test_blocked_top_k_equals_brute_force(spark, block_items):
    rng = np.random.default_rng(3)
    items = [(f"i{j:04d}", [float(x) for x in np.round(rng.normal(size=4), 1)]) for j in range(900)]
    queries = [(q, [float(x) for x in rng.normal(size=4)]) for q in range(300)]
    it = spark.createDataFrame(items, "product_sku_hash string, unit array<double>")
    qs = spark.createDataFrame(queries, "request_id bigint, vector array<double>")
    got = top_k_by_dot(qs, it, 5, block_queries=64, block_items=block_items).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r.request_id, []).append((r.rank, r.product_sku_hash))
    imat = np.array([v for _, v in items])
    for q, v in queries:
        s = np.round(imat @ np.array(v), 9)
        want = sorted(range(len(items)), key=lambda j: (-s[j], items[j][0]))[:5]
        assert [k for _, k in sorted(by_q[q])] == [items[j][0] for j in want]
    assert len(by_q) == len(queries)


def test_top_k_of_more_items_than_are_multiplied_at_once(spark):
    rng = np.random.default_rng(5)
    imat, qmat = rng.integers(-2, 3, size=(9000, 3)).astype(float), rng.integers(-2, 3, size=(40, 3)).astype(float)
    it = spark.createDataFrame([(f"i{j:04d}", row.tolist()) for j, row in enumerate(imat)],
                               "product_sku_hash string, unit array<double>")
    qs = spark.createDataFrame([(q, row.tolist()) for q, row in enumerate(qmat)],
                               "request_id bigint, vector array<double>")
    got = top_k_by_dot(qs, it, 7, block_items=9000).orderBy("request_id", "rank").collect()
    want = np.argsort(-(qmat @ imat.T), axis=1, kind="stable")[:, :7]
    assert [(r.request_id, r.product_sku_hash) for r in got] == [
        (q, f"i{j:04d}") for q, row in enumerate(want) for j in row]


def test_search_copies_few_rows_of_large_tables():
    from shopstream.operators import knn
    queries, items = 150_000, 750_000
    blocks, shards = knn._block_counts(queries, items, *knn._block_rows(48, 48), parallelism=12)
    assert blocks * shards >= 12
    assert items * blocks + queries * shards < 8 * (items + queries)


def test_similar_items_never_lists_itself(spark):
    u = units(spark, [(f"k{i}", [1.0, float(i % 3)]) for i in range(15)])
    sim = recommend.similar_items(u).collect()
    assert all(r.product_sku_hash != r.similar_sku_hash for r in sim)
    assert len(sim) == 15 * 10


def test_unit_vectors_pick_common_length_and_smallest(spark):
    u = units(spark, [("a", [3.0, 4.0]), ("a", [1.0, 0.0]), ("b", [0.0, 0.0]), ("c", [1.0, float("nan")]),
                      ("d", [1.0, 2.0, 3.0]), ("e", [])])
    got = {r.product_sku_hash: (list(r.unit), r.norm) for r in u.collect()}
    assert got == {"a": ([1.0, 0.0], 1.0), "b": ([0.0, 0.0], 0.0)}


def test_hit_rate_counts_every_validation_session(spark):
    u = units(spark, [("a", [1.0, 0.0]), ("b", [0.9, 0.1]), ("c", [0.0, 1.0])])
    training = spark.createDataFrame(
        [("h1", ["a", "a"], "valid"), ("h2", ["c", "c"], "valid"), ("m", ["a", "c"], "valid"),
         ("u", ["zz", "a"], "valid"), ("t", ["a", "b"], "train")],
        "session_id_hash string, items array<string>, split string")
    row = recommend.hit_rate_at_k(training, u, k=1).first()
    assert (row.sessions, row.scored, row.hits) == (4, 3, 2) and row.hit_rate == 0.5


def test_fallback_offsets(spark):
    import hashlib
    vocab = spark.createDataFrame([(f"k{i}", i, 3) for i in range(1, 13)],
                                  "product_sku_hash string, id int, count bigint")
    req = spark.createDataFrame([(5, "nothing")], "request_id bigint, session string")
    vec = spark.createDataFrame([], "request_id bigint, vector array<double>, n_items int")
    got = [r.product_sku_hash for r in
           recommend.fallback_recommendations(req, vec, vocab).orderBy("rank").collect()]
    o = int(hashlib.md5(b"0:5").hexdigest()[:8], 16) % 12
    assert got == [f"k{(o + j) % 12 + 1}" for j in range(10)]


def recall_of_similar_items(u):
    exact = {}
    for r in recommend.similar_items(u).collect():
        exact.setdefault(r.product_sku_hash, set()).add(r.similar_sku_hash)
    approx = {}
    for r in recommend.approx_similar_items(u).collect():
        approx.setdefault(r.product_sku_hash, set()).add(r.similar_sku_hash)
        assert r.product_sku_hash != r.similar_sku_hash
    return sum(len(exact[k] & approx.get(k, set())) / len(exact[k]) for k in exact) / len(exact)


def test_approximate_similar_items_recall(spark):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(6, 8))
    rows = [(f"k{i:03d}", [float(x) for x in centers[i % 6] + 0.3 * rng.normal(size=8)]) for i in range(240)]
    assert recall_of_similar_items(units(spark, rows)) >= 0.9


def test_approximate_similar_items_recall_where_neighbours_lie_in_many_cells(spark):
    rng = np.random.default_rng(6)
    rows = [(f"k{i:04d}", [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(2500, 16)))]
    assert recall_of_similar_items(units(spark, rows)) >= 0.9


def test_masked_item_scorer_ranks_by_model_scores(spark):
    from shopstream.operators.next_item import score_windows
    vocab = spark.createDataFrame([(f"k{i}", i, 3) for i in range(1, 16)],
                                  "product_sku_hash string, id int, count bigint")
    windows = spark.createDataFrame([(1, [3, 5] + [16] + [0] * 17), (2, [0] * 20)],
                                    "request_id bigint, window array<int>")
    weights = np.linspace(0.0, 1.0, 17)

    def make_predict():
        def predict(w):
            # A fixed scorer for the test: item i scores weights[i] plus the window's first id.
            return weights[None, :] + w[:, :1]
        return predict

    got = score_windows(windows, make_predict, vocab, k=5).orderBy("request_id", "rank").collect()
    first = [r.product_sku_hash for r in got if r.request_id == 1]
    assert first == ["UNK", "k15", "k14", "k13", "k12"]
    assert [r.rank for r in got if r.request_id == 2] == [1, 2, 3, 4, 5]


def test_windows_are_scored_against_chunks_of_items(spark):
    from shopstream.operators.next_item import score_item_chunks, window_vectors
    vectors = np.random.default_rng(4).normal(size=(300, 6))
    items = spark.createDataFrame([(i + 1, f"k{i + 1}", [float(x) for x in v]) for i, v in enumerate(vectors)],
                                  "id int, product_sku_hash string, vector array<double>")
    windows = spark.createDataFrame([(1, [3, 5, 3, 301] + [0] * 16), (2, [301] + [0] * 19)],
                                    "request_id bigint, window array<int>")
    inputs = window_vectors(windows, items, 6)

    def ranked(make_score=None):
        rows = score_item_chunks(inputs, items, make_score, k=5, block_items=40).orderBy("request_id", "rank").collect()
        return [[r.product_sku_hash for r in rows if r.request_id == i] for i in (1, 2)]

    mean = vectors[[2, 4, 2]].mean(axis=0)
    assert ranked() == [[f"k{i + 1}" for i in np.argsort(-(vectors @ mean))[:5]], [f"k{i}" for i in range(1, 6)]]

    def make_distance():
        return lambda w, v: -((w[:, None] - v[None]) ** 2).sum(axis=2)

    nearest = np.argsort(((vectors - mean) ** 2).sum(axis=1))[:5]
    assert ranked(make_distance)[0] == [f"k{i + 1}" for i in nearest]


def test_item_vectors_do_not_depend_on_how_sessions_are_spread(spark):
    from shopstream.operators import embeddings, rec_prep
    draw = np.random.default_rng(7)
    rows = [("train", [f"k{g}{i}" for i in draw.integers(0, 8, 6)]) for g in draw.integers(0, 4, 200)]
    sessions = spark.createDataFrame(rows, "split string, items array<string>")
    expected = {}
    for _, items in rows:
        for i, x in enumerate(items):
            for y in items[max(i - 2, 0):i] + items[i + 1:i + 3]:
                if x != y:
                    expected[x, y] = expected.get((x, y), 0) + 1
    assert {(r.item, r.near): r.n for r in embeddings.item_pairs(sessions, 2).groupBy("item", "near").agg(
        F.sum("n").alias("n")).collect()} == expected
    vocabulary = rec_prep.item_vocabulary(sessions).cache()
    one, many = ({r.product_sku_hash: np.array(r.vector) for r in
                  embeddings.train_item_vectors(sessions.repartition(n), vocabulary).collect()} for n in (1, 7))
    assert len(one) == 32 and all(one[k] @ many[k] > 0.999 for k in one)
    near = np.mean([one["k00"] @ one[f"k0{i}"] for i in range(1, 8)])
    assert near > np.mean([one["k00"] @ one[f"k1{i}"] for i in range(8)]) + 0.05


def test_factors_are_copied_no_more_often_when_pairs_grow():
    from shopstream.operators.embeddings import factor_blocks
    assert [factor_blocks(n) for n in (0, 1, 400_000, 4_000_000, 24_000_000)] == [0, 1, 2, 2, 2]


def test_one_table_of_pairs_serves_every_window(spark):
    from shopstream.operators import embeddings
    sessions = spark.createDataFrame([(["a", "b", "x", "a"],), (["a", "c", "b"],)], "items array<string>")
    vocabulary = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "product_sku_hash string, id int")
    pairs = embeddings.numbered_pairs(embeddings.item_pairs(sessions, 3), vocabulary, 3)
    assert {(r.item_id, r.near_id): r.within for r in pairs.collect() if r.item_id < r.near_id} == {
        (1, 2): [1, 3, 3], (1, 3): [1, 1, 1], (2, 3): [1, 1, 1]}
