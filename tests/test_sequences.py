import hashlib

from pyspark.sql import functions as F

from shopstream.operators import encoding, intent_prep, rec_prep
from shopstream.operators.ranking import first_rows, with_global_rank
from shopstream.sources.tables import read_table


def test_action_sequences_match_plain_python(spark, sf001):
    browsing = read_table(spark, sf001, "browsing_train")
    got = {r.session_id_hash: list(r.tokens) for r in intent_prep.action_sequences(browsing).collect()}
    rows = [r for r in browsing.collect() if r.session_id_hash is not None]
    want = {}
    key = lambda r: (r.server_timestamp_epoch_ms, r.event_type or "", r.product_action is not None,
                     r.product_action or "")
    for r in sorted(rows, key=key):
        tok = r.product_action if r.product_action not in (None, "") else (
            "view" if r.event_type == "pageview" else None)
        if tok is not None:
            want.setdefault(r.session_id_hash, []).append(tok)
    assert got == want


def test_training_split_sizes(spark):
    rows = [(f"s{i:02d}", 1000 + i // 2, ["a", "b", "c"], 3) for i in range(21)]
    rows.append(("short", 1, ["a", "b"], 2))
    rows.append(("long", 1, ["a"] * 21, 21))
    rows.append(("edge", 1, ["a"] * 20, 20))
    seqs = spark.createDataFrame(rows, "session_id_hash string, start_time bigint, items array<string>, n_items int")
    split = {r.session_id_hash: r.split for r in rec_prep.training_sessions(seqs).collect()}
    assert "short" not in split and "long" not in split
    assert sum(v == "train" for v in split.values()) == int(22 * 0.95)
    assert split["s21" if "s21" in split else "s20"] == "valid" and split["edge"] == "train"


def test_global_rank_is_exact_and_partition_independent(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k")).repartition(13)
    ranked = with_global_rank(df, [F.col("k").desc()], "r").collect()
    assert sorted((r.r, r.k) for r in ranked) == [(i + 1, 4999 - i) for i in range(5000)]
    head = first_rows(df, [F.col("k")], 17, probe="k").collect()
    assert sorted(r.k for r in head) == list(range(17))


def test_vocabulary_ids_follow_falling_count(spark):
    train = spark.createDataFrame([("s1", ["a", "b", "b", "c"], "train"), ("s2", ["b", "a", "c"], "train"),
                                   ("s3", ["a", "c", "d"], "train"), ("s4", ["d", "d", "d"], "valid")],
                                  "session_id_hash string, items array<string>, split string")
    vocab = {r.product_sku_hash: (r["count"], r.id) for r in rec_prep.item_vocabulary(train).collect()}
    assert vocab == {"a": (3, 1), "b": (3, 2), "c": (3, 3)}


def test_context_windows(spark):
    vocab = spark.createDataFrame([(f"k{i}", i, 5) for i in range(1, 31)],
                                  "product_sku_hash string, id int, count bigint")
    req = spark.createDataFrame([(1, "k3,unknown, k3,k7,"), (2, ",".join(f"k{i}" for i in range(1, 26))),
                                 (3, None)], "request_id bigint, session string")
    plain = {r.request_id: list(r.window) for r in rec_prep.rec_context_windows(req, vocab).collect()}
    assert plain[1] == [3, 3, 7] + [0] * 17
    assert plain[3] == [0] * 20
    with_unknown = {r.request_id: list(r.window)
                    for r in rec_prep.rec_context_windows(req, vocab, unknown_id=31).collect()}
    assert with_unknown[1] == [3, 31, 3, 7] + [0] * 16
    assert with_unknown[3] == [0] * 20
    masked = {r.request_id: (list(r.window), r.n_context)
              for r in rec_prep.rec_context_windows(req, vocab, mask_id=99).collect()}
    assert masked[2] == (list(range(7, 26)) + [99], 25)


def test_padded_one_hot_and_shapes(spark):
    lab = spark.createDataFrame([("a", 1, [0, 2, 1]), ("b", 0, [0, 2, 3, 6, 1])],
                                "session_id_hash string, label int, tokens array<int>")
    out = {r.session_id_hash: r for r in intent_prep.padded_one_hot(lab).collect()}
    assert list(out["a"].padded) == [0, 2, 1, 7, 7]
    assert [list(v) for v in out["a"].one_hot][3] == [0] * 7
    assert list(out["a"].mask) == [1, 1, 1, 0, 0]
    shapes = intent_prep.intent_tensor_shapes(intent_prep.padded_one_hot(lab)).first()
    assert (shapes.sessions, shapes.padded_length, shapes.all_equal_length,
            shapes.purchase_in_positive) == (2, 5, True, 0)


def test_request_encoding_local_and_remote(spark):
    req = spark.createDataFrame([(1, "add,bogus"), (2, None), (3, "start,view,end")],
                                "request_id bigint, session string")
    local = {r.request_id: r for r in encoding.intent_request_encoding(req).collect()}
    hot = [list(v) for v in local[1].one_hot]
    assert hot == [[1, 0, 0, 0, 0, 0, 0], [0, 0, 1, 0, 0, 0, 0], [0] * 7, [0, 1, 0, 0, 0, 0, 0]]
    assert (local[1].unknown, local[2].n_steps, local[3].n_steps) == (1, 2, 3)
    remote = {r.request_id: r.n_steps for r in encoding.intent_request_encoding(req, "remote").collect()}
    assert remote == {1: 2, 2: 0, 3: 3}


def test_query_tokens(spark):
    q = spark.createDataFrame([(1, [("pageview", None), ("event_product", "add"), ("search", None),
                                    ("pageview", ""), (None, "detail"), ("event_product", "click")]),
                               (2, [])], "query_id bigint, query array<struct<event_type:string,product_action:string>>")
    got = {r.query_id: (list(r.tokens), list(r.ids)) for r in encoding.intent_query_tokens(q).collect()}
    assert got[1] == (["view", "add", "view", "detail", "click"], [0, 6, 2, 6, 5, 1])
    assert got[2] == ([], [0, 1])


def test_masked_corpus_is_repeatable(spark):
    train = spark.createDataFrame([("s1", ["a", "b", "c", "d"], "train")],
                                  "session_id_hash string, items array<string>, split string")
    rows = rec_prep.masked_item_corpus(train, copies=2, probability=0.5).orderBy("copy").collect()
    for r in rows:
        words = r.text.split(" ")
        expect = ["[MASK]" if int(hashlib.md5(f"0:s1:{r.copy}:{i + 1}".encode()).hexdigest()[:8], 16) / 2 ** 32 < 0.5
                  else w for i, w in enumerate(["a", "b", "c", "d"])]
        assert words == expect and r.target == "a b c d" and r.n_masked == expect.count("[MASK]")


def test_random_split_hash(spark):
    df = spark.createDataFrame([(f"s{i}",) for i in range(200)], "session_id_hash string")
    got = {r.session_id_hash: r.split for r in intent_prep.random_split(df).collect()}
    for k, v in got.items():
        h = int(hashlib.md5(f"0:{k}".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert v == ("test" if h < 0.25 else "train")


def test_positions_split_a_hot_group_across_partitions(spark):
    from shopstream.operators.ranking import with_position_in_group
    hot = [("hot", i % 97, i) for i in range(3000)]
    rest = [(f"s{i % 40}", i % 7, i) for i in range(1000)]
    df = spark.createDataFrame(hot + rest, "g string, t int, id int").repartition(9)
    got = with_position_in_group(df, "g", [F.col("t"), F.col("id")]).collect()
    want = {}
    for g, t, i in sorted(hot + rest, key=lambda r: (r[0], r[1], r[2])):
        want[(g, i)] = len([1 for k in want if k[0] == g]) + 1
    assert {(r.g, r.id): r.position for r in got} == want
