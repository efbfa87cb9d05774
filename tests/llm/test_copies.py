import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shopstream.llm import exact_dedup, near_dedup, repeat_removal


def odd_texts(words):
    base = words(60)
    changed = base.split()
    changed[30] = "other"
    return [base, base, " ".join(changed), base.upper(), base.replace(" ", "\n\t"), None, "", " \n", None,
            "one two", "two one", "one two", words(40), words(30_000), words(200) + " " + base]


def expected_exact(texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    return {(i, min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}


def test_exact_copies_match_brute_force(documents, words):
    texts = odd_texts(words)
    got = exact_dedup.exact_groups(documents(texts)).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert {tuple(r) for r in got} == expected_exact(texts) and len(got) == len(texts)


def test_texts_with_equal_digests_are_told_apart(documents, words):
    texts = odd_texts(words)
    weak = exact_dedup.exact_groups(documents(texts), digest=lambda text: F.substring(F.sha2(text, 256), 1, 0))
    got = {tuple(r) for r in weak.select("doc_id", "keep_id", "group_size", "kept").collect()}
    assert got == expected_exact(texts)


def test_one_of_fully_repeated_rows_stays(documents):
    docs = documents(["same text"]).unionByName(documents(["same text"]))
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == 1


def test_rows_repeated_after_reading_are_copies(spark, documents, tmp_path):
    documents(["one", "two", "three"]).write.parquet(f"{tmp_path}/docs")
    read = spark.read.parquet(f"{tmp_path}/docs")
    repeated = read.withColumn("size", F.explode(F.array(F.lit(1).cast("long"), F.lit(2).cast("long"))))
    assert exact_dedup.drop_copies(repeated).count() == 3
    assert exact_dedup.drop_copies(read.where("doc_id > 0").select("doc_id", "text")).count() == 2
    assert {*exact_dedup.with_positions(read).inputFiles()} == {*read.inputFiles()}


def test_near_copies_match_brute_force(documents, words):
    texts = odd_texts(words)
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = [*range(len(texts))]
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = near_dedup.similar_groups(documents(texts)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (i, len(s), label[i], label[i] == i) for i, s in enumerate(sets)}
    assert near_dedup.drop_near_copies(documents(texts)).count() == len({*label})


def test_large_groups_of_near_copies_are_split_over_tasks(documents, words, monkeypatch):
    base = words(120).split()
    texts = [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in range(0, 120, 3)] + [words(50)]
    monkeypatch.setattr(near_dedup, "PART", 7)
    got = {r.doc_id: r.component_id for r in near_dedup.similar_groups(documents(texts)).collect()}
    assert got == {i: 0 for i in range(40)} | {40: 40}


def test_repeated_passages_match_brute_force(documents, words, monkeypatch):
    monkeypatch.setattr(repeat_removal, "BYTES_PER_RANGE", 20_000)
    passage, other = words(30), words(13)
    texts = [*odd_texts(words), f"{words(9)} {passage} {words(9)}", f"{passage} {words(20)} {passage}",
             f"{words(3)}  {other}", f"{other} {words(5)}", " ".join(other.split()[:12]), "la " * 50]
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        w = (text or "").encode().split()
        windows = [tuple(w[j:j + 13]) for j in range(len(w) - 12)]
        gone = {k for j, x in enumerate(windows) if seen.get(x, i) < i for k in range(j, j + 13)}
        for x in windows:
            seen.setdefault(x, i)
        expected[i] = (b" ".join(x for k, x in enumerate(w) if k not in gone).decode(), len(w), len(gone))
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in repeat_removal.remove_repeats(documents(texts)).collect()}
    assert got == expected and sum(n for _, _, n in got.values()) > 100


def test_empty_tables(documents):
    nothing = documents(["x"]).limit(0)
    assert exact_dedup.exact_groups(nothing).count() == 0
    assert near_dedup.similar_groups(nothing).count() == 0
    assert repeat_removal.remove_repeats(nothing).count() == 0


def test_digest_is_of_text_without_white_space(documents):
    row = exact_dedup.exact_groups(documents(["a b\x0bc"])).first()
    assert row.digest == hashlib.sha256(b"abc").hexdigest()


def test_rows_with_equal_or_null_ids_all_lose_what_another_run_has_earlier(words):
    passage = words(20)
    runs = [([1], [1]), ([2, 3], [5, 5]), ([4, 5], [None, None])]
    batches = [pa.RecordBatch.from_pydict({
        "key": pa.array(keys, pa.int64()), "doc_id": pa.array(ids, pa.int64()), "text": [passage] * len(keys),
        "hits": pa.array([[0]] * len(keys), pa.list_(pa.int32()))}) for keys, ids in runs]
    packs = pa.Table.from_batches(repeat_removal._packs(1, repeat_removal.WINDOW, True)(iter(batches)))
    found = repeat_removal._shared(1, True)(packs)
    assert {*repeat_removal._joined(found, "keys", np.int64).tolist()} == {2, 3, 4, 5}


def test_only_texts_that_share_a_band_are_compared(spark, documents, tmp_path):
    pairs = spark.createDataFrame([(3, 1), (4, 1)], "a long, b long")
    texts = documents([f"text {i}" for i in range(9)]).select("doc_id", "text")
    kept = near_dedup._texts_of_pairs(pairs, texts, f"{tmp_path}/near")
    assert sorted(map(tuple, kept.collect())) == [(i, f"text {i}") for i in (1, 3, 4)]
