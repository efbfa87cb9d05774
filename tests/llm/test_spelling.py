import random
from collections import Counter

import pytest

from shopstream.llm import spelling


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(words):
    n = {word: count for word, count in Counter(words).items() if len(word) >= 7 and count >= 2}
    near = {word: [other for other in n if one_edit(word, other)] for word in n}
    best = {word: min(others, key=lambda o: (-n[o], o)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if n[other] >= 10 * n[word]}

    def root(word):
        return root(form[word]) if word in form else word
    return {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


@pytest.mark.parametrize("max_list", [50_000, 3])
def test_forms_equal_a_comparison_of_all_pairs(spark, max_list):
    draw = random.Random(11)
    words = []
    for length in (7, 8, 8, 9, 12):
        base = "".join(draw.choices("abñ", k=length))
        for _ in range(60):
            word = list(base)
            for _ in range(draw.randrange(4)):
                at = draw.randrange(len(word))
                word[at:at + draw.randrange(2)] = draw.choices("abñ", k=draw.randrange(2))
            words += ["".join(word)] * draw.choice([1, 2, 3, 25, 300])
    table = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n long, form string")
    got = spelling.group_spellings(table, max_list=max_list).collect()
    assert len(got) == len({row.word for row in got})
    assert {tuple(row) for row in got} == expected(words)


def test_lists_longer_than_a_batch(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_ROWS", 50)
    draw = random.Random(3)
    words = sorted({"".join(draw.choices("abc", k=draw.choice([7, 8]))) for _ in range(900)})
    batches = [(w, size) for w in words for size in (7,)]
    import pyarrow as pa
    rows = pa.table({"backwards": pa.array([0] * len(batches), pa.int32()),
                     "size": pa.array([s for _, s in batches], pa.int32()),
                     "text": [w for w, _ in batches], "n": pa.array([2] * len(batches), pa.int64())})
    got = Counter()
    for batch in spelling._scan_lists(iter(rows.to_batches(max_chunksize=20))):
        got.update(dict(zip(batch["word"].to_pylist(), batch["n_near"].to_pylist(), strict=True)))
    want = Counter({w: sum(w[:3] == o[:3] and min(len(w), len(o)) == 7 and one_edit(w, o) for o in words)
                    for w in words})
    assert got == +want


def test_words_of_odd_texts(documents):
    docs = documents(["Straßen STRASSEN Éclairs×x éclairs straSSen 1234567", None, "", "strassen éclair"])
    got = {row.word: row.n for row in spelling.count_words(spelling.letter_runs(docs), min_count=1).collect()}
    assert got == {"straßen": 1, "strassen": 3, "Éclairs×x": 1, "éclairs": 1}
    assert spelling.spelling_variants(documents(["short words"])).count() == 0
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
    long_word = "ab" * 20_000
    rows = {row.word[-3:]: row for row in spelling.spelling_variants(documents([long_word] * 20 + [long_word[1:] + "x"] * 2
                                                                              + [long_word + "c"] * 2)).collect()}
    assert rows["abc"].form == long_word and rows["bab"].n_near == 1 and rows["abx"].form is None
