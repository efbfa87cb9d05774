"""Spelling variants: words one edit apart, and the common form each one stands for.

Two words one edit apart share their first or their last half. So every word goes
to the words with the same half, which lie there as one sorted list (for last
halves, of the words written backwards). Each word is compared with its list by
edit distance: a row of the edit matrix belongs to a beginning, so neighbours in
the list share the rows of their common beginning, and where a row leaves no way
to stay within one edit, the whole range of words with that beginning is skipped.
Only the two diagonals that a single edit can reach are kept.

A list of more than ``MAX_LIST`` words is dealt again, by the word without one
character, which leaves lists no longer than the alphabet allows.

Defined results: letters are A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-
cased; null texts have no words. Of equally frequent forms the first in code-point
order counts. An empty table gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, work_path

MIN_LENGTH = 7
MIN_COUNT = 2
FORM_RATIO = 10
MAX_LIST = 50_000
_ROWS = 50_000
_STATES = 500_000
_NEAR = "word string, n_near long, form string, form_n long"


def letter_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least ``min_length`` letters in the texts."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return (docs.select("doc_id", F.explode(runs).alias("run"))
            .select("doc_id", F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word")))


def count_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """How often each ``word`` of some length occurs, without the rare ones: ``word``, ``n``."""
    return (words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def _next_edges(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the increasing ``rows`` lie in each range, as (number of the range, index in ``rows``)."""
    first, last = np.searchsorted(rows, low), np.searchsorted(rows, high)
    count = last - first
    owner = np.repeat(np.arange(len(low)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)


def _one_edit(chars: np.ndarray, shared: np.ndarray, low: np.ndarray, high: np.ndarray,
              query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) one edit apart, for queries one character shorter than ``chars`` is wide.

    ``shared`` is the length of the beginning that a row shares with the one
    before; ``low`` and ``high`` bound each query's list.
    """
    size = chars.shape[1] - 1
    half = size // 2
    same, longer = np.zeros(len(query), np.uint8), np.ones(len(query), np.uint8)
    for at in range(half, size + 1):
        edges = np.flatnonzero(shared <= at)
        owner, child = _next_edges(edges, low, high)
        low, high = edges[child], np.append(edges, len(chars))[child + 1]
        query, same, longer = query[owner], same[owner], longer[owner]
        char = chars[low, at]
        if at == size:
            ended = char == 0
            last = np.minimum(same + 1, longer + (chars[query, at - 1] != char))
            found = np.where(ended, same, last) == 1
            return query[found], low[found]
        longer = np.minimum(same + 1, longer + (chars[query, at - 1] != char))
        same = same + (chars[query, at] != char)
        within = np.minimum(same, longer) <= 1
        query, low, high = query[within], low[within], high[within]
        same, longer = same[within], longer[within]
    return query, low


def near_in_lists(words: np.ndarray, n: np.ndarray, size: int, backwards: bool) -> pa.RecordBatch | None:
    """How many near words each word has in its list, and the most frequent of them.

    ``words`` is sorted and has words of ``size`` characters and of one more;
    those with the same first half form a list.
    """
    chars = words.astype(f"<U{size + 1}").view(np.uint32).reshape(-1, size + 1)
    shared = np.append(-1, (chars[1:] != chars[:-1]).argmax(axis=1))
    shared[shared < size // 2] = -1
    starts = np.flatnonzero(shared < 0)
    members = np.diff(np.append(starts, len(words)))
    low = np.repeat(starts, members)
    queries = np.flatnonzero((chars[:, size] == 0) & (np.repeat(members, members) > 1))
    load = np.cumsum(np.repeat(members, members)[queries]) // _STATES
    pairs = [_one_edit(chars, shared, low[part], low[part] + np.repeat(members, members)[part], part)
             for part in np.split(queries, np.flatnonzero(np.diff(load)) + 1) if len(part)]
    if not pairs:
        return None
    query, other = (np.concatenate(side) for side in zip(*pairs, strict=True))
    extra = (chars[other, size] != 0).astype(int)
    rank = np.arange(len(words))
    if backwards:  # pairs that also share their first half are found there
        half_too = np.ones(len(query), bool)
        for k in range(1, size // 2 + 1):
            half_too &= chars[query, size - k] == chars[other, size + extra - k]
        query, other, extra = query[~half_too], other[~half_too], extra[~half_too]
        words = np.array([word[::-1] for word in words.tolist()])
        rank[np.argsort(words, kind="stable")] = np.arange(len(words))
    word = np.concatenate([query, other[extra == 1]])
    near = np.concatenate([other, query[extra == 1]])
    order = np.lexsort((rank[near], -n[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else word
    return pa.RecordBatch.from_pydict({
        "word": pa.array(words[word[first]].tolist(), pa.string()), "n_near": np.diff(np.append(first, len(word))),
        "form": pa.array(words[near[first]].tolist(), pa.string()), "form_n": n[near[first]]})


def _kinds(rows: pa.Table) -> np.ndarray:
    """Bounds of the runs of rows that agree in ``size`` and ``backwards``."""
    kind = rows.column("size").to_numpy() * 2 + rows.column("backwards").to_numpy()
    return np.concatenate([[0], np.flatnonzero(np.diff(kind)) + 1, [len(kind)]])


def _start_of_last_list(rows: pa.Table) -> int:
    first = int(_kinds(rows)[-2])
    words = np.array(rows.column("text")[first:].to_pylist())
    return first + int(np.searchsorted(words, words[-1][:rows.column("size")[-1].as_py() // 2]))


def _compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Near words in whole lists."""
    bounds = _kinds(rows) if len(rows) else []
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        part = rows.slice(first, last - first)
        near = near_in_lists(np.array(part.column("text").to_pylist()), part.column("n").to_numpy(),
                             part.column("size")[0].as_py(), bool(part.column("backwards")[0].as_py()))
        if near is not None:
            yield near


def _scan_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares sorted lists, as many at a time as come to ``_ROWS`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= _ROWS:
            rows = pa.Table.from_batches(held)
            cut = _start_of_last_list(rows)  # it may go on in the next batch
            yield from _compare(rows.slice(0, cut))
            held = rows.slice(cut).combine_chunks().to_batches()
    if held:
        yield from _compare(pa.Table.from_batches(held))


def _without(word: Column, at: Column, put: str = "") -> Column:
    return F.concat(F.substring(word, F.lit(1), at), F.lit(put), F.substring(word, at + 2, F.length(word)))


def near_by_missing_character(rows: DataFrame) -> DataFrame:
    """Near words among those that are equal but for one character, without comparing pairs.

    ``rows`` has ``word``, ``n``, ``size`` and ``backwards``. Words that are equal with
    one place blanked out are near one another; a word is near those that it equals
    once they lose a character.
    """
    word, half = F.col("word"), F.floor(F.col("size") / 2).cast("int")
    extra = F.length("word") > F.col("size")
    places = F.when(F.col("backwards") == 1, F.sequence(F.lit(0), half - 1)).otherwise(
        F.sequence(half, F.length("word") - 1))
    blanked = F.transform(places, lambda i: F.struct(
        _without(word, i, "\0").alias("rest"), F.lit(False).alias("shorter")))
    ends_run = F.filter(places, lambda i: F.substring(word, i + 1, F.lit(1)) != F.substring(word, i + 2, F.lit(1)))
    dropped = F.transform(ends_run, lambda i: F.struct(
        _without(word, i).alias("rest"), F.lit(False).alias("shorter")))
    itself = F.array(F.struct(word.alias("rest"), F.lit(True).alias("shorter")))
    keyed = rows.select("word", "n", "size", "backwards",
                        F.explode(F.when(extra, dropped).otherwise(F.concat(blanked, itself))).alias("key"))
    member = F.struct((-F.col("n")).alias("rarity"), "word", F.col("key.shorter").alias("shorter"))
    lists = keyed.groupBy("size", "backwards", "key.rest").agg(F.array_sort(F.collect_list(member)).alias("members"))
    me = F.col("me")
    near = F.filter("members", lambda other: (other["word"] != me["word"]) & (
        F.contains(F.col("rest"), F.lit("\0")) | (other["shorter"] != me["shorter"])))
    return (lists.where(F.size("members") > 1).select("rest", "members", F.explode("members").alias("me"))
            .select("me.word", near.alias("near")).where(F.size("near") > 0)
            .select("word", F.size("near").cast("long").alias("n_near"), F.col("near")[0]["word"].alias("form"),
                    (-F.col("near")[0]["rarity"]).alias("form_n")))


def near_words(counts: DataFrame, max_list: int = MAX_LIST) -> DataFrame:
    """For each word with near words: ``word``, ``n_near``, and the most frequent one as ``form``, ``form_n``."""
    checkpoint_root(counts.sparkSession)
    length = F.length("word")
    dealt = (counts.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))
             .where(F.col("size") >= F.lit(2))
             .withColumn("backwards", F.explode(F.array(F.lit(0), F.lit(1))))
             .withColumn("text", F.when(F.col("backwards") == 1, F.reverse("word")).otherwise(F.col("word")))
             .withColumn("half", F.substring("text", F.lit(1), F.floor(F.col("size") / 2).cast("int"))))
    key = ["size", "backwards", "half"]
    long_lists = dealt.groupBy(*key).agg(F.count(F.lit(1)).alias("members")).where(
        F.col("members") > max_list).select(*key).checkpoint()
    some_long = not long_lists.isEmpty()
    lists = dealt.join(long_lists, key, "left_anti") if some_long else dealt
    found = (lists.repartition(*key).sortWithinPartitions("backwards", "size", "text")
             .select("backwards", "size", "text", "n").mapInArrow(_scan_lists, _NEAR))
    if some_long:
        found = found.unionByName(near_by_missing_character(dealt.join(long_lists, key, "left_semi")))
    best = F.min(F.struct((-F.col("form_n")).alias("rarity"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rarity")).alias("form_n")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the chain of forms that starts at each ``word`` ends.

    Every round doubles the steps taken, and forms grow in frequency, so rounds are few.
    """
    checkpoint_root(forms.sparkSession)
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        moved = roots.join(onward, "root", "left")
        if moved.where("onward is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("onward", "root").alias("root")).checkpoint()


def group_spellings(words: DataFrame, form_ratio: int = FORM_RATIO, max_list: int = MAX_LIST) -> DataFrame:
    """Every word of ``words`` with the form that it is a variant of, if any.

    A word's form is its most frequent near word, if that is at least
    ``form_ratio`` times as frequent. Returns word, form, root, n, n_near, form_n.
    """
    spark = words.sparkSession
    path = work_path(spark, "spelling", unique=True)
    count_words(words).write.parquet(path + "/counts")
    counts = spark.read.parquet(path + "/counts")
    common = F.col("form_n") >= form_ratio * F.col("n")
    (counts.join(near_words(counts, max_list), "word", "left")
     .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
             F.when(common, F.col("form")).alias("form"), F.when(common, F.col("form_n")).alias("form_n"))
     .write.parquet(path + "/forms"))
    forms = spark.read.parquet(path + "/forms")
    return (forms.join(follow_forms(forms.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of all texts, each with the common spelling that it is a variant of."""
    return group_spellings(letter_runs(docs))
