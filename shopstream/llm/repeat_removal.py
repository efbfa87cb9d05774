"""Removing passages that an earlier document already has.

Every document is cut into non-overlapping reference blocks of ``BLOCK`` words,
and every rolling window of that length probes them. A repeat of ``WINDOW``
words always contains a whole reference block of the other document, so text
without a hit needs no further look. Around the hits, all windows of ``WINDOW``
words are compared between documents, which extends each hit to the whole
passage, and words are removed wherever a document with a smaller id has them.

Hashes travel in packs, one for each run of about a megabyte of text and hash
range. A run settles what its own documents share and sends each hash only
once (or once for each row with the smallest id), so a passage that very many documents hold does not pile up in one task.

Windows are equal if their 64-bit hashes are. Defined results: null and empty
texts have no words; documents shorter than a window are left alone; of rows
with equal ids none is earlier than the other; a null id counts as the last.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .exact_dedup import with_positions
from .words import full_windows, sequence_hashes, text_chunks, word_hashes, word_spans

WINDOW = 13
BLOCK = 7
BYTES_PER_RANGE = 12_000_000
_PACK = ("range int, hashes binary, keys binary, ids binary, places binary, "
         "known_keys binary, known_places binary")
_LAST_ID = np.iinfo(np.int64).max


def _planes(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones and so on, which compress better."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(packed: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(width, -1).T).view(dtype).reshape(-1)


def _windows(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each run of texts: its first row, and hash, row and place of every window."""
    for first, data, bounds in text_chunks(texts):
        starts, ends, rows = word_spans(data, bounds)
        places = full_windows(rows, width)
        row = np.searchsorted(rows, places, "right") - 1
        hashes = sequence_hashes(word_hashes(data, starts, ends), width)
        yield first, hashes[places] if len(places) else hashes, row, (places - rows[row]).astype(np.uint32)


def _first_of_equal(hashes: np.ndarray, preference: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by hash, then preference; where each hash begins; and each entry's beginning."""
    order = np.argsort(preference, kind="stable")
    order = order[np.argsort(hashes[order], kind="stable")]
    begins = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0)) if len(order) else order
    return order, begins, np.repeat(begins, np.diff(np.append(begins, len(order))))


def _marked(hashes: np.ndarray, places: np.ndarray, given: list[int]) -> np.ndarray:
    """Windows of one document that equal those at the given places."""
    return np.isin(hashes, hashes[np.searchsorted(places, np.unique(given))])


def _packs(ranges: int, width: int, by_id: bool):
    """Hashes of rolling windows, by hash range.

    Without ``by_id`` all windows are sent and shared ones are hits in every
    document. With it, only windows around the places in ``hits`` are, and they
    are hits in all documents but the one with the smallest id.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            ids = batch.column("doc_id").fill_null(_LAST_ID).to_numpy()
            near = [_near_hits(batch)] if by_id else []
            for first, hashes, row, places in _windows(batch.column("text"), width):
                row = row + first
                if by_id:
                    wanted = near[0](row, places)
                    hashes, row, places = hashes[wanted], row[wanted], places[wanted]
                order, begins, own_begin = _first_of_equal(hashes, ids[row] if by_id else places % BLOCK != 0)
                best = order[begins]
                if by_id:
                    known = order[ids[row[order]] > ids[row[order[own_begin]]]]
                    # Rows that share the smallest id are all sent, as an earlier document may be in another run.
                    new_row = (np.diff(row[order], prepend=-1) != 0) | (own_begin == np.arange(len(order)))
                    best = order[new_row & (ids[row[order]] == ids[row[order[own_begin]]])]
                elif len(order):
                    several = np.maximum.reduceat(row[order], begins) != np.minimum.reduceat(row[order], begins)
                    known = order[np.repeat(several, np.diff(np.append(begins, len(order))))]
                else:
                    known = order
                best, known = np.sort(best), np.sort(known)
                part, known_part = hashes[best] % np.uint64(ranges), hashes[known] % np.uint64(ranges)
                sent = hashes if by_id else (hashes >> np.uint64(32)).astype(np.uint32)
                rows = []
                for k in np.unique(part):
                    b, n = best[part == k], known[known_part == k]
                    rows.append((int(k), _planes(sent[b]), _planes(keys[row[b]]),
                                 _planes(ids[row[b]]) if by_id else b"", _planes(places[b]),
                                 _planes(keys[row[n]]), _planes(places[n])))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows, strict=True))],
                        [c.split()[0] for c in _PACK.split(", ")])
    return pack


def _near_hits(batch: pa.RecordBatch):
    """Tells which long windows of a batch's rows contain a hit of a short one."""
    hits = batch.column("hits").to_pylist()
    texts = batch.column("text")

    def near(row: np.ndarray, places: np.ndarray) -> np.ndarray:
        wanted = np.zeros(len(row), bool)
        edges = [*np.flatnonzero(np.diff(row, prepend=-1)), len(row)]
        for a, b in pairwise(edges):
            given = hits[row[a]]
            if given:
                _, hashes, _, short = next(_windows(texts.slice(row[a], 1), BLOCK))
                found = np.append(0, np.cumsum(_marked(hashes, short, given)))
                wanted[a:b] = found[places[a:b] + WINDOW - BLOCK + 1] > found[places[a:b]]
        return wanted
    return near


def _joined(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    return np.concatenate([_from_planes(p, dtype) for p in table.column(name).to_pylist()])


def _shared(ranges: int, by_id: bool):
    """Finds the hits in one hash range, and packs them, with those known, by document range."""
    def find(table: pa.Table) -> pa.Table:
        hashes = _joined(table, "hashes", np.uint64 if by_id else np.uint32)
        keys, places = _joined(table, "keys", np.int64), _joined(table, "places", np.uint32)
        ids = _joined(table, "ids", np.int64)
        order, begins, own_begin = _first_of_equal(hashes, ids if by_id else places % BLOCK != 0)
        if by_id:
            hit = order[ids[order] > ids[order[own_begin]]]
        else:
            count = np.diff(np.append(begins, len(order)))
            hit = order[np.repeat((count > 1) & (places[order[begins]] % BLOCK == 0), count)]
        keys = np.concatenate([keys[hit], _joined(table, "known_keys", np.int64)])
        places = np.concatenate([places[hit], _joined(table, "known_places", np.uint32)])
        home = keys % ranges
        order = np.lexsort((keys, home))
        homes, begins = np.unique(home[order], return_index=True)
        parts = np.split(order, begins[1:]) if len(homes) else []
        return pa.table({"home": homes, "keys": pa.array([_planes(keys[p]) for p in parts], pa.binary()),
                         "places": pa.array([_planes(places[p]) for p in parts], pa.binary())})
    return find


def _by_document(table: pa.Table) -> pa.Table:
    """All hits of each document in one range of documents."""
    keys, places = _joined(table, "keys", np.int64), _joined(table, "places", np.uint32)
    order = np.argsort(keys, kind="stable")
    distinct, begins = np.unique(keys[order], return_index=True)
    return pa.table({"key": distinct, "hits": pa.ListArray.from_arrays(
        np.append(begins, len(order)).astype(np.int32), places[order].astype(np.int32))})


def _hits(docs: DataFrame, ranges: int, width: int, by_id: bool) -> DataFrame:
    return (docs.mapInArrow(_packs(ranges, width, by_id), _PACK)
            .groupBy("range").applyInArrow(_shared(ranges, by_id), "home long, keys binary, places binary")
            .groupBy("home").applyInArrow(_by_document, "key long, hits array<int>"))


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed, kept = batch.column("text"), [], []
        for i, given in enumerate(batch.column("hits").to_pylist()):
            words = (texts[i].as_py() or "").encode().split()
            keep = np.ones(len(words), bool)
            if given:
                _, hashes, _, places = next(_windows(texts.slice(i, 1), WINDOW))
                covered = np.zeros(len(words) + 1, np.int64)
                starts = np.flatnonzero(_marked(hashes, places, given))
                covered[starts] += 1
                covered[starts + WINDOW] -= 1
                keep = np.cumsum(covered)[:-1] == 0
            kept.append(b" ".join(compress(words, keep)).decode())
            removed.append((len(words), len(words) - int(keep.sum())))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "text": pa.array(kept, pa.string()),
            "n_words": pa.array([n for n, _ in removed], pa.int64()),
            "n_removed": pa.array([n for _, n in removed], pa.int64())})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the passages that one with a smaller id has.

    Returns doc_id, text (the kept words, joined by single spaces), n_words and n_removed.
    """
    # Neighbouring rows have neighbouring keys, which compress well.
    texts = with_positions(docs.select("doc_id", "text")).select(
        (F.shiftright(F.xxhash64("_file"), 1) + F.col("_row")).alias("key"),
        F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 + size // BYTES_PER_RANGE
    anchors = _hits(texts, ranges, BLOCK, by_id=False)
    repeats = _hits(texts.join(anchors, "key", "left"), ranges, WINDOW, by_id=True)
    return texts.join(repeats, "key", "left").mapInArrow(
        _without_repeats, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat an earlier one, and a digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
