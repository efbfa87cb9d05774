"""Hashes of words and word sequences, computed for whole Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. These are single bytes in UTF-8, so words are
found on the bytes of a text column, without a Python object per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CHUNK_BYTES = 1 << 18
_powers: dict[np.uint64, np.ndarray] = {}


def return_memory() -> None:
    """Gives freed memory back to the system at the end of a task.

    Spark keeps its Python workers for later tasks, and their allocators keep
    what a task has freed, which other operators then lack.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
    if trim:
        trim(0)


def _power_table(base: np.uint64) -> np.ndarray:
    """base ** 0, base ** 1 and so on, modulo 2 ** 64, for a chunk of bytes; kept by the worker."""
    if base not in _powers:
        table = np.full(_CHUNK_BYTES + 1, base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Splits a string column into runs of rows of about 256 kilobytes.

    Yields (first row, bytes, row bounds in the bytes); a longer text is a run
    of its own. Null texts count as empty.
    """
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + _CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word in the bytes, and each row's bounds in the words."""
    inside = np.zeros(len(data) + 2, bool)
    for first in range(0, len(data), _CHUNK_BYTES):
        np.logical_not(_IS_SPACE[data[first:first + _CHUNK_BYTES]],
                       out=inside[first + 1:min(first + _CHUNK_BYTES, len(data)) + 1])
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins = inside[1:-1] & ~inside[:-2]
    begins[edges] |= inside[1:-1][edges]
    starts = np.flatnonzero(begins)
    del begins
    last = inside[1:-1] & ~inside[2:]
    last[edges - 1] |= inside[1:-1][edges - 1]
    ends = np.flatnonzero(last)
    ends += 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` reads A-Z as a-z.

    The bytes are read in chunks, so that a very long text takes little more
    memory than its words do; a word may span chunks.
    """
    powers, inverses = _power_table(_BASE), _power_table(_INVERSE)
    hashes, scale = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
    total = np.uint64(0)
    for first in range(0, len(data) if len(starts) else 0, _CHUNK_BYTES):
        chunk = data[first:first + _CHUNK_BYTES]
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.add(_LOWER[chunk] if lower else chunk, np.uint64(1), out=sums[1:], casting="unsafe", dtype=np.uint64)
        sums[1:] *= powers[:len(chunk)]
        np.cumsum(sums, out=sums)
        sums *= np.uint64(pow(int(_BASE), first, 1 << 64))
        sums += total
        total = sums[-1]
        begun = slice(*np.searchsorted(starts, [first, first + len(chunk)]))
        ended = slice(*np.searchsorted(ends, [first + 1, first + len(chunk) + 1]))
        hashes[begun] -= sums[starts[begun] - first]
        hashes[ended] += sums[ends[ended] - first]
        scale[begun] = inverses[starts[begun] - first] * np.uint64(pow(int(_INVERSE), first, 1 << 64))
    hashes *= scale
    return mix(hashes)


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on, where as many follow."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = words[:count].copy()
    for k in range(1, n):
        out *= _BASE
        out += words[k:k + count]
    return mix(out)


def full_windows(rows: np.ndarray, n: int) -> np.ndarray:
    """Positions from which ``n`` words lie in one row, given the rows' bounds in the words."""
    total = int(rows[-1])
    if total < n:
        return np.zeros(0, np.int64)
    fits = np.ones(total - n + 1, bool)
    for k in range(1, n):
        edges = rows[1:-1] - k
        fits[edges[(edges >= 0) & (edges < len(fits))]] = False
    return np.flatnonzero(fits)
