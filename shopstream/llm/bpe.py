"""Byte-pair encoding by longest matches, and decoding by table.

An automaton over all tokens finds every token that occurs in a piece of text.
The encoder takes the longest token at each position, provided that merging
would keep a boundary between it and the token before; otherwise it tries the
next shorter one or steps back. A boundary's answer is kept in a table of token
pairs. Every position is given up at most once, so the time is linear, and the
tokens are exactly those that merging pairs by rank would give.

Defined results: a null or empty text has no tokens. A special token's string
in a text is that token. Texts of any length are encoded whole.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import return_memory

PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
TOKENIZER_FILE = "byte_bpe_50k.json"
_CACHED_TEXTS = 125_000
_CACHED_PAIRS = 250_000
_ROWS = 64
_NEVER = 1 << 40


def _byte_characters() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Recent(dict):
    """Results by text; those used since the dictionary was last but one time full stay in it."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        result = self.older.get(text)
        if result is None:
            result = self.compute(text)
        if len(text) <= 64:
            if len(self) >= _CACHED_TEXTS:
                self.older = dict(self)
                self.clear()
            self[text] = result
        return result


class Vocabulary:
    """The tokens of a byte-level BPE file, with what encoding and decoding look up."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        byte_of = _byte_characters()
        ids = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m)
                  for m in spec["model"]["merges"]]
        names = [*byte_of, *(a + b for a, b in merges)]
        rank = {name: i for i, name in reversed([*enumerate(names)])}
        self.ids = [ids[name].to_bytes(4, "little") for name in names]
        self.pieces = Recent(lambda piece: b"".join([self.ids[t] for t in self.encode_piece(piece)]))
        self.halves = [None] * 256 + [(rank[a], rank[b]) for a, b in merges]
        self.merged: dict[tuple[int, int], int] = {}
        for token, pair in enumerate(self.halves):
            if pair:
                self.merged.setdefault(pair, token)
        self.boundaries: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        latin = {"".join(chr(byte_of[c]) for c in name): token for name, token in rank.items()}
        for text, token in latin.items():
            if len(text) > 1:
                self.automaton.add_word(text, (len(text) - 1, token))
        self.automaton.make_automaton()
        self.single = bytes(latin[chr(b)] for b in range(256))
        self.lengths = [0] * len(names)
        self.shorter: list[int | None] = [None] * len(names)
        for text, token in latin.items():
            self.lengths[token] = len(text)
            starts = (latin.get(text[:k]) for k in range(len(text) - 1, 0, -1))
            self.shorter[token] = next((t for t in starts if t is not None), None)

        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special = special
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        content = {i: bytes(byte_of[c] for c in name) for name, i in ids.items()
                   if all(c in byte_of for c in name)}
        content |= {i: s.encode() for s, i in special.items()}
        parts = [content.get(i, b"") for i in range(max(content) + 1)]
        self.offsets = np.cumsum([0, *map(len, parts)])
        self.content = np.frombuffer(b"".join(parts), np.uint8)

    def forget(self) -> None:
        """Lets go of most kept results, as a worker lives on when its task is done."""
        self.pieces.older = {}
        self.boundaries = {}

    def keeps_boundary(self, pair: tuple[int, int]) -> bool:
        """Whether merging by rank leaves a boundary between these two tokens.

        The tokens' inner ends form a pair at some time while both grow; the
        boundary goes if such a pair has a merge that comes before the merges
        by which its two members grow on.
        """
        known, a, a_grows = True, pair[0], _NEVER
        while known and a is not None:
            b, b_grows = pair[1], _NEVER
            while b is not None:
                merge = self.merged.get((a, b))
                if merge is not None and merge < a_grows and merge <= b_grows:
                    known = False
                    break
                b_grows, b = b, self.halves[b] and self.halves[b][0]
            a_grows, a = a, self.halves[a] and self.halves[a][1]
        if len(self.boundaries) >= _CACHED_PAIRS:
            self.boundaries.clear()
        self.boundaries[pair] = known
        return known

    def encode_piece(self, piece: str) -> list[int]:
        """Tokens of one piece, as ranks."""
        raw = piece.encode("utf-8", "replace")
        longest = [*raw.translate(self.single)]
        for last, (before, token) in self.automaton.iter(raw.decode("latin-1")):
            longest[last - before] = token  # longer ones come later
        lengths, boundaries = self.lengths, self.boundaries
        at, tokens, given_up = 0, [], set()
        while at < len(longest):
            token = longest[at]
            while token is not None:
                if not given_up or at + lengths[token] not in given_up:
                    if not tokens:
                        break
                    pair = (tokens[-1], token)
                    if boundaries[pair] if pair in boundaries else self.keeps_boundary(pair):
                        break
                token = self.shorter[token]
            if token is not None:
                tokens.append(token)
                at += lengths[token]
            else:
                given_up.add(at)
                at -= lengths[tokens.pop()]
        return tokens

    def _encode(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return self._encode(text)
        return b"".join(self.special[part].to_bytes(4, "little") if part in self.special
                        else self._encode(part) for part in self.special_pattern.split(text))

    def decode(self, ids: bytes) -> str:
        """The text of these ids: every token's bytes, copied from one table."""
        tokens = np.frombuffer(ids, "<u4")
        lengths = self.offsets[tokens + 1] - self.offsets[tokens]
        ends = np.cumsum(lengths)
        shift = np.repeat(self.offsets[tokens] - ends + lengths, lengths)
        return self.content[shift + np.arange(len(shift))].tobytes().decode("utf-8", "replace")


_vocabularies: dict[int, Vocabulary] = {}


def _vocabulary(definition: str) -> Vocabulary:
    key = hash(definition)
    if key not in _vocabularies:
        _vocabularies[key] = Vocabulary(definition)
    return _vocabularies[key]


def decoder(definition: str):
    """A column function: the text of ids."""
    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(_vocabulary(definition).decode)
    return decode


def read_definition(path: str | None = None) -> str:
    """A tokenizer file's content; by default from the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def n_tokens(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def encode_documents(docs: DataFrame, definition: str, digest: bool = False) -> DataFrame:
    """Every document's id and token ids (binary, four bytes each).

    With ``digest``, ``decoded_sha256`` is the SHA-256 of the text that the ids decode
    to. The worker that encodes a text decodes it too, so that a task needs one worker
    with one vocabulary, and no decoded text is sent back.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition)
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                part = batch.slice(first, _ROWS)
                ids = [vocabulary.encode(text.as_py() or "") for text in part.column("text")]
                columns = {"doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.binary())}
                if digest:
                    columns["decoded_sha256"] = pa.array(
                        [hashlib.sha256(vocabulary.decode(own).encode()).hexdigest() for own in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)
        vocabulary.forget()
        return_memory()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, ids binary" + ", decoded_sha256 string" * digest)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    definition = read_definition()
    encoded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), definition, digest=True)
    return encoded.select("doc_id", n_tokens(F.col("ids")).alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), "decoded_sha256")
