"""Parsers for the list-valued text columns of the exports, and seeded hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BRACKETS_AND_SPACES = "[] "


def parse_float_array(text: Column) -> Column:
    """``'[0.5, , 2]'`` → ``[0.5, NaN, 2.0]``.

    Strips brackets and spaces at both ends, splits on commas and reads each
    element as a double; a blank element is NaN and unreadable text is null.
    Null, ``''`` and ``'[]'`` give an empty array.
    """
    body = F.btrim(text, F.lit(_BRACKETS_AND_SPACES))
    parsed = F.transform(F.split(body, ","), lambda x: F.when(
        F.btrim(x) == "", F.lit(float("nan"))).otherwise(F.btrim(x).try_cast("double")))
    return (F.when(text.isNull() | (body == ""), F.array().cast("array<double>"))
            .otherwise(parsed))


def parse_string_array(text: Column) -> Column:
    """``"['a', 'b']"`` → ``['a', 'b']``; null, ``''`` and ``'[]'`` give ``[]``."""
    body = F.btrim(text, F.lit(_BRACKETS_AND_SPACES))
    parsed = F.transform(F.split(body, ","), lambda x: F.btrim(x, F.lit(" '")))
    return (F.when(text.isNull() | (body == ""), F.array().cast("array<string>"))
            .otherwise(parsed))


def split_list(text: Column, sep: str = ",", trim: bool = False) -> Column:
    """Split delimited text; null and ``''`` give an empty array."""
    parts = F.split(text, sep)
    if trim:
        parts = F.transform(parts, lambda x: F.btrim(x))
    return F.when(text.isNull() | (text == ""), F.array().cast("array<string>")).otherwise(parts)


def md5_prefix_number(key: Column) -> Column:
    """First 8 hex digits of the lower-case MD5 of ``key`` as an unsigned number."""
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def md5_fraction(key: Column) -> Column:
    """:func:`md5_prefix_number` scaled to [0, 1): a repeatable uniform draw."""
    return md5_prefix_number(key) / F.lit(4294967296.0)


def seeded_key(seed: str, *parts: Column) -> Column:
    """``seed:part1:part2...`` as text, the input of the seeded hashes."""
    return F.concat_ws(":", F.lit(seed), *[p.cast("string") for p in parts])
