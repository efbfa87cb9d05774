"""Payload objects of raw tables, written as JSON or as Python-literal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+\""""
# Python's None and nan; quoted text before them is passed over as a whole.
_PY_NONE = rf"""\G((?:[^'"N]++|{_QUOTED}|N(?!one))*+)None"""
_PY_NAN = rf"""\G((?:[^'"n]++|{_QUOTED}|n(?!an))*+)nan"""
# An escape that JSON lacks, after an even number of backslashes.
_PY_BYTE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"
_PY_APOSTROPHE = r"(?<!\\)((?:\\\\)*)\\'"


def as_json(raw: Column) -> Column:
    """A payload as text that the JSON reader takes, single quotes allowed.

    Python-literal text becomes JSON: outside of quotes ``None`` is ``null`` and
    ``nan`` is ``"NaN"``, and the escapes that only Python has are written as code
    points. Other text stays as it is.
    """
    json = F.regexp_replace(raw, _PY_NONE, "$1null")
    json = F.when(F.contains(json, F.lit("nan")), F.regexp_replace(json, _PY_NAN, '$1"NaN"')).otherwise(json)
    json = F.regexp_replace(json, _PY_BYTE, r"$1\\u00$2")
    json = F.regexp_replace(json, _PY_APOSTROPHE, r"$1\\u0027")
    return F.when(raw.startswith("{'"), json).otherwise(raw)


def read_payload(raw: Column, schema: str) -> Column:
    """The fields of a payload object; all of them, and ``_corrupt_record``, tell what could be read.

    Text that is not an object lands in ``_corrupt_record`` with every field null.
    """
    return F.from_json(as_json(raw), f"{schema}, _corrupt_record string",
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
                        "allowSingleQuotes": "true"})
