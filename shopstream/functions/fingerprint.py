"""Query fingerprints: SHA-256 over the raw little-endian float64 bytes.

Spark SQL has no expression that exposes the IEEE bytes of a double, so the
hash is a vectorized pandas UDF (Arrow batches); parsing stays JVM-side.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_CANONICAL_NAN = np.frombuffer(np.array([0x7FF8000000000000], dtype="<u8").tobytes(), dtype="<f8")[0]


def fingerprint_bytes(values) -> str:
    """Lower-case hex SHA-256 of ``values`` as consecutive little-endian float64."""
    arr = np.asarray(values if values is not None else [], dtype="<f8")
    arr = np.where(np.isnan(arr), _CANONICAL_NAN, arr).astype("<f8")
    return hashlib.sha256(arr.tobytes()).hexdigest()


@pandas_udf(StringType())
def _fingerprint_udf(vectors: pd.Series) -> pd.Series:
    return vectors.map(fingerprint_bytes)


def vector_fingerprint(vector: Column) -> Column:
    """SHA-256 fingerprint of an ``array<double>`` column (empty → hash of no bytes)."""
    return _fingerprint_udf(vector)
