"""Dense vector expressions over ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(v: Column) -> Column:
    """Euclidean norm of an array."""
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))


def scale_to_unit(v: Column, length: Column | None = None) -> Column:
    """``v`` divided by its norm; a zero vector stays zero."""
    n = norm(v) if length is None else length
    return F.when(n == 0, F.transform(v, lambda x: x * 0.0)).otherwise(
        F.transform(v, lambda x: x / n))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def has_nan(v: Column) -> Column:
    return F.exists(v, lambda x: F.isnan(x))


def mean_of_arrays(vectors: Column, dim: Column) -> Column:
    """Element-wise mean of an array of equal-length arrays."""
    n = F.size(vectors)
    return F.transform(F.sequence(F.lit(0), dim - 1), lambda i: F.aggregate(
        vectors, F.lit(0.0), lambda acc, v: acc + F.element_at(v, i + 1)) / n)
