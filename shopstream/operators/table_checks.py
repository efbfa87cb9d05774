"""Checks that users define themselves: any measure over a whole table, held against bounds."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULTS = "check string, observed_value double, min_value double, max_value double, success boolean"


@dataclass(frozen=True)
class TableCheck:
    """A named measure of a table and the bounds that it must keep.

    ``measure`` gets the table and returns an aggregate column, or a table with one
    number, for measures that need more than one step or an aggregate function in
    Python. A bound that is absent always holds; a strict bound fails on equality; a
    measure that is null fails any bound.
    """

    name: str
    measure: Callable[[DataFrame], Column | DataFrame]
    min_value: float | None = None
    max_value: float | None = None
    strict_min: bool = False
    strict_max: bool = False

    def holds(self, value: float | None) -> bool:
        low, high = self.min_value, self.max_value
        if value is None:
            return low is None and high is None
        return ((low is None or value > low or not self.strict_min and value == low)
                and (high is None or value < high or not self.strict_max and value == high))


def _measures(table: DataFrame, checks: list[TableCheck]) -> list[Column | DataFrame]:
    repeated = [name for name, n in Counter(check.name for check in checks).items() if n > 1]
    if repeated:
        raise ValueError(f"checks need names of their own: {', '.join(repeated)}")
    measures = []
    for check in checks:
        measure = check.measure(table) if callable(check.measure) else None
        if not isinstance(measure, Column) and not (isinstance(measure, DataFrame) and len(measure.columns) == 1):
            raise ValueError(f"check {check.name!r} needs a measure that returns an aggregate column or one number")
        measures.append(measure)
    return measures


def run_table_checks(table: DataFrame, checks: list[TableCheck]) -> DataFrame:
    """One row per check. All measures that are columns are taken in one pass over the table."""
    measures = _measures(table, checks)
    in_one_pass = [m.cast("double").alias(str(i)) for i, m in enumerate(measures) if isinstance(m, Column)]
    values = table.agg(*in_one_pass).first().asDict() if in_one_pass else {}
    for i, measure in enumerate(measures):
        if isinstance(measure, DataFrame):
            row = measure.select(F.col(f"`{measure.columns[0]}`").cast("double")).first()
            values[str(i)] = row[0] if row else None
    return table.sparkSession.createDataFrame(
        [(check.name, values[str(i)], None if check.min_value is None else float(check.min_value),
          None if check.max_value is None else float(check.max_value), check.holds(values[str(i)]))
         for i, check in enumerate(checks)], RESULTS)


BROWSING_CHECKS = [
    TableCheck("avg_session_length", lambda _: F.try_divide(
        F.count("session_id_hash"), F.count_distinct("session_id_hash")), 4, 10),
    TableCheck("purchases", lambda _: F.count_if(F.col("product_action") == "purchase"), 0, strict_min=True),
    TableCheck("null_sessions", lambda _: F.count_if(F.col("session_id_hash").isNull())),
]

# Reference SQL (DuckDB) for the checks above over ``browsing_train``.
BROWSING_CHECKS_SQL = """
WITH m AS (SELECT count(session_id_hash) / nullif(count(DISTINCT session_id_hash), 0) AS length,
             count(*) FILTER (WHERE product_action = 'purchase') AS purchases,
             count(*) FILTER (WHERE session_id_hash IS NULL) AS nulls FROM browsing_train)
SELECT 'avg_session_length' AS "check", CAST(length AS DOUBLE) AS observed_value, 4.0::DOUBLE AS min_value,
  10.0::DOUBLE AS max_value, coalesce(length BETWEEN 4 AND 10, false) AS success FROM m
UNION ALL SELECT 'purchases', purchases, 0, NULL, purchases > 0 FROM m
UNION ALL SELECT 'null_sessions', nulls, NULL, NULL, true FROM m
"""
