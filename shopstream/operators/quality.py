"""Data-quality checks computed in one aggregate pass per table.

Each check yields one row ``(check, column, success, observed_value,
element_count, unexpected_count)``. Schema checks are decided from the plan;
value checks become aggregate columns of a single ``agg``, and the result rows
are produced by ``inline`` on the executor side, so nothing but the final
handful of rows ever reaches the driver. Set and range checks ignore nulls.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT_SCHEMA = ("check string, column string, success boolean, observed_value double, "
                 "element_count bigint, unexpected_count bigint")


@dataclass(frozen=True)
class Check:
    name: str
    column: str | None = None
    values: tuple = ()
    min_value: float | None = None
    max_value: float | None = None
    strict_min: bool = False
    strict_max: bool = False
    types: tuple = field(default_factory=tuple)
    measure: Callable[[Column], Column] | None = None


def measured(name: str, column: str, measure: Callable[[Column], Column], min_value=None,
             max_value=None, strict_min=False, strict_max=False) -> Check:
    """A check of your own: ``measure`` turns the column into one aggregate, such
    as ``F.stddev``, whose value must lie within the bounds. Null is a failure."""
    return Check(name, column, min_value=min_value, max_value=max_value, strict_min=strict_min,
                 strict_max=strict_max, measure=measure)


def not_null(column: str) -> Check:
    return Check("not_null", column)


def type_in(column: str, types: tuple = ("string",)) -> Check:
    return Check("type_in", column, types=tuple(types))


def columns_ordered(columns: list[str]) -> Check:
    return Check("columns_ordered", None, values=tuple(columns))


def in_set(column: str, values) -> Check:
    return Check("in_set", column, values=tuple(values))


def between(column: str, min_value=None, max_value=None) -> Check:
    return Check("between", column, min_value=min_value, max_value=max_value)


def column_exists(column: str) -> Check:
    return Check("column_exists", column)


def avg_session_length(column: str, min_value=None, max_value=None, strict_min=False,
                       strict_max=False) -> Check:
    """Rows per distinct session id."""
    return measured("avg_session_length", column,
                    lambda ids: F.try_divide(F.count(ids), F.count_distinct(ids)),
                    min_value, max_value, strict_min, strict_max)


def _bound_ok(value: Column, check: Check) -> Column:
    ok = F.lit(True)
    if check.min_value is not None:
        ok = ok & ((value > check.min_value) if check.strict_min else (value >= check.min_value))
    if check.max_value is not None:
        ok = ok & ((value < check.max_value) if check.strict_max else (value <= check.max_value))
    return F.coalesce(ok, F.lit(False))


def _result(check: Check, success: Column, observed: Column, unexpected: Column) -> Column:
    return F.struct(F.lit(check.name).alias("check"), F.lit(check.column).cast("string").alias("column"),
                    success.cast("boolean").alias("success"), observed.cast("double").alias("observed_value"),
                    F.col("_rows").cast("bigint").alias("element_count"),
                    unexpected.cast("bigint").alias("unexpected_count"))


def run_checks(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Evaluate ``checks`` over ``df`` in one aggregate; one result row each."""
    present = set(df.columns)
    dtypes = dict(df.dtypes)
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    rows: list[Column] = []
    null_long = F.lit(None).cast("bigint")
    null_double = F.lit(None).cast("double")
    for i, c in enumerate(checks):
        col = F.col(c.column) if c.column in present else None
        if c.name == "not_null" and col is not None:
            aggs.append(F.count_if(col.isNull()).alias(f"_u{i}"))
            rows.append(_result(c, F.col(f"_u{i}") == 0, null_double, F.col(f"_u{i}")))
        elif c.name == "in_set" and col is not None:
            aggs.append(F.count_if(col.isNotNull() & ~col.isin(list(c.values))).alias(f"_u{i}"))
            rows.append(_result(c, F.col(f"_u{i}") == 0, null_double, F.col(f"_u{i}")))
        elif c.name == "between" and col is not None:
            outside = F.lit(False)
            if c.min_value is not None:
                outside = outside | (col < c.min_value)
            if c.max_value is not None:
                outside = outside | (col > c.max_value)
            aggs.append(F.count_if(col.isNotNull() & outside).alias(f"_u{i}"))
            rows.append(_result(c, F.col(f"_u{i}") == 0, null_double, F.col(f"_u{i}")))
        elif c.measure is not None and col is not None:
            aggs.append(c.measure(col).cast("double").alias(f"_o{i}"))
            rows.append(_result(c, _bound_ok(F.col(f"_o{i}"), c), F.col(f"_o{i}"), null_long))
        elif c.name == "type_in":
            ok = c.column in present and dtypes[c.column] in c.types
            rows.append(_result(c, F.lit(ok), null_double, null_long))
        elif c.name == "columns_ordered":
            rows.append(_result(c, F.lit(list(df.columns) == list(c.values)), null_double, null_long))
        elif c.name == "column_exists":
            rows.append(_result(c, F.lit(c.column in present), null_double, null_long))
        elif c.measure is None and c.name not in ("not_null", "in_set", "between"):
            raise ValueError(f"unknown check {c.name!r}; build your own with measured()")
        else:
            # A value check on a missing column fails without reading data.
            rows.append(_result(c, F.lit(False), null_double, null_long))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


class SuiteFailed(RuntimeError):
    pass


def enforce(results: DataFrame, suite: str, on_failure: str = "raise") -> list:
    """Collect a suite's result rows (one per check) and stop or warn on failure."""
    rows = results.collect()
    failed = [r for r in rows if not r["success"]]
    if failed:
        message = f"suite {suite} failed: " + ", ".join(
            f"{r['check']}({r['column']})" if "column" in r else r["check"] for r in failed)
        if on_failure == "raise":
            raise SuiteFailed(message)
        warnings.warn(message)
    return rows


INTENT_EVENT_SUITE = [
    not_null("session_id_hash"),
    type_in("session_id_hash", ("string",)),
    columns_ordered(["session_id_hash", "event_type", "product_action", "server_timestamp_epoch_ms"]),
    in_set("event_type", ["pageview", "event_product"]),
    in_set("product_action", ["", "detail", "add", "remove", "purchase"]),
    avg_session_length("session_id_hash", 4, 10),
]

DETAIL_EVENT_SUITE = [
    not_null("session_id_hash"),
    not_null("product_sku_hash"),
    type_in("session_id_hash", ("string",)),
    columns_ordered(["session_id_hash", "product_sku_hash", "server_timestamp_epoch_ms"]),
    avg_session_length("session_id_hash", 2, 10),
]

SESSION_STATS_SUITE = [
    between("session_action_count", 1, None),
    between("add_action_count", 0, None),
    between("session_time", 0, None),
]

CONTENT_SUITE = [column_exists("item_vector"), column_exists("image_vector"),
                 column_exists("price_bucket")]


def null_contracts(models: dict[str, DataFrame]) -> DataFrame:
    """Not-null contract per (model, column): rows, nulls and success."""
    out = None
    for name, df in models.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
        structs = [F.struct(F.lit(name).alias("model"), F.lit(c).alias("column"),
                            F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("null_count"))
                   for i, c in enumerate(df.columns)]
        part = df.agg(*aggs).select(F.inline(F.array(*structs)))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("success", F.col("null_count") == 0)


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): Spark type, rows, nulls and exact distinct values
    (null for array and struct columns)."""
    out = None
    for name, df in tables.items():
        types = dict(df.dtypes)
        aggs = [F.count(F.lit(1)).alias("_rows")]
        structs = []
        for i, c in enumerate(df.columns):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
            nested = types[c].startswith(("array", "struct", "map"))
            if not nested:
                aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
            distinct = F.lit(None).cast("bigint") if nested else F.col(f"_d{i}")
            structs.append(F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column"),
                                    F.lit(types[c]).alias("data_type"), F.col("_rows").alias("rows"),
                                    F.col(f"_n{i}").alias("nulls"), distinct.alias("distinct_values")))
        part = df.agg(*aggs).select(F.inline(F.array(*structs)))
        out = part if out is None else out.unionByName(part)
    return out


INTENT_ACTIONS = ["", "detail", "add", "remove", "purchase"]


def quarantine_reason(browsing: DataFrame) -> DataFrame:
    """Every row with the first intent-suite rule it breaks (null when accepted)."""
    action = F.col("product_action")
    reason = (F.when(F.col("session_id_hash").isNull(), F.lit("null_session"))
              .when(~F.coalesce(F.col("event_type").isin("pageview", "event_product"), F.lit(False)),
                    F.lit("bad_event_type"))
              .when(action.isNotNull() & ~action.isin(INTENT_ACTIONS), F.lit("bad_action")))
    return browsing.withColumn("reason", reason)


def write_quarantine(flagged: DataFrame, accepted_path: str, quarantined_path: str) -> tuple[str, str]:
    """Write accepted rows and quarantined rows (with their reason) apart."""
    flagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(accepted_path)
    flagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantined_path)
    return accepted_path, quarantined_path


def raw_payload_checks(raw: DataFrame) -> DataFrame:
    """Per tenant: rows, unparsed payloads, payloads without an event type,
    null session ids and session ids shared with another tenant."""
    from .warehouse import parse_payload

    p = parse_payload(F.col("raw_browsing_event"))
    parsed = F.col("raw_browsing_event").isNotNull() & p.isNotNull() & p["_corrupt_record"].isNull()
    counts = raw.groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~parsed).alias("unparsed"),
        F.count_if(parsed & p["event_type"].isNull()).alias("no_event_type"),
        F.count_if(F.col("session_id_hash").isNull()).alias("null_session"))
    pairs = (raw.where(F.col("session_id_hash").isNotNull())
             .select("session_id_hash", "organization_id").distinct())
    shared_ids = (pairs.groupBy("session_id_hash").agg(F.count(F.lit(1)).alias("_tenants"))
                  .where(F.col("_tenants") > 1).select("session_id_hash"))
    shared = (pairs.join(shared_ids, "session_id_hash", "left_semi")
              .groupBy("organization_id").agg(F.count(F.lit(1)).alias("shared_sessions")))
    return (counts.join(shared, "organization_id", "left")
            .select("organization_id", "rows", "unparsed", "no_event_type", "null_session",
                    F.coalesce("shared_sessions", F.lit(0)).cast("bigint").alias("shared_sessions")))


# Reference SQL (DuckDB) for the quarantine rule over ``browsing_train``.
QUARANTINE_SQL = """
SELECT *, CASE
  WHEN session_id_hash IS NULL THEN 'null_session'
  WHEN event_type IS NULL OR event_type NOT IN ('pageview', 'event_product') THEN 'bad_event_type'
  WHEN product_action IS NOT NULL AND product_action NOT IN ('', 'detail', 'add', 'remove', 'purchase')
    THEN 'bad_action' END AS reason
FROM browsing_train
"""


def _check_row_sql(check: str, column: str | None, success: str, observed: str, unexpected: str,
                   source: str) -> str:
    col = "NULL" if column is None else f"'{column}'"
    return (f"SELECT '{check}' AS \"check\", CAST({col} AS VARCHAR) AS \"column\", {success} AS success, "
            f"CAST({observed} AS DOUBLE) AS observed_value, count(*) AS element_count, "
            f"CAST({unexpected} AS BIGINT) AS unexpected_count FROM {source}")


def _suite_sql(source: str, checks: list[tuple]) -> str:
    return "\nUNION ALL\n".join(_check_row_sql(*c, source) for c in checks)


def _avg_len(column: str, low: float, high: float) -> tuple:
    mean = f"count({column}) / nullif(count(DISTINCT {column}), 0)"
    return ("avg_session_length", column, f"coalesce({mean} BETWEEN {low} AND {high}, false)", mean, "NULL")


def _not_null(column: str) -> tuple:
    n = f"count(*) FILTER (WHERE {column} IS NULL)"
    return ("not_null", column, f"{n} = 0", "NULL", n)


def _in_set(column: str, values: list[str]) -> tuple:
    listed = ", ".join(f"'{v}'" for v in values)
    n = f"count(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN ({listed}))"
    return ("in_set", column, f"{n} = 0", "NULL", n)


def _at_least(column: str, low: int) -> tuple:
    n = f"count(*) FILTER (WHERE {column} < {low})"
    return ("between", column, f"{n} = 0", "NULL", n)


def _schema_ok(check: str, column: str | None) -> tuple:
    return (check, column, "true", "NULL", "NULL")


def intent_event_checks_sql(events_sql: str) -> str:
    return _suite_sql(f"({events_sql})", [
        _not_null("session_id_hash"), _schema_ok("type_in", "session_id_hash"),
        _schema_ok("columns_ordered", None), _in_set("event_type", ["pageview", "event_product"]),
        _in_set("product_action", INTENT_ACTIONS), _avg_len("session_id_hash", 4, 10)])


def detail_event_checks_sql(events_sql: str) -> str:
    return _suite_sql(f"({events_sql})", [
        _not_null("session_id_hash"), _not_null("product_sku_hash"),
        _schema_ok("type_in", "session_id_hash"), _schema_ok("columns_ordered", None),
        _avg_len("session_id_hash", 2, 10)])


def session_stats_checks_sql(stats_sql: str) -> str:
    return _suite_sql(f"({stats_sql})", [
        _at_least("session_action_count", 1), _at_least("add_action_count", 0),
        _at_least("session_time", 0)])


def content_checks_sql(table: str = "sku_to_content") -> str:
    """Reference SQL of the column-existence suite over the flattened catalog,
    whose columns always include the three checked ones."""
    rows = [f"SELECT 'column_exists' AS \"check\", '{c}' AS \"column\", true AS success, "
            f"CAST(NULL AS DOUBLE) AS observed_value, count(*) AS element_count, "
            f"CAST(NULL AS BIGINT) AS unexpected_count FROM {table}"
            for c in ["item_vector", "image_vector", "price_bucket"]]
    return "\nUNION ALL\n".join(rows)


def table_profile_sql(schemas: dict[str, str]) -> str:
    """Reference SQL of :func:`table_profile` for tables with declared schemas
    (``name type`` pairs; nested types have no distinct count)."""
    parts = []
    for table, schema in schemas.items():
        depth, cur, cols = 0, "", []
        for ch in schema:
            if ch == "," and depth == 0:
                cols.append(cur.strip())
                cur = ""
                continue
            depth += ch in "<("
            depth -= ch in ">)"
            cur += ch
        cols.append(cur.strip())
        for col in cols:
            name, dtype = col.split(" ", 1)
            dtype = dtype.replace(" ", "")
            nested = dtype.startswith(("array", "struct", "map"))
            distinct = "CAST(NULL AS BIGINT)" if nested else f"count(DISTINCT {name})"
            parts.append(f"SELECT '{table}' AS table_name, '{name}' AS \"column\", '{dtype}' AS data_type, "
                         f"count(*) AS rows, count(*) FILTER (WHERE {name} IS NULL) AS nulls, "
                         f"{distinct} AS distinct_values FROM {table}")
    return "\nUNION ALL\n".join(parts)
