import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopstream.operators.quality import SuiteFailed
from shopstream.operators.table_checks import TableCheck, run_table_checks
from shopstream.plans import reports


@pytest.fixture
def table(spark):
    return spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 9.0), (None, None)], "name string, price double")


def test_bounds(table):
    def mean(_):
        return F.avg("price")
    checks = [TableCheck("within", mean, 4, 4), TableCheck("strict_min", mean, 4, strict_min=True),
              TableCheck("strict_max", mean, None, 4, strict_max=True), TableCheck("free", mean),
              TableCheck("null", lambda _: F.max(F.lit(None).cast("double")), 0),
              TableCheck("null_free", lambda _: F.max(F.lit(None).cast("double"))),
              TableCheck("below", mean, 5), TableCheck("above", mean, 0, 3)]
    got = {row.check: row for row in run_table_checks(table, checks).collect()}
    assert {name for name, row in got.items() if row.success} == {"within", "free", "null_free"}
    assert got["within"].observed_value == 4 and got["null"].observed_value is None


def test_measures_of_several_steps_and_own_aggregates(table):
    @F.pandas_udf("double")
    def spread(prices: pd.Series) -> float:
        return prices.max() - prices.min()
    checks = [TableCheck("own_aggregate", lambda t: t.agg(spread("price")), 8, 8),
              TableCheck("largest_group", lambda t: t.groupBy("name").count().agg(F.max("count")), 2, 2),
              TableCheck("rows", lambda t: F.count(F.lit(1)), 4, 4),
              TableCheck("no_row", lambda t: t.where("false").select("price"), 0)]
    assert [row.success for row in run_table_checks(table, checks).collect()] == [True, True, True, False]


@pytest.mark.parametrize("measure", [None, lambda t: None, lambda t: 3, lambda t: t, "price"])
def test_checks_without_a_usable_measure_raise(table, measure):
    with pytest.raises(ValueError, match="odd"):
        run_table_checks(table, [TableCheck("odd", measure)])


def test_repeated_names_raise(table):
    with pytest.raises(ValueError, match="same"):
        run_table_checks(table, [TableCheck("same", lambda t: F.max("price"))] * 2)


def test_failed_checks_stop_the_job_unless_told_to_warn(spark, odd):
    many = [TableCheck("many_rows", lambda _: F.count(F.lit(1)), 1e12)]
    with pytest.raises(SuiteFailed, match="many_rows"):
        reports.user_defined_checks(spark, odd, many)
    with pytest.warns(UserWarning, match="many_rows"):
        stored = reports.user_defined_checks(spark, odd, many, run_id="kept", on_failure="warn")
    assert [row.success for row in stored.collect()] == [False]
