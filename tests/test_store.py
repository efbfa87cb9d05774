import random

import pytest
from pyspark.sql import functions as F

from shopstream.streaming.store import KeyedTable

SCHEMA = "key bigint, part bigint, value string, live boolean"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, f"{tmp_path}/table", ("key", "part"), SCHEMA, bucket_by=("key",), live="live",
                      buckets=6, merge_at=3)


def rows(table, before=None):
    return {(row.key, row.part): row.value for row in table.read(before=before).collect()}


def test_many_batches_leave_few_runs_and_the_newest_rows(spark, table):
    draw = random.Random(4)
    expected, history = {}, []
    for batch in range(50):
        changes = {(draw.randrange(9), draw.randrange(2)): draw.random() < 0.8 for _ in range(4)}
        table.write(spark.createDataFrame([(*key, f"v{batch}", live) for key, live in changes.items()], SCHEMA), batch)
        expected = {k: v for k, v in expected.items() if k not in changes} | {
            k: f"v{batch}" for k, live in changes.items() if live}
        history.append(expected)
        assert len(table.runs()) <= 9
    assert rows(table) == expected
    assert rows(table, before=49) == history[48]
    assert len(table.replaced_runs()) > 40
    used = {f"{table.path}/{run.folder}" for run in table.runs()}
    assert not used.intersection(table.replaced_runs())


def test_repeated_batch_counts_once(spark, table):
    for batch in [0, 1, 2, 3, 3, 4, 4, 5, 6, 6]:
        before = rows(table, before=batch)
        seen = before.get((1, 1), "") + str(batch)
        table.write(spark.createDataFrame([(1, 1, seen, True)], SCHEMA), batch)
    assert rows(table) == {(1, 1): "0123456"}


def test_only_buckets_of_touched_keys_are_read(spark, table):
    table.write(spark.range(200).select(F.col("id").alias("key"), F.lit(0).cast("bigint").alias("part"),
                                        F.lit("x").alias("value"), F.lit(True).alias("live")), 0)
    touched = spark.createDataFrame([(7,), (7,), (500,)], "key bigint").distinct()
    found = table.read(touched)
    assert [row.key for row in found.collect()] == [7]
    everything = {row[0] for row in table.read().select(F.input_file_name()).distinct().collect()}
    opened = {row[0] for row in table.read(touched).select(F.input_file_name()).distinct().collect()}
    assert len(opened) == 1 < len(everything)
    assert "PartitionFilters: [bucket" in found._jdf.queryExecution().toString()


def test_interrupted_writes_are_not_read(spark, table, tmp_path):
    table.write(spark.createDataFrame([(1, 1, "a", True)], SCHEMA), 0)
    # A made-up leftover of a job that stopped while writing.
    spark.createDataFrame([(1, 1, "b", True)], SCHEMA).write.parquet(f"{table.path}/level=0/first=1/last=1/bucket=0")
    assert rows(table) == {(1, 1): "a"}


def test_tables_without_rows(spark, table):
    assert rows(table) == {}
    for batch in range(5):
        table.write(spark.createDataFrame([], SCHEMA), batch)
    assert rows(table) == {}
