"""Tables that grow by batches of changes, kept small to read by merging in levels.

Every batch writes the rows of the keys it changes as one run of its own. When
``merge_at`` runs of a level have come together, the next batch first merges them
into one run of the level above, with only the newest rows of each key, so that
readers open few runs however many batches there were. Rows lie in buckets by a
hash of ``bucket_by``; a merge that knows which keys it touches reads the buckets
of those keys only.

Batches have increasing numbers. One that is repeated after a failure replaces its
own run and reads the table as it was before, because only runs of earlier batches
are ever merged. Runs that a merge has replaced are no longer read; they stay for
readers that still use them, and ``replaced_runs`` lists what may be deleted.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.files import matching_paths

_RUN = re.compile(r"/level=(\d+)/first=(\d+)/last=(\d+)/_SUCCESS$")


@dataclass(frozen=True, order=True)
class Run:
    """What the batches ``first`` to ``last`` changed."""

    first: int
    last: int
    level: int

    @property
    def folder(self) -> str:
        return f"level={self.level}/first={self.first}/last={self.last}"


@dataclass(frozen=True)
class KeyedTable:
    """A stored table whose newest batch wins for every key.

    ``schema`` names the table's columns; with ``live``, one of them, rows where it
    is false mark keys that are gone.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    schema: str
    bucket_by: tuple[str, ...] = ()
    live: str | None = None
    buckets: int = 32
    merge_at: int = 8

    def _complete_runs(self) -> list[Run]:
        found = map(_RUN.search, matching_paths(self.spark, f"{self.path}/level=*/first=*/last=*/_SUCCESS"))
        return [Run(int(m[2]), int(m[3]), int(m[1])) for m in found if m]

    def runs(self, before: int | None = None) -> list[Run]:
        """The runs that make up the table, or what it was before a batch, oldest first."""
        chosen: list[Run] = []
        for run in sorted(self._complete_runs(), key=lambda r: (r.first, -r.level)):
            if (before is None or run.last < before) and (not chosen or run.first > chosen[-1].last):
                chosen.append(run)
        return chosen

    def replaced_runs(self) -> list[str]:
        """Folders that merges have replaced; no new reader uses them."""
        used = set(self.runs())
        return sorted(f"{self.path}/{run.folder}" for run in self._complete_runs() if run not in used)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*(self.bucket_by or self.keys)), F.lit(self.buckets)).cast("int")

    def _newest(self, runs: list[Run], touched: DataFrame | None = None) -> DataFrame:
        schema = f"{self.schema}, batch_id bigint, level int, first bigint, last bigint, bucket int"
        if not runs:
            return self.spark.createDataFrame([], schema)
        rows = (self.spark.read.option("basePath", self.path).schema(schema)
                .parquet(*(f"{self.path}/{run.folder}" for run in runs)))
        if touched is not None:
            numbers = [row[0] for row in touched.select(self._bucket()).distinct().collect()]
            rows = rows.where(F.col("bucket").isin(numbers)).join(touched, touched.columns, "left_semi")
        if len(runs) == 1:
            return rows
        newest = F.max("batch_id").over(Window.partitionBy(*self.keys))
        return rows.withColumn("_newest", newest).where("batch_id = _newest").drop("_newest")

    def read(self, touched: DataFrame | None = None, before: int | None = None) -> DataFrame:
        """The table, or what it was before a batch.

        ``touched`` holds keys, with at least the columns in ``bucket_by``; only their rows are read.
        """
        rows = self._newest(self.runs(before), touched)
        rows = rows.where(F.col(self.live)) if self.live else rows
        return rows.drop("batch_id", "level", "first", "last", "bucket", *([self.live] if self.live else []))

    def changes(self, batch_id: int) -> DataFrame:
        """The rows that a batch has just written, marks of keys that are gone included."""
        return self._newest([Run(batch_id, batch_id, 0)]).drop("batch_id", "level", "first", "last", "bucket")

    def _write(self, rows: DataFrame, run: Run) -> None:
        columns = [field.name for field in self.spark.createDataFrame([], self.schema).schema]
        (rows.select(*columns, "batch_id", self._bucket().alias("bucket")).hint("rebalance", "bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/{run.folder}"))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Stores the new rows of all keys that batch ``batch_id`` changes."""
        runs = self.runs(before=batch_id)
        while len(last := runs[-self.merge_at:]) == self.merge_at and len({run.level for run in last}) == 1:
            merged = Run(last[0].first, last[-1].last, last[0].level + 1)
            rows_left = self._newest(last)
            if self.live and len(last) == len(runs):  # nothing older is left that a mark could hide
                rows_left = rows_left.where(F.col(self.live))
            self._write(rows_left, merged)
            runs[-self.merge_at:] = [merged]
        self._write(rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")), Run(batch_id, batch_id, 0))
