"""Resumable job steps.

Each step's output is written as Parquet under the run's folder, followed by a
``_DONE`` marker. A rerun of the same run id reads finished steps back instead
of recomputing them, so a job stopped half-way resumes from its last finished
step; reading the written table also cuts the lineage for later steps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..session import work_path
from ..sources.files import path_exists, touch


class RunSteps:
    """Steps of one run of a flow, stored under ``<checkpoint dir>/shopstream/runs``."""

    def __init__(self, spark: SparkSession, flow: str, run_id: str, root: str | None = None):
        self.spark = spark
        self.flow = flow
        self.run_id = run_id
        self.folder = (root.rstrip("/") if root else work_path(spark, "runs")) + f"/{flow}/{run_id}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def done(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name) + "/_DONE")

    def step(self, name: str, compute: Callable[[], DataFrame],
             sort_by: list[str] | None = None) -> DataFrame:
        """Output of step ``name``: computed and written once per run, then read."""
        path = self.path(name)
        if not self.done(name):
            out = compute()
            if sort_by:
                out = out.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
            out.write.mode("overwrite").parquet(path + "/data")
            touch(self.spark, path + "/_DONE")
        return self.spark.read.parquet(path + "/data")

    def record(self, name: str, df: DataFrame) -> DataFrame:
        """Write a small result (metrics, check results) for this run."""
        return self.step(name, lambda: df)
