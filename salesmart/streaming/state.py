"""Epoch-versioned state for foreachBatch streaming sinks.

Each micro-batch writes its complete new state to a folder of its own and
then records a commit. A micro-batch that is replayed after a failure (same
epoch id) rebuilds from the last state committed *before* it, so a replay
never applies its rows twice, and a state folder is never overwritten while
it may be read. Readers take the state of the highest committed epoch.
Nothing here depends on the session catalog, so a restarted driver finds
the state again from storage alone.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class EpochState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def ensure(self) -> None:
        """Write an empty commit record, so reading never meets a missing folder."""
        marker = f"{self.root}/commits/start-{uuid.uuid4().hex[:8]}"
        self.spark.createDataFrame([], "epoch bigint, path string").coalesce(1).write.mode(
            "errorifexists"
        ).parquet(marker)

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("epoch bigint, path string").parquet(
                f"{self.root}/commits/*"
            )
        except AnalysisException:
            return None

    def committed_path(self, before_epoch: int | None = None) -> str | None:
        commits = self._commits()
        if commits is None:
            return None
        if before_epoch is not None:
            commits = commits.filter(F.col("epoch") < before_epoch)
        row = commits.orderBy(F.desc("epoch"), F.desc("path")).select("path").first()
        return row["path"] if row else None

    def read(self, schema: str, before_epoch: int | None = None) -> DataFrame:
        """The committed state (optionally as of before an epoch); empty if none."""
        path = self.committed_path(before_epoch)
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def write(self, df: DataFrame, epoch: int) -> None:
        attempt = f"{epoch}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/state/{attempt}"
        df.write.mode("errorifexists").parquet(path)
        self.spark.createDataFrame([(epoch, path)], "epoch bigint, path string").coalesce(
            1
        ).write.mode("errorifexists").parquet(f"{self.root}/commits/{attempt}")
