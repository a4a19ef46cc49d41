"""Add every landed run to the snapshot history as its manifests arrive.

The history holds clean rows in one folder per micro-batch and run.  A small
table of commits, written last, says which micro-batch a run's rows are taken
from, so a run that lands again replaces its earlier rows, a failed or
unfinished write is never read, and reading one run opens no other run's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from channelscope.operators.cleaning import CLEAN_TABLE_COLUMNS, clean_videos
from channelscope.operators.playlists import NO_LIMITS, FetchLimits
from channelscope.plans.enrich import enrich_snapshot
from channelscope.plans.normalize import snapshot_csv_round_trip
from channelscope.sources.landed import LandedTables

_COMMIT = "run_id string, captured_at timestamp, path string"
#: Number of the folder that the history starts from, before any micro-batch.
START = -1


class SnapshotHistory:
    """The history under ``root``, which starts from clean ``snapshots`` the first time."""

    def __init__(self, landed: LandedTables, root: str, snapshots: DataFrame, limits: FetchLimits = NO_LIMITS):
        self.spark: SparkSession = landed.spark
        self.landed, self.root, self.limits = landed, root.rstrip("/"), limits
        self.rows_schema = clean_videos(snapshots).schema
        self.spark.createDataFrame([], _COMMIT).write.mode("ignore").parquet(f"{self.root}/commits/batch={START - 1}")
        if self.commits().isEmpty():
            runs = snapshots.groupBy("run_id").agg(F.max("captured_at").alias("captured_at"))
            self._write(START, clean_videos(snapshots), runs.withColumn("path", F.lit(None).cast("string")))

    def commits(self) -> DataFrame:
        """Which runs each micro-batch wrote, with the landed groups that it had news of."""
        return self.spark.read.schema(f"{_COMMIT}, batch long").parquet(f"{self.root}/commits")

    def _write(self, batch: int, rows: DataFrame, commits: DataFrame) -> None:
        # A micro-batch that is repeated after a stop replaces its own folder, never another.
        rows.hint("rebalance", "run_id").write.mode("overwrite").partitionBy("run_id").parquet(f"{self.root}/rows/batch={batch}")
        commits.write.mode("overwrite").parquet(f"{self.root}/commits/batch={batch}")

    def add(self, manifests: DataFrame, batch: int) -> None:
        """foreachBatch handler: take in the runs that these manifests have news of."""
        known = self.commits().where((F.col("batch") < batch) & F.col("path").isNotNull()).select("path")
        news = manifests.join(known, "path", "left_anti").groupBy("run_id", "path").agg(F.max("captured_at").alias("captured_at")).persist()
        try:
            # The ids of the runs that landed since the last micro-batch, so that only their responses are read.
            runs = [r.run_id for r in news.select("run_id").distinct().collect()]
            if runs:
                snapshot = enrich_snapshot(self.landed, runs, self.limits)
                cells = snapshot_csv_round_trip(self.spark, snapshot, f"{self.root}/csv/{uuid.uuid4().hex}")
                self._write(batch, clean_videos(cells), news.select("run_id", "captured_at", "path"))
        finally:
            news.unpersist()

    def follow(self, manifests: DataFrame) -> None:
        """Take in all manifests that arrived since the last call."""
        writer = manifests.writeStream.foreachBatch(self.add).option("checkpointLocation", f"{self.root}/progress")
        writer.trigger(availableNow=True).start().awaitTermination()

    def read(self, run_id: str | None = None) -> DataFrame:
        """Clean rows of all runs, or of one, with the run's ``captured_at``."""
        schema = T.StructType([*[f for f in self.rows_schema if f.name != "run_id"], T.StructField("run_id", T.StringType()), T.StructField("batch", T.LongType())])
        rows, commits = self.spark.read.schema(schema).parquet(f"{self.root}/rows"), self.commits()
        if run_id is not None:
            rows, commits = rows.where(F.col("run_id") == run_id), commits.where(F.col("run_id") == run_id)
        # Manifests know better when a run was captured than the rows the history started from.
        newest = commits.groupBy("run_id").agg(
            F.max("batch").alias("batch"), F.max(F.struct(F.col("path").isNotNull(), "captured_at"))["captured_at"].alias("captured_at")
        )
        return rows.join(newest, ["run_id", "batch"]).select("run_id", "captured_at", *CLEAN_TABLE_COLUMNS[1:])
