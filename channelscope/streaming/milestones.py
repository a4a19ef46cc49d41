"""When each video was first seen with 1,000, 10,000, 100,000 and more views.

Snapshot rows arrive as a stream.  Each micro-batch appends the milestones that
are new or earlier than known, and readers take the earliest time, so neither
the order of runs nor a batch that is repeated after a stop matters, and the
stream keeps no state of its own beside its progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope import schemas
from channelscope.functions import whole_number_cell

MILESTONES = [10**k for k in range(3, 19)]
_SCHEMA = "video_id string, milestone long, reached_at timestamp"


def snapshot_stream(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stream snapshot rows landing at ``path``."""
    return spark.readStream.schema(schemas.VIDEO_SNAPSHOTS).format(fmt).load(path)


def reached_milestones(snapshots: DataFrame) -> DataFrame:
    """``video_id``, ``milestone`` and the earliest capture with so many views."""
    views = snapshots.select("video_id", "captured_at", whole_number_cell("viewCount").alias("views"))
    passed = F.filter(F.array(*map(F.lit, MILESTONES)).cast("array<bigint>"), lambda m: m <= F.col("views"))
    return (
        views.select("video_id", "captured_at", F.explode(passed).alias("milestone"))
        .groupBy("video_id", "milestone")
        .agg(F.min("captured_at").alias("reached_at"))
    )


class MilestoneTable:
    """The milestones known so far, stored as Parquet at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        spark.createDataFrame([], _SCHEMA).write.mode("ignore").parquet(path)

    def read(self) -> DataFrame:
        known = self.spark.read.schema(_SCHEMA).parquet(self.path)
        return known.groupBy("video_id", "milestone").agg(F.min("reached_at").alias("reached_at"))

    def add(self, snapshots: DataFrame, batch_id: int) -> None:
        """foreachBatch handler."""
        known = self.read().withColumnRenamed("reached_at", "known_at")
        found = reached_milestones(snapshots).join(known, ["video_id", "milestone"], "left")
        news = found.where("known_at is null or reached_at < known_at").drop("known_at")
        news.write.mode("append").parquet(self.path)

    def follow(self, snapshots: DataFrame, checkpoint_location: str) -> None:
        """Take in all rows landed since the last call with this checkpoint."""
        writer = snapshots.writeStream.foreachBatch(self.add).option("checkpointLocation", checkpoint_location)
        writer.trigger(availableNow=True).start().awaitTermination()
