"""Alerts when a video suddenly gains views faster than ever before.

Snapshot rows arrive as a stream.  The stream's state holds the captures of each
video, so a late older run finds its place among them: alerts that it refutes
are withdrawn and missed ones are made up for.  Each micro-batch writes what it
changed under its own number; a batch that is repeated after a stop replaces its
earlier attempt.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from channelscope.functions import whole_number_cell

#: The views gained must be at least the previous count divided by this.
PARTS = 20
_CHANGE = "video_id string, captured long, views_per_hour double, previous_best double, holds boolean"
_STATE = "captured array<bigint>, views array<bigint>"


def alert_changes(snapshots: DataFrame, parts: int = PARTS) -> DataFrame:
    """Alerts that new rows of a snapshot stream raise (``holds``) or refute (not ``holds``)."""

    def alerts(counts: dict[int, int]) -> dict[int, tuple[float, float]]:
        found, best, before = {}, None, None
        for captured, views in sorted(counts.items()):
            if before:
                gained = views - before[1]
                speed = gained / ((captured - before[0]) / 3_600_000_000)
                if best is not None and gained > 0 and speed > best and parts * gained >= before[1]:
                    found[captured] = speed, best
                best = speed if best is None else max(best, speed)
            before = captured, views
        return found

    def changed(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        counts = dict(zip(*map(list, state.get))) if state.exists else {}
        before = alerts(counts)
        for batch in batches:
            for captured, views in zip(batch["captured"].tolist(), batch["views"].tolist()):
                counts[captured] = max(views, counts.get(captured, views))
        state.update((list(map(int, counts)), list(map(int, counts.values()))))
        after = alerts(counts)
        rows = [(*key, at, *after[at], True) for at in after if after[at] != before.get(at)]
        rows += [(*key, at, *before[at], False) for at in before if at not in after]
        if rows:
            yield pd.DataFrame(rows, columns=["video_id", "captured", "views_per_hour", "previous_best", "holds"])

    counted = snapshots.select("video_id", F.unix_micros("captured_at").alias("captured"), whole_number_cell("viewCount").alias("views"))
    return counted.where("views is not null").groupBy("video_id").applyInPandasWithState(
        changed, _CHANGE, _STATE, "update", GroupStateTimeout.NoTimeout
    )


class SurgeAlerts:
    """The alerts under ``root``, kept up to date by a snapshot stream."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        spark.createDataFrame([], _CHANGE).write.mode("ignore").parquet(f"{self.root}/changes/batch=-1")

    def follow(self, snapshots: DataFrame, available_now: bool = True, processing_time: str = "5 minutes") -> None:
        """Take in the rows that landed since the last call; without ``available_now``, go on until stopped."""

        def write(changes: DataFrame, batch: int) -> None:
            changes.write.mode("overwrite").parquet(f"{self.root}/changes/batch={batch}")

        trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
        writer = alert_changes(snapshots).writeStream.outputMode("update").foreachBatch(write)
        writer.option("checkpointLocation", f"{self.root}/progress").trigger(**trigger).start().awaitTermination()

    def read(self) -> DataFrame:
        """The alerts that hold now, one row per video and capture."""
        changes = self.spark.read.schema(f"{_CHANGE}, batch long").parquet(f"{self.root}/changes")
        last = F.max_by(F.struct("views_per_hour", "previous_best", "holds"), "batch").alias("last")
        found = changes.groupBy("video_id", "captured").agg(last).where("last.holds")
        return found.select("video_id", F.timestamp_micros("captured").alias("captured_at"), "last.views_per_hour", "last.previous_best")
