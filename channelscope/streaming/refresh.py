"""Keep published outputs current as run manifests arrive.

A run's responses may land in many groups; each group's manifest is written
after its files.  Streaming the response files themselves could split a run
across micro-batches, so the stream reads the small manifests instead.  Each
micro-batch finds its newest run and compares it with the published version:

* an older run, or a group of the published run that was already included,
  changes nothing (replays and late older runs);
* a newer run, or a new group of the published run, triggers a rebuild of
  that run from the landed responses as a batch job, published as one
  version with a commit marker.

Progress lives in the stream's checkpoint and the outcome in the marker, so a
restarted stream resumes without republishing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from channelscope import schemas
from channelscope.operators.cleaning import typed_snapshot
from channelscope.operators.playlists import NO_LIMITS, FetchLimits
from channelscope.plans.enrich import enrich_snapshot
from channelscope.plans.normalize import snapshot_csv_round_trip
from channelscope.operators.star import star_tables
from channelscope.sources.landed import LandedTables
from channelscope.sources.published import TableStore

# Builds the tables to publish from the typed, imputed rows of one run (not
# yet deduplicated: distinct projections need no whole-row dedup, counting
# builders apply ``clean_videos.distinct`` themselves).
TableBuilder = Callable[[DataFrame], dict[str, DataFrame]]


def manifest_stream(spark: SparkSession, folder: str, file_glob: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Stream run manifests landing in ``folder`` (optionally only files matching ``file_glob``)."""
    reader = spark.readStream.schema(schemas.RUN_MANIFESTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.format(fmt).load(folder)


class ManifestRefresh:
    """Rebuild and publish a run's outputs when its manifests arrive.

    ``build`` turns the clean rows of the newest run into the tables to
    publish; by default the six star tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        landed: LandedTables,
        store_root: str,
        csv_root: str,
        build: TableBuilder = star_tables,
        limits: FetchLimits = NO_LIMITS,
    ):
        self.spark = spark
        self.limits = limits
        self.landed = landed
        self.store = TableStore(spark, store_root).initialize()
        self.csv_root = csv_root
        self.build = build

    def typed_rows(self, run_id: str) -> DataFrame:
        """Enrich the run, pass it through the snapshot CSV and type and impute it."""
        snapshot = enrich_snapshot(self.landed, run_id, self.limits)
        # A folder for each rebuild: a run that ends up empty must not find its earlier rows.
        csv_root = f"{self.csv_root}/{uuid.uuid4().hex}"
        return typed_snapshot(snapshot_csv_round_trip(self.spark, snapshot, csv_root, run_id))

    def rebuild(self, run_id: str, captured_at, groups: DataFrame) -> None:
        clean = self.typed_rows(run_id).persist()
        try:
            self.store.publish(self.build(clean), run_id, captured_at, groups)
        finally:
            clean.unpersist()

    def handle_batch(self, manifests: DataFrame, batch_id: int) -> None:
        """foreachBatch handler: rebuild only for a newer run or a new group of the published run."""
        newest = manifests.select(F.max(F.struct("captured_at", "run_id")).alias("m")).first().m
        if newest is None:
            return
        current = self.store.current()
        if current is not None and current.captured_at is not None and (
            (newest.captured_at, newest.run_id) < (current.captured_at, current.run_id)
        ):
            return
        groups = manifests.where(F.col("run_id") == newest.run_id).select("path").distinct()
        if current is not None and current.run_id == newest.run_id:
            known = self.store.groups(current.version)
            news = groups.join(known, "path", "left_anti")
            if news.isEmpty():
                return
            groups = known.union(news)
        self.rebuild(newest.run_id, newest.captured_at, groups)

    def run(
        self,
        manifests: DataFrame,
        checkpoint_location: str,
        available_now: bool = True,
        processing_time: str = "5 minutes",
    ) -> StreamingQuery:
        """Run the stream and return it.

        With ``available_now`` the call processes the manifests landed so far
        and returns when done; otherwise the stream keeps running on a
        ``processing_time`` trigger (the extraction interval) until stopped.
        """
        writer = manifests.writeStream.foreachBatch(self.handle_batch).option(
            "checkpointLocation", checkpoint_location
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query
