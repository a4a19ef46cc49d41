"""As-of join: for each question about a key at a time, the last state known by then.

Questions and states are laid on one time line per key, cut into buckets of
equal length.  Inside a bucket a window finds the last state; what an earlier
bucket ends with comes from one row per key and bucket.  So a key with a large
share of all rows is shared out over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.functions import snapshot_timestamp, whole_number_cell

BUCKET = "30 days"


def as_of_join(questions: DataFrame, states: DataFrame, key: str, asked_at: str, valid_from: str, bucket: str = BUCKET) -> DataFrame:
    """``questions`` with ``state``, the row of ``states`` for the same key that began last, at the time asked or before.

    ``state`` is null where nothing was known yet, or the key or time is null.
    Of states that begin together the greatest counts, columns compared in order.
    """
    length = F.unix_micros(F.lit("1970-01-01").cast("timestamp") + F.expr(f"interval {bucket}"))
    asked, state = F.struct(*[questions[f"`{c}`"] for c in questions.columns]), F.struct(*[states[f"`{c}`"] for c in states.columns])
    none = F.lit(None)
    line = questions.select(
        questions[key].alias("key"), questions[asked_at].alias("at"), asked.alias("asked"), none.cast(states.schema).alias("state")
    ).union(
        states.where(states[key].isNotNull() & states[valid_from].isNotNull()).select(
            states[key].alias("key"), states[valid_from].alias("at"), none.cast(questions.schema).alias("asked"), state.alias("state")
        )
    )
    line = line.withColumn("bucket", F.floor(F.unix_micros("at") / length))
    # A state counts for questions of its own time; sorting puts the greatest of equal times last.
    in_order = Window.partitionBy("key", "bucket").orderBy("at", F.col("asked").isNotNull(), "state")
    found = line.withColumn("found", F.last("state", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    ends = line.groupBy("key", "bucket").agg(F.max(F.when(F.col("state").isNotNull(), F.struct("at", "state"))).alias("end"))
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select(
        F.col("key").alias("_key"), F.col("bucket").alias("_bucket"), F.last("end.state", ignorenulls=True).over(earlier).alias("before")
    )
    answers = found.where(F.col("asked").isNotNull()).join(
        before.where("before is not null"), (F.col("key") == F.col("_key")) & (F.col("bucket") == F.col("_bucket")), "left"
    )
    return answers.select("asked.*", F.coalesce("found", "before").alias("state"))


def snapshot_as_of(snapshots: DataFrame, moments: DataFrame) -> DataFrame:
    """What was known of every video at each moment in ``as_of``, from its last capture by then.

    Videos not captured yet have no row.  Where rows of one capture differ, the
    one with the most views counts.
    """
    states = snapshots.select(
        "video_id",
        "captured_at",
        whole_number_cell("viewCount").alias("viewCount"),
        whole_number_cell("likeCount").alias("likeCount"),
        whole_number_cell("commentCount").alias("commentCount"),
        "title",
        "channelTitle",
        snapshot_timestamp("publishedAt").alias("publishedAt"),
    ).distinct()
    first = states.groupBy("video_id").agg(F.min("captured_at").alias("first"))
    # The moments are one small array; each video takes those since its first capture.
    asked = moments.agg(F.sort_array(F.collect_set("as_of")).alias("moments")).first()["moments"]
    since = F.filter(F.array(*map(F.lit, asked)).cast("array<timestamp>"), lambda moment: moment >= F.col("first"))
    questions = first.select("video_id", F.explode(since).alias("as_of"))
    names = [c for c in states.columns if c != "video_id"]
    return as_of_join(questions, states, "video_id", "as_of", "captured_at").select("video_id", "as_of", *[f"state.{c}" for c in names])


def week_starts(snapshots: DataFrame) -> DataFrame:
    """``as_of``: every Monday, 0:00 UTC, after the first capture, and the one after the last."""
    week = F.expr("interval 7 days")
    ends = snapshots.agg(F.date_trunc("week", F.min("captured_at")).alias("first"), F.date_trunc("week", F.max("captured_at")).alias("last"))
    return ends.where("first is not null").select(F.explode(F.sequence(F.col("first") + week, F.col("last") + week, week)).alias("as_of"))
