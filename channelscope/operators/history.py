"""Analyses over the snapshot history: how videos change from run to run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.functions import whole_number_cell


def video_view_growth(snapshots: DataFrame) -> DataFrame:
    """Views gained by each video since the previous run it appeared in.

    Per (run_id, video_id): ``viewCount`` is the largest parsed view count of
    the video's rows in that run (null when none parses).  The previous run is
    the latest earlier run (by captured_at, then run_id) with a row for the
    video; ``views_gained`` and ``hours_since_previous`` are null for a
    video's first run.  Runs first collapse to one row per video, so the
    window sorts at most one row per run for each video.
    """
    per_run = snapshots.groupBy("run_id", "video_id").agg(
        F.max("captured_at").alias("captured_at"),
        F.max(whole_number_cell("viewCount")).alias("viewCount"),
    )
    order = Window.partitionBy("video_id").orderBy("captured_at", "run_id")
    previous = per_run.select(
        "*",
        F.lag("run_id").over(order).alias("previous_run_id"),
        F.lag("viewCount").over(order).alias("previous_viewCount"),
        F.lag("captured_at").over(order).alias("_previous_at"),
    )
    return previous.select(
        "run_id",
        "video_id",
        "viewCount",
        "previous_run_id",
        "previous_viewCount",
        (F.col("viewCount") - F.col("previous_viewCount")).alias("views_gained"),
        ((F.unix_micros("captured_at") - F.unix_micros("_previous_at")) / F.lit(3_600_000_000.0)).alias(
            "hours_since_previous"
        ),
    )


def channel_subscriber_growth(channel_stats: DataFrame, channel_responses: DataFrame) -> DataFrame:
    """Change of each channel's subscribers, views and video count since its previous run.

    ``channel_stats`` holds rows of the channel statistics table.  Runs are
    ordered by their earliest channel-response fetch (then run_id).  Per
    (run_id, channel_id) the largest value of each counter is taken, so a
    channel listed twice in one run counts once.  Changes are null in a
    channel's first run and wherever either value is hidden.
    """
    run_order = channel_responses.groupBy("run_id").agg(F.min("fetched_at").alias("run_fetched_at"))
    per_run = channel_stats.groupBy("run_id", "channel_id").agg(
        F.max("subscribers").alias("subscribers"),
        F.max("views").alias("views"),
        F.max("totalVideos").alias("totalVideos"),
    )
    order = Window.partitionBy("channel_id").orderBy("run_fetched_at", "run_id")
    lagged = per_run.join(run_order, "run_id").select(
        "*",
        F.lag("run_id").over(order).alias("previous_run_id"),
        *[F.lag(c).over(order).alias(f"_previous_{c}") for c in ("subscribers", "views", "totalVideos")],
    )
    return lagged.select(
        "run_id",
        "channel_id",
        "subscribers",
        "views",
        "totalVideos",
        "previous_run_id",
        (F.col("subscribers") - F.col("_previous_subscribers")).alias("subscribers_gained"),
        (F.col("views") - F.col("_previous_views")).alias("views_gained"),
        (F.col("totalVideos") - F.col("_previous_totalVideos")).alias("videos_added"),
    )


METADATA = ("channelTitle", "title", "description", "tags")


def video_metadata_history(snapshots: DataFrame) -> DataFrame:
    """Versions of each video's channel name, title, description and tags.

    A version lasts while consecutive runs with the video hold the same texts;
    it is valid from its first run until the next version begins (null for the
    last).  Where rows of one run differ, the least texts count, nulls last.
    Runs first collapse to one row per video, so the window sorts at most one
    row per run for each video.
    """
    nulls_last = [c for name in METADATA for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    per_run = snapshots.groupBy("video_id", "captured_at", "run_id").agg(F.min(F.struct(*nulls_last)).alias("texts"))
    order = Window.partitionBy("video_id").orderBy("captured_at", "run_id")
    numbered = per_run.select(
        "*",
        F.lag("texts").over(order).alias("before"),
        F.row_number().over(order).alias("nth"),
        F.count(F.lit(1)).over(Window.partitionBy("video_id")).alias("runs"),
    )
    # Only the first run of each version goes on.
    first = numbered.where((F.col("nth") == 1) | (F.col("texts") != F.col("before")))
    next_nth = F.coalesce(F.lead("nth").over(order), F.col("runs") + 1)
    return first.select(
        "video_id",
        F.row_number().over(order).alias("version"),
        *[F.col(f"texts.{name}").alias(name) for name in METADATA],
        F.col("captured_at").alias("valid_from"),
        F.lead("captured_at").over(order).alias("valid_to"),
        (next_nth - F.col("nth")).cast("long").alias("n_runs"),
    )


def peak_viewing_times(snapshots: DataFrame) -> DataFrame:
    """Views gained per UTC weekday and hour, spread evenly between a video's captures.

    Always 168 rows.  ``hours_covered`` is how much of that hour lies between
    the first and the last capture.  Gains are summed per pair of captures
    before they are spread, so the rows per hour grow with the runs, not with
    the videos.
    """
    counts = (
        snapshots.select("video_id", "captured_at", whole_number_cell("viewCount").alias("views"))
        .where("views is not null")
        .groupBy("video_id", "captured_at")
        .agg(F.max("views").alias("views"))
    )
    order = Window.partitionBy("video_id").orderBy("captured_at")
    gains = (
        counts.select(
            F.lag("captured_at").over(order).alias("since"),
            F.col("captured_at").alias("until"),
            (F.col("views") - F.lag("views").over(order)).alias("gain"),
        )
        .where("since is not null")
        .groupBy("since", "until")
        .agg(F.sum("gain").alias("gain"))
    )
    # The whole span has no gain; it measures how often each hour occurred.
    span = snapshots.agg(F.min("captured_at").alias("since"), F.max("captured_at").alias("until"), F.lit(None).cast("long").alias("gain"))
    hours = F.sequence(F.date_trunc("hour", "since"), F.date_trunc("hour", "until"), F.expr("interval 1 hour"))
    spread = gains.union(span).select("*", F.explode(hours).alias("hour"))
    hour_end = F.unix_micros("hour") + 3_600_000_000
    inside = F.least(F.unix_micros("until"), hour_end) - F.greatest(F.unix_micros("since"), F.unix_micros("hour"))
    length = F.unix_micros("until") - F.unix_micros("since")
    found = spread.groupBy(F.weekday("hour").alias("day"), F.hour("hour").alias("view_hour")).agg(
        F.sum(F.when(length > 0, F.col("gain") * (inside / length))).alias("gained"),
        F.sum(F.when(F.col("gain").isNull(), inside / 3_600_000_000)).alias("covered"),
    )
    every = snapshots.sparkSession.range(168).select(
        F.floor(F.col("id") / 24).cast("int").alias("day"), (F.col("id") % 24).cast("int").alias("view_hour")
    )
    names = F.array(*map(F.lit, ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")))
    covered = F.coalesce("covered", F.lit(0.0))
    gained = F.coalesce("gained", F.lit(0.0))
    return every.join(found, ["day", "view_hour"], "left").select(
        F.get(names, F.col("day")).alias("viewDayName"),
        "view_hour",
        gained.alias("views_gained"),
        covered.alias("hours_covered"),
        F.when(covered > 0, gained / covered).alias("views_per_hour"),
    )
