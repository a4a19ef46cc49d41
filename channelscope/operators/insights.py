"""Analyses over clean video rows: channel averages, per-channel top and bottom
videos, publishing day and hour, favourite upload day and approximate
distribution summaries.

Grouped measures use partial aggregation, so a channel holding a large share
of the rows is pre-aggregated inside every task.  Per-channel top-k keeps its
rank filter directly on the window, which Spark turns into a per-task group
limit before the shuffle: at most k rows per channel and task cross the
network however large the channel is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.functions import tags_text_to_array
from channelscope.operators.ordered import with_previous

TOP_K = 3
# Rank accuracy of approximate percentiles: relative rank error 1 / accuracy.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_SKETCH_BITS = 14


def _mean_views() -> F.Column:
    return F.avg("viewCount").alias("avg_views")


def channel_avg_views(clean: DataFrame) -> DataFrame:
    """Per channelTitle: rows and mean of non-null view counts (null when none)."""
    return clean.groupBy("channelTitle").agg(F.count(F.lit(1)).alias("n_videos"), _mean_views())


def ranked_channel_views(clean: DataFrame, k: int | None = None) -> DataFrame:
    """Channels ranked by mean views, descending, nulls last, ties by name; optional top ``k``."""
    ranked = channel_avg_views(clean).orderBy(
        F.col("avg_views").desc_nulls_last(), F.col("channelTitle").asc_nulls_last()
    )
    return ranked.limit(k) if k is not None else ranked


def _top_per_channel(candidates: DataFrame, order: list[F.Column], k: int) -> DataFrame:
    window = Window.partitionBy("channelTitle").orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)


def top_videos_per_channel(clean: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most viewed videos of each channel; ties by video_id, then title.

    Candidates are distinct (channelTitle, video_id, title, viewCount) with
    non-null views.
    """
    candidates = (
        clean.where(F.col("viewCount").isNotNull())
        .select("channelTitle", "video_id", "title", "viewCount")
        .distinct()
    )
    ranked = _top_per_channel(
        candidates,
        [F.col("viewCount").desc(), F.col("video_id").asc_nulls_last(), F.col("title").asc_nulls_last()],
        k,
    )
    return ranked.select("channelTitle", F.col("rank").cast("int"), "video_id", "title", "viewCount")


def least_engaging_per_channel(clean: DataFrame, k: int = TOP_K, metric: F.Column | None = None) -> DataFrame:
    """The ``k`` least engaging videos of each channel among videos with views > 0.

    ``metric`` defaults to ``likeRatio + commentRatio``; ties by video_id,
    then title.
    """
    engagement = metric if metric is not None else F.col("likeRatio") + F.col("commentRatio")
    candidates = (
        clean.where(F.col("viewCount") > 0)
        .select("channelTitle", "video_id", "title", engagement.alias("engagement"))
        .distinct()
    )
    ranked = _top_per_channel(
        candidates,
        [
            F.col("engagement").asc_nulls_last(),
            F.col("video_id").asc_nulls_last(),
            F.col("title").asc_nulls_last(),
        ],
        k,
    )
    return ranked.select("channelTitle", F.col("rank").cast("int"), "video_id", "title", "engagement")


def _publish_keys() -> dict[str, F.Column]:
    """Publication keys the view averages can group by."""
    return {"day": F.col("publishDayName"), "hour": F.hour("publishedAt").cast("int").alias("publish_hour")}


def avg_views_by(clean: DataFrame, by: tuple[str, ...] = ("day", "hour")) -> DataFrame:
    """Rows and mean views per publication key: weekday, UTC hour or both.

    Null keys form their own groups; the mean ignores null view counts.
    """
    keys = _publish_keys()
    unknown = set(by) - set(keys)
    if not by or unknown:
        raise ValueError(f"group by day and/or hour, not {sorted(unknown) or 'nothing'}")
    return clean.groupBy(*[keys[k] for k in by]).agg(F.count(F.lit(1)).alias("n_videos"), _mean_views())


def avg_views_by_day_hour(clean: DataFrame) -> DataFrame:
    """Per (publishDayName, UTC publish hour): rows and mean views."""
    return avg_views_by(clean, ("day", "hour"))


def avg_views_by_weekday(clean: DataFrame) -> DataFrame:
    """Per publishDayName: rows and mean views."""
    return avg_views_by(clean, ("day",))


def avg_views_by_hour(clean: DataFrame) -> DataFrame:
    """Per UTC publish hour: rows and mean views."""
    return avg_views_by(clean, ("hour",))


def favorite_upload_day(clean: DataFrame) -> DataFrame:
    """Per channel, every weekday whose upload count equals the channel's maximum.

    Rows with a null weekday are ignored.  The window runs on the per-day
    counts (at most seven rows per channel), never on the video rows.
    """
    per_day = (
        clean.where(F.col("publishDayName").isNotNull())
        .groupBy("channelTitle", "publishDayName")
        .agg(F.count(F.lit(1)).alias("n_uploads"))
    )
    best = F.max("n_uploads").over(Window.partitionBy("channelTitle"))
    return per_day.withColumn("_best", best).where(F.col("n_uploads") == F.col("_best")).drop("_best")


def channel_view_quantiles(clean: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of non-null view counts per channel.

    ``percentile_approx`` keeps a bounded sketch per channel and returns
    observed values whose rank error is at most n / accuracy.
    """
    views = clean.where(F.col("viewCount").isNotNull())
    summary = views.groupBy("channelTitle").agg(
        F.count(F.lit(1)).alias("n_views"),
        F.percentile_approx("viewCount", [0.5, 0.9], accuracy).alias("_q"),
    )
    return summary.select(
        "channelTitle",
        "n_views",
        F.col("_q")[0].cast("long").alias("median_views"),
        F.col("_q")[1].cast("long").alias("p90_views"),
    )


def distinct_videos_per_channel(snapshots: DataFrame, sketch_bits: int = DISTINCT_SKETCH_BITS) -> DataFrame:
    """Approximate distinct non-null video ids per channelTitle.

    The sketch counts exactly up to 2**sketch_bits ids, so small channels carry no error.
    """
    return snapshots.groupBy("channelTitle").agg(
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("video_id", sketch_bits)), F.lit(0)).cast("long").alias("n_videos_approx")
    )


def tag_performance(clean: DataFrame) -> DataFrame:
    """Per normalised tag: videos carrying it, their mean views and mean engagement.

    Tags come from the snapshot's list text; a tag is normalised by trimming
    outer spaces and folding case, empty tags are dropped, and a row listing
    one tag twice counts once.  ``n_videos`` counts distinct video ids;
    ``avg_views`` is the mean of non-null view counts of the tagged rows;
    ``avg_engagement`` the mean of likeRatio + commentRatio over tagged rows
    with views > 0.  Partial aggregation per task keeps a tag carried by a
    large share of the videos cheap.
    """
    tags = F.array_distinct(
        F.filter(F.transform(tags_text_to_array("tags"), lambda t: F.lower(F.trim(t))), lambda t: t != "")
    )
    tagged = clean.select("video_id", "viewCount", "likeRatio", "commentRatio", F.explode(tags).alias("tag"))
    engagement = F.when(F.col("viewCount") > 0, F.col("likeRatio") + F.col("commentRatio"))
    return tagged.groupBy("tag").agg(
        F.count_distinct("video_id").alias("n_videos"),
        F.avg("viewCount").alias("avg_views"),
        F.avg(engagement).alias("avg_engagement"),
    )


# Duration bands of the format report: (label, lower bound in seconds), ascending;
# a band runs up to the next band's bound.
DURATION_BANDS = [("under_1m", 0), ("1m_10m", 60), ("10m_30m", 600), ("30m_60m", 1800), ("over_1h", 3600)]


def duration_band(seconds: F.Column) -> F.Column:
    """The label of the duration band ``seconds`` falls in; null seconds give null."""
    band = F.when(seconds.isNull(), F.lit(None))
    for label, lower in reversed(DURATION_BANDS):
        band = band.when(seconds >= lower, F.lit(label))
    return band


def engagement_by_format(clean: DataFrame) -> DataFrame:
    """Rows, mean views and mean engagement per (definition, caption, duration band).

    Null keys form their own groups.  ``avg_views`` ignores null view counts;
    ``avg_engagement`` is the mean of likeRatio + commentRatio over rows with
    views > 0 (null when there are none).
    """
    engagement = F.when(F.col("viewCount") > 0, F.col("likeRatio") + F.col("commentRatio"))
    return clean.groupBy("definition", "caption", duration_band(F.col("durationSecs")).alias("duration_band")).agg(
        F.count(F.lit(1)).alias("n_videos"), _mean_views(), F.avg(engagement).alias("avg_engagement")
    )


def upload_gaps(clean: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Posting cadence per channel: uploads, first and last upload, mean and longest gap in days.

    Uploads are the distinct (channelTitle, video_id, publishedAt) with a
    publish time, in publish order (ties by video_id).  A gap is the time
    from one upload to the next; channels with one upload have null gaps.
    A null channelTitle is a channel of its own.
    The previous upload comes from a range-partitioned order, so a channel
    with a large share of the uploads is not sorted in one task.
    """
    uploads = (
        clean.where(F.col("publishedAt").isNotNull())
        .select("channelTitle", "video_id", "publishedAt")
        .distinct()
    )
    ordered = with_previous(uploads, "channelTitle", ["publishedAt", "video_id"], ["publishedAt"], num_partitions)
    gap_days = (F.unix_micros("publishedAt") - F.unix_micros("previous_publishedAt")) / F.lit(86_400_000_000.0)
    return ordered.groupBy("channelTitle").agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.min("publishedAt").alias("first_upload"),
        F.max("publishedAt").alias("last_upload"),
        F.avg(gap_days).alias("avg_gap_days"),
        F.max(gap_days).alias("max_gap_days"),
    )
