"""Analyses of growth and success over the snapshot history: milestones, rising tags, upload hours and bursts, months."""

from __future__ import annotations

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelscope.functions import snapshot_timestamp, tags_text_to_array, whole_number_cell

MILESTONES = (1_000, 10_000, 100_000, 1_000_000)
TRENDING = 20
WHITE = " \t\n\x0b\x0c\r"
DAY_MICROS = 86_400_000_000


def normal_tags(tags: Column) -> Column:
    """Distinct tags of a list, without outer white space and in lower case; empty ones go."""
    trimmed = F.transform(tags, lambda t: F.lower(F.btrim(t, F.lit(WHITE))))
    return F.array_distinct(F.filter(trimmed, lambda t: t != ""))


def captured_views(snapshots: DataFrame, **more: Column) -> DataFrame:
    """Greatest view count of each video at each capture, beside aggregates named in ``more``; null counts go."""
    views = F.max(whole_number_cell("viewCount")).alias("views")
    found = snapshots.groupBy("video_id", "captured_at").agg(views, *[c.alias(name) for name, c in more.items()])
    return found.where("views is not null")


def time_to_milestone(snapshots: DataFrame, milestones: tuple[int, ...] = MILESTONES) -> DataFrame:
    """Share of videos that have a number of views by each age in days, never falling with age.

    Every capture of a video counts as one observation at its age then, so
    videos still short of a milestone count as well.  ``share_reached`` is the
    rising function closest to all observations.  Observations are summed per day
    of age first; one task then sees as many rows as there are days.
    """
    published = snapshot_timestamp("publishedAt")
    ages = captured_views(snapshots.where(published.isNotNull()), published=F.max(F.when(whole_number_cell("viewCount").isNotNull(), published))).select(
        "views", F.floor((F.unix_micros("captured_at") - F.unix_micros("published")) / DAY_MICROS).cast("int").alias("age_days")
    )
    per_age = (
        ages.where("age_days >= 0")
        .groupBy("age_days")
        .agg(F.count(F.lit(1)).alias("n_observed"), *[F.count_if(F.col("views") >= m).alias(str(m)) for m in milestones])
    )
    reached = F.explode(F.array(*[F.struct(F.lit(m).cast("long").alias("milestone"), F.col(str(m)).alias("n_reached")) for m in milestones]))
    rows = per_age.select("age_days", "n_observed", reached.alias("m")).select("m.milestone", "age_days", "n_observed", "m.n_reached")

    def rising(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("age_days")
        pools: list[list[int]] = []  # observed, reached, days
        for observed, reached in zip(days["n_observed"].tolist(), days["n_reached"].tolist()):
            pool = [observed, reached, 1]
            # A day whose share would fall joins the days before it.
            while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
                pool = [a + b for a, b in zip(pools.pop(), pool)]
            pools.append(pool)
        return days.assign(share_reached=[reached / observed for observed, reached, n in pools for _ in range(n)])

    return rows.groupBy("milestone").applyInPandas(
        rising, "milestone long, age_days int, n_observed long, n_reached long, share_reached double"
    )


def trending_tags(snapshots: DataFrame, most: int = TRENDING) -> DataFrame:
    """Tags whose share of all newly gained views rose most from one capture to the next.

    A video's gain is what its count has over its latest earlier one, never
    below 0; a video without one gained its whole count if it was published
    since the preceding capture.  Tags that rise are ranked per capture, ties by
    tag.  A capture without gains, or after one without, has no rows.
    """
    tags = normal_tags(F.flatten(F.collect_set(tags_text_to_array("tags"))))
    counted = captured_views(snapshots, published=F.max(snapshot_timestamp("publishedAt")), tags=tags)
    # One row per capture, so these can be put in order in one task.
    captures = snapshots.select("captured_at").distinct()
    in_order = Window.orderBy("captured_at")
    captures = captures.select("captured_at", F.row_number().over(in_order).alias("run"), F.lag("captured_at").over(in_order).alias("preceding"))
    new = F.when(F.col("published") > F.col("preceding"), F.col("views")).otherwise(0)
    earlier = F.lag("views").over(Window.partitionBy("video_id").orderBy("captured_at"))
    gains = (
        counted.withColumn("earlier", earlier)
        .join(captures, "captured_at")
        .select("run", "captured_at", "tags", F.greatest(F.coalesce(F.col("views") - F.col("earlier"), new), F.lit(0)).alias("gain"))
        .where("gain > 0")
    )
    totals = gains.groupBy("run").agg(F.sum("gain").alias("total"))
    # The preceding capture must have gains too.
    both = totals.join(totals.select((F.col("run") + 1).alias("run")), "run", "left_semi").select("run", F.lit(True).alias("follows"))
    per_tag = gains.select("run", "captured_at", "gain", F.explode("tags").alias("tag")).groupBy("run", "captured_at", "tag")
    shares = per_tag.agg(F.sum("gain").alias("views_gained")).join(totals, "run").withColumn("share", F.col("views_gained") / F.col("total"))
    before = Window.partitionBy("tag").orderBy("run")
    earlier_share = F.when(F.lag("run").over(before) == F.col("run") - 1, F.lag("share").over(before)).otherwise(0.0)
    risen = shares.withColumn("rise", F.col("share") - earlier_share).join(both, "run").where("rise > 0")
    rank = F.row_number().over(Window.partitionBy("run").orderBy(F.desc("rise"), "tag"))
    return risen.withColumn("rank", rank).where(F.col("rank") <= most).select("captured_at", "rank", "tag", "views_gained", "share", "rise")


DAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def best_upload_hours(clean: DataFrame) -> DataFrame:
    """How much more than usual each channel's uploads engage viewers, per UTC weekday and hour of publication.

    ``clean`` holds one run's clean rows.  A video's lift is its likes and
    comments per 1,000 views less the channel's mean.  A channel with few videos
    in a slot is drawn towards the mean lift of all channels there
    (``expected_lift``), the more so the less channels differ beyond chance.
    Always 168 rows per channel.
    """
    rows = clean.where("viewCount > 0 and publishedAt is not null").select(
        "channelTitle",
        (F.weekday("publishedAt") * 24 + F.hour("publishedAt")).alias("slot"),
        (F.col("likeRatio") + F.col("commentRatio")).alias("engagement"),
    )
    # Means are joined, not taken in a window, so that a large channel stays shared out.
    means = rows.groupBy(F.col("channelTitle").alias("channel")).agg(F.avg("engagement").alias("usual"))
    lifts = rows.join(means, rows["channelTitle"].eqNullSafe(means["channel"])).withColumn("lift", F.col("engagement") - F.col("usual"))
    own = lifts.groupBy("channelTitle", "slot").agg(
        F.count(F.lit(1)).alias("n"), F.avg("lift").alias("own"), (F.var_pop("lift") * F.count(F.lit(1))).alias("spread")
    )
    of_all = own.groupBy("slot").agg((F.sum(F.col("own") * F.col("n")) / F.sum("n")).alias("all"))
    known = own.join(of_all, "slot")
    between = F.col("n") * (F.col("own") - F.col("all")) ** 2
    n, cells, spread, apart = known.agg(F.sum("n"), F.count(F.lit(1)), F.sum("spread"), F.sum(between)).first()
    within = spread / (n - cells) if n and n > cells else None
    real = max((apart - cells * within) / n, 0.0) if within is not None else 0.0
    every = means.select("channel", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("at"))
    filled = every.join(own, F.col("channel").eqNullSafe(F.col("channelTitle")) & (F.col("at") == F.col("slot")), "left").select(
        "channel", "at", F.coalesce("n", F.lit(0)).alias("n"), "own"
    )
    filled = filled.join(of_all, F.col("at") == F.col("slot"), "left").withColumn("all", F.coalesce("all", F.lit(0.0)))
    trust = F.col("n") * real / (F.col("n") * real + (within or 0.0)) if real else F.lit(0.0)
    return filled.select(
        F.col("channel").alias("channelTitle"),
        F.get(F.array(*map(F.lit, DAYS)), F.floor(F.col("at") / 24).cast("int")).alias("publishDayName"),
        (F.col("at") % 24).cast("int").alias("publish_hour"),
        F.col("n").cast("long").alias("n_videos"),
        F.when(F.col("n") > 0, F.col("all") + (F.col("own") - F.col("all")) * trust).otherwise(F.col("all")).alias("expected_lift"),
    )


def upload_bursts(clean: DataFrame, gap: str = "2 days", least: int = 3) -> DataFrame:
    """Groups of at least ``least`` uploads of a channel, each less than ``gap`` after the one before.

    ``clean`` holds one run's clean rows; a video counts once, at its latest
    publish time and with its greatest view count.  ``share_of_views`` tells
    which part of the channel's views the burst has.
    """
    videos = clean.where("publishedAt is not null").groupBy("channelTitle", "video_id").agg(
        F.max("publishedAt").alias("publishedAt"), F.coalesce(F.max("viewCount"), F.lit(0)).alias("views")
    )
    totals = videos.groupBy(F.col("channelTitle").alias("channel")).agg(F.sum("views").alias("total"))
    bursts = videos.groupBy("channelTitle", F.session_window("publishedAt", gap)).agg(
        F.min("publishedAt").alias("first_upload"), F.max("publishedAt").alias("last_upload"),
        F.count(F.lit(1)).alias("n_videos"), F.sum("views").alias("views"),
    )
    return bursts.where(F.col("n_videos") >= least).join(totals, F.col("channelTitle").eqNullSafe(F.col("channel"))).select(
        "channelTitle", "first_upload", "last_upload", "n_videos", "views",
        F.when(F.col("total") > 0, F.col("views") / F.col("total")).alias("share_of_views"),
    )


def tag_combinations(clean: DataFrame, least_videos: int = 5, most_tags: int = 3) -> DataFrame:
    """Sets of two or three tags that stand together on more videos than chance explains.

    ``clean`` holds one run's clean rows; a video has the tags of all its rows.
    ``lift`` is how many times more often the tags meet than if each were spread
    over the videos on its own; sets with at least ``least_videos`` videos and a
    lift above 1 are kept.
    """
    videos = (
        clean.groupBy("video_id")
        .agg(normal_tags(F.flatten(F.collect_set(tags_text_to_array("tags")))).alias("items"))
        .where(F.size("items") > 0)
    )
    total = videos.count()
    if not total:
        return clean.sparkSession.createDataFrame([], "tags array<string>, n_videos long, lift double")
    # A little below the limit, so that rounding does not raise it.
    model = FPGrowth(minSupport=(least_videos - 0.5) / total if least_videos <= total else 1.0).fit(videos)
    sets = model.freqItemsets.where((F.size("items") <= most_tags) & (F.col("freq") >= least_videos))
    single = sets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("tag"), F.col("freq").alias("alone"))
    together = sets.where(F.size("items") > 1).select(F.sort_array("items").alias("tags"), "freq")
    chance = F.sum(F.log(F.col("alone") / total))
    return (
        together.select("tags", "freq", F.explode("tags").alias("tag"))
        .join(single, "tag")
        .groupBy("tags", F.col("freq").alias("n_videos"))
        .agg(F.exp(F.log(F.first("freq") / total) - chance).alias("lift"))
        .where("lift > 1 + 1e-9")
    )


def monthly_channel_report(snapshots: DataFrame) -> DataFrame:
    """Videos published and views gained per channel and calendar month (UTC) of the snapshot history.

    What a video gained between two captures is spread evenly over the time
    between them; a video published within the history starts from 0 then.  A
    video belongs to the channel named at its latest capture.  Channels have a
    row for every month from the first capture to the last.
    """
    first, last = snapshots.agg(F.min("captured_at"), F.max("captured_at")).first()
    published = snapshot_timestamp("publishedAt")
    videos = snapshots.groupBy("video_id").agg(
        F.max(published).alias("publishedAt"), F.max(F.struct("captured_at", "channelTitle"))["channelTitle"].alias("channelTitle")
    )
    start = F.col("publishedAt").between(F.lit(first), F.lit(last))
    counts = captured_views(snapshots).unionByName(
        videos.where(start).select("video_id", F.col("publishedAt").alias("captured_at"), F.lit(None).cast("long").alias("views"))
    )
    # A count at the very time of publication stands before the 0.
    counts = counts.groupBy("video_id", "captured_at").agg(F.coalesce(F.max("views"), F.lit(0)).alias("views"))
    order = Window.partitionBy("video_id").orderBy("captured_at")
    gains = counts.select(
        "video_id",
        F.lag("captured_at").over(order).alias("since"),
        F.col("captured_at").alias("until"),
        (F.col("views") - F.lag("views").over(order)).alias("gain"),
    ).where("gain <> 0")
    months = F.sequence(F.date_trunc("month", "since"), F.date_trunc("month", "until"), F.expr("interval 1 month"))
    spread = gains.join(videos.select("video_id", "channelTitle"), "video_id").select("*", F.explode(months).alias("month"))
    since, until, month = map(F.unix_micros, ("since", "until", "month"))
    month_end = F.unix_micros(F.col("month") + F.expr("interval 1 month"))
    inside = F.least(until, month_end) - F.greatest(since, month)
    gained = spread.groupBy("channelTitle", "month").agg(F.sum(F.col("gain") * (inside / (until - since))).alias("views_gained"))
    uploads = videos.where(F.col("publishedAt") <= F.lit(last)).groupBy("channelTitle", F.date_trunc("month", "publishedAt").alias("month")).count()
    span = F.sequence(F.date_trunc("month", F.lit(first)), F.date_trunc("month", F.lit(last)), F.expr("interval 1 month"))
    every = videos.select("channelTitle").distinct().select("channelTitle", F.explode(span).alias("month"))
    # Three small tables with a row per channel and month: one sum brings them together, null channels included.
    parts = [
        every.select("channelTitle", "month", F.lit(0).cast("long").alias("uploads"), F.lit(0.0).alias("views_gained"), F.lit(True).alias("listed")),
        uploads.select("channelTitle", "month", "count", F.lit(0.0), F.lit(False)),
        gained.select("channelTitle", "month", F.lit(0).cast("long"), "views_gained", F.lit(False)),
    ]
    sums = parts[0].union(parts[1]).union(parts[2]).groupBy("channelTitle", F.to_date("month").alias("month"))
    found = sums.agg(F.sum("uploads").alias("uploads"), F.sum("views_gained").alias("views_gained"), F.max("listed").alias("listed"))
    return found.where("listed").drop("listed")
