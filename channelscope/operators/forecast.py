"""Forecast of view counts from how videos of the same age have grown.

Views grow fast after publication and hardly at all later.  The growth between
two captures of a video, as a logarithm, is spread over the ages it went
through; its mean slope per class of age makes a curve that all videos follow
from wherever they stand.  A video without an earlier count stands where its
channel's videos usually do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelscope.functions import snapshot_timestamp, whole_number_cell

#: Classes of age: each is this much wider than the one before, as a logarithm of days.
STEP, LOWEST, HIGHEST = 0.5, -3.0, 10.0
DAYS_AHEAD = 30


def _place(published: Column, at: Column) -> Column:
    """Logarithm of a video's age in days, within the classes; null without a publish time."""
    days = (F.unix_micros(at) - F.unix_micros(published)) / 86_400_000_000
    return F.least(F.greatest(F.log(F.greatest(days, F.lit(1e-9))), F.lit(LOWEST)), F.lit(HIGHEST))


def growth_curve(counts: DataFrame) -> list[float]:
    """Mean growth of ln(1 + views) per unit of the logarithm of age, for each class of age, never below 0.

    ``counts`` has ``video_id``, ``captured_at``, ``published`` and ``views``.
    """
    order = Window.partitionBy("video_id").orderBy("captured_at")
    to = _place(F.col("published"), F.col("captured_at"))
    placed = counts.select("video_id", "captured_at", to.alias("place"), F.log1p("views").alias("level"))
    growth = (F.col("level") - F.lag("level").over(order)).alias("growth")
    steps = placed.select(F.lag("place").over(order).alias("start"), "place", growth).where("place > start")
    classes = int((HIGHEST - LOWEST) / STEP)
    first, last = (F.least(F.floor((F.col(c) - LOWEST) / STEP), F.lit(classes - 1)) for c in ("start", "place"))
    spread = steps.select("*", F.explode(F.sequence(first, last)).alias("class"))
    begin = F.col("class") * STEP + LOWEST
    inside = F.least(F.col("place"), begin + STEP) - F.greatest(F.col("start"), begin)
    slopes = spread.groupBy("class").agg(
        (F.sum(F.col("growth") * inside / (F.col("place") - F.col("start"))) / F.sum(inside)).alias("slope")
    )
    # One number per class of age.
    known = {r["class"]: r["slope"] for r in slopes.collect()}
    return [max(known.get(k) or 0.0, 0.0) for k in range(classes)]


def _height(curve: list[float], place: Column) -> Column:
    """Where the curve stands at a place, from its beginning."""
    parts = [F.lit(s) * F.least(F.greatest(place - (LOWEST + k * STEP), F.lit(0.0)), F.lit(STEP)) for k, s in enumerate(curve) if s]
    return sum(parts, F.lit(0.0))


def view_forecast(snapshots: DataFrame, days_ahead: int = DAYS_AHEAD) -> DataFrame:
    """Views of each video of the newest capture: the last earlier count, the count now, what would have been forecast, and the forecast.

    ``backtest_views`` is made from earlier captures alone.  Without a publish
    time a video is expected to stay where it is.
    """
    now: dt.datetime | None = snapshots.agg(F.max("captured_at")).first()[0]
    published = F.max(snapshot_timestamp("publishedAt")).alias("published")
    counts = snapshots.groupBy("video_id", "captured_at").agg(
        F.max(whole_number_cell("viewCount")).alias("views"), published, F.max("channelTitle").alias("channel")
    ).where("views is not null")
    earlier, newest = counts.where(F.col("captured_at") < F.lit(now)), counts.where(F.col("captured_at") == F.lit(now))
    curve, curve_now = growth_curve(earlier), growth_curve(counts)
    last = earlier.groupBy(F.col("video_id").alias("_video")).agg(
        F.max_by("views", "captured_at").alias("last_views"), F.max("captured_at").alias("last_at")
    )
    # How far a channel's videos stand above the curve; all channels together for one that is new.
    above = F.log1p("views") - F.coalesce(_height(curve, _place(F.col("published"), F.col("captured_at"))), F.lit(0.0))
    usual = earlier.groupBy(F.col("channel").alias("_channel")).agg(F.avg(above).alias("usual"))
    anywhere = earlier.agg(F.avg(above)).first()[0] or 0.0
    rows = newest.join(last, F.col("video_id") == F.col("_video"), "left").join(usual, F.col("channel").eqNullSafe(F.col("_channel")), "left")
    height = lambda c, at: F.coalesce(_height(c, _place(F.col("published"), at)), F.lit(0.0))
    at_now, ahead = F.col("captured_at"), F.col("captured_at") + F.expr(f"interval {days_ahead} days")
    from_last = F.log1p("last_views") + height(curve, at_now) - height(curve, F.col("last_at"))
    backtest = F.coalesce(from_last, F.coalesce("usual", F.lit(anywhere)) + height(curve, at_now))
    later = F.log1p("views") + height(curve_now, ahead) - height(curve_now, at_now)
    return rows.select(
        "video_id",
        "last_views",
        F.col("views").alias("actual_views"),
        F.greatest(F.expm1(backtest), F.lit(0.0)).alias("backtest_views"),
        F.greatest(F.expm1(later), F.lit(0.0)).alias(f"views_in_{days_ahead}_days"),
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Mean distance of ln(1 + views) from what came, for the backtest and for simply keeping the last count."""
    away = lambda c: F.avg(F.abs(F.log1p(c) - F.log1p("actual_views")))
    known = forecast.where("last_views is not null")
    return known.agg(F.count(F.lit(1)).alias("n_videos"), away("backtest_views").alias("backtest_error"), away("last_views").alias("last_views_error"))
