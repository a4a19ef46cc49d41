"""Channel selection: the allowlist, one uploads playlist per display name,
duplicate names and tracked channels missing from a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.operators.keys import keyed_values
from channelscope.operators.responses import channel_items_ordered, channel_stats


def allowlisted(df: DataFrame, tracked: DataFrame | list[str], column: str = "channel_id") -> DataFrame:
    """Rows of ``df`` whose ``column`` equals a tracked channel id (exact, case-sensitive).

    ``tracked`` is the tracked-channels table or a short list of ids.  A table
    becomes a semi join, whose strategy Spark picks from the allowlist's
    measured size at run time; a list becomes an ``IN`` filter.  Listing a
    channel twice changes nothing.
    """
    if isinstance(tracked, (list, tuple, set)):
        return df.where(F.col(column).isin(sorted(set(tracked))))
    ids = tracked.select(F.col("channel_id").alias("_tracked_id"))
    return df.join(ids, df[column] == ids["_tracked_id"], "left_semi")


def channel_allowlist(channel_responses: DataFrame, tracked: DataFrame) -> DataFrame:
    """Distinct (run_id, channel_id, channelName) of landed channels that are tracked."""
    items = channel_items_ordered(channel_responses).select("run_id", "channel_id", "channelName")
    return allowlisted(items, tracked).distinct()


def tracked_channel_stats(channel_responses: DataFrame, tracked: DataFrame) -> DataFrame:
    """Per-run statistics of every tracked channel (rows of :func:`channel_stats`)."""
    return allowlisted(channel_stats(channel_responses), tracked)


def first_playlist_per_channel(channel_responses: DataFrame, tracked: DataFrame) -> DataFrame:
    """One uploads playlist per (run_id, channelName): that of the first listed channel.

    "First" orders by page_no, position within the page, fetched_at and then
    playlistId, so a second channel with the same display name is skipped.
    Null names are excluded.  Map-side partial aggregation keeps the work
    proportional to the distinct names, however many copies landed.
    """
    items = allowlisted(channel_items_ordered(channel_responses), tracked).where(F.col("channelName").isNotNull())
    first = items.groupBy("run_id", "channelName").agg(
        F.min(F.struct("page_no", "pos", "fetched_at", "playlistId")).alias("_first")
    )
    return first.select("run_id", "channelName", F.col("_first.playlistId").alias("playlistId"))


def duplicate_channel_names(channel_responses: DataFrame, tracked: DataFrame) -> DataFrame:
    """Display names carried by two or more allowlisted channel ids in one run."""
    pairs = (
        channel_allowlist(channel_responses, tracked)
        .where(F.col("channelName").isNotNull())
        .select("run_id", "channelName", "channel_id")
        .distinct()
    )
    counted = pairs.groupBy("run_id", "channelName").agg(F.count("channel_id").alias("n_channels"))
    return counted.where(F.col("n_channels") >= 2)


def missing_tracked_channels(channel_responses: DataFrame, tracked: DataFrame) -> DataFrame:
    """(run_id, channel_id) of tracked channels that a run's responses did not return.

    Instead of pairing every run with every tracked channel, runs are numbered
    1..R and, per tracked channel, the runs it appears in are sorted; the
    missing runs are exactly the gaps between consecutive appearances (plus
    the head and the tail).  Work grows with the input and the output only.
    """
    keyed_runs = keyed_values(channel_responses.select("run_id"), "run_id", "run_no")
    run_keys, n_runs = keyed_runs.frame, keyed_runs.size
    tracked_ids = tracked.select("channel_id").where(F.col("channel_id").isNotNull()).distinct()
    present = (
        allowlisted(channel_items_ordered(channel_responses).select("run_id", "channel_id"), tracked)
        .distinct()
        .join(run_keys, "run_id")
        .select("channel_id", "run_no")
    )
    by_channel = Window.partitionBy("channel_id").orderBy("run_no")
    inner_gaps = present.select(
        "channel_id",
        (F.coalesce(F.lag("run_no").over(by_channel), F.lit(0)) + 1).alias("lo"),
        (F.col("run_no") - 1).alias("hi"),
    )
    tails = present.groupBy("channel_id").agg((F.max("run_no") + 1).alias("lo")).select(
        "channel_id", "lo", F.lit(n_runs).cast("long").alias("hi")
    )
    never = tracked_ids.join(present, "channel_id", "left_anti").select(
        "channel_id", F.lit(1).cast("long").alias("lo"), F.lit(n_runs).cast("long").alias("hi")
    )
    gaps = inner_gaps.unionByName(tails).unionByName(never).where(F.col("lo") <= F.col("hi"))
    missing = gaps.select("channel_id", F.explode(F.sequence("lo", "hi")).alias("run_no"))
    return missing.join(run_keys, "run_no").select("run_id", "channel_id")
