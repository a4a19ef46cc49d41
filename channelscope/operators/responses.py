"""Flatten landed API responses into tables.

Retried requests land again as whole repeated rows, so each flattener first
removes copies.  Deduplication is an aggregation, which Spark combines on the
map side: a response replayed many times collapses inside each task before
anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.functions import digits_to_long

RESPONSE_KEY = ["run_id", "request_key", "page_no"]


def latest_copies(responses: DataFrame) -> DataFrame:
    """One counted copy per (run_id, request_key, page_no).

    Identical copies count once; when copies differ, the one with the latest
    ``fetched_at`` counts (further ties resolve to the greatest payload, so the
    choice never depends on row order).
    """
    picked = responses.groupBy(*RESPONSE_KEY).agg(F.max(F.struct("fetched_at", "items")).alias("r"))
    return picked.select(*RESPONSE_KEY, "r.fetched_at", "r.items")


def distinct_items(responses: DataFrame) -> DataFrame:
    """Distinct (run_id, item) pairs of all responses with a payload."""
    return (
        responses.where(F.col("items").isNotNull())
        .select("run_id", F.explode("items").alias("item"))
        .where(F.col("item").isNotNull())
        .distinct()
    )


# ---------------------------------------------------------------- channels


def channel_stats(channel_responses: DataFrame) -> DataFrame:
    """One row per distinct (run_id, channel item): name, typed counters, uploads playlist.

    Counter text of ASCII digits only becomes a long; hidden, empty or junk
    counters are null.  A missing nested struct gives nulls.
    """
    item = F.col("item")
    return distinct_items(channel_responses).select(
        "run_id",
        item["id"].alias("channel_id"),
        item["snippet"]["title"].alias("channelName"),
        digits_to_long(item["statistics"]["subscriberCount"]).alias("subscribers"),
        digits_to_long(item["statistics"]["viewCount"]).alias("views"),
        digits_to_long(item["statistics"]["videoCount"]).alias("totalVideos"),
        item["contentDetails"]["relatedPlaylists"]["uploads"].alias("playlistId"),
    )


def channel_items_ordered(channel_responses: DataFrame) -> DataFrame:
    """Channel items with their response order: page_no, position, fetched_at.

    Repeated responses repeat their items here; every consumer either takes
    a minimum or a distinct set, so copies count once without an extra shuffle.
    A null element gives a row with a null channel_id, which the allowlist
    drops.  The three fields are taken as arrays before exploding, so the
    scan reads only those nested columns.
    """
    fields = F.arrays_zip(
        F.col("items.id").alias("channel_id"),
        F.col("items.snippet.title").alias("channelName"),
        F.col("items.contentDetails.relatedPlaylists.uploads").alias("playlistId"),
    )
    return (
        channel_responses.where(F.col("items").isNotNull())
        .select("run_id", "page_no", "fetched_at", F.posexplode(fields).alias("pos", "item"))
        .select("run_id", "page_no", "pos", "fetched_at", "item.channel_id", "item.channelName", "item.playlistId")
    )


# --------------------------------------------------------------- playlists


def playlist_entries(playlist_responses: DataFrame) -> DataFrame:
    """Uploads-playlist entries in page order: run_id, playlistId, page_no, pos, video_id.

    ``pos`` is the zero-based position within the page's items; an entry whose
    id is missing keeps its place with a null video_id.
    """
    return (
        latest_copies(playlist_responses)
        .where(F.col("items").isNotNull())
        .select(
            "run_id",
            F.col("request_key").alias("playlistId"),
            "page_no",
            F.posexplode("items").alias("pos", "entry"),
        )
        .select(
            "run_id",
            "playlistId",
            "page_no",
            F.col("pos").cast("int").alias("pos"),
            F.col("entry.contentDetails.videoId").alias("video_id"),
        )
    )


# ------------------------------------------------------------------ videos


def video_items(video_responses: DataFrame) -> DataFrame:
    """Distinct (run_id, video item) pairs: ``run_id`` and the struct ``item``."""
    return distinct_items(video_responses)


VIDEO_FIELDS = {
    "channelTitle": ("snippet", "channelTitle"),
    "title": ("snippet", "title"),
    "description": ("snippet", "description"),
    "tags": ("snippet", "tags"),
    "publishedAt": ("snippet", "publishedAt"),
    "viewCount": ("statistics", "viewCount"),
    "likeCount": ("statistics", "likeCount"),
    "favouriteCount": ("statistics", "favouriteCount"),
    "commentCount": ("statistics", "commentCount"),
    "duration": ("contentDetails", "duration"),
    "definition": ("contentDetails", "definition"),
    "caption": ("contentDetails", "caption"),
}


def video_details(items: DataFrame) -> DataFrame:
    """Flatten video items to the id plus twelve raw fields, all as landed.

    An absent struct (such as ``statistics``) gives nulls and the row stays.
    """
    return items.select(
        "run_id",
        F.col("item.id").alias("video_id"),
        *[F.col("item")[a][b].alias(name) for name, (a, b) in VIDEO_FIELDS.items()],
    )


def video_batches(video_responses: DataFrame) -> DataFrame:
    """Every landed video item occurrence, replays included: run_id, page_no, video_id, channelTitle."""
    return (
        video_responses.where(F.col("items").isNotNull())
        .select("run_id", "page_no", F.explode("items").alias("item"))
        .select(
            "run_id",
            "page_no",
            F.col("item.id").alias("video_id"),
            F.col("item.snippet.channelTitle").alias("channelTitle"),
        )
    )


# ---------------------------------------------------------------- comments


def _comment_pages(comment_responses: DataFrame) -> DataFrame:
    return latest_copies(comment_responses).select(
        "run_id", F.col("request_key").alias("video_id"), "page_no", "items"
    )


def comment_threads(comment_responses: DataFrame, most: int | None = None) -> DataFrame:
    """One row per fetched thread: run_id, video_id and its top-level texts in order, the first ``most`` if given.

    A failed fetch (null items) gives no row; an empty thread gives an empty
    list.  Replies are not read; empty and null texts stay as elements.
    """
    if most is not None:
        # No page can give more texts than the whole thread, so the rest is not shuffled.
        comment_responses = comment_responses.withColumn("items", F.slice("items", 1, most))
    pages = _comment_pages(comment_responses).where(F.col("items").isNotNull())
    texts = pages.select(
        "run_id",
        "video_id",
        "page_no",
        F.transform("items", lambda x: x["snippet"]["topLevelComment"]["snippet"]["textOriginal"]).alias("texts"),
    )
    threads = texts.groupBy("run_id", "video_id").agg(
        F.sort_array(F.collect_list(F.struct("page_no", "texts"))).alias("pages")
    )
    threads = threads.select(
        "run_id", "video_id", F.flatten(F.transform("pages", lambda p: p["texts"])).alias("comments")
    )
    return first_comments(threads, most)


def failed_comment_fetches(comment_responses: DataFrame) -> DataFrame:
    """(run_id, video_id) of comment fetches whose counted response failed."""
    return (
        _comment_pages(comment_responses)
        .where(F.col("items").isNull())
        .select("run_id", "video_id")
        .distinct()
    )


def fetched_threads(comment_responses: DataFrame) -> DataFrame:
    """(run_id, video_id) of threads that were fetched, without their texts."""
    # Whether a page failed is all that is kept of it; the latest copy counts as elsewhere.
    answered = comment_responses.select(*RESPONSE_KEY, "fetched_at", F.when(F.col("items").isNotNull(), True).alias("items"))
    pages = latest_copies(answered).where(F.col("items").isNotNull())
    return pages.select("run_id", F.col("request_key").alias("video_id")).distinct()


def first_comments(threads: DataFrame, n: int | None = None) -> DataFrame:
    """Cut each thread to its first ``n`` texts, order kept; ``None`` keeps all."""
    return threads if n is None else threads.withColumn("comments", F.slice("comments", 1, n))


def comment_activity(threads: DataFrame) -> DataFrame:
    """Per fetched thread: comments, blank comments and mean text length.

    ``n_blank`` counts texts that are empty or only whitespace; null texts
    count as comments but not as blank.  ``avg_length`` is the mean length in
    code points of the non-null texts (null for an empty thread).  Works on
    the arrays in place, so no thread is exploded or regrouped.
    """
    comments = F.col("comments")
    texts = F.filter(comments, lambda t: t.isNotNull())
    lengths = F.transform(texts, lambda t: F.length(t))
    total = F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, n: acc + n)
    return threads.select(
        "run_id",
        "video_id",
        F.size(comments).alias("n_comments"),
        F.size(F.filter(texts, lambda t: F.trim(t, F.lit("\t\n\r ")) == "")).alias("n_blank"),
        F.when(F.size(texts) > 0, total / F.size(texts)).alias("avg_length"),
    )
