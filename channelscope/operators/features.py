"""Enrichment: typed counters and the six derived features of the snapshot.

``enrich_columns`` maps one video item struct to the 19 snapshot columns;
every feature is a native expression, so the whole projection runs inside one
generated code stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.functions import (
    boolean_cell,
    digits_to_long,
    iso_duration_seconds,
    iso_published_at,
    per_thousand,
    tags_count,
    tags_to_text,
    title_length,
    weekday_name,
)

def enrich_column_map(item: Column) -> dict[str, Column]:
    """The 19 enriched snapshot columns of a video item, by name, in snapshot order."""
    snippet, stats, details = item["snippet"], item["statistics"], item["contentDetails"]
    published = iso_published_at(snippet["publishedAt"])
    views = digits_to_long(stats["viewCount"])
    likes = digits_to_long(stats["likeCount"])
    comments = digits_to_long(stats["commentCount"])
    return {
        "video_id": item["id"],
        "channelTitle": snippet["channelTitle"],
        "title": snippet["title"],
        "description": snippet["description"],
        "tags": tags_to_text(snippet["tags"]),
        "publishedAt": published,
        "viewCount": views,
        "likeCount": likes,
        "favouriteCount": digits_to_long(stats["favouriteCount"]),
        "commentCount": comments,
        "duration": details["duration"],
        "definition": details["definition"],
        "caption": boolean_cell(details["caption"]),
        "publishDayName": weekday_name(published),
        "durationSecs": iso_duration_seconds(details["duration"]),
        "tagsCount": tags_count(snippet["tags"]),
        "likeRatio": per_thousand(likes, views),
        "commentRatio": per_thousand(comments, views),
        "titleLength": title_length(snippet["title"]),
    }


def enrich_columns(item: Column) -> list[Column]:
    """The 19 enriched snapshot columns of a video item, aliased, in snapshot order."""
    return [c.alias(name) for name, c in enrich_column_map(item).items()]


def enrich_items(items: DataFrame) -> DataFrame:
    """``run_id`` plus the 19 enriched columns of each (run_id, item) row."""
    return items.select("run_id", *enrich_columns(F.col("item")))


def item_feature(items: DataFrame, name: str) -> DataFrame:
    """``run_id``, ``video_id`` and one enriched column, for each (run_id, item) row."""
    column = enrich_column_map(F.col("item"))[name]
    return items.select("run_id", F.col("item.id").alias("video_id"), column.alias(name))
