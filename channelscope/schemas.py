"""Explicit schemas of the landed inputs, the snapshot and the six star tables.

Inputs are never schema-inferred: a fixed schema keeps scans cheap, makes a
missing field an explicit null and lets Parquet prune nested columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Item payloads of the four landed response kinds, limited to the fields read.
CHANNEL_ITEM = _struct(
    ("id", S),
    ("snippet", _struct(("title", S))),
    ("statistics", _struct(("subscriberCount", S), ("viewCount", S), ("videoCount", S))),
    ("contentDetails", _struct(("relatedPlaylists", _struct(("uploads", S))))),
)
PLAYLIST_ITEM = _struct(("contentDetails", _struct(("videoId", S))))
VIDEO_ITEM = _struct(
    ("id", S),
    (
        "snippet",
        _struct(
            ("channelTitle", S),
            ("title", S),
            ("description", S),
            ("tags", T.ArrayType(S, True)),
            ("publishedAt", S),
        ),
    ),
    (
        "statistics",
        _struct(("viewCount", S), ("likeCount", S), ("favouriteCount", S), ("commentCount", S)),
    ),
    ("contentDetails", _struct(("duration", S), ("definition", S), ("caption", S))),
)
COMMENT_ITEM = _struct(
    ("snippet", _struct(("topLevelComment", _struct(("snippet", _struct(("textOriginal", S))))))),
)


def response_schema(item: T.StructType) -> T.StructType:
    """Envelope shared by all landed responses: one API response per row."""
    return _struct(
        ("run_id", S),
        ("request_key", S),
        ("page_no", I),
        ("fetched_at", TS),
        ("items", T.ArrayType(item, True)),
    )


CHANNEL_RESPONSES = response_schema(CHANNEL_ITEM)
PLAYLIST_RESPONSES = response_schema(PLAYLIST_ITEM)
VIDEO_RESPONSES = response_schema(VIDEO_ITEM)
COMMENT_RESPONSES = response_schema(COMMENT_ITEM)

TRACKED_CHANNELS = _struct(("channel_id", S), ("note", S), ("added_at", TS))
RUN_MANIFESTS = _struct(("run_id", S), ("captured_at", TS), ("path", S), ("landed_at", TS))

# The 19 snapshot cells in CSV order.  The CSV binds by position, so the order
# is part of the format.
SNAPSHOT_CELLS = [
    "video_id",
    "channelTitle",
    "title",
    "description",
    "tags",
    "publishedAt",
    "viewCount",
    "likeCount",
    "favouriteCount",
    "commentCount",
    "duration",
    "definition",
    "caption",
    "publishDayName",
    "durationSecs",
    "tagsCount",
    "likeRatio",
    "commentRatio",
    "titleLength",
]
SNAPSHOT_TEXT = _struct(*[(c, S) for c in SNAPSHOT_CELLS])
VIDEO_SNAPSHOTS = _struct(("run_id", S), ("captured_at", TS), *[(c, S) for c in SNAPSHOT_CELLS])

# Typed enriched snapshot, as produced from landed responses.
ENRICHED_SNAPSHOT = _struct(
    ("video_id", S),
    ("channelTitle", S),
    ("title", S),
    ("description", S),
    ("tags", S),
    ("publishedAt", TS),
    ("viewCount", L),
    ("likeCount", L),
    ("favouriteCount", L),
    ("commentCount", L),
    ("duration", S),
    ("definition", S),
    ("caption", B),
    ("publishDayName", S),
    ("durationSecs", D),
    ("tagsCount", I),
    ("likeRatio", D),
    ("commentRatio", D),
    ("titleLength", I),
)

# Clean video table: the snapshot after typing, imputation, the column drop
# and whole-row deduplication.
CLEAN_COLUMNS = [
    "video_id",
    "channelTitle",
    "title",
    "description",
    "tags",
    "publishedAt",
    "viewCount",
    "likeCount",
    "commentCount",
    "definition",
    "caption",
    "publishDayName",
    "durationSecs",
    "tagsCount",
    "likeRatio",
    "commentRatio",
    "titleLength",
]

# The six published tables with their declared names, order and types.
STAR_TABLES: dict[str, T.StructType] = {
    "info": _struct(
        ("video_id", S), ("channelTitle", S), ("title", S), ("definition_id", L), ("caption_id", L)
    ),
    "description": _struct(("video_id", S), ("description", S), ("tags", S)),
    "count": _struct(
        ("video_id", S),
        ("durationSecs", D),
        ("viewCount", L),
        ("likeCount", L),
        ("commentCount", L),
        ("tagsCount", I),
        ("likeRatio", D),
        ("commentRatio", D),
        ("titleLength", I),
    ),
    "publish_info": _struct(("video_id", S), ("publishedAt", TS), ("publishDayName", S)),
    "definition": _struct(("definition", S), ("definition_id", L)),
    "caption": _struct(("caption", B), ("caption_id", L)),
}
STAR_TABLE_ORDER = ["info", "description", "count", "publish_info", "definition", "caption"]
