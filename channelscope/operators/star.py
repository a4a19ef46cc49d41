"""The six-table star schema: info, description, count, publish_info and the
definition and caption dimensions.

Each table is a projection of the clean rows followed by a distinct, so a
video with two differing clean rows may appear twice in a satellite.  Because
every table is a distinct projection, the functions accept typed rows that
are not yet deduplicated: the result is the same and the whole-row shuffle
is skipped.  The two dimensions get dense keys in value order; their keys
hold within one built version because each dimension is materialised once
and joined from there.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from channelscope import schemas
from channelscope.operators.keys import KeyedValues, keyed_values

# Dimensions with at most this many rows are broadcast to the key joins;
# larger ones are shuffle-joined.
BROADCAST_DIMENSION_ROWS = 1_000_000

INFO_SOURCE = ["video_id", "channelTitle", "title", "definition", "caption"]


def dimension(clean: DataFrame, column: str, key: str) -> KeyedValues:
    """Each distinct value of ``column`` (null included) with a dense key 1..n, nulls last.

    The result carries the dimension's row count, which the key joins use to
    decide on broadcasting without another pass.
    """
    return keyed_values(clean.select(column), column, key)


def definition_dim(clean: DataFrame) -> DataFrame:
    """Distinct definition values with ``definition_id`` (hd before sd, null last)."""
    return dimension(clean, "definition", "definition_id").frame


def caption_dim(clean: DataFrame) -> DataFrame:
    """Distinct caption values with ``caption_id`` (false, true, null)."""
    return dimension(clean, "caption", "caption_id").frame


def channel_dim(clean: DataFrame) -> DataFrame:
    """Distinct channel titles with ``channel_key`` in code-point order, null last."""
    return dimension(clean, "channelTitle", "channel_key").frame


def attach_key(
    rows: DataFrame, dim: DataFrame, column: str, size: int | None = None, keep_nulls: bool = False
) -> DataFrame:
    """Inner-join ``rows`` to ``dim`` on ``column``.

    By default a null value finds no key and the row drops; with
    ``keep_nulls`` the join is null-safe, so such rows take the key of the
    dimension's null member.  The dimension is broadcast only when its row
    count (``size``, or counted here) is within ``BROADCAST_DIMENSION_ROWS``;
    otherwise both sides shuffle.
    """
    n = size if size is not None else dim.count()
    side = F.broadcast(dim) if n <= BROADCAST_DIMENSION_ROWS else dim
    if not keep_nulls:
        return rows.join(side, column, "inner")
    renamed = side.withColumnRenamed(column, "_dim_value")
    return rows.join(renamed, rows[column].eqNullSafe(renamed["_dim_value"]), "inner").drop("_dim_value")


def info_rows(clean: DataFrame) -> DataFrame:
    """Distinct (video_id, channelTitle, title, definition, caption)."""
    return clean.select(*INFO_SOURCE).distinct()


def definition_key_join(clean: DataFrame) -> DataFrame:
    """Info rows with definition swapped for its key; null definitions drop."""
    definitions = dimension(clean, "definition", "definition_id")
    joined = attach_key(info_rows(clean), definitions.frame, "definition", definitions.size)
    return joined.select("video_id", "channelTitle", "title", "caption", "definition_id")


def caption_key_join(clean: DataFrame) -> DataFrame:
    """Info rows with caption swapped for its key; null captions drop."""
    captions = dimension(clean, "caption", "caption_id")
    joined = attach_key(info_rows(clean), captions.frame, "caption", captions.size)
    return joined.select("video_id", "channelTitle", "title", "definition", "caption_id")


def info_table(
    clean: DataFrame, definitions: KeyedValues, captions: KeyedValues, keep_null_keys: bool = False
) -> DataFrame:
    """Distinct video_id, channelTitle, title with definition_id and caption_id.

    Rows with a null definition or caption have no key and are dropped,
    unless ``keep_null_keys`` gives them the key of the null member.
    """
    joined = attach_key(info_rows(clean), definitions.frame, "definition", definitions.size, keep_null_keys)
    joined = attach_key(joined, captions.frame, "caption", captions.size, keep_null_keys)
    return joined.select("video_id", "channelTitle", "title", "definition_id", "caption_id")


def description_table(clean: DataFrame) -> DataFrame:
    """Distinct (video_id, description, tags)."""
    return clean.select("video_id", "description", "tags").distinct()


def count_table(clean: DataFrame) -> DataFrame:
    """Distinct video id with duration, views, likes, comments, tag count, ratios and title length."""
    return clean.select(*schemas.STAR_TABLES["count"].fieldNames()).distinct()


def publish_info_table(clean: DataFrame) -> DataFrame:
    """Distinct (video_id, publishedAt, publishDayName); the weekday is the snapshot's own."""
    return clean.select("video_id", "publishedAt", "publishDayName").distinct()


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df`` to the declared column names, order and types.

    A declared column that ``df`` lacks raises ``ValueError``.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing declared columns: {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def star_tables(clean: DataFrame, keep_null_keys: bool = False) -> dict[str, DataFrame]:
    """The six star tables of ``clean`` rows, bound to their declared schemas.

    ``keep_null_keys`` keeps videos with a null definition or caption in
    ``info`` (keyed to the null member) instead of dropping them.
    """
    # The two dimensions are independent jobs; build them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        pending_definitions = pool.submit(dimension, clean, "definition", "definition_id")
        pending_captions = pool.submit(dimension, clean, "caption", "caption_id")
    definitions, captions = pending_definitions.result(), pending_captions.result()
    built = {
        "info": info_table(clean, definitions, captions, keep_null_keys),
        "description": description_table(clean),
        "count": count_table(clean),
        "publish_info": publish_info_table(clean),
        "definition": definitions.frame,
        "caption": captions.frame,
    }
    return {name: conform(built[name], schemas.STAR_TABLES[name]) for name in schemas.STAR_TABLE_ORDER}


def star_schema_rows(tables: dict[str, DataFrame]) -> list[tuple[str, int, str, str]]:
    """(table_name, position, column_name, data_type) of each table's schema."""
    return [
        (name, pos, field.name, field.dataType.simpleString())
        for name in schemas.STAR_TABLE_ORDER
        for pos, field in enumerate(tables[name].schema.fields, start=1)
    ]


def star_rejoin(tables: dict[str, DataFrame]) -> DataFrame:
    """Reassemble the wide video table from the six star tables.

    Inner joins of info, count, publish_info and description on video_id, and
    of info to the two dimensions on their keys (broadcast after a size
    check).  A video with two count rows gives two rows; videos missing from
    info give none.
    """
    info = tables["info"]
    info = attach_key(info, tables["definition"], "definition_id")
    info = attach_key(info, tables["caption"], "caption_id")
    wide = (
        info.join(tables["count"], "video_id")
        .join(tables["publish_info"], "video_id")
        .join(tables["description"], "video_id")
    )
    return wide.select(
        "video_id",
        "channelTitle",
        "title",
        "definition",
        "caption",
        "description",
        "tags",
        "publishedAt",
        "publishDayName",
        "durationSecs",
        "viewCount",
        "likeCount",
        "commentCount",
        "tagsCount",
        "likeRatio",
        "commentRatio",
        "titleLength",
    )
