"""Snapshot cleaning: newest-run selection, typing, imputation, the column drop
and whole-row deduplication.

Snapshot cells arrive as text.  ``typed_snapshot`` parses every cell with the
gated expressions of ``channelscope.functions``; ``clean_videos`` then keeps one
row per distinct 18-column tuple.  Deduplication is an aggregation with
map-side combine, so a group of identical copies shrinks inside each task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope import schemas
from channelscope.functions import (
    boolean_cell,
    finite_double_cell,
    integer_cell,
    iso_duration_seconds,
    snapshot_timestamp,
    whole_number_cell,
)

# Fill values of the imputation step; viewCount and durationSecs stay null.
FILL_VALUES = {
    "likeCount": 0,
    "commentCount": 0,
    "likeRatio": 0.0,
    "commentRatio": 0.0,
    "description": "N/A",
    "tags": "N/A",
}
DROPPED_CELLS = ["favouriteCount", "duration"]
CLEAN_TABLE_COLUMNS = ["run_id", *schemas.CLEAN_COLUMNS]


def newest_run_id(snapshots: DataFrame) -> str | None:
    """The run with the greatest captured_at (ties: greatest run_id), or None when empty.

    Reads two columns and returns one value, so filtering by it afterwards is
    a literal predicate that reaches the scan (and prunes run partitions).
    """
    row = snapshots.select(F.max(F.struct("captured_at", "run_id")).alias("m")).first()
    return None if row is None or row.m is None else row.m.run_id


def runs_by_recency(snapshots: DataFrame, n: int) -> list[str]:
    """The ``n`` newest run ids, newest first (captured_at, then run_id)."""
    rows = (
        snapshots.groupBy("run_id")
        .agg(F.max("captured_at").alias("captured_at"))
        .orderBy(F.col("captured_at").desc(), F.col("run_id").desc())
        .limit(n)
        .collect()
    )
    return [r.run_id for r in rows]


def for_run(df: DataFrame, run_id: str | None) -> DataFrame:
    """Rows of one run; no rows when ``run_id`` is None."""
    if run_id is None:
        return df.where(F.lit(False))
    return df.where(F.col("run_id") == F.lit(run_id))


def latest_run(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows of the newest run, unchanged, repeats kept."""
    return for_run(snapshots, newest_run_id(snapshots))


def typed_cells() -> dict[str, F.Column]:
    """Typed views of the text cells used by cleaning and the cell audit."""
    return {
        "publishedAt": snapshot_timestamp("publishedAt"),
        "viewCount": whole_number_cell("viewCount"),
        "likeCount": whole_number_cell("likeCount"),
        "favouriteCount": whole_number_cell("favouriteCount"),
        "commentCount": whole_number_cell("commentCount"),
        "caption": boolean_cell("caption"),
        "durationSecs": finite_double_cell("durationSecs"),
        "tagsCount": integer_cell("tagsCount"),
        "likeRatio": finite_double_cell("likeRatio"),
        "commentRatio": finite_double_cell("commentRatio"),
        "titleLength": integer_cell("titleLength"),
    }


def impute(df: DataFrame) -> DataFrame:
    """Fill likes, comments and ratios with 0 and description and tags with 'N/A'."""
    return df.fillna(FILL_VALUES)


def typed_snapshot(snapshots: DataFrame) -> DataFrame:
    """Type and impute snapshot text cells and drop favouriteCount and duration.

    Returns ``run_id`` plus the 17 clean columns, one row per input row.
    durationSecs falls back to the ISO duration when its own cell does not
    parse (older writers stored ``0 days 01:02:03``).
    """
    typed = typed_cells()
    cols = {
        "run_id": F.col("run_id"),
        "video_id": F.col("video_id"),
        "channelTitle": F.col("channelTitle"),
        "title": F.col("title"),
        "description": F.col("description"),
        "tags": F.col("tags"),
        "publishedAt": typed["publishedAt"],
        "viewCount": typed["viewCount"],
        "likeCount": typed["likeCount"],
        "commentCount": typed["commentCount"],
        "definition": F.col("definition"),
        "caption": typed["caption"],
        "publishDayName": F.col("publishDayName"),
        "durationSecs": F.coalesce(typed["durationSecs"], iso_duration_seconds("duration")),
        "tagsCount": typed["tagsCount"],
        "likeRatio": typed["likeRatio"],
        "commentRatio": typed["commentRatio"],
        "titleLength": typed["titleLength"],
    }
    return impute(snapshots.select(*[c.alias(n) for n, c in cols.items()]))


def clean_videos(snapshots: DataFrame) -> DataFrame:
    """The clean video table: typed, imputed rows, each distinct 18-column tuple once.

    Rows that differ in any column (such as two view counts of one video)
    all stay.
    """
    return typed_snapshot(snapshots).distinct()


def clean_latest_run(snapshots: DataFrame) -> DataFrame:
    """Clean rows of the newest run only; the filter reaches the scan."""
    return clean_videos(latest_run(snapshots))


def typed_latest_run(snapshots: DataFrame) -> DataFrame:
    """Typed, imputed rows of the newest run, not yet deduplicated.

    Enough for any distinct projection of the clean rows (the star tables,
    ranking candidates): deduplicating whole rows first would change nothing
    there, and skipping it saves a shuffle of every column.
    """
    return typed_snapshot(latest_run(snapshots))


def drop_cells(snapshots: DataFrame) -> DataFrame:
    """Every snapshot row without its favouriteCount and duration cells."""
    return snapshots.drop(*DROPPED_CELLS)


def imputed_cells(snapshots: DataFrame) -> DataFrame:
    """run_id, video_id and the seven imputed cells, one row per input row."""
    typed = typed_cells()
    return impute(
        snapshots.select(
            "run_id",
            "video_id",
            "description",
            "tags",
            typed["viewCount"].alias("viewCount"),
            typed["likeCount"].alias("likeCount"),
            typed["commentCount"].alias("commentCount"),
            typed["likeRatio"].alias("likeRatio"),
            typed["commentRatio"].alias("commentRatio"),
        )
    )


def dedup_counts(snapshots: DataFrame) -> DataFrame:
    """Per run: rows before and after whole-row deduplication of the clean table.

    One scan: rows are counted per distinct clean tuple, then per run the
    tuple counts are summed (rows before) and the tuples counted (rows after).
    """
    tuples = typed_snapshot(snapshots).groupBy(*CLEAN_TABLE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return tuples.groupBy("run_id").agg(
        F.sum("_copies").cast("long").alias("n_before"), F.count(F.lit(1)).alias("n_after")
    )


# Typed columns checked by the cell audit, in report order.
AUDITED_CELLS = [
    "publishedAt",
    "viewCount",
    "likeCount",
    "favouriteCount",
    "commentCount",
    "caption",
    "durationSecs",
    "tagsCount",
    "likeRatio",
    "commentRatio",
    "titleLength",
]


def cell_audit(snapshots: DataFrame) -> DataFrame:
    """Per run and typed column: rows, null cells and non-null cells that fail their type.

    One aggregation pass computes every counter (partial sums per task), and
    the wide result is unpivoted into one row per column.
    """
    typed = typed_cells()
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for name in AUDITED_CELLS:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__null"))
        aggs.append(F.count_if(F.col(name).isNotNull() & typed[name].isNull()).alias(f"{name}__bad"))
    wide = snapshots.groupBy("run_id").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"{name}__null").alias("n_null"),
                F.col(f"{name}__bad").alias("n_bad"),
            )
            for name in AUDITED_CELLS
        ]
    )
    return wide.select("run_id", "n_rows", F.inline(rows)).select(
        "run_id", "column_name", "n_rows", "n_null", "n_bad"
    )
