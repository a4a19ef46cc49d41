"""The column drop and the whole-row deduplication, with results written out by hand."""

from channelscope import schemas
from channelscope.operators.cleaning import dedup_counts, drop_cells


def snapshot(spark, rows):
    """Snapshot rows from the cells given; all others are null."""
    cells = schemas.VIDEO_SNAPSHOTS.fieldNames()
    return spark.createDataFrame([tuple(row.get(c) for c in cells) for row in rows], schemas.VIDEO_SNAPSHOTS)


def test_dropped_cells(spark):
    given = {"video_id": "v", "favouriteCount": "3", "duration": "PT1M", "title": "t", "run_id": "r"}
    (row,) = drop_cells(snapshot(spark, [given])).collect()
    assert "favouriteCount" not in row and "duration" not in row
    assert {k: v for k, v in row.asDict().items() if v is not None} == {"video_id": "v", "title": "t", "run_id": "r"}
    assert len(row) == len(schemas.VIDEO_SNAPSHOTS) - 2


def test_rows_that_are_equal_after_cleaning_count_once(spark):
    a = {"run_id": "r1", "video_id": "a", "viewCount": "10", "likeCount": "0", "duration": "PT1M", "durationSecs": "60.0"}
    rows = [
        a,
        a,
        a | {"viewCount": "10.0"},  # the same number
        a | {"likeCount": None},  # filled with 0
        a | {"favouriteCount": "7"},  # dropped
        a | {"durationSecs": "0 days 00:01:00"},  # taken from the duration
        a | {"viewCount": "11"},
        a | {"viewCount": None},
        a | {"run_id": "r2"},
    ]
    assert {tuple(r) for r in dedup_counts(snapshot(spark, rows)).collect()} == {("r1", 8, 3), ("r2", 1, 1)}
