"""Awkward input: newlines, long lists, bad escapes, malformed and incomplete tables.  All rows are made up."""

import pytest
from pyspark.sql import functions as F

from channelscope import schemas
from channelscope.functions import cells
from channelscope.operators.insights import distinct_videos_per_channel
from channelscope.plans.normalize import star_counts_per_run
from channelscope.operators.cleaning import typed_snapshot
from channelscope.sources.landed import bind_by_position, read_landed
from channelscope.sources.snapshot_csv import read_snapshot_csv, write_snapshot_csv


def one(spark, text, expression):
    return spark.createDataFrame([(text,)], "c string").select(expression("c")).first()[0]


def test_trailing_newline_is_not_a_valid_cell(spark):
    assert one(spark, "PT5S", cells.iso_duration_seconds) == 5.0
    assert one(spark, "PT5S\n", cells.iso_duration_seconds) is None
    assert not spark.createDataFrame([("123\n",)], "c string").select(F.col("c").rlike(cells.DIGITS)).first()[0]


def test_long_tag_lists_and_bad_escapes(spark):
    tags = [f"tag {i}" for i in range(5000)]
    assert one(spark, str(tags), cells.tags_text_to_array) == tags
    assert one(spark, str(["x" * 100_000]), cells.tags_text_to_array) == ["x" * 100_000]
    assert one(spark, r"['\xZZ']", cells.tags_text_to_array) is None
    assert one(spark, r"['\ud83d']", cells.tags_text_to_array) is None
    assert one(spark, r"['\x41\n\'']", cells.tags_text_to_array) == ["A\n'"]


def snapshot_row(**changed):
    row = {f.name: None for f in schemas.VIDEO_SNAPSHOTS.fields}
    return row | {"run_id": "run-1", "video_id": "v1", "definition": "hd", "caption": "true"} | changed


def test_a_run_without_captions_reports_an_empty_table(spark):
    rows = spark.createDataFrame([snapshot_row(caption=None)], schemas.VIDEO_SNAPSHOTS)
    counts = {r.table_name: r.n_rows for r in star_counts_per_run(typed_snapshot(rows)).collect()}
    assert counts == {"info": 0, "description": 1, "count": 1, "publish_info": 1, "definition": 1, "caption": 1}


def test_malformed_json_and_absent_columns_raise(spark, tmp_path):
    (tmp_path / "t.json").write_text('{"channel_id":"a"}\n{"channel_id":"b"')
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        read_landed(spark, str(tmp_path / "t.json"), "tracked_channels", "json").collect()
    spark.createDataFrame([("a",)], "channel_id string").write.parquet(str(tmp_path / "p"))
    with pytest.raises(ValueError, match="added_at"):
        read_landed(spark, str(tmp_path / "p"), "tracked_channels")


def test_run_columns_may_stand_anywhere(spark):
    rows = spark.createDataFrame([snapshot_row()], schemas.VIDEO_SNAPSHOTS)
    moved = rows.select(*[c for c in rows.columns if c != "run_id"], "run_id")
    assert bind_by_position(moved, schemas.VIDEO_SNAPSHOTS).collect() == rows.collect()


def test_csv_keeps_empty_text_apart_from_null(spark, tmp_path):
    rows = spark.createDataFrame([snapshot_row(title="", description=None)], schemas.VIDEO_SNAPSHOTS)
    write_snapshot_csv(rows, str(tmp_path / "csv"))
    back = read_snapshot_csv(spark, str(tmp_path / "csv")).first()
    assert (back.title, back.description) == ("", None)


def test_small_channels_are_counted_exactly(spark):
    rows = spark.range(45_000).select((F.col("id") % 3000).cast("string").alias("channelTitle"), F.col("id").cast("string").alias("video_id"))
    assert {r.n_videos_approx for r in distinct_videos_per_channel(rows).collect()} == {15}
