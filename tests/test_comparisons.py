"""Metadata versions, viewing times, breakouts, drivers, milestones and reconciliation against plain Python."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from channelscope import schemas
from channelscope.functions import whole_number_cell
from channelscope.operators import cleaning, history
from channelscope.operators.star import star_rejoin, star_tables
from channelscope.plans import catalogue
from channelscope.sources.landed import LandedTables
from channelscope.streaming.milestones import MilestoneTable

TEXTS = history.METADATA


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def snapshots(spark, root):
    return LandedTables(spark, root).snapshots


@pytest.fixture(scope="module")
def counted(snapshots):
    return snapshots.select("video_id", "run_id", "captured_at", *TEXTS, whole_number_cell("viewCount").alias("views")).collect()


def test_metadata_versions(snapshots, counted):
    runs = defaultdict(dict)
    for r in counted:
        texts = tuple((r[c] is None, r[c] or "") for c in TEXTS)
        place = (r.captured_at, r.run_id)
        runs[r.video_id][place] = min(runs[r.video_id].get(place, texts), texts)
    expected = {}
    for video, seen in runs.items():
        versions = []
        for place in sorted(seen):
            if versions and versions[-1][0] == seen[place]:
                versions[-1][2] += 1
            else:
                versions.append([seen[place], place[0], 1])
        for n, (texts, start, size) in enumerate(versions):
            end = versions[n + 1][1] if n + 1 < len(versions) else None
            expected[video, n + 1] = (*[None if none else t for none, t in texts], start, end, size)
    assert {(r.video_id, r.version): tuple(r)[2:] for r in history.video_metadata_history(snapshots).collect()} == expected


def test_views_spread_over_weekdays_and_hours(spark):
    at = lambda day, hour, minute=0: dt.datetime(2024, 1, day, hour, minute, tzinfo=dt.timezone.utc)
    rows = [("a", at(1, 10, 30), "100"), ("a", at(1, 12, 0), "190"), ("a", at(1, 12, 0), "150"), ("b", at(1, 10, 30), "50"), ("b", at(8, 10, 30), "218"), ("b", at(3, 0), "junk")]
    frame = spark.createDataFrame(rows, "video_id string, captured_at timestamp, viewCount string")
    found = {(r.viewDayName, r.view_hour): r for r in history.peak_viewing_times(frame).collect()}
    assert len(found) == 168
    assert found["Monday", 10].views_gained == pytest.approx(31) and found["Monday", 11].views_gained == pytest.approx(61)
    assert all(r.hours_covered == pytest.approx(1) for r in found.values())
    assert sum(r.views_gained for r in found.values()) == pytest.approx(90 + 168)


def test_views_gained_add_up(snapshots, counted):
    ends = defaultdict(dict)
    for r in counted:
        if r.views is not None:
            ends[r.video_id][r.captured_at] = max(ends[r.video_id].get(r.captured_at, 0), r.views)
    total = sum(seen[max(seen)] - seen[min(seen)] for seen in ends.values())
    assert history.peak_viewing_times(snapshots).agg(F.sum("views_gained")).first()[0] == pytest.approx(total)


def test_milestones_ignore_order_and_repeats(spark, root, counted, tmp_path):
    expected = {}
    for r in counted:
        for m in (10**k for k in range(3, 19)):
            if r.views is not None and r.views >= m:
                expected[r.video_id, m] = min(expected.get((r.video_id, m), r.captured_at), r.captured_at)
    as_dict = lambda frame: {(r.video_id, r.milestone): r.reached_at for r in frame.collect()}
    assert as_dict(catalogue.streaming_view_milestones(spark, root)) == expected
    snapshots = LandedTables(spark, root).snapshots
    table = MilestoneTable(spark, f"{tmp_path}/milestones")
    newest = cleaning.newest_run_id(snapshots)
    for part in (snapshots.where(F.col("run_id") == newest), snapshots.where(F.col("run_id") != newest), snapshots):
        table.add(part, 0)
    assert as_dict(table.read()) == expected


def test_reconciliation(spark, root):
    landed = LandedTables(spark, root)
    answered, last = defaultdict(set), defaultdict(int)
    for r in landed.playlists.select("run_id", "request_key", "page_no", F.col("items").isNotNull().alias("ok")).collect():
        last[r.run_id, r.request_key] = max(last[r.run_id, r.request_key], r.page_no)
        if r.ok:
            answered[r.run_id, r.request_key].add(r.page_no)
    listed = defaultdict(set)
    for r in catalogue.playlist_items_extract(spark, root).where("video_id is not null").collect():
        listed[r.run_id, r.playlistId].add(r.video_id)
    detailed = {(r.run_id, r.id) for r in landed.videos.select("run_id", F.explode("items.id").alias("id")).collect()}
    rows = catalogue.landing_reconciliation(spark, root).collect()
    wanted = catalogue.channel_stats_table(spark, root).where("playlistId is not null").select("run_id", "playlistId").distinct()
    assert {(r.run_id, r.playlistId) for r in rows} == {tuple(r) for r in wanted.collect()} and len(rows) == wanted.count()
    for r in rows:
        key = (r.run_id, r.playlistId)
        assert r.missing_pages == last[key] + 1 - len(answered[key])
        assert (r.listed_videos, r.without_details) == (len(listed[key]), sum((r.run_id, v) not in detailed for v in listed[key]))


def test_plain_csv_gives_the_same_tables(spark, root, snapshots, tmp_path):
    cells = cleaning.latest_run(snapshots).select(*schemas.SNAPSHOT_CELLS)
    cells.write.csv(f"{tmp_path}/plain", header=True, escape='"', nullValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    emptied = cells.select(F.lit("run").alias("run_id"), *[F.nullif(F.col(c), F.lit("")).alias(c) for c in cells.columns])

    expected = star_rejoin(star_tables(cleaning.typed_snapshot(emptied)))
    found = catalogue.snapshot_csv_publish(spark, f"{tmp_path}/plain")
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty() and not found.isEmpty()
