"""Tables kept by their changes equal those built anew, whatever arrives in whatever portions."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from channelscope import schemas
from channelscope.operators.cleaning import for_run, runs_by_recency, typed_snapshot
from channelscope.operators.star import star_tables
from channelscope.plans import incremental
from channelscope.sources.landed import LandedTables


@pytest.fixture(scope="module")
def snapshots(spark, data_dir):
    return LandedTables(spark, f"{data_dir}/odd").snapshots.persist()


@pytest.fixture(scope="module")
def runs(snapshots):
    return runs_by_recency(snapshots, 100)[::-1]


def contents(tables):
    return {name: sorted(map(repr, frame.collect())) for name, frame in tables.items()}


def published(log):
    return contents({name: log.read(name) for name in schemas.STAR_TABLE_ORDER})


def built(snapshots, run):
    return contents(star_tables(typed_snapshot(for_run(snapshots, run))))


def test_all_runs_at_once(spark, snapshots, runs, tmp_path):
    log = incremental.ChangeLog(spark, str(tmp_path))
    log.apply(snapshots)
    assert published(log) == built(snapshots, runs[-1])
    reported = {(r.run_id, r.table_name): (r.n_removed, r.n_added, r.n_kept) for r in log.commits().collect()}
    before, expected = defaultdict(set), {}
    for run in runs:
        for name, rows in built(snapshots, run).items():
            now = set(rows)
            expected[run, name] = (len(before[name] - now), len(now - before[name]), len(before[name] & now))
            before[name] = now
    assert reported == expected
    log.apply(snapshots)
    assert log.commits().count() == len(expected)


def test_portions_replays_and_late_runs(spark, snapshots, runs, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "LONG_LOG", 0.5)
    log = incremental.ChangeLog(spark, str(tmp_path))
    assert log.current() is None and log.read("info").isEmpty()
    first, last = for_run(snapshots, runs[-2]), for_run(snapshots, runs[-1])
    half = last.where(F.crc32("video_id") % 2 == 0)
    for rows, run in [(first, runs[-2]), (half, None), (last, runs[-1]), (half.limit(0), runs[-1]), (first, runs[-1]), (last, runs[-1])]:
        log.apply(rows)
        assert run is None or published(log) == built(snapshots, run)
    # Three versions: the first run, half of the last one, all of it.
    assert log.commits().select("batch").distinct().count() == 3


def test_changes_of_rows(spark):
    rows = spark.createDataFrame([(0, "a"), (1, "a"), (3, "a"), (2, None), (3, None), (0, "b")], "step int, name string")
    found = sorted((r.step, r.name or "", r.change) for r in incremental.row_changes(rows, 3).collect())
    assert found == [(1, "b", -1), (2, "", 1), (2, "a", -1), (3, "a", 1)]


def test_a_failed_write_leaves_the_tables(spark, snapshots, runs, tmp_path, monkeypatch):
    log = incremental.ChangeLog(spark, str(tmp_path))
    log.apply(for_run(snapshots, runs[0]))
    before = published(log)
    monkeypatch.setattr(incremental, "row_changes", lambda rows, last: rows.select(F.raise_error(F.lit("disk full")).alias("step")))
    with pytest.raises(Exception, match="disk full"):
        log.apply(for_run(snapshots, runs[1]))
    assert published(log) == before
