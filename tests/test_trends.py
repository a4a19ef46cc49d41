"""Growth analyses against plain Python over the odd tables."""

import ast
import datetime as dt
import random
from collections import defaultdict
from statistics import fmean as mean

import pytest

from channelscope.operators import trends
from channelscope.operators.asof import as_of_join, snapshot_as_of, week_starts
from channelscope.operators.cleaning import clean_latest_run, typed_snapshot
from channelscope.sources.clustered import file_ranges, write_clustered
from channelscope.sources.landed import LandedTables
from channelscope.streaming.surges import SurgeAlerts
from channelscope.streaming.milestones import snapshot_stream


@pytest.fixture(scope="module")
def snapshots(spark, data_dir):
    return LandedTables(spark, f"{data_dir}/odd").snapshots


@pytest.fixture(scope="module")
def captures(snapshots):
    """(video, capture) -> greatest count, greatest publish time and all tags, in that order of rows with and without counts."""
    when = {r.run_id: r.captured_at for r in snapshots.select("run_id", "captured_at").distinct().collect()}
    found = defaultdict(lambda: [None, None, set()])
    for r in typed_snapshot(snapshots).collect():
        entry = found[r.video_id, when[r.run_id]]
        entry[0] = max((v for v in (entry[0], r.viewCount) if v is not None), default=None)
        entry[1] = max((t for t in (entry[1], r.publishedAt) if t is not None), default=None)
        entry[2] |= {t.strip().lower() for t in ast.literal_eval(r.tags)} if r.tags.startswith("[") else set()
    return found


def isotonic(means, weights):
    """Closest rising values by the max-min formula."""
    total = lambda a, b: sum(m * w for m, w in zip(means[a : b + 1], weights[a : b + 1])) / sum(weights[a : b + 1])
    n = len(means)
    return [max(min(total(a, b) for b in range(i, n)) for a in range(i + 1)) for i in range(n)]


def test_time_to_milestone(spark):
    start = dt.datetime(2024, 1, 1)
    rows = []
    for video in range(12):
        for run in range(6):
            views = str(150 * (video + 1) * (run + 1) * (1 if (video + run) % 5 else 3))
            rows.append((f"v{video}", start + dt.timedelta(days=run * 2 + 1), None if run == 4 else views, f"2024-01-0{1 + video % 3} 00:00:00+00:00"))
    rows += [rows[0], ("v0", rows[0][1], "n/a", rows[0][3]), ("late", start, "5000", "2024-02-01 00:00:00+00:00"), ("none", start, "5000", None)]
    frame = spark.createDataFrame(rows, "video_id string, captured_at timestamp, viewCount string, publishedAt string")
    found = trends.time_to_milestone(frame, (1_000, 2_000)).collect()
    ages = defaultdict(list)
    for video, captured, views, published in dict.fromkeys(rows[:72]):
        if views:
            ages[(captured - dt.datetime.fromisoformat(published[:19])).days].append(int(views))
    ages = {age: views for age, views in sorted(ages.items()) if age >= 0}
    for milestone in (1_000, 2_000):
        reached = [sum(v >= milestone for v in views) for views in ages.values()]
        sizes = list(map(len, ages.values()))
        shares = isotonic([r / n for r, n in zip(reached, sizes)], sizes)
        got = sorted((r.age_days, r.n_observed, r.n_reached, r.share_reached) for r in found if r.milestone == milestone)
        assert [g[:3] for g in got] == list(zip(ages, sizes, reached))
        assert [g[3] for g in got] == pytest.approx(shares)


def test_trending_tags(snapshots, captures):
    times = sorted({at for _, at in captures})
    shares = {}
    for run, at in enumerate(times):
        gains = {}
        for (video, when), (views, published, tags) in captures.items():
            if when != at or views is None:
                continue
            earlier = [captures[video, t][0] for t in times[:run] if captures.get((video, t), [None])[0] is not None]
            new = views if run and published and published > times[run - 1] else 0
            gains[video] = max(views - earlier[-1] if earlier else new, 0), tags - {""}
        total = sum(g for g, _ in gains.values())
        per_tag = defaultdict(int)
        for gain, tags in gains.values():
            for tag in tags:
                per_tag[tag] += gain
        shares[at] = {t: (g, g / total) for t, g in per_tag.items() if g} if total else None
    expected = []
    for before, at in zip(times, times[1:]):
        if shares[before] is not None and shares[at] is not None:
            rises = sorted((shares[before].get(t, (0, 0))[1] - s, t, g) for t, (g, s) in shares[at].items())
            expected += [(at, rank, t, g, pytest.approx(-r)) for rank, (r, t, g) in enumerate([r for r in rises if r[0] < 0][:20], 1)]
    found = sorted(trends.trending_tags(snapshots).collect())
    assert [(r.captured_at, r["rank"], r.tag, r.views_gained, r.rise) for r in found] == expected and expected


def surges(captures):
    """(video, capture) -> speed and earlier best of every alert."""
    counts, found = defaultdict(dict), {}
    for (video, at), (views, *_) in captures.items():
        if views is not None:
            counts[video][at] = views
    for video, seen in counts.items():
        times, speeds = sorted(seen), []
        for a, b in zip(times, times[1:]):
            gained, hours = seen[b] - seen[a], (b - a).total_seconds() / 3600
            if speeds and gained > 0 and gained / hours > max(speeds) and 20 * gained >= seen[a]:
                found[video, b] = pytest.approx((gained / hours, max(speeds)))
            speeds.append(gained / hours)
    return found


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4, 5], [5, 1, 3, 0, 0, 2, 4]])
def test_surge_alerts_in_any_order_of_runs(spark, snapshots, captures, tmp_path, order):
    times = sorted({at for _, at in captures})
    alerts, arrived = SurgeAlerts(spark, str(tmp_path / "alerts")), set()
    for step in (order[:3], order[3:]):
        for run in step:
            snapshots.where(snapshots.captured_at == times[run]).write.mode("append").parquet(str(tmp_path / "landed"))
        # The second call resumes where the first stopped.
        alerts.follow(snapshot_stream(spark, str(tmp_path / "landed")))
        arrived |= {times[run] for run in step}
        found = {(r.video_id, r.captured_at): (r.views_per_hour, r.previous_best) for r in alerts.read().collect()}
        assert found == surges({key: entry for key, entry in captures.items() if key[1] in arrived})
    assert found


def test_best_upload_hours(spark, snapshots):
    clean = clean_latest_run(snapshots)
    rows = [r for r in clean.collect() if (r.viewCount or 0) > 0 and r.publishedAt]
    channels, cells, slots = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in rows:
        channels[r.channelTitle].append(r.likeRatio + r.commentRatio)
    lifts = []
    for r in rows:
        lift = r.likeRatio + r.commentRatio - mean(channels[r.channelTitle])
        slot = r.publishedAt.astimezone(dt.timezone.utc)
        slot = slot.strftime("%A"), slot.hour
        cells[r.channelTitle, *slot].append(lift)
        slots[slot].append(lift)
        lifts.append((r.channelTitle, slot, lift))
    n, c = len(rows), len(cells)
    s = sum((lift - mean(cells[channel, *slot])) ** 2 for channel, slot, lift in lifts) / (n - c)
    t = max((sum((mean(cells[channel, *slot]) - mean(slots[slot])) ** 2 for channel, slot, _ in lifts) - c * s) / n, 0)
    found = trends.best_upload_hours(clean).collect()
    assert len(found) == 168 * len(channels) and len({r[:3] for r in found}) == len(found)
    for r in found:
        own, everyone = cells.get(r[:3], []), slots.get(r[1:3], [0])
        expected = mean(everyone)
        if own and t:
            expected += (mean(own) - expected) * len(own) * t / (len(own) * t + s)
        assert r.n_videos == len(own) and r.expected_lift == pytest.approx(expected, abs=1e-9)
    assert trends.best_upload_hours(clean.limit(0)).isEmpty()


def test_upload_bursts(spark):
    day = lambda d: dt.datetime(2024, 1, 1) + dt.timedelta(days=d)
    rows = [(channel, f"{channel}{d}", day(d), 10) for channel in ("a", None) for d in (0, 1, 2.5, 6, 7, 20)]
    rows += [rows[0], ("a", "a0", day(0), 30), ("a", "x", None, 5)]
    found = trends.upload_bursts(spark.createDataFrame(rows, "channelTitle string, video_id string, publishedAt timestamp, viewCount long"))
    expected = {(None, day(0), day(2.5), 3, 30, 0.5), ("a", day(0), day(2.5), 3, 50, 0.625)}
    assert {tuple(r) for r in found.collect()} == expected


def test_tag_combinations(spark):
    tags = ["['a', 'b']"] * 3 + ["['A ', 'b', 'c']"] * 3 + ["['c']"] * 3 + ["N/A", "['a', 'c']"]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(tags)], "video_id string, tags string")
    found = {tuple(r.tags): (r.n_videos, r.lift) for r in trends.tag_combinations(rows, least_videos=3).collect()}
    assert found == {("a", "b"): (6, pytest.approx(60 / 42)), ("a", "b", "c"): (3, pytest.approx(300 / 294))}
    assert trends.tag_combinations(rows.limit(0)).isEmpty()


@pytest.mark.parametrize("bucket", ["3 days", "400 days"])
def test_as_of_join(spark, bucket):
    rng = random.Random(4)
    day = lambda d: None if d is None else dt.datetime(2024, 1, 1) + dt.timedelta(days=d)
    days = [*range(-20, 40), None]
    states = [(rng.choice("abcd"), rng.choice(days), rng.randrange(5)) for _ in range(80)] + [(None, 1, 1)]
    asked = [(rng.choice(["a", "b", "c", "e", None]), rng.choice(days), i) for i in range(150)]
    found = as_of_join(
        spark.createDataFrame([(k, day(d), i) for k, d, i in asked], "k string, at timestamp, i int"),
        spark.createDataFrame([(k, day(d), v) for k, d, v in states], "k string, at timestamp, v int"),
        "k", "at", "at", bucket,
    )
    found = {r.i: r.state and (r.state.at, r.state.v) for r in found.collect()}
    for k, d, i in asked:
        known = [(day(e), v) for j, e, v in states if j == k and k and None not in (d, e) and e <= d]
        assert found[i] == max(known, default=None)


def test_snapshot_as_of(snapshots, captures):
    found = {(r.video_id, r.as_of): r.viewCount for r in snapshot_as_of(snapshots, week_starts(snapshots)).collect()}
    mondays = {at for _, at in found}
    assert all(m.weekday() == 0 for m in mondays)
    expected = {}
    for monday in mondays:
        for video in {v for v, _ in captures}:
            known = [at for v, at in captures if v == video and at <= monday]
            if known:
                expected[video, monday] = captures[video, max(known)][0]
    assert found == expected


def test_clustered_files_can_be_skipped_by_either_column(spark, tmp_path):
    rows = spark.range(4096).selectExpr("concat('c', lpad(id % 64, 2, '0')) as channel", "cast(id div 64 as int) as run", "id")
    rows = rows.union(spark.sql("select null, 3, 5000L"))
    write_clustered(rows, str(tmp_path / "files"), ["channel", "run"], rows_per_file=64)
    assert spark.read.parquet(str(tmp_path / "files")).exceptAll(rows).isEmpty()
    files = file_ranges(spark, str(tmp_path / "files"), ["channel", "run"]).collect()
    assert sum(f.n_rows for f in files) == 4097 and len(files) > 40
    for hit in ([f for f in files if f.min_channel and f.min_channel <= "c17" <= f.max_channel], [f for f in files if f.min_run <= 17 <= f.max_run]):
        assert len(hit) <= len(files) / 4


def test_clustered_files_stay_small_when_rows_are_wide_or_alike(spark, tmp_path):
    rows = spark.range(3000).selectExpr("if(id % 10 = 0, null, 'c') as channel", "1 as run", "repeat(cast(id % 10 as string), 1000) as text")
    write_clustered(rows, str(tmp_path / "files"), ["channel", "run"], bytes_per_file=200_000)
    assert spark.read.parquet(str(tmp_path / "files")).exceptAll(rows).isEmpty()
    files = file_ranges(spark, str(tmp_path / "files"), ["channel", "run"]).collect()
    assert sum(f.n_rows for f in files) == 3000 and max(f.n_rows for f in files) < 600


def test_monthly_channel_report(spark):
    at = lambda month, day: dt.datetime(2024, month, day)
    rows = [
        ("old", at(1, 11), "100", "c", "2023-12-01 00:00:00+00:00"),
        ("old", at(2, 10), "400", "c", "2023-12-01 00:00:00+00:00"),  # 21 of 30 days in January
        ("old", at(2, 10), None, None, None),
        ("old", at(4, 10), "340", "d", "2023-12-01 00:00:00+00:00"),  # 20, 31 and 9 of 60 days
        ("new", at(4, 10), "90", None, "2024-03-31 00:00:00+00:00"),  # 1 and 9 of 10 days
        ("late", at(4, 10), "7", "d", "2024-05-01 00:00:00+00:00"),
    ]
    frame = spark.createDataFrame(rows + rows[:2], "video_id string, captured_at timestamp, viewCount string, channelTitle string, publishedAt string")
    found = {(r.channelTitle, r.month.month): (r.uploads, round(r.views_gained, 6)) for r in trends.monthly_channel_report(frame).collect()}
    expected = {("d", 1): (0, 210), ("d", 2): (0, 70), ("d", 3): (0, -31), ("d", 4): (0, -9)}
    assert found == expected | {(None, 1): (0, 0), (None, 2): (0, 0), (None, 3): (1, 9), (None, 4): (0, 81)}
    assert trends.monthly_channel_report(frame.limit(0)).isEmpty()
