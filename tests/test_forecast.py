"""The forecast follows made-up videos that grow with age, and learns nothing from the capture it is tested on."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from channelscope.operators.forecast import forecast_errors, view_forecast

SCHEMA = "video_id string, captured_at timestamp, viewCount string, channelTitle string, publishedAt string"


@pytest.fixture(scope="module")
def snapshots(spark):
    start, rows = dt.datetime(2024, 1, 1), []
    for video in range(60):
        published = start + dt.timedelta(days=video * 1.5)
        for run in range(1, 9):
            captured = start + dt.timedelta(days=run * 12)
            if captured > published:
                views = int(1000 * (1 + video % 3) * ((captured - published).total_seconds() / 86400) ** 0.5)
                rows.append((f"v{video}", captured, str(views), f"c{video % 3}", f"{published:%Y-%m-%d %H:%M:%S}+00:00"))
    rows += [rows[-1], ("odd", rows[-1][1], "0", None, None), ("junk", rows[-1][1], "n/a", "c1", None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_growth_is_foreseen(snapshots):
    found = view_forecast(snapshots)
    errors = forecast_errors(found).first()
    assert errors.n_videos > 50 and errors.backtest_error < 0.3 * errors.last_views_error
    rows = {r.video_id: r for r in found.collect()}
    assert "junk" not in rows and rows["odd"].last_views is None and rows["odd"].backtest_views >= 0
    assert all(r.backtest_views >= 0 and r.views_in_30_days >= r.actual_views - 1e-6 for r in rows.values())
    # 96 days old by the newest capture: 30 more days make sqrt(126 / 96) times the views.
    assert rows["v0"].views_in_30_days == pytest.approx(rows["v0"].actual_views * (126 / 96) ** 0.5, rel=0.05)


def test_the_newest_counts_do_not_change_the_backtest(snapshots):
    newest = snapshots.agg(F.max("captured_at")).first()[0]
    doubled = F.when(F.col("captured_at") == newest, (F.expr("try_cast(viewCount as bigint)") * 2).cast("string")).otherwise(F.col("viewCount"))
    before, after = (
        {r.video_id: r.backtest_views for r in view_forecast(rows).collect()} for rows in (snapshots, snapshots.withColumn("viewCount", doubled))
    )
    assert before == pytest.approx(after)


def test_no_history(snapshots):
    assert view_forecast(snapshots.limit(0)).isEmpty()
    first = snapshots.where(F.col("captured_at") == snapshots.agg(F.min("captured_at")).first()[0])
    assert all(r.last_views is None and r.backtest_views == 0 for r in view_forecast(first).collect())
