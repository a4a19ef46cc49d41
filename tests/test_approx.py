"""Approximate summaries stay within their stated error of a brute-force answer."""

import math
from collections import defaultdict

import pytest

from channelscope.operators.cleaning import clean_latest_run
from channelscope.operators.insights import channel_view_quantiles, distinct_videos_per_channel
from channelscope.sources.landed import LandedTables

DATA_SETS = ["sf0.001", "odd", "sf0.1"]


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_distinct_videos_within_five_percent(spark, data_dir, data_set):
    snapshots = LandedTables(spark, f"{data_dir}/{data_set}").snapshots
    exact = defaultdict(set)
    for r in snapshots.select("channelTitle", "video_id").collect():
        if r.video_id is not None:
            exact[r.channelTitle].add(r.video_id)
    got = {r.channelTitle: r.n_videos_approx for r in distinct_videos_per_channel(snapshots).collect()}
    assert set(got) == set(exact)
    for channel, ids in exact.items():
        assert abs(got[channel] - len(ids)) <= 0.05 * len(ids), channel


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_view_quantiles_within_one_percent_of_rank(spark, data_dir, data_set):
    clean = clean_latest_run(LandedTables(spark, f"{data_dir}/{data_set}").snapshots)
    views = defaultdict(list)
    for r in clean.select("channelTitle", "viewCount").collect():
        if r.viewCount is not None:
            views[r.channelTitle].append(r.viewCount)
    got = {r.channelTitle: r for r in channel_view_quantiles(clean).collect()}
    assert set(got) == set(views)
    for channel, values in views.items():
        values.sort()
        n = len(values)
        row = got[channel]
        assert row.n_views == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, row.median_views), (0.9, row.p90_views)):
            exact_rank = math.ceil(q * n)
            allowed = {values[i - 1] for i in range(max(1, exact_rank - slack), min(n, exact_rank + slack) + 1)}
            assert value in allowed, (channel, q, value)
