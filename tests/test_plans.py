"""Plan shape: no Python evaluation, no cartesian products, filters reach the
scan, per-channel top-k is trimmed before the shuffle, dimensions broadcast.
"""

import pytest

from channelscope.operators import insights
from channelscope.operators.cleaning import clean_latest_run
from channelscope.operators.star import definition_key_join
from channelscope.plans import catalogue
from channelscope.sources.landed import LandedTables

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]
PLANNED = [
    "channel_stats_extract",
    "playlist_items_extract",
    "video_details_extract",
    "comments_extract",
    "first_playlist_per_channel",
    "missing_tracked_channels",
    "comment_video_cap",
    "enrich_snapshot_uncapped",
    "channel_fetch_counts",
    "clean_videos",
    "snapshot_cell_audit",
    "row_dedup",
    "load_audit",
    "star_rejoin",
    "top_videos_per_channel",
    "least_engaging_per_channel",
    "favorite_upload_day",
    "channel_view_quantiles_approx",
    "distinct_videos_per_channel_approx",
    "video_view_growth",
    "channel_subscriber_growth",
    "tag_performance",
    "engagement_by_format",
    "upload_gap_days",
    "comment_activity",
]


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_or_cartesian_nodes(spark, data_dir, capsys, name):
    plan = plan_of(getattr(catalogue, name)(spark, f"{data_dir}/sf0.001"), capsys)
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_newest_run_filter_reaches_the_scan(spark, data_dir, capsys):
    clean = clean_latest_run(LandedTables(spark, f"{data_dir}/sf0.001").snapshots)
    plan = plan_of(clean, capsys)
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id," in plan


def test_top_k_is_limited_before_the_shuffle(spark, data_dir, capsys):
    clean = clean_latest_run(LandedTables(spark, f"{data_dir}/sf0.001").snapshots)
    plan = plan_of(insights.top_videos_per_channel(clean), capsys)
    assert "WindowGroupLimit" in plan


def test_projection_tables_read_only_their_columns(spark, data_dir, capsys):
    plan = plan_of(catalogue.count_table(spark, f"{data_dir}/sf0.001"), capsys)
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][-1]
    assert "description" not in read_schema and "title:" not in read_schema


def test_dimension_join_is_broadcast(spark, data_dir, capsys):
    clean = clean_latest_run(LandedTables(spark, f"{data_dir}/sf0.001").snapshots)
    plan = plan_of(definition_key_join(clean), capsys)
    assert "BroadcastHashJoin" in plan


def test_upload_gaps_never_window_a_whole_channel(spark, data_dir, capsys):
    plan = plan_of(catalogue.upload_gap_days(spark, f"{data_dir}/sf0.001"), capsys)
    windows = [line for line in plan.splitlines() if "Arguments:" in line and "windowspecdefinition" in line]
    assert windows and all("_part" in line for line in windows)
