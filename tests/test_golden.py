"""Seven hand-made videos (one loaded twice) through enrichment, the snapshot
CSV, cleaning, the star schema and the analyses.  The rows are made up for
the test.
"""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from channelscope import schemas
from channelscope.operators import insights
from channelscope.operators.cleaning import clean_videos
from channelscope.operators.features import enrich_items
from channelscope.operators.star import star_rejoin, star_tables
from channelscope.plans.normalize import snapshot_csv_round_trip
from channelscope.session import work_dir

VIDEOS = [
    ("a1", "A", "Intro", "2024-01-01T10:00:00Z", "1000", "50", "10", ["spark", "sql"], "PT1H2M3S", "hd", "true"),
    ("a2", "A", 'Joins, "fast"', "2024-01-08T10:30:00Z", "3000", "30", None, None, "PT15M", "hd", "false"),
    ("a3", "A", "Live", "2024-01-03T23:59:59Z", "0", "5", "0", [], "P0D", "sd", "false"),
    ("b1", "B", "Café 😀", "2024-03-11T04:30:00Z", "16777217", "0", "0", ["it's"], "P1DT2H", "hd", "true"),
    ("b2", "B", "Tie", "2024-01-02T04:00:00Z", "500", None, "5", None, "PT45S", None, "false"),
    ("b3", "B", "Tie", "2024-01-02T04:15:00Z", "500", "5", "0", None, "PT45S", "hd", "false"),
    ("c1", "C", "Hidden", "2024-01-06T00:00:00Z", "n/a", None, None, None, "PT15M", "sd", None),
]


def _item(v):
    vid, channel, title, published, views, likes, comments, tags, duration, definition, caption = v
    return Row(
        id=vid,
        snippet=Row(channelTitle=channel, title=title, description=None, tags=tags, publishedAt=published),
        statistics=Row(viewCount=views, likeCount=likes, favouriteCount=None, commentCount=comments),
        contentDetails=Row(duration=duration, definition=definition, caption=caption),
    )


@pytest.fixture(scope="module")
def clean(spark):
    rows = [("run-1", _item(v)) for v in VIDEOS + VIDEOS[:1]]
    items = spark.createDataFrame(rows, f"run_id string, item {schemas.VIDEO_ITEM.simpleString()}")
    enriched = enrich_items(items)
    cells = snapshot_csv_round_trip(spark, enriched, work_dir(spark, "golden_csv"))
    return clean_videos(cells).drop("run_id").cache()


def test_features(clean):
    got = {
        r.video_id: (r.publishDayName, r.durationSecs, r.tagsCount, r.likeRatio, r.commentRatio, r.titleLength)
        for r in clean.collect()
    }
    assert got == {
        "a1": ("Monday", 3723.0, 2, 50.0, 10.0, 5),
        "a2": ("Monday", 900.0, 0, 10.0, 0.0, 13),
        "a3": ("Wednesday", 0.0, 0, 0.0, 0.0, 4),
        "b1": ("Monday", 93600.0, 1, 0.0, 0.0, 6),
        "b2": ("Tuesday", 45.0, 0, 0.0, 10.0, 3),
        "b3": ("Tuesday", 45.0, 0, 10.0, 0.0, 3),
        "c1": ("Saturday", 900.0, 0, 0.0, 0.0, 6),
    }


def test_cleaning_keeps_views_null_and_fills_the_rest(clean):
    c1 = clean.where("video_id = 'c1'").first()
    assert c1.viewCount is None and c1.likeCount == 0 and c1.commentCount == 0
    assert c1.description == "N/A" and c1.tags == "N/A" and c1.caption is None
    assert clean.where("video_id = 'b1'").first().viewCount == 16777217


def test_star_tables(clean):
    tables = star_tables(clean)
    sizes = {name: df.count() for name, df in tables.items()}
    assert sizes == {"info": 5, "description": 7, "count": 7, "publish_info": 7, "definition": 3, "caption": 3}
    assert {r.definition: r.definition_id for r in tables["definition"].collect()} == {"hd": 1, "sd": 2, None: 3}
    assert {r.caption: r.caption_id for r in tables["caption"].collect()} == {False: 1, True: 2, None: 3}
    assert {r.video_id for r in tables["info"].collect()} == {"a1", "a2", "a3", "b1", "b3"}
    wide = star_rejoin(tables)
    expected = clean.where("definition IS NOT NULL AND caption IS NOT NULL").select(*wide.columns)
    assert sorted(wide.collect()) == sorted(expected.collect())


def test_channel_avg_views(clean):
    got = {r.channelTitle: (r.n_videos, r.avg_views) for r in insights.channel_avg_views(clean).collect()}
    assert got["B"] == (3, 5592739.0)
    assert got["A"][0] == 3 and got["A"][1] == pytest.approx(4000 / 3)
    assert got["C"] == (1, None)
    ranked = [r.channelTitle for r in insights.ranked_channel_views(clean).collect()]
    assert ranked == ["B", "A", "C"]


def test_top_and_least_engaging(clean):
    top = insights.top_videos_per_channel(clean, k=2).orderBy("channelTitle", "rank").collect()
    assert [(r.channelTitle, r.rank, r.video_id) for r in top] == [
        ("A", 1, "a2"), ("A", 2, "a1"), ("B", 1, "b1"), ("B", 2, "b2")
    ]
    least = insights.least_engaging_per_channel(clean, k=1).orderBy("channelTitle").collect()
    assert [(r.channelTitle, r.video_id, r.engagement) for r in least] == [("A", "a2", 10.0), ("B", "b1", 0.0)]


def test_day_hour_and_favourite_day(clean):
    by = {(r.publishDayName, r.publish_hour): r.avg_views for r in insights.avg_views_by_day_hour(clean).collect()}
    assert by == {("Monday", 4): 16777217.0, ("Monday", 10): 2000.0, ("Tuesday", 4): 500.0,
                  ("Wednesday", 23): 0.0, ("Saturday", 0): None}
    fav = {(r.channelTitle, r.publishDayName, r.n_uploads) for r in insights.favorite_upload_day(clean).collect()}
    assert fav == {("A", "Monday", 2), ("B", "Tuesday", 2), ("C", "Saturday", 1)}


def test_cleaning_is_idempotent(spark, clean):
    again = clean.select(F.lit("run-1").alias("run_id"), *clean.columns).distinct()
    assert again.count() == clean.count() == 7


def test_null_safe_keys_keep_every_video(clean):
    tables = star_tables(clean, keep_null_keys=True)
    info = {r.video_id: (r.definition_id, r.caption_id) for r in tables["info"].collect()}
    assert len(info) == 7
    assert info["b2"] == (3, 1) and info["c1"] == (2, 3)


def test_custom_metric_and_grouping_keys(clean):
    by_likes = insights.least_engaging_per_channel(clean, k=1, metric=F.col("likeRatio")).orderBy("channelTitle")
    assert [(r.channelTitle, r.video_id) for r in by_likes.collect()] == [("A", "a2"), ("B", "b1")]
    hours = {r.publish_hour: r.n_videos for r in insights.avg_views_by(clean, ("hour",)).collect()}
    assert hours == {10: 2, 23: 1, 4: 3, 0: 1}
    with pytest.raises(ValueError):
        insights.avg_views_by(clean, ("month",))


def test_allowlist_accepts_a_list(spark):
    df = spark.createDataFrame([("UCa",), ("UCb",), (None,)], "channel_id string")
    from channelscope.operators.channels import allowlisted

    assert [r.channel_id for r in allowlisted(df, ["UCb", "UCb"]).collect()] == ["UCb"]


def test_cleaning_clean_rows_again_changes_nothing(spark, data_dir):
    """Clean rows written back as snapshot text and cleaned again are the same rows."""
    from channelscope.sources.landed import LandedTables
    from channelscope.sources.snapshot_csv import SNAPSHOT_TIME_FORMAT

    once = clean_videos(LandedTables(spark, f"{data_dir}/odd").snapshots)
    as_text = once.select(
        "run_id",
        *[
            (
                F.date_format(c, SNAPSHOT_TIME_FORMAT) if c == "publishedAt"
                else F.lit(None).cast("string") if c in ("favouriteCount", "duration")
                else F.col(c).cast("string")
            ).alias(c)
            for c in schemas.SNAPSHOT_CELLS
        ],
    )
    twice = clean_videos(as_text)
    assert sorted(twice.collect(), key=str) == sorted(once.collect(), key=str)
