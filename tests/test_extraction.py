"""From landed responses to tables, with results worked out by hand.  All channels, videos and comments are made up."""

from datetime import datetime
from types import SimpleNamespace

import pytest

from channelscope import schemas
from channelscope.operators import responses as r
from channelscope.operators.channels import duplicate_channel_names, first_playlist_per_channel, missing_tracked_channels

EARLY, LATE = datetime(2024, 1, 1), datetime(2024, 1, 2)


def channel(channel_id, name, uploads, subscribers="1"):
    return {
        "id": channel_id,
        "snippet": {"title": name},
        "statistics": {"subscriberCount": subscribers, "viewCount": "20", "videoCount": None},
        "contentDetails": {"relatedPlaylists": {"uploads": uploads}},
    }


def entry(video_id):
    return {"contentDetails": {"videoId": video_id}}


def video(video_id, **parts):
    return {"id": video_id, "snippet": {"channelTitle": "Alpha", "title": f"title {video_id}"}, **parts}


def comment(text):
    return {"snippet": {"topLevelComment": {"snippet": {"textOriginal": text}}}}


def rows(frame):
    return sorted((tuple(row) for row in frame.collect()), key=repr)


@pytest.fixture(scope="module")
def landed(spark):
    """One run in which a channel was renamed between two pages, a page was retried and one comment fetch failed."""
    both = [channel("c1", "Alpha", "p1"), channel("c2", "Beta", "p2", "12\n"), channel("c9", "Other", "p9")]
    channels = [
        ("run-1", "k", 0, EARLY, both),
        ("run-1", "k", 0, EARLY, both),
        ("run-1", "k", 1, EARLY, [channel("c1", "Alpha New", "p1"), channel("c2", "Alpha", "p2"), None]),
    ]
    playlists = [
        ("run-1", "p1", 0, EARLY, [entry("old")]),
        ("run-1", "p1", 0, LATE, [entry("v1"), entry(None), entry("v2"), entry("v3")]),
        ("run-1", "p1", 1, EARLY, [entry("v4"), entry("gone")]),
        ("run-1", "p2", 0, EARLY, None),
    ]
    videos = [
        ("run-1", "v1,v2", 0, EARLY, [video("v1", statistics={"viewCount": "7"}), video("v2")]),
        ("run-1", "v1,v2", 0, LATE, [video("v2")]),
        ("run-1", "v3,v4", 1, EARLY, [video("v3"), video("v4")]),
    ]
    comments = [
        ("run-1", "v1", 1, EARLY, [comment("third")]),
        ("run-1", "v1", 0, EARLY, [comment("first"), comment(None)]),
        ("run-1", "v2", 0, EARLY, None),
        ("run-1", "v3", 0, EARLY, []),
        ("run-1", "unasked", 0, EARLY, [comment("x")]),
    ]
    tracked = [("c1", None, EARLY), ("c2", None, EARLY), ("c2", "again", EARLY), ("c3", None, EARLY)]
    frame = spark.createDataFrame
    return SimpleNamespace(
        channels=frame(channels, schemas.CHANNEL_RESPONSES),
        playlists=frame(playlists, schemas.PLAYLIST_RESPONSES),
        videos=frame(videos, schemas.VIDEO_RESPONSES),
        comments=frame(comments, schemas.COMMENT_RESPONSES),
        tracked=frame(tracked, schemas.TRACKED_CHANNELS),
    )


def test_channel_statistics(landed):
    found = rows(r.channel_stats(landed.channels).select("channel_id", "channelName", "subscribers", "views", "totalVideos"))
    assert found == [
        ("c1", "Alpha New", 1, 20, None),
        ("c1", "Alpha", 1, 20, None),
        ("c2", "Alpha", 1, 20, None),
        ("c2", "Beta", None, 20, None),
        ("c9", "Other", 1, 20, None),
    ]


def test_the_latest_playlist_page_counts_and_gaps_keep_their_place(landed):
    assert rows(r.playlist_entries(landed.playlists).select("playlistId", "page_no", "pos", "video_id")) == [
        ("p1", 0, 0, "v1"),
        ("p1", 0, 1, None),
        ("p1", 0, 2, "v2"),
        ("p1", 0, 3, "v3"),
        ("p1", 1, 0, "v4"),
        ("p1", 1, 1, "gone"),
    ]


def test_video_fields_and_batches(landed):
    details = r.video_details(r.video_items(landed.videos)).select("video_id", "title", "viewCount", "caption")
    assert rows(details) == [("v1", "title v1", "7", None), *((v, f"title {v}", None, None) for v in ("v2", "v3", "v4"))]
    batches = r.video_batches(landed.videos).select("page_no", "video_id")
    assert rows(batches) == [(0, "v1"), (0, "v2"), (0, "v2"), (1, "v3"), (1, "v4")]


def test_comment_threads(landed):
    threads = r.comment_threads(landed.comments).drop("run_id")
    assert rows(threads) == [("unasked", ["x"]), ("v1", ["first", None, "third"]), ("v3", [])]
    assert rows(r.first_comments(threads, 1)) == [("unasked", ["x"]), ("v1", ["first"]), ("v3", [])]
    assert rows(r.failed_comment_fetches(landed.comments)) == [("run-1", "v2")]


def test_channel_selection(landed):
    chosen = first_playlist_per_channel(landed.channels, landed.tracked)
    assert rows(chosen) == [("run-1", "Alpha New", "p1"), ("run-1", "Alpha", "p1"), ("run-1", "Beta", "p2")]
    assert rows(duplicate_channel_names(landed.channels, landed.tracked)) == [("run-1", "Alpha", 2)]
    assert rows(missing_tracked_channels(landed.channels, landed.tracked)) == [("run-1", "c3")]
