"""Tag performance against a plain-Python computation on the same clean rows."""

import ast
from collections import defaultdict

import pytest

from channelscope.operators.cleaning import clean_latest_run
from channelscope.operators.insights import tag_performance
from channelscope.sources.landed import LandedTables


def _python_tag_performance(rows):
    videos, views, engagement = defaultdict(set), defaultdict(list), defaultdict(list)
    for r in rows:
        if r.tags in (None, "N/A"):
            continue
        tags = {t.strip(" ").lower() for t in ast.literal_eval(r.tags)} - {""}
        for tag in tags:
            videos[tag].add(r.video_id)
            if r.viewCount is not None:
                views[tag].append(r.viewCount)
            if r.viewCount is not None and r.viewCount > 0:
                engagement[tag].append(r.likeRatio + r.commentRatio)
    mean = lambda xs: sum(xs) / len(xs) if xs else None
    return {t: (len(videos[t]), mean(views[t]), mean(engagement[t])) for t in videos}


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_tag_performance_matches_python(spark, data_dir, data_set):
    clean = clean_latest_run(LandedTables(spark, f"{data_dir}/{data_set}").snapshots)
    expected = _python_tag_performance(clean.collect())
    got = {r.tag: (r.n_videos, r.avg_views, r.avg_engagement) for r in tag_performance(clean).collect()}
    assert set(got) == set(expected)
    for tag, (n, v, e) in expected.items():
        gn, gv, ge = got[tag]
        assert gn == n
        assert (gv is None and v is None) or gv == pytest.approx(v)
        assert (ge is None and e is None) or ge == pytest.approx(e)
