"""Crowds of near fingerprints are connected alike, whether compared in place or through full balls."""

import numpy as np
import pytest

from channelscope.llm import near_dedup
from channelscope.llm.components import connected_components


@pytest.mark.parametrize("together", [2, 6, 256])
def test_crowds_of_any_size(spark, monkeypatch, together):
    monkeypatch.setattr(near_dedup, "TOGETHER", together)
    rng = np.random.default_rng(5)
    points = set()
    for centre in rng.integers(-(2**63), 2**63 - 1, 6):
        for _ in range(25):
            flips = rng.choice(64, rng.integers(0, 6), replace=False)
            points.add(int(centre ^ np.bitwise_xor.reduce(np.left_shift(np.int64(1), flips), initial=np.int64(0))))
    values = np.array(sorted(points))
    near = np.bitwise_count(values[:, None].view(np.uint64) ^ values.view(np.uint64)) <= 4
    roots = values.copy()
    for _ in values:
        roots = np.where(near, roots, np.iinfo(np.int64).max).min(axis=1)
    links = near_dedup.near_links(spark.createDataFrame([(int(v),) for v in values], "simhash long"))
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert [found.get(int(v), int(v)) for v in values] == roots.tolist()
