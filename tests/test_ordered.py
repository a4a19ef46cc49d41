"""The previous row of a group agrees with a sorted brute force across partition boundaries."""

from hypothesis import given, settings
from hypothesis import strategies as st

from channelscope.operators.ordered import with_previous

# One hot group and a few small ones, plus a null group; made up for the test.
GROUPS = st.sampled_from(["hot", "hot", "hot", "a", "b", None])


def _brute(rows):
    previous = {}
    out = {}
    for g, t, i in sorted(rows, key=lambda r: ((r[0] is not None, r[0] or ""), r[1], r[2])):
        out[i] = previous.get(("g", g))
        previous[("g", g)] = t
    return out


@settings(max_examples=8, deadline=None)
@given(
    rows=st.lists(st.tuples(GROUPS, st.integers(min_value=0, max_value=50)), min_size=1, max_size=60),
    parts=st.sampled_from([1, 3, 7]),
)
def test_with_previous_matches_sorted_order(spark, rows, parts):
    data = [(g, t, i) for i, (g, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, t int, i int")
    got = {r.i: r.previous_t for r in with_previous(df, "g", ["t", "i"], ["t"], num_partitions=parts).collect()}
    assert got == _brute(data)
