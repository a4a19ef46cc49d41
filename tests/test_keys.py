"""Dense surrogate keys agree with a sorted brute force, whatever the partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st

from channelscope.operators.keys import dense_keys

TEXT = st.one_of(st.none(), st.text(alphabet="aAbB zé😀", max_size=4))


def _brute(values):
    distinct = set(values)
    present = sorted(v for v in distinct if v is not None)
    keys = {v: i for i, v in enumerate(present, start=1)}
    if None in distinct:
        keys[None] = len(present) + 1
    return keys


@settings(max_examples=15, deadline=None)
@given(values=st.lists(TEXT, max_size=30), parts=st.integers(min_value=1, max_value=6))
def test_dense_keys_match_sorted_order(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(parts)
    got = {r.v: r.k for r in dense_keys(df, "v", "k", num_partitions=parts).collect()}
    assert got == _brute(values)


def test_dense_keys_on_booleans(spark):
    df = spark.createDataFrame([(True,), (None,), (False,), (True,)], "c boolean")
    assert {r.c: r.k for r in dense_keys(df, "c", "k").collect()} == {False: 1, True: 2, None: 3}


def test_dense_keys_with_adaptive_range_partitions(spark):
    """Small advisory partitions make adaptive execution keep many ranges."""
    values = [f"v{i:05d}" for i in range(3000)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(7)
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        keyed = dense_keys(df, "v", "k")
        parts = keyed.select("k").rdd.getNumPartitions()
        got = {r.v: r.k for r in keyed.collect()}
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert parts > 1
    assert got == _brute(values)
