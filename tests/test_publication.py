"""Versioned publication, overwrite in place and the snapshot CSV round trip."""

import pytest
from pyspark.sql import functions as F

from channelscope import schemas
from channelscope.operators.star import conform
from channelscope.sources.published import TableStore, overwrite_tables, read_tables
from channelscope.sources.snapshot_csv import read_snapshot_csv, write_snapshot_csv
from channelscope.session import work_dir


def test_failed_publication_keeps_previous_version(spark):
    store = TableStore(spark, work_dir(spark, "store")).initialize()
    assert store.current() is None
    first = store.publish({"a": spark.range(3), "b": spark.range(2)}, run_id="run-1")
    assert store.current().version == first.version
    broken = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).alias("id"))
    with pytest.raises(Exception):
        store.publish({"a": spark.range(7), "b": broken}, run_id="run-2")
    current = store.current()
    assert current.version == first.version and current.run_id == "run-1"
    assert store.read("a").count() == 3
    counts = {r.table_name: r.n_rows for r in store.current_counts().collect()}
    assert counts == {"a": 3, "b": 2}


def test_overwrite_replaces_every_table(spark):
    root = work_dir(spark, "tables")
    overwrite_tables({"x": spark.range(10), "y": spark.range(4)}, root)
    overwrite_tables({"x": spark.range(2), "y": spark.range(1)}, root)
    assert {n: df.count() for n, df in read_tables(spark, root, ["x", "y"]).items()} == {"x": 2, "y": 1}


def test_conform_raises_on_missing_column(spark):
    with pytest.raises(ValueError, match="caption_id"):
        conform(spark.range(1).select(F.lit("v").alias("caption")), schemas.STAR_TABLES["caption"])


# Cell texts with the characters CSV quoting must survive; made up for the test.
AWKWARD = ["plain", " outer spaces ", 'quote "inside", comma', "line one\nline two", "back\\slash\ttab", "Café 😀 数据", None]


def test_snapshot_csv_round_trip_keeps_text(spark):
    rows = [("run-1", *([t] + [f"{c}-{i}" for c in schemas.SNAPSHOT_CELLS[1:]])) for i, t in enumerate(AWKWARD)]
    rows += [("run-2", *[t for _ in schemas.SNAPSHOT_CELLS]) for t in AWKWARD]
    df = spark.createDataFrame(rows, "run_id string, " + ", ".join(f"{c} string" for c in schemas.SNAPSHOT_CELLS))
    root = work_dir(spark, "csv")
    write_snapshot_csv(df, root)
    back = read_snapshot_csv(spark, root)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_snapshot_csv_rewrite_replaces_only_that_run(spark):
    cols = "run_id string, " + ", ".join(f"{c} string" for c in schemas.SNAPSHOT_CELLS)
    make = lambda run, n: [(run, *[f"{run}-{i}"] * len(schemas.SNAPSHOT_CELLS)) for i in range(n)]
    root = work_dir(spark, "csv")
    write_snapshot_csv(spark.createDataFrame(make("r1", 3) + make("r2", 2), cols), root)
    write_snapshot_csv(spark.createDataFrame(make("r1", 1), cols), root)
    counts = {r.run_id: r["count"] for r in read_snapshot_csv(spark, root).groupBy("run_id").count().collect()}
    assert counts == {"r1": 1, "r2": 2}


from hypothesis import given, settings
from hypothesis import strategies as st

# Cell texts drawn from characters that CSV quoting must protect; made up for the test.
CELL = st.one_of(st.none(), st.text(alphabet=' ,"\n\r\t\\\'aZé😀数;', min_size=1, max_size=12))


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(st.tuples(CELL, CELL, CELL), min_size=1, max_size=8))
def test_snapshot_csv_round_trip_property(spark, rows):
    cells = schemas.SNAPSHOT_CELLS
    data = [("run-p", a, b, c, *[None] * (len(cells) - 3)) for a, b, c in rows]
    df = spark.createDataFrame(data, "run_id string, " + ", ".join(f"{c} string" for c in cells))
    root = work_dir(spark, "csv_property")
    write_snapshot_csv(df, root)
    back = read_snapshot_csv(spark, root)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
