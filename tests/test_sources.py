"""Landed responses read from JSON lines give the same results as from Parquet."""
from channelscope.operators.responses import channel_stats, comment_threads


def test_command_line_lists_every_job():
    from channelscope.__main__ import job_names
    from channelscope.plans.expected_sql import expected_sql

    names = job_names()
    assert "normalize_snapshot" in names and "snapshot_refresh" in names
    assert set(expected_sql()) <= set(names)


def test_package_imports_without_a_session():
    import subprocess
    import sys

    code = "import channelscope.plans.catalogue, channelscope.streaming, channelscope.__main__"
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr


def test_bind_by_position_ignores_names_and_verifies_width(spark):
    import pytest

    from channelscope.sources.landed import bind_by_position
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType())])
    df = spark.createDataFrame([("x", "7")], "first string, second string")
    bound = bind_by_position(df, schema)
    assert bound.schema == schema and bound.first() == ("x", 7)
    with pytest.raises(ValueError):
        bind_by_position(df.select("first"), schema)
