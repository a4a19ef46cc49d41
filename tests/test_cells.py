"""Cell parsing and feature expressions on hand-made edge cases."""

import ast
import datetime as dt

import pytest
from pyspark.sql import functions as F

from channelscope.functions import (
    boolean_cell,
    digits_to_long,
    finite_double_cell,
    integer_cell,
    iso_duration_seconds,
    iso_published_at,
    per_thousand,
    snapshot_timestamp,
    tags_count,
    tags_text_to_array,
    tags_to_text,
    title_length,
    weekday_name,
    whole_number_cell,
)


def one(spark, expr, value, ddl="string"):
    df = spark.createDataFrame([(value,)], f"v {ddl}")
    return df.select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "text,seconds",
    [
        ("PT1H2M3S", 3723.0),
        ("P0D", 0.0),
        ("P1DT2H", 93600.0),
        ("P1W", 604800.0),
        ("PT1.5S", 1.5),
        ("PT15M", 900.0),
        ("PT45S", 45.0),
        ("P1M", None),
        ("P", None),
        ("PT", None),
        ("P1DT", None),
        ("junk", None),
        ("pt1h", None),
        ("P1Y", None),
        (None, None),
    ],
)
def test_iso_duration_seconds(spark, text, seconds):
    assert one(spark, iso_duration_seconds, text) == seconds


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-03-10 23:30:00-05:00", dt.datetime(2024, 3, 11, 4, 30)),
        ("2024-01-01 10:00:00+00:00", dt.datetime(2024, 1, 1, 10, 0)),
        ("2024-01-01 10:00:00.5+00:00", None),
        ("2024-01-01T10:00:00+00:00", None),
        ("2024-02-30 10:00:00+00:00", None),
        ("bad", None),
        (None, None),
    ],
)
def test_snapshot_timestamp(spark, text, expected):
    assert one(spark, snapshot_timestamp, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-01T10:00:00Z", dt.datetime(2024, 1, 1, 10, 0)),
        ("2024-01-01 10:00:00Z", None),
        ("2024-01-01T10:00:00+01:00", None),
        ("2024-01-01T10:00:00.123Z", None),
        ("", None),
        (None, None),
    ],
)
def test_iso_published_at(spark, text, expected):
    assert one(spark, iso_published_at, text) == expected


def test_weekday_is_full_english_name_in_utc(spark):
    df = spark.createDataFrame([("2024-01-03T23:59:59Z",), ("2024-03-11T04:30:00Z",)], "t string")
    names = [r.d for r in df.select(weekday_name(iso_published_at("t")).alias("d")).collect()]
    assert names == ["Wednesday", "Monday"]


@pytest.mark.parametrize(
    "text,expected",
    [("12", 12), ("007", 7), ("16777217", 16777217), ("12.0", None), ("-1", None), ("1,204", None), ("n/a", None), ("", None), (None, None)],
)
def test_landed_counter(spark, text, expected):
    assert one(spark, digits_to_long, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("1234.0", 1234), ("16777217.0", 16777217), ("7", 7), ("0.0", 0), ("12.5", None), ("1,204.0", None), ("—", None), ("12e3x", None), (None, None)],
)
def test_snapshot_counter(spark, text, expected):
    assert one(spark, whole_number_cell, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("34.5", 34.5), ("0.0", 0.0), ("1.5E-5", 1.5e-5), ("inf", None), ("-inf", None), ("nan", None), ("Infinity", None), ("x", None), (None, None)],
)
def test_finite_decimal(spark, text, expected):
    assert one(spark, finite_double_cell, text) == expected


@pytest.mark.parametrize("text,expected", [("4", 4), ("-3", -3), ("4.0", None), ("99999999999", None), (None, None)])
def test_integer_cell(spark, text, expected):
    assert one(spark, integer_cell, text) == expected


@pytest.mark.parametrize("text,expected", [("true", True), ("FALSE", False), ("True", True), ("yes", None), ("", None), (None, None)])
def test_boolean_cell(spark, text, expected):
    assert one(spark, boolean_cell, text) == expected


def test_tags_to_text_and_count(spark):
    df = spark.createDataFrame(
        [(["spark", "sql"],), (["it's", 'q"x', "b\\s", " a "],), ([],), (None,)], "tags array<string>"
    )
    rows = df.select(tags_to_text("tags").alias("t"), tags_count("tags").alias("n")).collect()
    assert [r.t for r in rows] == ['["spark","sql"]', '["it\'s","q\\"x","b\\\\s"," a "]', "[]", None]
    assert [r.n for r in rows] == [2, 4, 0, 0]


def test_title_length_counts_code_points(spark):
    assert one(spark, title_length, "Café 😀") == 6
    assert one(spark, title_length, " 数据 ") == 4
    assert one(spark, title_length, None) is None


def test_per_thousand(spark):
    df = spark.createDataFrame([(50, 1000), (5, 0), (None, 10), (3, None)], "n long, v long")
    assert [r.r for r in df.select(per_thousand("n", "v").alias("r")).collect()] == [50.0, None, None, None]


# Tag list texts as a Python writer renders them, plus malformed ones; made up for the test.
LIST_TEXTS = [
    "['a', \"it's\"]",
    "[]",
    "['Spark', 'spark ', ' SQL']",
    "['a\\'b', 'c\\\\d', 'e\\nf', '\\xe9', 'caf\\u00e9']",
    "['a','b']",
    "N/A",
    "['x']junk",
    "[1, 2]",
    "['unclosed]",
    "not a list",
]


@pytest.mark.parametrize("text", LIST_TEXTS)
def test_tags_text_to_array_matches_python_literal(spark, text):
    try:
        value = ast.literal_eval(text)
        expected = value if isinstance(value, list) and all(isinstance(x, str) for x in value) else None
    except (ValueError, SyntaxError):
        expected = None
    assert one(spark, tags_text_to_array, text) == expected


def test_tags_text_to_array_on_snapshot_cells(spark, data_dir):
    """Brute force: every tags cell of the odd data set parses as Python reads it."""
    cells = spark.read.parquet(f"{data_dir}/odd/video_snapshots.parquet").select("tags").distinct()
    for row in cells.select("tags", tags_text_to_array("tags").alias("parsed")).collect():
        if row.tags is None or row.tags == "N/A":
            assert row.parsed is None
        else:
            assert row.parsed == ast.literal_eval(row.tags), row.tags
