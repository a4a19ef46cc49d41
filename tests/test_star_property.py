"""Rejoining the six star tables restores the clean rows when every video_id
is unique and definition and caption are present.  Rows are made up for the
test.
"""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from channelscope import schemas
from channelscope.operators.star import star_rejoin, star_tables

CLEAN_TYPES = ["string", "string", "string", "string", "string", "timestamp", "bigint", "bigint", "bigint",
               "string", "boolean", "string", "double", "int", "double", "double", "int"]
CLEAN_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in zip(schemas.CLEAN_COLUMNS, CLEAN_TYPES))

ROW = st.tuples(
    st.sampled_from(["Chan A", "chan a", "Ωmega"]),
    st.text(alphabet="ab \"é", max_size=5),
    st.one_of(st.none(), st.integers(min_value=0, max_value=2**40)),
    st.sampled_from(["hd", "sd", "4k"]),
    st.booleans(),
    st.one_of(st.none(), st.floats(min_value=0, max_value=1e6, allow_nan=False)),
)


@settings(max_examples=5, deadline=None)
@given(rows=st.lists(ROW, min_size=1, max_size=12))
def test_rejoin_restores_unique_clean_rows(spark, rows):
    clean_rows = [
        (f"v{i}", channel, title, "N/A", "[]", dt.datetime(2024, 1, 1 + i % 28, i % 24), views, 0, 0,
         definition, caption, "Monday", seconds, 0, 0.0, 0.0, len(title))
        for i, (channel, title, views, definition, caption, seconds) in enumerate(rows)
    ]
    clean = spark.createDataFrame(clean_rows, CLEAN_SCHEMA)
    wide = star_rejoin(star_tables(clean))
    assert sorted(wide.collect(), key=str) == sorted(clean.select(*wide.columns).collect(), key=str)
