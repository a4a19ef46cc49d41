"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "channel_responses",
    "playlist_responses",
    "video_responses",
    "comment_responses",
    "tracked_channels",
    "run_manifests",
    "video_snapshots",
]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def compare(df, sql: str, folder: str) -> list[str]:
    """Problems found: column names, then rows present on one side only."""
    problems = []
    cols, expected = duckdb_rows(sql, folder)
    if cols != df.columns:
        problems.append(f"columns differ: spark={df.columns} sql={cols}")
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    want = Counter(tuple(_norm(x) for x in r) for r in expected)
    only_spark, only_sql = got - want, want - got
    if only_spark or only_sql:
        problems.append(
            f"rows differ: spark={sum(got.values())} sql={sum(want.values())}; "
            f"only in spark {list(only_spark.items())[:3]}; only in sql {list(only_sql.items())[:3]}"
        )
    return problems
