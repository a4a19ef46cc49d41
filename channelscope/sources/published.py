"""Published star tables.

Parquet has no multi-table transaction, so a publication writes all six tables
under a new version folder and writes a commit marker last.  Readers take the
newest version that has a marker; a failed write raises before the marker
exists and leaves the previous version in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField(
            "tables",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("table_name", T.StringType()),
                        T.StructField("n_rows", T.LongType()),
                        T.StructField("n_columns", T.IntegerType()),
                    ]
                )
            ),
        ),
    ]
)


def _write_counted(df: DataFrame, path: str, mode: str) -> int:
    """Write ``df`` as Parquet and return its row count, observed during the write."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("n_rows")).write.mode(mode).parquet(path)
    return int(obs.get["n_rows"])


def _write_all(tables: dict[str, DataFrame], path_of, mode: str) -> dict[str, int]:
    """Write every table as its own Spark job, concurrently; raise if any write failed.

    Concurrent jobs share the executors, so small tables do not leave the
    cluster idle while a large one is written.  All writes finish (or fail)
    before this returns.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = {name: pool.submit(_write_counted, df, path_of(name), mode) for name, df in tables.items()}
    return {name: future.result() for name, future in futures.items()}


class TableStore:
    """Versioned, all-or-nothing publication of a set of tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def initialize(self) -> "TableStore":
        """Create the (empty) marker folder, so readers find no version instead of no path."""
        self.spark.createDataFrame([], MARKER_SCHEMA).write.mode("ignore").json(f"{self.root}/_commits/0-empty")
        return self

    def _version_dir(self, version: str) -> str:
        return f"{self.root}/versions/{version}"

    def publish(
        self,
        tables: dict[str, DataFrame],
        run_id: str | None = None,
        captured_at: dt.datetime | None = None,
        groups: DataFrame | None = None,
    ) -> Row:
        """Write every table of ``tables`` under a new version, then commit it.

        ``groups`` holds the ``path`` of each landed group the tables were made
        from; :meth:`groups` reads it back.
        Returns the commit marker row.  Any failed write raises and leaves no
        marker, so readers keep seeing the previous version.
        """
        now = dt.datetime.now(dt.timezone.utc)
        version = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        written = _write_all(tables, lambda name: f"{self._version_dir(version)}/{name}", "errorifexists")
        if groups is not None:
            groups.select("path").write.parquet(f"{self._version_dir(version)}/_groups")
        counts = [Row(table_name=name, n_rows=written[name], n_columns=len(df.columns)) for name, df in tables.items()]
        marker = Row(
            version=version,
            run_id=run_id,
            captured_at=captured_at,
            committed_at=now,
            tables=counts,
        )
        (
            self.spark.createDataFrame([marker], MARKER_SCHEMA)
            .coalesce(1)
            .write.mode("errorifexists")
            .json(f"{self.root}/_commits/{version}")
        )
        return marker

    def markers(self) -> DataFrame | None:
        """All commit markers, or None before the first publication."""
        try:
            return self.spark.read.schema(MARKER_SCHEMA).json(f"{self.root}/_commits/*")
        except AnalysisException:
            return None

    def current(self) -> Row | None:
        """The newest committed version's marker."""
        markers = self.markers()
        if markers is None:
            return None
        return markers.orderBy(F.col("version").desc()).first()

    def read(self, table: str, version: str | None = None) -> DataFrame:
        """Read ``table`` of ``version`` (default: the newest committed one)."""
        if version is None:
            marker = self.current()
            if marker is None:
                raise LookupError(f"nothing published under {self.root}")
            version = marker.version
        return self.spark.read.parquet(f"{self._version_dir(version)}/{table}")

    def groups(self, version: str) -> DataFrame:
        """Paths of the landed groups that ``version`` was made from."""
        return self.spark.read.schema("path string").parquet(f"{self._version_dir(version)}/_groups")

    def current_counts(self) -> DataFrame:
        """The newest version as rows: run_id, table_name, n_rows, n_columns."""
        marker = self.current()
        if marker is None:
            raise LookupError(f"nothing published under {self.root}")
        return (
            self.markers()
            .where(F.col("version") == marker.version)
            .select("run_id", F.inline("tables"))
        )


def overwrite_tables(tables: dict[str, DataFrame], root: str) -> dict[str, int]:
    """Replace each table at ``<root>/<name>`` in place; returns rows written.

    A failed write raises; nothing is swallowed.
    """
    return _write_all(tables, lambda name: f"{root.rstrip('/')}/{name}", "overwrite")


def read_tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    """Read tables written by :func:`overwrite_tables`."""
    return {name: spark.read.parquet(f"{root.rstrip('/')}/{name}") for name in names}


def write_per_run(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet with one folder per run under ``path``, replacing it.

    Rebalancing on run_id keeps the file count near one per run, while
    adaptive execution splits a run that holds a large share of the rows.
    """
    df.hint("rebalance", "run_id").write.mode("overwrite").partitionBy("run_id").parquet(path)
