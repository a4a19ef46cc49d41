"""Landed inputs read with explicit schemas.

Responses land either as Parquet tables or as JSON lines (one API response per
line).  Both are read with the fixed schemas of ``channelscope.schemas``, so no
inference pass runs and only the referenced (nested) columns are scanned.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from channelscope import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "channel_responses": schemas.CHANNEL_RESPONSES,
    "playlist_responses": schemas.PLAYLIST_RESPONSES,
    "video_responses": schemas.VIDEO_RESPONSES,
    "comment_responses": schemas.COMMENT_RESPONSES,
    "tracked_channels": schemas.TRACKED_CHANNELS,
    "run_manifests": schemas.RUN_MANIFESTS,
    "video_snapshots": schemas.VIDEO_SNAPSHOTS,
}


def read_landed(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed table at ``path`` with its explicit schema.

    ``fmt`` is ``parquet`` or ``json`` (JSON lines).  Timestamps in JSON are
    ISO 8601 text with an offset.  A declared column that Parquet data lacks and
    a JSON line that cannot be read raise an error rather than turn into nulls.
    """
    schema = TABLE_SCHEMAS[table]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        absent = set(schema.fieldNames()) - set(spark.read.parquet(path).columns)
        if absent:
            raise ValueError(f"{table} lacks the columns {sorted(absent)}")
        return reader.parquet(path)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    raise ValueError(f"unsupported landed format: {fmt}")


def bind_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df``'s columns, in order, to the names and types of ``schema``.

    Column names in the data are ignored, as in a headerless CSV; a column
    count that differs from the schema raises ``ValueError``.  The run's own
    columns are taken by name if present, since a layout partitioned by run
    moves them to the end.
    """
    own = [n for n in ("run_id", "captured_at") if n in df.columns and n in schema.fieldNames()]
    fields = [f for f in schema.fieldNames() if f not in own]
    cells = [c for c in df.columns if c not in own]
    if len(cells) == len(fields) and own:
        order = dict(zip(fields, cells)) | {n: n for n in own}
        df = df.select(*[F.col(f"`{order[n]}`") for n in schema.fieldNames()])
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, found {len(df.columns)}")
    renamed = df.toDF(*schema.fieldNames())
    return renamed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class LandedTables:
    """The landed tables of one landing root: ``<root>/<table>.<ext>``.

    ``fmt`` is ``parquet``, ``json`` (JSON lines) or ``auto``: per table,
    ``<table>.parquet`` when it exists, else ``<table>.json``.
    """

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    _formats: dict[str, str] = field(default_factory=dict, compare=False, repr=False)

    def format_of(self, table: str) -> str:
        """The format ``table`` is read in; with ``auto``, found once per table."""
        if self.fmt != "auto":
            return self.fmt
        if table not in self._formats:
            try:
                self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self._path(table, "parquet"))
                self._formats[table] = "parquet"
            except AnalysisException:
                self._formats[table] = "json"
        return self._formats[table]

    def _path(self, table: str, fmt: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.{'parquet' if fmt == 'parquet' else 'json'}"

    def path(self, table: str) -> str:
        return self._path(table, self.format_of(table))

    def stream_path(self, table: str) -> str:
        """A glob naming exactly this table's path, whether it is one file or a folder.

        The streaming file source rejects a plain file path; a glob that
        matches only that name is accepted for both layouts.
        """
        path = self.path(table)
        return f"{path[:-1]}[{path[-1]}]"

    def read(self, table: str) -> DataFrame:
        fmt = self.format_of(table)
        return read_landed(self.spark, self._path(table, fmt), table, fmt)

    def read_by_position(self, table: str) -> DataFrame:
        """Read ``table`` with the file's own schema, bound by position to the fixed one."""
        fmt = self.format_of(table)
        reader = self.spark.read if fmt == "parquet" else self.spark.read.schema(TABLE_SCHEMAS[table])
        df = reader.format(fmt).load(self._path(table, fmt))
        return bind_by_position(df, TABLE_SCHEMAS[table])

    @property
    def channels(self) -> DataFrame:
        return self.read("channel_responses")

    @property
    def playlists(self) -> DataFrame:
        return self.read("playlist_responses")

    @property
    def videos(self) -> DataFrame:
        return self.read("video_responses")

    @property
    def comments(self) -> DataFrame:
        return self.read("comment_responses")

    @property
    def tracked(self) -> DataFrame:
        return self.read("tracked_channels")

    @property
    def manifests(self) -> DataFrame:
        return self.read("run_manifests")

    @property
    def snapshots(self) -> DataFrame:
        return self.read("video_snapshots")
