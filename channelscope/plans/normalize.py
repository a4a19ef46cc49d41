"""Normalisation job: clean snapshot rows -> six star tables, published together.

The clean rows of one run are persisted while the six tables are written,
because every table is a projection of them; without it each write would
re-read and re-clean the snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from channelscope import schemas
from channelscope.operators.cleaning import for_run, runs_by_recency, typed_snapshot
from channelscope.operators.star import star_tables
from channelscope.sources.published import TableStore, overwrite_tables, read_tables
from channelscope.sources.snapshot_csv import read_snapshot_csv, write_snapshot_csv

STAR_COLUMN_COUNTS = {name: len(schemas.STAR_TABLES[name].fields) for name in schemas.STAR_TABLE_ORDER}


def publish_clean_rows(
    spark: SparkSession,
    clean: DataFrame,
    store_root: str,
    run_id: str | None = None,
    captured_at: dt.datetime | None = None,
    groups: DataFrame | None = None,
) -> Row:
    """Build the six star tables from ``clean`` rows and publish them as one version.

    ``clean`` may be typed rows that are not yet deduplicated; every star
    table is a distinct projection, so the result is the same.
    """
    clean = clean.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return TableStore(spark, store_root).publish(star_tables(clean), run_id, captured_at, groups)
    finally:
        clean.unpersist()


def snapshot_csv_round_trip(
    spark: SparkSession, snapshot: DataFrame, csv_root: str, run_id: str | None = None
) -> DataFrame:
    """Write ``snapshot`` as the snapshot CSV and read it back as text cells.

    ``csv_root`` keeps other runs' folders; with ``run_id`` only that run's
    folder is read back (partition pruning).  Empty cells read back as null,
    as the snapshot format defines.
    """
    write_snapshot_csv(snapshot, csv_root)
    cells = read_snapshot_csv(spark, csv_root)
    if run_id is not None:
        cells = cells.where(F.col("run_id") == F.lit(run_id))
    return cells.select("run_id", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in schemas.SNAPSHOT_CELLS])


def publish_snapshot_csv(spark: SparkSession, csv_path: str, store_root: str) -> dict[str, DataFrame]:
    """Publish the six star tables of a plain snapshot CSV as one version and read them back.

    ``csv_path`` is a file or folder with a header and the 19 snapshot cells,
    without run columns.  Empty cells are null.
    """
    cells = read_snapshot_csv(spark, csv_path)
    cells = cells.select("run_id", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in schemas.SNAPSHOT_CELLS])
    version = publish_clean_rows(spark, typed_snapshot(cells), store_root).version
    store = TableStore(spark, store_root)
    return {name: store.read(name, version) for name in schemas.STAR_TABLE_ORDER}


def star_counts_per_run(clean: DataFrame) -> DataFrame:
    """Rows and columns of the six star tables of every run, in one pass.

    ``clean`` may be typed rows that are not yet deduplicated.  Each row
    contributes one candidate tuple per table (info only when
    definition and caption are present; a run without any has an empty one); a single distinct over (run_id,
    table_name, tuple) followed by a count gives every table's size.  Keys do
    not change counts: each key stands for exactly one value.
    """
    fields = [f for f in clean.schema.fields if f.name != "run_id"]

    def keyed(table: str, columns: list[str], present: F.Column | None = None) -> F.Column:
        members = [(F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in fields]
        key = F.struct(*members)
        if present is not None:
            key = F.when(present, key)
        return F.struct(F.lit(table).alias("table_name"), key.alias("tuple"))

    star = schemas.STAR_TABLES
    candidates = F.array(
        keyed(
            "info",
            ["video_id", "channelTitle", "title", "definition", "caption"],
            F.col("definition").isNotNull() & F.col("caption").isNotNull(),
        ),
        keyed("description", star["description"].fieldNames()),
        keyed("count", star["count"].fieldNames()),
        keyed("publish_info", star["publish_info"].fieldNames()),
        keyed("definition", ["definition"]),
        keyed("caption", ["caption"]),
    )
    tuples = (
        clean.select("run_id", F.inline(candidates))
        .distinct()
    )
    counts = tuples.groupBy("run_id", "table_name").agg(F.count("tuple").alias("n_rows"))
    n_columns = F.create_map(*[x for name, n in STAR_COLUMN_COUNTS.items() for x in (F.lit(name), F.lit(n))])
    return counts.select("run_id", "table_name", "n_rows", n_columns[F.col("table_name")].alias("n_columns"))


def overwrite_with_newest(spark: SparkSession, snapshots: DataFrame, root: str) -> DataFrame:
    """Write the star tables of the second-newest run, then overwrite them with the newest run's.

    With a single run the newest run is written twice.  Returns the tables as
    read back afterwards: table_name, n_rows.
    """
    runs = runs_by_recency(snapshots, 2)
    order = [runs[-1], runs[0]] if runs else []
    for run in order:
        clean = typed_snapshot(for_run(snapshots, run)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            overwrite_tables(star_tables(clean), root)
        finally:
            clean.unpersist()
    tables = read_tables(spark, root, schemas.STAR_TABLE_ORDER) if order else {}
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, n_rows bigint")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
