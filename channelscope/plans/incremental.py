"""Published star tables brought from run to run by the rows that change.

Most rows of a run equal those of the run before.  Instead of six new tables,
each run adds its changes to a log: the rows that came and the rows that went.
A table is what came and did not go, so a run becomes visible when its changes
are committed, and any number of runs takes one pass over their rows.  When the
log has outgrown the tables, they are written in full and the log starts anew.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from channelscope import schemas
from channelscope.operators.cleaning import typed_snapshot
from channelscope.operators.star import INFO_SOURCE
from channelscope.sources.published import TableStore

COMMIT_SCHEMA = (
    "batch string, step int, run_id string, captured_at timestamp, table_name string, "
    "n_removed bigint, n_added bigint, n_kept bigint"
)
#: Changes per published row from which the tables are written in full.
LONG_LOG = 2


def star_rows_per_run(typed: DataFrame) -> dict[str, DataFrame]:
    """Distinct rows of the six star tables of every run, from typed rows that carry the run's ``step``.

    Keys number the values of a run in order, null last.  A dimension has few
    distinct values per run, so numbering them within the run is cheap.
    """

    def distinct(*columns: str) -> DataFrame:
        return typed.select("step", *columns).distinct()

    def dimension(column: str, key: str) -> DataFrame:
        order = Window.partitionBy("step").orderBy(F.col(column).asc_nulls_last())
        return distinct(column).withColumn(key, F.row_number().over(order))

    definitions, captions = dimension("definition", "definition_id"), dimension("caption", "caption_id")
    built = {"definition": definitions, "caption": captions}
    built["info"] = distinct(*INFO_SOURCE).join(definitions, ["step", "definition"]).join(captions, ["step", "caption"])
    tables = {}
    for name in schemas.STAR_TABLE_ORDER:
        fields = schemas.STAR_TABLES[name].fields
        rows = built[name] if name in built else distinct(*[f.name for f in fields])
        tables[name] = rows.select("step", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
    return tables


def row_changes(rows: DataFrame, last_step: int) -> DataFrame:
    """Rows that came (``change`` 1) or went (-1) at each ``step`` from 1 to ``last_step``.

    ``rows`` are distinct and say at which steps a row exists, step 0 being the
    state before.  Nulls equal nulls.
    """
    columns = [c for c in rows.columns if c != "step"]
    step, order = F.col("step"), Window.partitionBy(*columns).orderBy("step")
    stayed = F.lag("step").over(order).eqNullSafe(step - 1)
    stays = F.lead("step").over(order).eqNullSafe(step + 1)

    def change(when: F.Column, at: F.Column, sign: int) -> F.Column:
        return F.when(when, F.struct(at.cast("int").alias("step"), F.lit(sign).alias("change")))

    came, went = change((step > 0) & ~stayed, step, 1), change((step < last_step) & ~stays, step + 1, -1)
    return rows.select(*columns, F.array_compact(F.array(came, went)).alias("changes")).select(*columns, F.inline("changes"))


class ChangeLog:
    """The six tables under ``root``, kept as full tables and the changes since."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        # The full tables are marked with the last batch of changes in them.
        self.full = TableStore(spark, f"{self.root}/full").initialize()
        spark.createDataFrame([], COMMIT_SCHEMA).write.mode("ignore").parquet(f"{self.root}/_commits/0-empty")

    def commits(self) -> DataFrame:
        """One row per committed run and table: rows removed, added and kept."""
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits/*")

    def current(self) -> Row | None:
        """The newest committed run."""
        return self.commits().orderBy(F.desc("batch"), F.desc("step")).first()

    def _changes(self, table: str) -> DataFrame | None:
        """Committed changes since the last full tables; None if there are none."""
        full = self.full.current()
        since = F.lit(True) if full is None else F.col("batch") > full.run_id
        # Batches since the last full tables: few, because a long log is folded into new ones.
        batches = sorted(r.batch for r in self.commits().where(since).select("batch").distinct().collect())
        paths = [f"{self.root}/changes/{batch}/{table}" for batch in batches]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self, table: str) -> DataFrame:
        """The table as of the newest committed run; empty before the first."""
        schema = schemas.STAR_TABLES[table]
        full, changes = self.full.current(), self._changes(table)
        known = self.spark.createDataFrame([], schema) if full is None else self.full.read(table, full.version)
        if changes is None:
            return known
        signed = known.withColumn("change", F.lit(1)).unionByName(changes.select(*schema.fieldNames(), "change"))
        return signed.groupBy(*schema.fieldNames()).agg(F.sum("change").alias("change")).where("change > 0").drop("change")

    def _new_runs(self, snapshots: DataFrame) -> DataFrame:
        """Runs to take in, numbered from 1: those not older than the published one."""
        runs = snapshots.groupBy("run_id").agg(F.max("captured_at").alias("captured_at"))
        last = self.current()
        if last is not None:
            runs = runs.where(F.struct("captured_at", "run_id") >= F.struct(F.lit(last.captured_at), F.lit(last.run_id)))
        # One row per run: small enough to number in one task.
        return runs.withColumn("step", F.row_number().over(Window.orderBy("captured_at", "run_id")))

    def apply(self, snapshots: DataFrame) -> None:
        """Take in runs of snapshot rows, each as a version of its own, in the order of capture.

        Give all known rows of a run, also when it was applied before and grew
        since: only what differs is written.  Runs older than the published one
        and runs without a difference change nothing.  A failed write raises and
        leaves the published tables as they were.
        """
        runs = self._new_runs(snapshots).persist()
        last_step = runs.agg(F.max("step")).first()[0]
        if last_step is None:
            return
        batch = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        typed = typed_snapshot(snapshots).join(runs.select("run_id", "step"), "run_id").persist(StorageLevel.MEMORY_AND_DISK)
        published = self.current()

        def write(item: tuple[str, DataFrame]) -> DataFrame:
            name, rows = item
            if published is not None:
                rows = rows.unionByName(self.read(name).withColumn("step", F.lit(0)))
            path = f"{self.root}/changes/{batch}/{name}"
            row_changes(rows, last_step).write.parquet(path)
            return self.spark.read.parquet(path).groupBy("step", F.lit(name).alias("table_name")).agg(
                F.count_if(F.col("change") < 0).alias("n_removed"), F.count_if(F.col("change") > 0).alias("n_added")
            )

        try:
            with ThreadPoolExecutor(max_workers=6) as pool:
                counted = list(pool.map(write, star_rows_per_run(typed).items()))
            self._commit(batch, runs, counted, published)
        finally:
            typed.unpersist()
            runs.unpersist()
        self._fold_long_log()

    def _commit(self, batch: str, runs: DataFrame, counted: list[DataFrame], published: Row | None) -> None:
        """Make the changes of a batch visible; the published run again counts only if something differs."""
        tables = F.explode(F.array(*map(F.lit, schemas.STAR_TABLE_ORDER)))
        every = runs.select("step", "run_id", "captured_at", tables.alias("table_name"))
        filled = every.join(reduce(DataFrame.unionByName, counted), ["step", "table_name"], "left").fillna(0)
        size = F.lit(0)
        if published is not None:
            last = self._of_version(published).select("table_name", (F.col("n_kept") + F.col("n_added")).alias("size"))
            changed = F.max(F.col("n_added") + F.col("n_removed")).over(Window.partitionBy("step")) > 0
            filled = filled.withColumn("news", changed | (F.col("run_id") != published.run_id)).where("news").join(last, "table_name")
            size = F.col("size")
        # What a table held before a run: its published size and the changes of the runs between.
        between = Window.partitionBy("table_name").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
        before = size + F.coalesce(F.sum(F.col("n_added") - F.col("n_removed")).over(between), F.lit(0))
        report = filled.withColumn("n_kept", before - F.col("n_removed")).withColumn("batch", F.lit(batch))
        report.select(*self.commits().columns).coalesce(1).write.parquet(f"{self.root}/_commits/{batch}")

    def _of_version(self, version: Row) -> DataFrame:
        return self.commits().where((F.col("batch") == version.batch) & (F.col("step") == version.step))

    def _fold_long_log(self) -> None:
        """Write the tables in full once the changes since the last full ones outnumber their rows."""
        full, last = self.full.current(), self.current()
        since = self.commits() if full is None else self.commits().where(F.col("batch") > full.run_id)
        changes = since.agg(F.sum(F.col("n_added") + F.col("n_removed"))).first()[0] or 0
        rows = self._of_version(last).agg(F.sum(F.col("n_kept") + F.col("n_added"))).first()[0] or 0
        if changes > LONG_LOG * rows:
            tables = {name: self.read(name) for name in schemas.STAR_TABLE_ORDER}
            self.full.publish(tables, last.batch, last.captured_at)
