"""The 19-column snapshot CSV: the interchange format between enrichment and
normalisation.

Files have a header, quote with ``"`` and double embedded quotes, keep newlines
inside quoted cells and keep leading and trailing spaces.  A null cell is an
empty cell.  Each run is one folder (``run_id=<run>``), so rewriting a run
replaces only that run's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from channelscope import schemas

SNAPSHOT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssxxx"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}


def _as_text(df: DataFrame) -> DataFrame:
    """Render typed snapshot columns as the cell text the CSV carries."""
    cols = []
    for name in schemas.SNAPSHOT_CELLS:
        dtype = df.schema[name].dataType
        c = F.col(name)
        if isinstance(dtype, T.TimestampType):
            c = F.date_format(c, SNAPSHOT_TIME_FORMAT)
        elif not isinstance(dtype, T.StringType):
            c = c.cast("string")
        cols.append(c.alias(name))
    return df.select(*cols, "run_id")


def write_snapshot_csv(snapshot: DataFrame, path: str) -> None:
    """Write ``run_id`` plus the 19 snapshot cells as CSV, one folder per run.

    Existing runs that are not in ``snapshot`` are left alone; a run that is
    written again is replaced (dynamic partition overwrite).
    """
    (
        _as_text(snapshot)
        # Rows of one run go to few tasks (one file per run when small); a
        # run holding a large share is split by adaptive execution.
        .hint("rebalance", "run_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**_CSV_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .partitionBy("run_id")
        .csv(path)
    )


def read_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read snapshot CSV folders as ``run_id`` plus 19 text cells.

    Cells bind by position to the fixed schema; the header line is skipped.
    A quoted empty cell reads back as an empty string and an unquoted empty
    cell as null, so text survives a round trip unchanged.
    """
    df = (
        spark.read.schema(T.StructType([*schemas.SNAPSHOT_TEXT.fields, T.StructField("run_id", T.StringType())]))
        .options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        # Nothing but an unquoted empty cell is null.
        .option("nullValue", "\x00")
        .csv(path)
    )
    return df.select("run_id", *schemas.SNAPSHOT_CELLS)
