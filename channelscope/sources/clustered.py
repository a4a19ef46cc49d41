"""A file layout that lets readers skip files by either of several columns.

Sorting by one column spreads every value of the others over all files.  Here
rows lie along a curve that alternates between the bits of the columns' ranks,
so each file holds a narrow range of every column, and the smallest and largest
values that Parquet keeps rule most files out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.operators.keys import keyed_values

ROWS_PER_FILE = 1_000_000
#: A file is written by one task, so wide rows get more files.
BYTES_PER_FILE = 128 << 20


def interleaved(ranks: list[Column], bits: int) -> Column:
    """One number whose bits are taken from each rank in turn, the highest first."""
    taken = [
        F.shiftleft(F.shiftright(rank, bit).bitwiseAND(F.lit(1).cast("long")), bit * len(ranks) + place)
        for bit in range(bits)
        for place, rank in enumerate(ranks)
    ]
    return sum(taken[1:], taken[0])


def _steps(rows: DataFrame, column: str, steps: int) -> DataFrame:
    """One row: in ``_steps_<column>`` the lowest value of each step and the step's number, in order.

    A value's step is the share of distinct values below it, nulls last.
    """
    keyed = keyed_values(rows, column, "_rank")
    step = F.floor((F.col("_rank") - 1) * steps / max(keyed.size, 1)).alias("step")
    lowest = keyed.frame.select(F.col(column).alias("value"), step).groupBy("step").agg(F.min("value").alias("low"))
    return lowest.agg(
        F.sort_array(F.collect_list(F.struct("step", "low"))).alias(f"_steps_{column}"),
        # Nulls come last, so they are in the last step.
        F.max("step").alias(f"_last_{column}"),
    )


def _step_of(column: str, bits: int) -> Column:
    """The step of each row's value, by binary search in the steps' lowest values."""
    lows, value = F.col(f"_steps_{column}"), F.col(column)
    jumps = F.array(*[F.lit(1 << bit) for bit in reversed(range(bits))])
    place = F.aggregate(jumps, F.lit(0), lambda at, jump: F.when(F.get(lows, at + jump)["low"] <= value, at + jump).otherwise(at))
    return F.when(value.isNull(), F.col(f"_last_{column}")).otherwise(F.get(lows, place)["step"])


def write_clustered(
    rows: DataFrame, path: str, columns: list[str], rows_per_file: int = ROWS_PER_FILE, bytes_per_file: int = BYTES_PER_FILE
) -> None:
    """Write ``rows`` as Parquet to the new folder ``path``, clustered by ``columns``.

    Each column counts by the share of its distinct values below a value, nulls
    last, in as many steps as there could be files.  Files hold about
    ``rows_per_file`` rows or ``bytes_per_file`` of their text, whichever is less.
    """
    width = sum((F.coalesce(F.octet_length(rows[f"`{c}`"].cast("string")), F.lit(0)).cast("long") for c in rows.columns), F.lit(0))
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()
    files = 1 + max(size["n"] // rows_per_file, size["bytes"] // bytes_per_file)
    bits = max(1, files.bit_length())
    placed = rows
    for column in columns:
        # A few steps go to every task; a join by value would gather all rows of a frequent one.
        placed = placed.crossJoin(F.broadcast(_steps(rows, column, 1 << bits)))
    along = placed.select(*rows.columns, interleaved([_step_of(c, bits) for c in columns], bits).alias("_along"))
    # The row's number lets equal values spread over several files.
    along = along.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(files, "_along", *columns, "_row")
    along.sortWithinPartitions("_along", *columns).select(*rows.columns).write.parquet(path)


def file_ranges(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Rows of each file at ``path`` and the lowest and highest value of each column in it."""
    ends = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("min", F.min), ("max", F.max))]
    return spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count(F.lit(1)).alias("n_rows"), *ends)
