"""Dense surrogate keys 1..n in value order, computed without a single-task window.

A global ``row_number().over(Window.orderBy(...))`` moves every value through
one task.  Instead the distinct values are range-partitioned and sorted, each
row gets its position inside its partition, and the per-partition counts (one
number per partition, so bounded by the partition count) turn positions into
global keys.  The tagged values are checkpointed first, so the counts and the
keys come from the same materialised partitioning even if executors are lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.session import checkpoint_root


@dataclass(frozen=True)
class KeyedValues:
    """Distinct values with their keys, and how many there are."""

    frame: DataFrame
    size: int


def keyed_values(values: DataFrame, column: str, key: str, num_partitions: int | None = None) -> KeyedValues:
    """Number the distinct values of ``column`` 1..n, ascending, nulls last.

    ``values`` may hold repeats; they are removed first.  String order is
    code-point order.  The frame has ``column`` and ``key`` (long).  Without
    ``num_partitions`` adaptive execution sizes the range partitions by data
    volume, so a three-value dimension becomes one small partition and a
    large one spreads over many.
    """
    checkpoint_root(values.sparkSession)
    order = F.col(column).asc_nulls_last()
    distinct = values.select(column).distinct()
    ranged = distinct.repartitionByRange(num_partitions, order) if num_partitions else distinct.repartitionByRange(order)
    tagged = (
        ranged.sortWithinPartitions(order)
        .select(
            column,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_row"),
        )
        .checkpoint(eager=True)
    )
    # One row per non-empty partition: bounded by the partition count.
    counts = sorted(
        (r._part, r._n, r._first)
        for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")).collect()
    )
    offset, base = 0, []
    for part, size, first in counts:
        base.append((part, offset - first + 1))
        offset += size
    if not base:
        return KeyedValues(tagged.select(column, F.lit(None).cast("long").alias(key)), 0)
    shift = F.create_map(*[F.lit(x) for pair in base for x in pair])
    frame = tagged.select(column, (F.col("_row") + shift[F.col("_part")]).cast("long").alias(key))
    return KeyedValues(frame, offset)


def dense_keys(values: DataFrame, column: str, key: str, num_partitions: int | None = None) -> DataFrame:
    """``column`` and its dense key ``key``; see :func:`keyed_values`."""
    return keyed_values(values, column, key, num_partitions).frame
