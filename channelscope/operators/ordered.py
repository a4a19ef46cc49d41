"""The previous row in a global order, without one task per group.

``Window.partitionBy(group).orderBy(...)`` with ``lag`` sorts each group in a
single task, so a group holding a third of the rows holds up the job.  Here
the rows are range-partitioned on (group, order) instead, so a large group
spreads over several partitions; the previous row is taken inside each
partition, and the first row of a group in a partition takes the last row of
the nearest earlier partition when it belongs to the same group.  Those
boundary rows (one per partition, so bounded by the partition count) are the
only data that reaches the driver.  The tagged rows are checkpointed so both
passes see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from channelscope.session import checkpoint_root


def with_previous(
    df: DataFrame, group: str, order: list[str], carry: list[str], num_partitions: int | None = None
) -> DataFrame:
    """Add ``previous_<c>`` for each ``c`` in ``carry``: its value on the previous row of the same group.

    Rows are ordered by ``order`` within ``group`` (ties must be broken by
    the caller, e.g. with an id column in ``order``).  The first row of a
    group gets nulls; a null ``group`` is a group of its own.
    """
    checkpoint_root(df.sparkSession)
    keys = [F.col(group), *[F.col(c) for c in order]]
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    tagged = (
        ranged.sortWithinPartitions(*keys)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row"))
        .checkpoint(eager=True)
    )
    # The last row of every non-empty partition: bounded by the partition count.
    ends = tagged.groupBy("_part").agg(F.max_by(F.struct(group, *carry), "_row").alias("_last")).collect()
    ends = sorted((r._part, r._last) for r in ends)
    boundary_schema = T.StructType(
        [T.StructField("_part", T.IntegerType()), T.StructField("_before_group", df.schema[group].dataType)]
        + [T.StructField(f"_before_{c}", df.schema[c].dataType) for c in carry]
    )
    boundary_rows = [
        Row(ends[i][0], ends[i - 1][1][group], *[ends[i - 1][1][c] for c in carry]) for i in range(1, len(ends))
    ]
    boundary = df.sparkSession.createDataFrame(boundary_rows, boundary_schema)

    within = Window.partitionBy("_part", group).orderBy("_row")
    local = tagged.select(
        "*",
        F.row_number().over(within).alias("_nth"),
        *[F.lag(c).over(within).alias(f"_lag_{c}") for c in carry],
    )
    joined = local.join(F.broadcast(boundary), "_part", "left")
    continues = (F.col("_nth") == 1) & F.col("_before_group").eqNullSafe(F.col(group))
    previous = [
        F.when(F.col("_nth") > 1, F.col(f"_lag_{c}")).when(continues, F.col(f"_before_{c}")).alias(f"previous_{c}")
        for c in carry
    ]
    return joined.select(*df.columns, *previous)
