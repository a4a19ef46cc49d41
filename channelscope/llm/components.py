"""Connected components of a graph given as a table of links, by alternating stars.

Each round points every node's larger neighbours at its smallest one, then its
smaller neighbours likewise, until nothing changes; links halve their distance
to the root, so the number of rounds is logarithmic.  Each round is two joins
and aggregations over the links; nothing is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.llm.common import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours at the smallest node near them: the larger ones, or the smaller ones and the node itself."""
    if larger:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    near = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    near = stored(near, "lowest-neighbours")
    joined = both.join(near, "a")
    if larger:
        moved = joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            near.select("a", F.col("low").alias("b"))
        )
    return stored(moved.filter("a <> b").distinct(), "links")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) of every node that has a link.

    ``links`` has two columns of one orderable type.  Links to itself, repeated
    links and links with a null end are ignored; no links give an empty frame.
    """
    first, second = links.columns[:2]
    ends = links.select(F.col(first).alias("a"), F.col(second).alias("b")).filter("a <> b")
    current = stored(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        current = _star(_star(current, larger=True), larger=False)
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = current.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
