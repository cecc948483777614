"""Positions in a total order, computed without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in ``order`` (which must be total).

    The frame is range-partitioned and sorted by Spark, each row is tagged
    with its partition and its index within the partition, and the tagged
    frame is checkpointed so the assignment is fixed.  Per-partition counts
    (one row per partition) give each partition's starting offset.  Every
    step is distributed; only the per-partition counts meet in one task.
    """
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_rid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # In-partition index: the lower 33 bits of monotonically_increasing_id.
    local = F.col("_rid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + local + 1)
            .drop("_pid", "_rid", "_offset"))
