"""Consecutive row numbers in a global sort order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Instead:

1. sort globally (range partitioning, parallel);
2. tag each row with its partition id and its index inside the partition, and checkpoint
   the result to the shared checkpoint folder, which fixes the partition layout even if
   executors are lost and stages re-run;
3. count rows per partition (one row per partition), turn the counts into offsets, and
   broadcast them (their number is the number of partitions);
4. position = offset of the partition + index inside it + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import checkpoint_root


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order``."""
    checkpoint_root(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_rid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    index_in_partition = F.col("_rid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + index_in_partition + F.lit(1))
            .drop("_pid", "_rid", "_offset"))
