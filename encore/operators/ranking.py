"""Global row numbers without a single-partition window.

A window with no PARTITION BY moves every row into one task. Here the rows are
range-partitioned and sorted, each row takes its index inside its partition,
and a tiny table of per-partition counts (one row per partition) gives every
partition its starting offset. The sorted, indexed rows are checkpointed so
the counts and the final numbering see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir


def global_row_number(df: DataFrame, order_by: list[str], name: str = "rank") -> DataFrame:
    """``df`` with ``name`` = 1-based position in ``order_by`` order (ties in
    arbitrary order; pass a unique order for a repeatable numbering)."""
    ensure_checkpoint_dir(df.sparkSession)
    indexed = (df.orderBy(*order_by)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_local", F.monotonically_increasing_id()
                           - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
               .checkpoint(eager=True))
    counts = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
         ).alias("_offset"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (indexed.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1))
            .drop("_part", "_local", "_offset"))
