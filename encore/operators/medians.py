"""Exact medians of groups of any size.

Spark's exact ``median`` keeps every distinct value of a group in one buffer. Here a
quantile sketch first bounds the range that the middle of each group lies in, and only
the values of that range are counted one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The sketch finds a rank to within 1/ACCURACY of the rows; the range spans twice that to
# each side of the middle, so it always holds the median and at most some 6/ACCURACY of the rows.
ACCURACY = 10_000


def exact_medians(values: DataFrame, keys: list[str], value: str, accuracy: int = ACCURACY) -> DataFrame:
    """``keys`` and the ``median`` of ``value`` for each group with a value that isn't NULL.

    The median of an even number of values is the mean of the two in the middle. Repeated
    values are counted before they are shuffled, so neither large groups nor frequent
    values gather in one task.
    """
    given = values.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    margin = 2 / accuracy
    ends = F.percentile_approx("_v", [0.5 - margin, 0.5 + margin], accuracy).alias("_ends")
    ranges = given.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), ends)
    low, high = F.get("_ends", F.lit(0)), F.get("_ends", F.lit(1))
    # Values below the range only count: they share one row, which sorts first.
    ranges = ranges.select("_n", "_ends", F.struct(*keys).alias("_group"))
    placed = given.join(ranges, F.struct(*keys).eqNullSafe(F.col("_group"))).where(F.col("_v") <= high)
    placed = placed.withColumn("_v", F.when(F.col("_v") >= low, F.col("_v")))
    counts = placed.groupBy(*keys, "_n", "_v").agg(F.count(F.lit(1)).alias("_rows"))
    upto = F.sum("_rows").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_v")))
    ranked = counts.withColumn("_upto", upto)
    lower = F.min(F.when(2 * F.col("_upto") >= F.col("_n"), F.col("_v")))
    upper = F.min(F.when(2 * F.col("_upto") > F.col("_n"), F.col("_v")))
    return ranked.groupBy(*keys).agg(((lower + upper) / 2).alias("median"))
