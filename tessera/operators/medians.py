"""Exact medians of groups of any size.

Sorting a group needs all of it in one task. Here values are first counted in narrow ranges, a thousandth wide in relation to the value. The
counts tell which ranges hold the middle of a group, and only the distinct values in those are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_E_FOLD = 1000


def exact_medians(df: DataFrame, key: str, value: str) -> DataFrame:
    """One row per ``key`` (NULL is a group): ``n`` rows and the ``median`` of ``value``, which must be positive.

    With an even number of rows it is the mean of the two middle values."""
    counted = df.groupBy(F.col(key).alias("key"), F.floor(F.log(value) * RANGES_PER_E_FOLD).alias("range"),
                         F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("times"))
    ranges = counted.groupBy(F.col("key").alias("group"), F.col("range").alias("part")).agg(F.sum("times").alias("in_part"))
    before = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("group", "part", "in_part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("below"),
                           F.sum("in_part").over(Window.partitionBy("group")).alias("n"))
    low, high = F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)
    middle = ranges.where((F.col("below") <= high) & (low < F.col("below") + F.col("in_part")))
    found = counted.join(middle, F.col("key").eqNullSafe(F.col("group")) & (F.col("range") == F.col("part")))
    within = Window.partitionBy("group", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    placed = found.withColumn("start", F.col("below") + F.coalesce(F.sum("times").over(within), F.lit(0)))
    at = lambda place: F.max(F.when((F.col("start") <= place) & (place < F.col("start") + F.col("times")), F.col("value")))
    return placed.groupBy("group").agg(F.first("n").alias("n"), ((at(low) + at(high)) / 2).alias("median")).withColumnRenamed("group", key)
