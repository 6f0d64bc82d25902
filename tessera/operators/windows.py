"""Running and trailing aggregates over ordered groups.

Both use windows partitioned by a key whose rows form a calendar series, so a partition is bounded by
the number of reporting days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, partition_by: list[str], order_by: str, value: str,
                output: str) -> DataFrame:
    """Adds ``output`` = sum of ``value`` over the rows of the same partition whose ``order_by``
    value is at most this row's (a RANGE frame: rows on the same day share one total).

    NULL values are skipped, so the total is NULL until the first non-NULL value.
    """
    frame = (Window.partitionBy(*partition_by).orderBy(order_by)
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(output, F.sum(value).over(frame))


def trailing_mean(df: DataFrame, partition_by: list[str], date_col: str, value: str,
                  days: int, output: str) -> DataFrame:
    """Adds ``output`` = mean of non-NULL ``value`` over the partition's rows dated from
    ``days - 1`` days before this row's date up to it. Missing days are absent, not zero.

    Expects at most one row per (partition, date), as after picking the current report, so each
    partition holds one short calendar series.
    """
    frame = (Window.partitionBy(*partition_by).orderBy(F.unix_date(F.col(date_col)))
             .rangeBetween(-(days - 1), 0))
    return df.withColumn(output, F.avg(F.col(value).cast("double")).over(frame))
