"""Surrogate keys: numbering new rows ``start + 1, start + 2, ...`` in the order of their columns.

Spark has no sequences, and ``monotonically_increasing_id`` alone depends on partitioning. The
key of a row here is its rank in ascending order of the given columns (NULLs first), which does
not depend on partitioning or input order, so a rerun or a restarted job gives the same keys.

The rows are sorted by ranges into partitions of about ``rows_per_partition`` rows and written down with
their partition and position, in columns, which takes a fraction of the room of a checkpoint. Each partition's row
count (one small row) gives the offset of its keys, and a row's key is the offset plus its position. No task holds
more than its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import written_down

ROWS_PER_PARTITION = 1_000_000
_ROW_BITS = 33  # monotonically_increasing_id keeps the row position in its lower 33 bits


def _ordering(cols: list[str]):
    return [F.col(c).asc_nulls_first() for c in cols]


def assign_surrogate_keys(df: DataFrame, key: str, order_by: list[str], start: int = 0,
                          count: int | None = None,
                          rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Returns ``df`` with ``key`` (bigint) in front: ``start + rank`` of each row in ascending
    ``order_by`` order, NULLs first. Rows must be distinct in ``order_by``.

    ``count`` may pass a known row count to skip the counting job.
    """
    n = df.count() if count is None else count
    cols = df.columns
    parts = max(1, -(-n // rows_per_partition))
    ordered = (df.repartitionByRange(parts, *_ordering(order_by))
               .sortWithinPartitions(*_ordering(order_by))
               .withColumn("__mid", F.monotonically_increasing_id()))
    tagged = written_down(ordered, "sorted-rows").select(
        "*", F.shiftright("__mid", _ROW_BITS).alias("__part"),
        F.col("__mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("__pos"))
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    keyed = tagged.join(F.broadcast(offsets), "__part")
    return keyed.select(
        (F.lit(start) + F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__pos") + 1)
        .cast("bigint").alias(key), *cols)
