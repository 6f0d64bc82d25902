"""Keeping one row per key.

Both operators are aggregations (``max_by`` / ``min_by`` over a struct of the row), not
``row_number`` windows: an aggregation combines partially on the map side, so a key holding a
third of all rows is reduced before the shuffle instead of landing whole in one task.
Grouping treats NULL keys as equal, which is what a duplicate check over nullable columns needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: list[str], order: Column, agg) -> DataFrame:
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    picked = df.groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)]).agg(
        agg(row, order).alias("__row"))
    return picked.select(*[F.col(f"__row.{c}").alias(c) for c in cols])


def latest_per_key(df: DataFrame, keys: list[str], order_by: str | list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by`` value.

    With several ordering columns the comparison is lexicographic. Ties must be identical rows
    (re-sent copies); which copy survives does not matter then. Columns keep their order.
    """
    order_cols = [order_by] if isinstance(order_by, str) else list(order_by)
    order = F.struct(*[F.col(c) for c in order_cols]) if len(order_cols) > 1 else F.col(order_cols[0])
    return _pick(df, keys, order, F.max_by)


def lowest_per_key(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order_by`` value (a unique id)."""
    return _pick(df, keys, F.col(order_by), F.min_by)
