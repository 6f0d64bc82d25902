"""Column-level table changes expressed as projections.

Stored tables are not altered in place: adding, moving, filling or splitting a column is a
``select`` that produces the new layout, and the caller writes the result to a new location.
Catalyst collapses a chain of these into one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalars import first_token, last_token, nth_token, null_safe_on


def insert_after(df: DataFrame, anchor: str, new_columns: list[tuple[str, Column]]) -> DataFrame:
    """Places ``new_columns`` (name, expression) right after column ``anchor``."""
    out: list[Column] = []
    for c in df.columns:
        out.append(F.col(c))
        if c == anchor:
            out.extend(expr.alias(name) for name, expr in new_columns)
    return df.select(*out)


def split_after(df: DataFrame, source: str, names: list[str], sep: str = ",",
                trim: bool = False) -> DataFrame:
    """Splits delimited text in ``source`` into ``names``, placed right after ``source``.

    The first name takes the text before the first separator, the last name the text after the
    last one, and a middle name ``i`` takes token ``i`` (or the last token when there are fewer).
    Tokens keep their spaces unless ``trim`` is set; NULL gives NULL in every new column.
    """
    exprs = []
    for i, name in enumerate(names, start=1):
        if i == 1:
            e = first_token(source, sep)
        elif i == len(names):
            e = last_token(source, sep)
        else:
            e = nth_token(source, i, sep)
        exprs.append((name, F.trim(e) if trim else e))
    return insert_after(df, source, exprs)


def fill_from_group(df: DataFrame, column: str, group_by: list[str], order_by: str) -> DataFrame:
    """Fills NULLs in ``column`` with the value of the group's row that has the smallest
    ``order_by`` among rows where ``column`` is present; a group without one stays NULL.

    The donors are one aggregated row per group, joined back, so the fill costs one aggregation
    and one join however large a group is (a self-join would pair every row of a group).
    """
    donors = (df.where(F.col(column).isNotNull())
              .groupBy(*group_by).agg(F.min_by(column, order_by).alias("__donor")))
    joined = df.alias("__l").join(donors.alias("__r"), null_safe_on("__l", "__r", group_by), "left")
    return joined.select(*[
        F.coalesce(F.col(f"__l.{c}"), F.col("__r.__donor")).alias(c) if c == column
        else F.col(f"__l.{c}") for c in df.columns])
