"""Walking a self-referencing parent/child table to any depth.

Each row keeps a pointer to an ancestor, the number of rows between them and the names on the
way. Every round replaces the pointer by the ancestor's own pointer (pointer jumping), so the
distance covered doubles and a chain of depth ``d`` resolves in about ``log2(d)`` rounds, each a
distributed join. State is checkpointed between rounds so lineage stays short. A pointer to a
missing row, or a walk longer than the table (a cycle), leaves the row unresolved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def walk_to_roots(table: DataFrame, id_col: str, parent_col: str, name_col: str,
                  separator: str = " > ") -> DataFrame:
    """One row per row of ``table``: its id and name, ``depth`` (rows on the path up to the root,
    itself included), ``root_id`` and ``path`` (names from the root down, joined by
    ``separator``; NULL if any name on it is NULL). Rows whose walk meets a missing parent or
    returns to itself get NULL depth, root and path."""
    spark = table.sparkSession
    checkpoint_root(spark)
    n = table.count()
    state = table.select(
        F.col(id_col).alias("id"), F.col(name_col).alias("name"),
        F.col(parent_col).alias("anc"), F.lit(1).cast("bigint").alias("hops"),
        F.array(F.col(name_col)).alias("names"), F.col(id_col).alias("top"),
        F.lit(False).alias("broken"))
    state = state.checkpoint(eager=True)
    active = F.col("anc").isNotNull() & ~F.col("broken") & (F.col("hops") <= F.lit(n))
    while state.where(active).limit(1).count() > 0:
        other = state.select(F.col("id").alias("o_id"), F.col("anc").alias("o_anc"),
                             F.col("hops").alias("o_hops"), F.col("names").alias("o_names"),
                             F.col("top").alias("o_top"))
        moving = state.where(active).join(other, F.col("anc") == F.col("o_id"), "left")
        found = F.col("o_id").isNotNull()
        moved = moving.select(
            "id", "name",
            F.when(found, F.col("o_anc")).otherwise(F.col("anc")).alias("anc"),
            F.when(found, F.col("hops") + F.col("o_hops")).otherwise(F.col("hops")).alias("hops"),
            F.when(found, F.concat("o_names", "names")).otherwise(F.col("names")).alias("names"),
            F.when(found, F.col("o_top")).otherwise(F.col("top")).alias("top"),
            (~found).alias("broken"))
        state = state.where(~active).unionByName(moved).checkpoint(eager=True)
    resolved = F.col("anc").isNull() & ~F.col("broken")
    has_null_name = F.exists("names", lambda x: x.isNull())
    return state.select(
        F.col("id").alias(id_col), F.col("name").alias(name_col),
        F.when(resolved, F.col("hops").cast("int")).alias("depth"),
        F.when(resolved, F.col("top")).alias("root_id"),
        F.when(resolved & ~has_null_name, F.array_join("names", separator)).alias("path"))
