"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ["epi_deaths", "epi_vaccinations", "housing_sales", "retail_stage"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, Decimal)):
        return (2, f"{Decimal(v).normalize():f}")
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, f"{Decimal(repr(round(v, 9))).normalize():f}")
    if hasattr(v, "isoformat"):
        text = v.isoformat()
        return (4, text[:-9] if text.endswith("T00:00:00") else text)
    return (5, str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, data_dir: str, sql: str, check_columns: bool = True) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    if check_columns:
        assert spark_df.columns == cols, (spark_df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = normalized(got), normalized(expected)
    if a != b:
        diffs = [(x, y) for x, y in zip(a, b) if x != y][:5]
        raise AssertionError(f"rows differ, first differences: {diffs}")
