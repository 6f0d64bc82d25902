"""Insert-only loading: append the candidate rows a table does not hold yet.

The shape is the same for every target: reduce candidates to distinct tuples, remove the tuples
already loaded (a NULL-safe set difference, so NULL-bearing rows are not reloaded on every run),
give the survivors keys after the table's largest key, and append them. Running a load twice on
the same input therefore appends nothing the second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.keys import assign_surrogate_keys
from tessera.session import written_down


def set_minus(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` not in ``right``, matching columns by position with NULLs equal
    (SQL ``EXCEPT``). ``right`` is cast to ``left``'s types first."""
    aligned = right.select(*[F.col(r).cast(lf.dataType).alias(lf.name)
                             for r, lf in zip(right.columns, left.schema.fields)])
    return left.subtract(aligned)


def new_rows(candidates: DataFrame, existing: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct ``columns`` of ``candidates`` that ``existing`` does not hold."""
    return set_minus(candidates.select(*columns), existing.select(*columns))


def append_keyed(candidates: DataFrame, existing: DataFrame, key: str, columns: list[str],
                 existing_rows: int | None = None) -> tuple[DataFrame, int]:
    """The rows to append to ``existing``: new distinct ``columns`` of ``candidates``, keyed
    ``max(key) + 1, ...`` in ascending order of ``columns`` (NULLs first).

    Returns the keyed rows and their number. The new rows are counted once; that count both
    checks the bound for the key plan and reports the load's size. When the caller knows the
    table's row count (``existing_rows``), keys are taken to be dense (``1..n``, as this
    function assigns them), which saves scanning the table for its largest key, and an empty
    table skips the set difference.
    """
    if existing_rows == 0:
        fresh = candidates.select(*columns).distinct()
    else:
        fresh = new_rows(candidates, existing, columns)
    n = fresh.count()
    if n == 0:
        return fresh.select(F.lit(None).cast("bigint").alias(key), *columns).limit(0), 0
    if existing_rows is None:
        start = existing.agg(F.max(key)).first()[0] or 0
    else:
        start = existing_rows
    return assign_surrogate_keys(fresh, key, columns, start=start, count=n), n


def append_carried(candidates: DataFrame, existing: DataFrame, key: str,
                   columns: list[str]) -> tuple[DataFrame, int]:
    """The rows to append when the key is carried over from the source: new distinct
    ``[key] + columns`` tuples. Fails if a key would then appear twice in the table."""
    fresh = new_rows(candidates, existing, [key] + columns)
    n = fresh.count()
    if n:
        clashes = (fresh.select(key).unionAll(existing.select(key))
                   .groupBy(key).count().where(F.col("count") > 1).limit(1).collect())
        if clashes:
            raise ValueError(f"key {key}={clashes[0][0]} would repeat: the source changed an "
                             f"attribute of an already loaded row")
    return fresh, n


def load_keyed(batch, table: str, candidates: DataFrame, key: str, columns: list[str],
               compare_by: str | None = None) -> int:
    """Appends to ``table`` of ``batch`` the new distinct rows of ``candidates``, keyed after the
    rows the batch sees. Returns the number of rows appended.

    The new rows are written down between counting and writing, so the candidate plan runs once, in as many tasks as
    its rows need, and memory holds none of them.

    ``compare_by`` names one of ``columns`` in which a batch holds few of the table's values. Only
    table rows with a value of the candidates are then compared, so the cost of a small batch
    does not include a shuffle of everything loaded before.
    """
    existing_rows = batch.rows_total(table)
    fresh = found = written_down(candidates.select(*columns).distinct(), f"found-{table}")
    if existing_rows:
        existing = batch.table(table)
        if compare_by:
            values = found.select(F.col(compare_by).alias("batch_value")).distinct()
            existing = existing.join(
                values, F.col(compare_by).eqNullSafe(F.col("batch_value")), "left_semi")
        fresh = written_down(new_rows(found, existing, columns), f"new-{table}")
    n = fresh.count()
    if n:
        batch.write(table, assign_surrogate_keys(fresh, key, columns, start=existing_rows,
                                                 count=n), count=n)
    return n
