"""Column expressions shared by the reporting, cleaning and loading jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col_of(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_percent(numerator: ColumnLike, denominator: ColumnLike, places: int = 2) -> Column:
    """``100 * numerator / denominator`` rounded half away from zero, as a double.

    Computed exactly in integer arithmetic: ``floor((200 * 10^p * |n| + |d|) / (2 * |d|))``
    scaled back by ``10^p``, with the sign of ``n * d``. So 23 of 160 gives 14.38 and 201 of
    20000 gives 1.01, where binary floating point gives 14.37 or 1.0. A NULL operand or a zero
    divisor gives NULL instead of an error. Operands must be integral.
    """
    n = col_of(numerator).cast("decimal(38,0)")
    d = col_of(denominator).cast("decimal(38,0)")
    scale = 10 ** places
    a = (F.abs(n) * F.lit(200 * scale) + F.abs(d)).cast("decimal(38,0)")
    b = (F.abs(d) * F.lit(2)).cast("decimal(38,0)")
    units = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    value = (F.signum(n) * F.signum(d)) * units.cast("double") / F.lit(float(scale))
    return F.when(d != 0, value)


def percent(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """``100 * numerator / denominator`` as an unrounded double; NULL for a zero divisor."""
    n = col_of(numerator).cast("double")
    d = col_of(denominator).cast("double")
    return F.when(d != 0, n * F.lit(100.0) / d)


def equals_ignore_case(c: ColumnLike, text: str) -> Column:
    """Case-insensitive equality with a literal, as a case-insensitive collation compares."""
    return F.lower(col_of(c)) == F.lit(text.lower())


def contains_ignore_case(c: ColumnLike, text: str) -> Column:
    """Substring test ignoring case; NULL never matches."""
    return F.coalesce(F.lower(col_of(c)).contains(text.lower()), F.lit(False))


def is_country_row(location: ColumnLike = "location") -> Column:
    """The roll-up filter of the epidemic reports.

    Keeps a location that is present, is not ``World``, does not end in ``income`` and contains
    neither ``Unknown`` nor ``Union``; every test ignores case. Continents, income groups, unions
    and the world total share the location column with countries, so reports over countries
    need this predicate.
    """
    loc = F.lower(col_of(location))
    return (
        loc.isNotNull()
        & (loc != F.lit("world"))
        & ~loc.endswith("income")
        & ~loc.contains("unknown")
        & ~loc.contains("union")
    )


def first_token(c: ColumnLike, sep: str = ",") -> Column:
    """Text before the first separator; the whole text when there is none."""
    return F.substring_index(col_of(c), sep, 1)


def last_token(c: ColumnLike, sep: str = ",") -> Column:
    """Text after the last separator; the whole text when there is none."""
    return F.substring_index(col_of(c), sep, -1)


def nth_token(c: ColumnLike, n: int, sep: str = ",") -> Column:
    """Token ``n`` (1-based), or the last token when there are fewer than ``n``."""
    return F.substring_index(F.substring_index(col_of(c), sep, n), sep, -1)


def blank_to_null(c: ColumnLike) -> Column:
    """An empty string becomes NULL; any other text, including spaces, is kept exactly."""
    cc = col_of(c)
    return F.when(cc != F.lit(""), cc)


# English month names, January to December, as calendar labels print them.
MONTH_NAMES = ["JANUARY", "FEBRUARY", "MARCH", "APRIL", "MAY", "JUNE", "JULY", "AUGUST",
               "SEPTEMBER", "OCTOBER", "NOVEMBER", "DECEMBER"]


def month_label(date: ColumnLike) -> Column:
    """Upper-case English month name padded with spaces to 9 characters (``'MAY      '``)."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return F.rpad(F.element_at(names, F.month(col_of(date))), 9, " ")


def quarter_label(date: ColumnLike) -> Column:
    """Year, a space, ``Q`` and the quarter number, such as ``'2015 Q2'``."""
    d = col_of(date)
    return F.concat(F.year(d).cast("string"), F.lit(" Q"), F.quarter(d).cast("string"))


def null_safe_on(left_alias: str, right_alias: str, cols: list[str],
                 right_cols: list[str] | None = None) -> Column:
    """Join condition matching ``cols`` of two aliased DataFrames, NULLs equal to each other."""
    cond = None
    for lc, rc in zip(cols, right_cols or cols):
        term = F.col(f"{left_alias}.{lc}").eqNullSafe(F.col(f"{right_alias}.{rc}"))
        cond = term if cond is None else cond & term
    return cond
