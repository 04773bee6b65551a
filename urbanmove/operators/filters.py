"""Row filters and projections used across the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanmove.functions import in_years
from urbanmove.functions.numbers import MISSING_MARKERS


def project(df: DataFrame, columns) -> DataFrame:
    """Pick, reorder and rename fields: ``columns`` is a list of names or a {output: source} mapping."""
    if isinstance(columns, dict):
        return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in columns.items()])
    return df.select(*columns)


def drop_missing(df: DataFrame, columns, sentinels=MISSING_MARKERS) -> DataFrame:
    """Keep rows whose ``columns`` are all present: not null and not a missing-value marker."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.col(c).isin(*sentinels)
    return df.filter(cond)


def filter_equals(df: DataFrame, column: str, values) -> DataFrame:
    """Exact, case- and space-sensitive match against one value or a list of values."""
    values = [values] if isinstance(values, str) else list(values)
    return df.filter(F.col(column).isin(*values))


def filter_years(df: DataFrame, date_col: str, years) -> DataFrame:
    """Rows whose date falls in one of the calendar years (a range test the scan can use)."""
    return df.filter(in_years(F.col(date_col), years))


def filter_range(df: DataFrame, column: str, low=None, high=None, closed: str = "right") -> DataFrame:
    """Numeric range filter.

    ``closed`` is ``'both'`` for ``low <= x <= high``, ``'right'`` for
    ``low < x <= high``; an absent bound is unbounded.
    """
    c = F.col(column)
    cond = F.lit(True)
    if low is not None:
        cond = cond & ((c >= low) if closed == "both" else (c > low))
    if high is not None:
        cond = cond & (c <= high)
    return df.filter(cond)


def select_measure(df: DataFrame, measure: str, name: str = "ridership", keep=("date",)) -> DataFrame:
    """Keep ``keep`` and expose one chosen measure column under a common name."""
    return df.select(*keep, F.col(measure).alias(name))


def filter_season(df: DataFrame, date_col: str, start: str = "03-01", end: str = "11-30") -> DataFrame:
    """Rows whose month-day (``MM-dd``) lies between ``start`` and ``end`` inclusive, in any year."""
    md = F.date_format(F.col(date_col), "MM-dd")
    return df.filter((md >= start) & (md <= end))
