"""Numeric column expressions: counts read from text, rounding, ratios, distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from urbanmove.functions.columns import as_column

# A whole number written as digits with an optional leading minus.
WHOLE_NUMBER_FORM = r"\A-?\d+\z"
# Text that stands for a missing value in the raw files.
MISSING_MARKERS = ("", "NULL")


def round2(x) -> Column:
    """Round a double to two decimals the way Python's ``round(x, 2)`` does.

    The exact binary value of the double is rounded, exact halves to even:
    1/8 gives 0.12, 1/40 gives 0.03 and 562.125 gives 562.12. Spark's
    ``round`` and ``bround`` both round the shortest decimal text instead and
    differ on such values; ``format_number`` goes through Java's
    ``DecimalFormat``, which rounds the exact value half-even.
    """
    return F.call_function("format_number", as_column(x).cast("double"), F.lit("0.00")).cast("double")


def is_whole_number(c) -> Column:
    """True when text is a whole number (digits with an optional leading minus)."""
    return as_column(c).rlike(WHOLE_NUMBER_FORM)


def is_missing_marker(c) -> Column:
    """True for null or for the textual missing markers ``''`` and ``'NULL'``."""
    c = as_column(c)
    return c.isNull() | c.isin(*MISSING_MARKERS)


def parse_count(c, source: str | None = None) -> Column:
    """Measure text to a whole number; null for markers and for unreadable text.

    ``try_cast`` keeps a value that does not fit in 64 bits from failing the job.
    With ``source`` (say, table and column), the reading is strict: text that is
    neither a number nor a marker stops the job with an error that names both.
    """
    c = as_column(c)
    number = F.when(is_whole_number(c), c.try_cast("long"))
    if source is None:
        return number
    failure = F.raise_error(F.concat(F.lit(f"unreadable count in {source}: '"), c, F.lit("'")))
    return F.when(~is_missing_marker(c), F.coalesce(number, failure.cast("long")))


def safe_ratio(num, den) -> Column:
    """``num / den`` as a double, null when the denominator is 0 or null."""
    return F.try_divide(as_column(num).cast("double"), as_column(den).cast("double"))


EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(as_column(lat1)), F.radians(as_column(lat2))
    dphi = p2 - p1
    dlmb = F.radians(as_column(lon2)) - F.radians(as_column(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def drop_vs_baseline(current, baseline) -> Column:
    """``baseline - current``: positive when fewer riders than on the comparison day."""
    return as_column(baseline) - as_column(current)


def ratio_to_baseline(current, baseline) -> Column:
    """``current / baseline`` as a double; null when the baseline is 0 or missing."""
    return safe_ratio(current, baseline)
