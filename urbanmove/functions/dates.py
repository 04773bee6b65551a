"""Date and time column expressions.

Every function takes and returns a ``Column`` so that parsing stays inside
Spark's generated code; nothing here runs Python per row.

Raw sources deliver dates as text in their own formats:

* case and ridership files: ``MM/dd/yyyy``
* turnstile files and counter metadata: ``yyyy-MM-dd``
* bicycle counter readings: ``MM/dd/yyyy hh:mm:ss AM`` (12-hour clock)
* bike-share trips: ``yyyy-MM-dd HH:mm:ss.SSS``

Strict parsers (``parse_*``) fail the job on malformed text, as Spark's ANSI
mode does; lenient parsers (``try_parse_*``) return null instead and are used
by validation and quarantine jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from urbanmove.functions.columns import as_column

# Text shapes of the raw date formats, as full-match regular expressions.
US_DATE_FORM = r"\A\d{2}/\d{2}/\d{4}\z"
ISO_DATE_FORM = r"\A\d{4}-\d{2}-\d{2}\z"
US_READING_FORM = r"\A\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):\d{2}:\d{2} (AM|PM)\z"
TRIP_TIME_FORM = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\z"


def parse_us_date(c) -> Column:
    """``MM/dd/yyyy`` text (any suffix after the 10th character ignored) to a date.

    Malformed text fails the query.
    """
    return F.to_date(F.substring(as_column(c), 1, 10), "MM/dd/yyyy")


def try_parse_us_date(c) -> Column:
    """As :func:`parse_us_date` but null for text that is not a real ``MM/dd/yyyy`` date."""
    c = as_column(c)
    return F.when(c.rlike(US_DATE_FORM), F.try_to_date(c, "MM/dd/yyyy"))


def parse_iso_date(c) -> Column:
    """``yyyy-MM-dd`` text (a time suffix is ignored) to a date; malformed text fails."""
    return F.to_date(F.substring(as_column(c), 1, 10), "yyyy-MM-dd")


def try_parse_iso_date(c) -> Column:
    """As :func:`parse_iso_date` but null for text that is not a real ``yyyy-MM-dd`` date."""
    c = as_column(c)
    return F.when(c.rlike(ISO_DATE_FORM), F.try_to_date(c, "yyyy-MM-dd"))


def day_of(c) -> Column:
    """Date part of an ISO timestamp given as text or as a typed timestamp."""
    return F.to_date(F.substring(as_column(c).cast("string"), 1, 10), "yyyy-MM-dd")


def try_parse_reading_time(c) -> Column:
    """``MM/dd/yyyy hh:mm:ss AM|PM`` to a zone-less timestamp; null when malformed."""
    c = as_column(c)
    hour = F.substring(c, 12, 2).try_cast("int") % 12 + F.when(F.substring(c, 21, 1) == "P", 12).otherwise(0)
    day = F.concat_ws("-", F.substring(c, 7, 4), F.substring(c, 1, 2), F.substring(c, 4, 2))
    time = F.concat(F.lpad(hour.cast("string"), 2, "0"), F.substring(c, 14, 6))
    return F.when(c.rlike(US_READING_FORM), F.concat_ws(" ", day, time).try_cast("timestamp_ntz"))


def try_parse_trip_time(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` to a zone-less timestamp; null when malformed."""
    c = as_column(c)
    return F.when(c.rlike(TRIP_TIME_FORM), c.try_cast("timestamp_ntz"))


def month_key(d) -> Column:
    """``yyyy-MM`` text of a date or timestamp."""
    return F.date_format(as_column(d), "yyyy-MM")


def iso_week(d) -> Column:
    """ISO-8601 week number, 1 to 53."""
    return F.weekofyear(as_column(d))


def iso_weekday(d) -> Column:
    """ISO weekday, Monday = 1 to Sunday = 7 (not ``dayofweek``, where Sunday = 1)."""
    return F.weekday(as_column(d)) + 1


def iso_week_year(d) -> Column:
    """ISO week-based year: 2019-12-31 belongs to ISO year 2020."""
    return F.extract(F.lit("YEAROFWEEK"), as_column(d))


def year_start(year: int) -> Column:
    """First day of a calendar year as a date literal."""
    return F.lit(f"{int(year):04d}-01-01").cast("date")


def in_year(d, year: int) -> Column:
    """Calendar-year test written as a date range so that it can be pushed to the scan."""
    d = as_column(d)
    return (d >= year_start(year)) & (d < year_start(int(year) + 1))


def in_years(d, years) -> Column:
    """True when the date falls in any of the given calendar years."""
    cond = F.lit(False)
    for y in years:
        cond = cond | in_year(d, y)
    return cond


def is_weekend(d) -> Column:
    """Saturday or Sunday."""
    return iso_weekday(d) >= 6


def day_type(d) -> Column:
    """``'weekend'`` on Saturday and Sunday, else ``'weekday'``."""
    return F.when(is_weekend(d), F.lit("weekend")).otherwise(F.lit("weekday"))


def iso_week_key(d) -> Column:
    """The calendar key (ISO week, ISO weekday) as a struct."""
    return F.struct(iso_week(d).alias("week"), iso_weekday(d).alias("weekday"))


def period_key(d, unit: str = "month") -> Column:
    """``yyyy-MM`` text for ``unit='month'``, the calendar year for ``unit='year'``."""
    if unit == "month":
        return month_key(d)
    if unit == "year":
        return F.year(as_column(d))
    raise ValueError(f"unknown period {unit!r}")
