"""Column expressions used by every job: date parsing, calendar keys, rounding."""

from urbanmove.functions.dates import (
    day_of,
    day_type,
    in_year,
    in_years,
    iso_week,
    iso_week_key,
    iso_week_year,
    iso_weekday,
    is_weekend,
    month_key,
    period_key,
    parse_iso_date,
    parse_us_date,
    try_parse_iso_date,
    try_parse_reading_time,
    try_parse_trip_time,
    try_parse_us_date,
)
from urbanmove.functions.numbers import (
    haversine_km,
    is_missing_marker,
    is_whole_number,
    parse_count,
    round2,
    safe_ratio,
)

__all__ = [
    "day_of",
    "day_type",
    "haversine_km",
    "in_year",
    "in_years",
    "is_missing_marker",
    "is_weekend",
    "is_whole_number",
    "iso_week",
    "iso_week_key",
    "iso_week_year",
    "iso_weekday",
    "month_key",
    "parse_count",
    "parse_iso_date",
    "parse_us_date",
    "period_key",
    "round2",
    "safe_ratio",
    "try_parse_iso_date",
    "try_parse_reading_time",
    "try_parse_trip_time",
    "try_parse_us_date",
]
