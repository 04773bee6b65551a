"""Bike-share trips from the monthly files: daily counts, durations and bands.

In these jobs every row of a year's nine monthly files (March to November)
counts, repeats and outliers included. The jobs in
:mod:`urbanmove.plans.trip_analytics` work on the validated trip table
instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.functions import day_of, in_year, round2
from urbanmove.operators.aggregates import CODED_DURATION_BANDS, DISJOINT_DURATION_BANDS, band_counts, many_band_counts
from urbanmove.operators.joins import align_by_iso_weekday, reuse_once
from urbanmove.plans.cases import case_series
from urbanmove.sources import tables

DEFAULT_TRIP_YEARS = (2019, 2020)
# Months of the year held by the monthly trip files these jobs read.
SEASON_MONTHS = range(3, 12)


FEW_BANDS = 20
"""Up to this many bands, one condition each is cheaper than counting between their borders."""


def monthly_file_names(year: int) -> list[str]:
    """Names of a year's nine monthly trip files, March to November."""
    return [f"tripdata_{int(year):04d}{m:02d}.csv" for m in SEASON_MONTHS]


def trip_durations_of(trips: DataFrame, years=DEFAULT_TRIP_YEARS) -> DataFrame:
    """Start date and duration of every trip in the years' monthly files.

    The file list filter reaches the Parquet scan as an ``In`` predicate.
    A file's late rows keep their own (previous-month) start date.
    """
    files = [f for y in years for f in monthly_file_names(y)]
    return trips.filter(F.col("source_file").isin(*files)).select(
        day_of("starttime").alias("date"), F.col("tripduration").alias("duration")
    )


def trips_daily_of(durations: DataFrame) -> DataFrame:
    """Trip count and mean duration (rounded like Python's ``round(x, 2)``) per day."""
    return durations.groupBy("date").agg(
        F.count(F.lit(1)).alias("trips"), round2(F.sum("duration") / F.count(F.lit(1))).alias("avg_duration")
    )


def trips_year_over_year_of(daily: DataFrame, year: int = 2020, base_year: int = 2019, strict: bool = False) -> DataFrame:
    """Daily trips of ``year`` beside the day of ``base_year`` with the same ISO week and weekday.

    ``strict`` adds the ISO week-based year to the key so that a day meets at
    most one base day.
    """
    daily = reuse_once(daily)
    current = daily.filter(in_year(F.col("date"), year))
    base = daily.filter(in_year(F.col("date"), base_year)).select(
        F.col("date").alias("base_date"),
        F.col("trips").alias("baseline_trips"),
        F.col("avg_duration").alias("baseline_avg_duration"),
    )
    aligned = align_by_iso_weekday(current, base, strict=strict, year_gap=year - base_year)
    return aligned.select("date", "trips", "avg_duration", "baseline_trips", "baseline_avg_duration")


def trip_duration_bands_of(durations: DataFrame, bands=CODED_DURATION_BANDS) -> DataFrame:
    """Trips per day and duration band, with the day's total and the band's share."""
    count = band_counts if len(bands) <= FEW_BANDS else many_band_counts
    return count(durations, ["date"], "duration", bands, total_name="day_trips")


def trips_vs_cases_of(daily: DataFrame, series: DataFrame, year: int = 2020) -> DataFrame:
    """Daily trips of ``year`` beside citywide new and cumulative cases."""
    cases = series.select("date", F.col("case_count").alias("new_cases"), F.col("cumulative_total").alias("cumulative_cases"))
    return daily.filter(in_year(F.col("date"), year)).join(cases, "date", "inner").select(
        "date", "trips", "avg_duration", "new_cases", "cumulative_cases"
    )


def _durations(spark, data_dir, years=DEFAULT_TRIP_YEARS):
    return trip_durations_of(tables.bike_trips(spark, data_dir, ["tripduration", "starttime", "source_file"]), years)


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start date and duration of every trip in the 2019 and 2020 monthly files."""
    return _durations(spark, data_dir)


def all_trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start date and duration of every trip row, whatever file delivered it."""
    return tables.bike_trips(spark, data_dir, ["tripduration", "starttime"]).select(day_of("starttime").alias("date"), F.col("tripduration").alias("duration"))


def trips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and mean duration per day."""
    return trips_daily_of(_durations(spark, data_dir))


def trips_year_over_year(spark: SparkSession, data_dir: str, year: int = 2020, base_year: int = 2019) -> DataFrame:
    """Daily trips of a year beside the base year's day of the same ISO week and weekday."""
    return trips_year_over_year_of(trips_daily_of(_durations(spark, data_dir, (base_year, year))), year, base_year)


def trips_year_over_year_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`trips_year_over_year`, with at most one 2019 partner per day."""
    return trips_year_over_year_of(trips_daily(spark, data_dir), strict=True)


def trip_duration_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per day and duration band using the coded, overlapping bands."""
    return trip_duration_bands_of(_durations(spark, data_dir), CODED_DURATION_BANDS)


def trip_duration_bands_disjoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per day and duration band with range_4 starting at 900 s."""
    return trip_duration_bands_of(_durations(spark, data_dir), DISJOINT_DURATION_BANDS)


def trips_vs_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily 2020 trips and mean duration beside citywide cases."""
    return trips_vs_cases_of(trips_daily(spark, data_dir), case_series(spark, data_dir))
