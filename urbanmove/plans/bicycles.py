"""Automatic bicycle counters: daily counts per site and citywide, against last year.

Readings come every 15 minutes per counter site. Counts are summed to days
first and only then joined to the counter list, so the join meets one row per
site and day instead of every reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.functions import in_year, month_key, parse_us_date, round2
from urbanmove.operators.aggregates import mean_by
from urbanmove.operators.joins import align_by_iso_weekday, lookup_dimension, reuse_once
from urbanmove.plans.cases import case_series
from urbanmove.sources import tables

DEFAULT_YEARS = (2019, 2020)
# Counting season, as month-day text (inclusive): 1 March to 30 November.
SEASON_START, SEASON_END = "03-01", "11-30"


def bicycle_by_site_of(counts: DataFrame, counters: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Daily count per counter site with the counter's name.

    A reading counts when its count is present and the calendar year written
    in its date text is one of ``years``; the time part is ignored. Sites
    match as exact text ('10' sorts before '9'); unknown sites vanish and a
    site listed twice gives two rows.
    """
    year_text = F.substring("date", 7, 4)
    daily = (
        counts.filter(F.col("counts").isNotNull() & year_text.isin(*[str(y) for y in years]))
        .select("site", parse_us_date("date").alias("date"), "counts")
        .groupBy("site", "date")
        .agg(F.sum("counts").alias("count"))
    )
    return lookup_dimension(daily, counters.select("site", "name"), "site").select("date", "site", "name", "count")


def in_season(d) -> "F.Column":
    md = F.date_format(d, "MM-dd")
    return (md >= SEASON_START) & (md <= SEASON_END)


def bicycle_by_site_season_of(by_site: DataFrame) -> DataFrame:
    """Only the days from 1 March to 30 November of each year."""
    return by_site.filter(in_season(F.col("date")))


def bicycle_year_over_year_of(by_site: DataFrame, year: int = 2020, base_year: int = 2019) -> DataFrame:
    """Citywide daily count beside the day of ``base_year`` with the same ISO week and weekday."""
    daily = reuse_once(by_site.groupBy("date").agg(F.sum("count").alias("count")))
    current = daily.filter(in_year(F.col("date"), year))
    base = daily.filter(in_year(F.col("date"), base_year)).select(
        F.col("date").alias("base_date"), F.col("count").alias("baseline_count")
    )
    return align_by_iso_weekday(current, base).select("date", "count", "baseline_count")


def bicycle_monthly_vs_cases_of(year_over_year: DataFrame, series: DataFrame) -> DataFrame:
    """Monthly means of both counts and of daily new cases; each side has its own day count.

    Baseline counts fall in the month of the current date.
    """
    bikes = mean_by(
        year_over_year.withColumn("month", month_key("date")),
        ["month"],
        {"count": "avg_count", "baseline_count": "avg_baseline_count"},
    )
    cases = series.groupBy(month_key("date").alias("month")).agg(
        round2(F.sum("case_count") / F.count(F.lit(1))).alias("avg_cases")
    )
    return bikes.join(cases, "month", "inner").select("month", "avg_count", "avg_baseline_count", "avg_cases")


def _by_site(spark, data_dir):
    counts = tables.bike_counts(spark, data_dir, ["counts", "date", "site"])
    counters = tables.bike_counters(spark, data_dir, ["site", "name"])
    return bicycle_by_site_of(counts, counters)


def bicycle_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bicycle count per counter site for 2019 and 2020, with the site name."""
    return _by_site(spark, data_dir)


def bicycle_by_site_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bicycle count per site within the March-November season."""
    return bicycle_by_site_season_of(_by_site(spark, data_dir))


def bicycle_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citywide daily bicycle count of 2020 beside the aligned day of 2019."""
    return bicycle_year_over_year_of(_by_site(spark, data_dir))


def bicycle_monthly_vs_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean bicycle counts, their baseline and mean new cases."""
    return bicycle_monthly_vs_cases_of(bicycle_year_over_year(spark, data_dir), case_series(spark, data_dir))
