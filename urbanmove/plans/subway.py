"""Subway turnstile use and transit ridership, alone and beside cases.

Turnstile rows arrive per station and day with entries and exits as text.
Each measure is cleaned on its own: a row whose entries are missing still
adds its exits. Ridership rows carry each agency's riders for a day and for
the same ISO week and weekday a year earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanmove.functions import in_year, iso_week, iso_weekday, month_key, parse_count, parse_iso_date, parse_us_date
from urbanmove.functions import round2, safe_ratio
from urbanmove.operators.aggregates import mean_by, sum_measures
from urbanmove.operators.joins import align_by_iso_weekday, reuse_once
from urbanmove.plans.cases import case_areas_of, case_series
from urbanmove.sources import tables

# Borough codes of the turnstile file, as written in it.
BOROUGHS = ["Bx", "Bk", "M", "Q", "SI"]
DEFAULT_AGENCY = "New York City MTA Rail"


def turnstile_by_borough_of(turnstile: DataFrame, strict: bool = False) -> DataFrame:
    """Entries and exits per (date, borough), each measure summed over its valid rows.

    A measure is valid when its text is a whole number; markers ('', 'NULL',
    null) and unreadable text are missing for that measure only. Rows without
    a borough ('', 'NULL', null) are dropped; other borough text is kept as
    written, so 'bk', 'M ' and 'XX' form their own groups. A (date, borough)
    needs at least one valid value of each measure. ``strict`` stops the job
    at unreadable text instead.
    """
    b = F.col("borough")
    clean = turnstile.filter(b.isNotNull() & ~b.isin("", "NULL")).select(
        parse_iso_date("date").alias("date"),
        b.alias("borough"),
        *[parse_count(m, f"turnstile_counts.{m}" if strict else None).alias(m) for m in ("entries", "exits")],
    )
    return sum_measures(clean, ["date", "borough"], ["entries", "exits"])


def turnstile_daily_of(by_borough: DataFrame) -> DataFrame:
    """Citywide entries and exits per day: every borough row of the day summed."""
    return by_borough.groupBy("date").agg(F.sum("entries").alias("entries"), F.sum("exits").alias("exits"))


def turnstile_vs_cases_of(series: DataFrame, by_borough: DataFrame, daily: DataFrame) -> DataFrame:
    """Cases beside turnstile use for the five boroughs and a city ``Total`` per day."""
    turnstile = by_borough.filter(F.col("borough").isin(*BOROUGHS)).unionByName(
        daily.select("date", F.lit("Total").alias("borough"), "entries", "exits")
    )
    cases = case_areas_of(series).withColumnRenamed("area", "borough")
    return cases.join(turnstile, ["date", "borough"], "inner").select(
        "date", "borough", "new_cases", "cumulative_cases", "entries", "exits"
    )


def agency_ridership_of(ridership: DataFrame, agency: str = DEFAULT_AGENCY) -> DataFrame:
    """Rows of one agency (exact, case- and space-sensitive), date parsed, no aggregation."""
    return ridership.filter(F.col("agency") == F.lit(agency)).select(
        parse_us_date("date").alias("date"), "current", "baseline"
    )


def turnstile_vs_ridership_of(daily: DataFrame, rail: DataFrame, year: int, measure: str) -> DataFrame:
    """Turnstile days of ``year`` beside ridership of the same ISO week and weekday.

    ``measure`` picks the ridership column: ``baseline`` for the prior year,
    ``current`` for the current one. The key has no year, so one day may
    meet two ridership rows.
    """
    left = daily.filter(in_year(F.col("date"), year))
    right = rail.select(F.col("date").alias("base_date"), F.col(measure).alias("ridership"))
    return align_by_iso_weekday(left, right).select("date", "entries", "exits", "ridership")


def ridership_change_vs_cases_of(rail: DataFrame, series: DataFrame) -> DataFrame:
    """Ridership drop (``baseline - current``) and ratio beside citywide cases.

    The ratio is rounded like Python's ``round(x, 2)``; a zero baseline or a
    missing current count gives null instead of failing.
    """
    change = rail.select(
        "date",
        "current",
        "baseline",
        (F.col("baseline") - F.col("current")).alias("difference"),
        round2(F.try_divide(F.col("current").cast("double"), F.col("baseline").cast("double"))).alias("ratio"),
    )
    cases = series.select("date", F.col("case_count").alias("new_cases"), F.col("cumulative_total").alias("cumulative_cases"))
    return change.join(cases, "date", "inner")


def turnstile_monthly_of(daily: DataFrame) -> DataFrame:
    """Mean daily citywide entries and exits per month, over the days present."""
    return mean_by(
        daily.withColumn("month", month_key("date")), ["month"], {"entries": "avg_entries", "exits": "avg_exits"}
    )


# ---- queries over the raw tables -------------------------------------------------


def _turnstile(spark, data_dir):
    return tables.turnstile_counts(spark, data_dir, ["date", "borough", "entries", "exits"])


def _rail(spark, data_dir, agency=DEFAULT_AGENCY):
    return agency_ridership_of(tables.transit_ridership(spark, data_dir, ["agency", "date", "current", "baseline"]), agency)


def turnstile_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subway entries and exits per day and borough."""
    return turnstile_by_borough_of(_turnstile(spark, data_dir))


def turnstile_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citywide subway entries and exits per day."""
    return turnstile_daily_of(turnstile_by_borough(spark, data_dir))


def boroughs_with_city_total_of(by_borough: DataFrame) -> DataFrame:
    """Rows of the five borough codes plus a ``Total`` row per day, from one aggregate.

    ``rollup`` yields the (date, borough) rows and the per-date totals over
    every borough text in one pass, so the turnstile table is scanned once.
    The city total includes codes outside the five boroughs.
    """
    rolled = by_borough.rollup("date", "borough").agg(
        F.sum("entries").alias("entries"), F.sum("exits").alias("exits"), F.grouping_id().alias("__level")
    )
    detail = (F.col("__level") == 0) & F.col("borough").isin(*BOROUGHS)
    city = (F.col("__level") == 1) & F.col("date").isNotNull()
    return rolled.filter(detail | city).select(
        "date",
        F.when(F.col("__level") == 1, F.lit("Total")).otherwise(F.col("borough")).alias("borough"),
        "entries",
        "exits",
    )


def turnstile_vs_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and cumulative cases beside entries and exits, per day and area."""
    turnstile = boroughs_with_city_total_of(turnstile_by_borough(spark, data_dir))
    cases = case_areas_of(case_series(spark, data_dir)).withColumnRenamed("area", "borough")
    return cases.join(turnstile, ["date", "borough"], "inner").select(
        "date", "borough", "new_cases", "cumulative_cases", "entries", "exits"
    )


def agency_ridership(spark: SparkSession, data_dir: str, agency: str = DEFAULT_AGENCY) -> DataFrame:
    """Daily current and baseline ridership of one agency."""
    return _rail(spark, data_dir, agency)


def turnstile_vs_ridership(
    spark: SparkSession, data_dir: str, year: int = 2020, measure: str = "current", agency: str = DEFAULT_AGENCY
) -> DataFrame:
    """Subway days of a year beside one measure of an agency's ridership on the aligned day."""
    return turnstile_vs_ridership_of(turnstile_daily(spark, data_dir), _rail(spark, data_dir, agency), year, measure)


def turnstile_vs_ridership_2019(spark: SparkSession, data_dir: str) -> DataFrame:
    """2019 subway days beside the agency's baseline ridership of the aligned day."""
    return turnstile_vs_ridership(spark, data_dir, 2019, "baseline")


def turnstile_vs_ridership_2020(spark: SparkSession, data_dir: str) -> DataFrame:
    """2020 subway days beside the agency's current ridership of the aligned day."""
    return turnstile_vs_ridership(spark, data_dir, 2020, "current")


def ridership_change_vs_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency ridership drop against its baseline beside citywide cases."""
    return ridership_change_vs_cases_of(_rail(spark, data_dir), case_series(spark, data_dir))


def turnstile_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily citywide subway entries and exits per month."""
    return turnstile_monthly_of(turnstile_daily(spark, data_dir))


def calendar_sort_key(date_col: str = "date"):
    """Sort key of the ridership comparison files: ISO week, weekday, then date."""
    return [iso_week(F.col(date_col)), iso_weekday(F.col(date_col)), F.col(date_col)]


def rail_ridership(spark: SparkSession, data_dir: str, agency: str = DEFAULT_AGENCY) -> DataFrame:
    """Rows of one agency with the date parsed (see :func:`agency_ridership_of`)."""
    return _rail(spark, data_dir, agency)


def turnstile_year_over_year_of(daily: DataFrame, year: int = 2020, base_year: int = 2019) -> DataFrame:
    """Citywide daily entries and exits beside every prior-year day with the same ISO week and weekday."""
    daily = reuse_once(daily)
    current = daily.filter(in_year(F.col("date"), year))
    base = daily.filter(in_year(F.col("date"), base_year)).select(
        F.col("date").alias("base_date"), F.col("entries").alias("baseline_entries"), F.col("exits").alias("baseline_exits")
    )
    return align_by_iso_weekday(current, base).select(
        "date", "entries", "exits", "baseline_entries", "baseline_exits",
        safe_ratio("entries", "baseline_entries").alias("entries_ratio"),
    )


def turnstile_borough_year_over_year_of(by_borough: DataFrame, year: int = 2020, base_year: int = 2019) -> DataFrame:
    """Per-borough daily entries and exits beside the borough's aligned prior-year day."""
    five = reuse_once(by_borough.filter(F.col("borough").isin(*BOROUGHS)))
    current = five.filter(in_year(F.col("date"), year))
    base = five.filter(in_year(F.col("date"), base_year)).select(
        "borough",
        F.col("date").alias("base_date"),
        F.col("entries").alias("baseline_entries"),
        F.col("exits").alias("baseline_exits"),
    )
    return align_by_iso_weekday(current, base, extra_keys=["borough"]).select(
        "date", "borough", "entries", "exits", "baseline_entries", "baseline_exits",
        safe_ratio("entries", "baseline_entries").alias("entries_ratio"),
    )


def turnstile_borough_monthly_of(by_borough: DataFrame) -> DataFrame:
    """Mean daily entries and exits per month and borough text, over the days present."""
    return mean_by(
        by_borough.withColumn("month", month_key("date")),
        ["month", "borough"],
        {"entries": "avg_entries", "exits": "avg_exits"},
        count_name="days",
    )


def borough_entry_share_of(by_borough: DataFrame, daily: DataFrame) -> DataFrame:
    """Each borough's entries over the day's citywide entries (other codes included in the city)."""
    city = daily.select("date", F.col("entries").alias("city_entries"))
    return (
        by_borough.filter(F.col("borough").isin(*BOROUGHS))
        .join(city, "date", "inner")
        .select("date", "borough", "entries", "city_entries", safe_ratio("entries", "city_entries").alias("share"))
    )


def ridership_recovery_monthly_of(loaded: DataFrame) -> DataFrame:
    """Per agency text and month: days with a current count, their sums and current / baseline."""
    reported = F.col("current").isNotNull()
    out = loaded.groupBy("agency", month_key("date").alias("month")).agg(
        F.count_if(reported).alias("days"),
        F.sum(F.when(reported, F.col("current"))).alias("current_sum"),
        F.sum(F.when(reported, F.col("baseline"))).alias("baseline_sum"),
    )
    ratio = F.when(F.col("days") > 0, safe_ratio("current_sum", "baseline_sum"))
    return out.withColumn("ratio", ratio)


def turnstile_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """2020 citywide subway days beside the aligned 2019 days."""
    return turnstile_year_over_year_of(turnstile_daily(spark, data_dir))


def turnstile_borough_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-borough 2020 subway days beside the aligned 2019 days."""
    return turnstile_borough_year_over_year_of(turnstile_by_borough(spark, data_dir))


def turnstile_borough_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily subway entries and exits per borough and month."""
    return turnstile_borough_monthly_of(turnstile_by_borough(spark, data_dir))


def borough_entry_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each borough's share of citywide subway entries per day."""
    # The city total is a sum over the date's borough rows (a dozen or so per
    # day), taken in a window so that the turnstile table is scanned once.
    by_borough = turnstile_by_borough(spark, data_dir)
    city = F.sum("entries").over(Window.partitionBy("date"))
    rows = by_borough.withColumn("city_entries", city).filter(F.col("borough").isin(*BOROUGHS))
    return rows.select("date", "borough", "entries", "city_entries", safe_ratio("entries", "city_entries").alias("share"))


def ridership_recovery_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ridership of every agency as a fraction of its baseline."""
    from urbanmove.plans.ingest import loaded_ridership

    return ridership_recovery_monthly_of(loaded_ridership(spark, data_dir))
