"""Each building block of the larger jobs, applied on its own to the raw tables.

These jobs expose the scans, filters, joins, aggregates, sorts and column
functions that the larger jobs are made of, each in the role it plays there,
so that a block can be run, inspected (``explain``) and checked by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.functions import (
    day_of,
    iso_week_key,
    parse_count,
    parse_us_date,
    period_key,
    round2,
)
from urbanmove.functions.numbers import drop_vs_baseline, ratio_to_baseline
from urbanmove.operators.aggregates import (
    CODED_DURATION_BANDS,
    count_by,
    mean_by,
    roll_up,
    share_of_total,
    sum_by,
    with_total_rows,
)
from urbanmove.operators.filters import (
    drop_missing,
    filter_equals,
    filter_range,
    filter_season,
    filter_years,
    project,
    select_measure,
)
from urbanmove.operators.joins import (
    align_by_iso_weekday,
    attach_group_count,
    combine_measures,
    join_on_date_and_area,
    join_on_period,
    lookup_dimension,
    reuse_once,
)
from urbanmove.operators.sorting import sort_by_keys, sort_by_period, union_all
from urbanmove.operators.windows import running_total
from urbanmove.plans import bicycles, cases, subway, trips
from urbanmove.plans.ingest import bike_readings
from urbanmove.sources import sinks, storage, tables
from urbanmove.sources.workspace import delivery_folder

# Long trips for the share-of-total block: above 20 minutes.
LONG_TRIP_SECONDS = 1200

# The running case totals in SQL over a view, ordered by the parsed date
# rather than by the date text.
CUMULATIVE_CASES_SQL = """
WITH days AS (
  SELECT to_date(date_of_interest, 'MM/dd/yyyy') AS day, sum(case_count) AS city, sum(bx_case_count) AS bx, sum(bk_case_count) AS bk,
         sum(mn_case_count) AS mn, sum(qn_case_count) AS qn, sum(si_case_count) AS si
  FROM case_counts GROUP BY day
), totals AS (
  SELECT day, sum(city) OVER w AS city, sum(bx) OVER w AS bx, sum(bk) OVER w AS bk, sum(mn) OVER w AS mn, sum(qn) OVER w AS qn, sum(si) OVER w AS si
  FROM days WINDOW w AS (ORDER BY day)
)
SELECT date_of_interest,
       case_count, city AS cumulative_total,
       bx_case_count, bx AS bx_cumulative_total,
       bk_case_count, bk AS bk_cumulative_total,
       mn_case_count, mn AS mn_cumulative_total,
       qn_case_count, qn AS qn_cumulative_total,
       si_case_count, si AS si_cumulative_total
FROM case_counts JOIN totals ON to_date(date_of_interest, 'MM/dd/yyyy') <=> day
"""

# Printf pattern of a cumulative case line: date, then the six (new, total) pairs.
CASE_LINE_PATTERN = "%s," + ",".join(["%d,%d"] * 6)


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running case totals computed by SQL over a temporary view of the case table.

    Rows are summed per day first, so the window over all days never meets single rows.
    """
    return tables.sql_over_view(spark, tables.case_counts(spark, data_dir), "case_counts", CUMULATIVE_CASES_SQL)


def write_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the running case totals as printf-formatted lines and return the lines written."""
    df = cases.cumulative_cases(spark, data_dir)
    folder = f"{delivery_folder(spark, 'formatted_cases', data_dir)}/lines"
    cols = ["date_of_interest"]
    for prefix in ["", "bx_", "bk_", "mn_", "qn_", "si_"]:
        cols += [f"{prefix}case_count", f"{prefix}cumulative_total"]
    storage.write_once(spark, folder, lambda path: sinks.write_formatted(df, CASE_LINE_PATTERN, cols, path))
    return spark.read.text(folder)


def write_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-borough turnstile totals as sorted headerless CSV and return the rows read back."""
    folder = f"{delivery_folder(spark, 'delimited_turnstile', data_dir)}/rows"
    by_borough = subway.turnstile_by_borough(spark, data_dir)
    storage.write_once(spark, folder, lambda path: sinks.write_delimited(by_borough, path, order_by=["date", "borough"]))
    return spark.read.schema("date date, borough string, entries long, exits long").csv(folder, escape='"')


def project_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip reduced to its start date, duration and bike."""
    raw = tables.bike_trips(spark, data_dir, ["starttime", "tripduration", "bikeid"])
    return project(raw, {"date": day_of("starttime"), "duration": "tripduration", "bikeid": "bikeid"})


def drop_missing_turnstile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnstile rows whose borough, entries and exits are all present (no null or marker)."""
    return drop_missing(tables.turnstile_counts(spark, data_dir), ["borough", "entries", "exits"])


def filter_equals_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridership rows of the default agency, matched exactly."""
    return filter_equals(tables.transit_ridership(spark, data_dir), "agency", subway.DEFAULT_AGENCY)


def filter_years_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bicycle readings (distinct ids) dated in 2019 or 2020."""
    readings = bike_readings(spark, data_dir).withColumn("date", F.to_date("reading_start"))
    return filter_years(readings, "date", bicycles.DEFAULT_YEARS)


def filter_range_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips lasting more than 5 and at most 10 minutes."""
    return filter_range(trips.trip_durations(spark, data_dir), "duration", 300, 600, closed="right")


def select_measure_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default agency's baseline ridership under the common name ``ridership``."""
    return select_measure(subway.agency_ridership(spark, data_dir), "baseline")


def unpivot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case series as (date, area, new_cases, cumulative_cases) rows for six areas."""
    return cases.case_areas_of(cases.case_series(spark, data_dir))


def filter_season_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start date and duration of every trip dated 1 March to 30 November."""
    return filter_season(project_trips(spark, data_dir).drop("bikeid"), "date")


def join_on_period_trips_subway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bike-share trips beside citywide subway entries and exits on the same date."""
    return join_on_period(trips.trips_daily(spark, data_dir), subway.turnstile_daily(spark, data_dir), "date")


def join_on_date_and_area_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough turnstile totals beside the borough's cases, in one join on (date, borough)."""
    by_borough = subway.turnstile_by_borough(spark, data_dir).filter(F.col("borough").isin(*subway.BOROUGHS))
    areas = cases.case_areas_of(cases.case_series(spark, data_dir)).withColumnRenamed("area", "borough")
    return join_on_date_and_area(by_borough, areas)


def lookup_dimension_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count per site (distinct readings) with the counter name; unlisted sites vanish."""
    daily = sum_by(
        bike_readings(spark, data_dir).filter(F.col("counts").isNotNull()).withColumn("date", F.to_date("reading_start")),
        ["site", "date"],
        "counts",
        "count",
    )
    return lookup_dimension(daily, tables.bike_counters(spark, data_dir, ["site", "name"]), "site")


def align_by_iso_weekday_subway(spark: SparkSession, data_dir: str) -> DataFrame:
    """2020 subway days beside each 2019 day with the same ISO week and weekday, both dates shown."""
    daily = reuse_once(subway.turnstile_daily(spark, data_dir))
    current = daily.filter(F.year("date") == 2020)
    base = daily.filter(F.year("date") == 2019).select(
        F.col("date").alias("base_date"), F.col("entries").alias("baseline_entries")
    )
    return align_by_iso_weekday(current, base).select("date", "entries", "base_date", "baseline_entries")


def combine_measures_turnstile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and exits per (date, borough) summed separately, then put side by side."""
    raw = tables.turnstile_counts(spark, data_dir, ["date", "borough", "entries", "exits"])
    b = F.col("borough")
    rows = raw.filter(b.isNotNull() & ~b.isin("", "NULL")).select(
        F.to_date("date").alias("date"), "borough", parse_count("entries").alias("e"), parse_count("exits").alias("x")
    )
    entries = sum_by(rows.filter(F.col("e").isNotNull()), ["date", "borough"], "e", "entries")
    exits = sum_by(rows.filter(F.col("x").isNotNull()), ["date", "borough"], "x", "exits")
    return combine_measures(entries, exits, ["date", "borough"])


def attach_group_count_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip of the monthly files with the number of trips on its day."""
    return attach_group_count(trips.trip_durations(spark, data_dir), ["date"], "day_trips")


def sum_by_site_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of present counts per site and reading day over distinct readings."""
    readings = bike_readings(spark, data_dir).filter(F.col("counts").isNotNull())
    return sum_by(readings.withColumn("date", F.to_date("reading_start")), ["site", "date"], "counts", "count")


def count_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per start day in the monthly files (rows, repeats included)."""
    return count_by(trips.trip_durations(spark, data_dir), ["date"], "trips")


def mean_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily citywide bicycle count per month over the days with counts."""
    daily = roll_up(bicycles.bicycle_by_site(spark, data_dir), ["date"], ["count"])
    return mean_by(daily.withColumn("month", period_key("date")), ["month"], {"count": "avg_count"}, count_name="days")


def roll_up_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-site daily counts rolled up to a citywide daily count."""
    return roll_up(bicycles.bicycle_by_site(spark, data_dir), ["date"], ["count"])


def with_total_rows_turnstile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-borough turnstile totals plus a ``Total`` row per day, from one aggregate."""
    return with_total_rows(subway.turnstile_by_borough(spark, data_dir), ["date"], "borough", ["entries", "exits"])


def _all_trips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.trips_daily_of(trips.all_trip_durations(spark, data_dir))


def share_of_total_long_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: trips, trips above 20 minutes and their share of all the day's trips."""
    return share_of_total(
        trips.all_trip_durations(spark, data_dir), ["date"], F.col("duration") > LONG_TRIP_SECONDS, "trips", "long_share"
    )


def running_total_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips with their running total over the days."""
    return running_total(_all_trips_daily(spark, data_dir), "date", {"trips": "cumulative_trips"}).select(
        "date", "trips", "cumulative_trips"
    )


def sort_by_period_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips in date order."""
    return sort_by_period(_all_trips_daily(spark, data_dir), "date")


def sort_by_keys_turnstile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-borough turnstile totals ordered by date, then borough as text."""
    return sort_by_keys(subway.turnstile_by_borough(spark, data_dir), ["date", "borough"])


def union_all_trip_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2019 and 2020 trip extracts concatenated, duplicates kept."""
    raw = tables.bike_trips(spark, data_dir, ["tripduration", "starttime", "source_file"])
    return union_all(trips.trip_durations_of(raw, [2019]), trips.trip_durations_of(raw, [2020]))


def parse_us_date_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridership date text beside the parsed date."""
    raw = tables.transit_ridership(spark, data_dir, ["date"])
    return raw.select(F.col("date").alias("date_text"), parse_us_date("date").alias("date"))


def day_of_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip start time text beside its date."""
    raw = tables.bike_trips(spark, data_dir, ["starttime"])
    return raw.select("starttime", day_of("starttime").alias("date"))


def period_key_subway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citywide subway days with their month and year keys."""
    daily = subway.turnstile_daily(spark, data_dir)
    return daily.select("date", period_key("date", "month").alias("month"), period_key("date", "year").alias("year"))


def iso_week_key_subway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citywide subway days with their (ISO week, ISO weekday) calendar key."""
    daily = subway.turnstile_daily(spark, data_dir)
    return daily.select("date", iso_week_key("date").alias("key")).select("date", "key.week", "key.weekday")


def parse_count_turnstile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnstile measure text beside the whole numbers read from it (null when unreadable)."""
    raw = tables.turnstile_counts(spark, data_dir, ["entries", "exits"])
    return raw.select(
        F.col("entries").alias("entries_text"),
        parse_count("entries").alias("entries"),
        F.col("exits").alias("exits_text"),
        parse_count("exits").alias("exits"),
    )


def change_vs_baseline_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every agency's daily drop against its baseline and current / baseline (lenient)."""
    raw = tables.transit_ridership(spark, data_dir, ["agency", "date", "current", "baseline"])
    return raw.select(
        "agency",
        parse_us_date("date").alias("date"),
        drop_vs_baseline("current", "baseline").alias("difference"),
        ratio_to_baseline("current", "baseline").alias("ratio"),
    )


def round2_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every agency's current / baseline ratio rounded like Python's ``round(x, 2)``."""
    ratios = change_vs_baseline_agencies(spark, data_dir)
    return ratios.select("agency", "date", "ratio", round2("ratio").alias("ratio_2dp"))


def render_row_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trip statistics rendered as comma-joined text lines."""
    return _all_trips_daily(spark, data_dir).select(sinks.render_row("date", "trips", "avg_duration").alias("value"))


def band_counts_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per day and coded duration band with the day's total and share."""
    return trips.trip_duration_bands_of(trips.trip_durations(spark, data_dir), CODED_DURATION_BANDS)
