"""Run the eighteen core reports from the raw tables, resumably.

Each report is written to its own folder under the workspace and then
committed by one row in a log (result name, row count). A report runs only
after the reports it reads are committed, and it reads them back from their
folders, so the pipeline's lineage is cut at every report and a lost
executor never forces a recompute from the raw tables. After a stop, a
re-run skips committed reports and rewrites the one that was in progress.

Reports can also be delivered as sorted, headerless text. Later reports then
read the earlier ones back from that text, field by field in the declared layout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanmove.functions import parse_us_date
from urbanmove.operators.aggregates import CODED_DURATION_BANDS, parse_bands
from urbanmove.plans import bicycles, cases, subway, trips
from urbanmove.sources import storage, tables
from urbanmove.sources.sinks import numbered_lines, read_lines, write_lines
from urbanmove.sources.workspace import delivery_folder


def report_order(name: str, columns: list[str]) -> list[Column]:
    """Sort key of a written result: its columns from left to right, after the real date or the ISO calendar day where that leads."""
    leading = []
    if name == "cumulative_cases":
        leading = [parse_us_date(columns[0])]
    elif name.startswith("turnstile_vs_ridership"):
        leading = subway.calendar_sort_key()[:2]
    return [*leading, *[F.col(c) for c in columns]]


REPORT_LOG = T.StructType([T.StructField("result", T.StringType()), T.StructField("rows", T.LongType())])

_AREAS = ("", "bx_", "bk_", "mn_", "qn_", "si_")
_CASE_COLUMNS = ", ".join(f"{a}case_count long, {a}cumulative_total long" for a in _AREAS)
REPORT_LAYOUTS = {
    "cumulative_cases": f"date_of_interest string, {_CASE_COLUMNS}",
    "case_series": f"date date, {_CASE_COLUMNS}",
    "turnstile_by_borough": "date date, borough string, entries long, exits long",
    "turnstile_daily": "date date, entries long, exits long",
    "agency_ridership": "date date, current long, baseline long",
    "bicycle_by_site": "date date, site string, name string, count long",
    "bicycle_year_over_year": "date date, count long, baseline_count long",
    "trip_durations": "date date, duration long",
    "trips_daily": "date date, trips long, avg_duration double",
}
"""Columns of the reports that others read, in the order of their text fields."""


@dataclass(frozen=True)
class ReportOptions:
    """What the reports compare: two years, one agency's ridership measures for each, and duration bands in seconds."""

    year: int = 2020
    base_year: int = 2019
    agency: str = subway.DEFAULT_AGENCY
    measure: str = "current"
    base_measure: str = "baseline"
    bands: str = ",".join(f"{low}-{'' if high is None else high}" for _, low, high in CODED_DURATION_BANDS)
    strict: bool = False


@dataclass(frozen=True)
class ReportStep:
    """A report: the raw tables (with columns) and the earlier reports that `build` takes, in this order."""

    name: str
    tables: dict[str, list[str]]
    reports: list[str]
    build: Callable[..., DataFrame]


def report_steps(options: ReportOptions = ReportOptions()) -> list[ReportStep]:
    """The reports in dependency order."""
    o, years = options, (options.base_year, options.year)
    case_table = {"case_counts": ["date_of_interest", *cases.CASE_COLUMNS]}
    turnstile = {"turnstile_counts": ["date", "borough", "entries", "exits"]}
    ridership = {"transit_ridership": ["agency", "date", "current", "baseline"]}
    readings = {"bike_counts": ["counts", "date", "site"], "bike_counters": ["site", "name"]}
    trip_table = {"bike_trips": ["tripduration", "starttime", "source_file"]}
    rail_on = lambda year, measure: lambda daily, rail: subway.turnstile_vs_ridership_of(daily, rail, year, measure)
    return [
        ReportStep("cumulative_cases", case_table, [], cases.cumulative_cases_of),
        ReportStep("case_series", case_table, [], cases.case_series_of),
        ReportStep("turnstile_by_borough", turnstile, [], lambda t: subway.turnstile_by_borough_of(t, o.strict)),
        ReportStep("turnstile_daily", {}, ["turnstile_by_borough"], subway.turnstile_daily_of),
        ReportStep("turnstile_vs_cases", {}, ["case_series", "turnstile_by_borough", "turnstile_daily"], subway.turnstile_vs_cases_of),
        ReportStep("agency_ridership", ridership, [], lambda r: subway.agency_ridership_of(r, o.agency)),
        ReportStep("turnstile_vs_ridership_2019", {}, ["turnstile_daily", "agency_ridership"], rail_on(o.base_year, o.base_measure)),
        ReportStep("turnstile_vs_ridership_2020", {}, ["turnstile_daily", "agency_ridership"], rail_on(o.year, o.measure)),
        ReportStep("ridership_change_vs_cases", {}, ["agency_ridership", "case_series"], subway.ridership_change_vs_cases_of),
        ReportStep("turnstile_monthly", {}, ["turnstile_daily"], subway.turnstile_monthly_of),
        ReportStep("bicycle_by_site", readings, [], lambda r, c: bicycles.bicycle_by_site_of(r, c, years)),
        ReportStep("bicycle_year_over_year", {}, ["bicycle_by_site"], lambda b: bicycles.bicycle_year_over_year_of(b, o.year, o.base_year)),
        ReportStep("bicycle_monthly_vs_cases", {}, ["bicycle_year_over_year", "case_series"], bicycles.bicycle_monthly_vs_cases_of),
        ReportStep("trip_durations", trip_table, [], lambda t: trips.trip_durations_of(t, years)),
        ReportStep("trips_daily", {}, ["trip_durations"], trips.trips_daily_of),
        ReportStep("trips_year_over_year", {}, ["trips_daily"], lambda d: trips.trips_year_over_year_of(d, o.year, o.base_year)),
        ReportStep("trip_duration_bands", {}, ["trip_durations"], lambda d: trips.trip_duration_bands_of(d, parse_bands(o.bands))),
        ReportStep("trips_vs_cases", {}, ["trips_daily", "case_series"], lambda d, c: trips.trips_vs_cases_of(d, c, o.year)),
    ]


def run_reports_into(
    spark: SparkSession, data_dir: str, root: str, stop_after: int | None = None, options: ReportOptions = ReportOptions(), as_text: bool = False
) -> DataFrame:
    """Write every report not yet committed under ``root``; return the commit log.

    ``stop_after`` ends the run after that many newly written reports, which
    is how a stop part-way is exercised. ``as_text`` also writes each report as
    sorted text and makes later reports read it.
    """
    log_path = f"{root}/_committed"
    committed = {r.result for r in storage.read_log(spark, log_path, REPORT_LOG).select("result").collect()}
    written = 0

    def earlier(name: str) -> DataFrame:
        return read_lines(spark, f"{root}/text/{name}", REPORT_LAYOUTS[name]) if as_text else spark.read.parquet(f"{root}/results/{name}")

    for step in report_steps(options):
        if step.name in committed:
            continue
        if stop_after is not None and written >= stop_after:
            break
        missing = [i for i in step.reports if i not in committed]
        if missing:
            raise RuntimeError(f"report {step.name} needs {missing}, which are not committed")
        raw = [tables.read_table(spark, data_dir, name, columns) for name, columns in step.tables.items()]
        folder = f"{root}/results/{step.name}"
        step.build(*raw, *map(earlier, step.reports)).write.mode("overwrite").parquet(folder)
        result = spark.read.parquet(folder)
        if as_text:
            write_lines(result, f"{root}/text/{step.name}", report_order(step.name, result.columns))
        storage.append_log(spark, log_path, [(step.name, result.count())], REPORT_LOG)
        committed.add(step.name)
        written += 1
    return storage.read_log(spark, log_path, REPORT_LOG)


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every report in dependency order, resuming after a stop; one row per result."""
    root = delivery_folder(spark, "reports", data_dir)
    return run_reports_into(spark, data_dir, root)


def reports_as_text(
    spark: SparkSession,
    data_dir: str,
    year: int = ReportOptions.year,
    base_year: int = ReportOptions.base_year,
    agency: str = ReportOptions.agency,
    measure: str = ReportOptions.measure,
    base_measure: str = ReportOptions.base_measure,
    bands: str = ReportOptions.bands,
    strict: int = 0,
) -> DataFrame:
    """Run every report, write each as sorted comma-joined text and return the lines: report, line_no, line.

    ``strict`` (0 or 1) stops the run at a count that can't be read, instead of leaving it out.
    """
    options = ReportOptions(year, base_year, agency, measure, base_measure, bands, bool(strict))
    root = f"{delivery_folder(spark, 'text_reports', data_dir)}/{hashlib.sha1(repr(options).encode()).hexdigest()[:16]}"
    run_reports_into(spark, data_dir, root, options=options, as_text=True)
    texts = []
    for step in report_steps(options):
        result = spark.read.parquet(f"{root}/results/{step.name}")
        lines = numbered_lines(result, report_order(step.name, result.columns))
        texts.append(lines.select(F.lit(step.name).alias("report"), "line_no", "line"))
    return reduce(DataFrame.unionByName, texts)
