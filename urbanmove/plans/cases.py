"""Daily case counts: running totals, the shared case series and its long form.

The case file holds one row per day (sometimes repeated) with a citywide new
case count and one per borough. Every later comparison with travel joins on
:func:`case_series_of`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.functions import parse_us_date
from urbanmove.operators.reshape import unpivot_groups
from urbanmove.operators.windows import running_total, trailing_mean
from urbanmove.sources import tables

# Borough column prefixes in the case file, in output order.
BOROUGH_PREFIXES = ["bx", "bk", "mn", "qn", "si"]
# Area labels used by the subway data, matched to the case prefixes above;
# "Total" is the citywide case_count.
AREA_OF_PREFIX = {"bx": "Bx", "bk": "Bk", "mn": "M", "qn": "Q", "si": "SI"}
CASE_COLUMNS = ["case_count"] + [f"{b}_case_count" for b in BOROUGH_PREFIXES]


def _series_columns():
    cols = ["case_count", "cumulative_total"]
    for b in BOROUGH_PREFIXES:
        cols += [f"{b}_case_count", f"{b}_cumulative_total"]
    return cols


def _with_running_totals(cases: DataFrame) -> DataFrame:
    parsed = cases.withColumn("__date", parse_us_date("date_of_interest"))
    totals = {"case_count": "cumulative_total"}
    totals.update({f"{b}_case_count": f"{b}_cumulative_total" for b in BOROUGH_PREFIXES})
    return running_total(parsed, "__date", totals)


def cumulative_cases_of(cases: DataFrame) -> DataFrame:
    """Running totals of the six daily counts, one row per input row.

    A running total sums the column over all rows dated on or before the row's
    date (rows of one date share a total). Rows are ordered by the parsed
    date, not the ``MM/dd/yyyy`` text, so totals stay right across New Year.
    The date is kept as the file's own text.
    """
    return _with_running_totals(cases).select("date_of_interest", *_series_columns())


def case_series_of(cases: DataFrame) -> DataFrame:
    """:func:`cumulative_cases_of` with the date parsed; a malformed date fails."""
    return _with_running_totals(cases).select(F.col("__date").alias("date"), *_series_columns())


def case_areas_of(series: DataFrame) -> DataFrame:
    """Case series in long form: (date, area, new_cases, cumulative_cases).

    Areas are ``Total`` (the citywide source column, not the borough sum) and
    ``Bx, Bk, M, Q, SI``.
    """
    groups = [("Total", ["case_count", "cumulative_total"])]
    groups += [(AREA_OF_PREFIX[b], [f"{b}_case_count", f"{b}_cumulative_total"]) for b in BOROUGH_PREFIXES]
    return unpivot_groups(series, ["date"], groups, "area", ["new_cases", "cumulative_cases"])


def cumulative_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running case totals per day, citywide and per borough, date as text."""
    return cumulative_cases_of(tables.case_counts(spark, data_dir, ["date_of_interest", *CASE_COLUMNS]))


def case_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cumulative case table keyed by a real date: the case input of every join."""
    return case_series_of(tables.case_counts(spark, data_dir, ["date_of_interest", *CASE_COLUMNS]))


def _loaded_case_areas(loaded: DataFrame) -> DataFrame:
    """One row per loaded date and area with that area's new cases."""
    groups = [("Total", ["case_count"])] + [(AREA_OF_PREFIX[b], [f"{b}_case_count"]) for b in BOROUGH_PREFIXES]
    return unpivot_groups(loaded, ["date"], groups, "area", ["new_cases"])


def cases_7day_average_of(loaded: DataFrame) -> DataFrame:
    """Seven-day trailing mean of new cases per area over the loaded dates (absent dates are not zeros)."""
    long = _loaded_case_areas(loaded)
    return trailing_mean(long, "date", "new_cases", partition_by=["area"]).select(
        "date", "area", "new_cases", "days_in_window", "avg_7day"
    )


def cumulative_cases_by_borough_of(loaded: DataFrame) -> DataFrame:
    """Running case totals per area in long form, ready to join on (date, area)."""
    long = _loaded_case_areas(loaded)
    return running_total(long, "date", {"new_cases": "cumulative_cases"}, partition_by=["area"]).select(
        "date", "area", "new_cases", "cumulative_cases"
    )


def cases_7day_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing mean of daily new cases, citywide and per borough."""
    from urbanmove.plans.ingest import loaded_cases

    return cases_7day_average_of(loaded_cases(spark, data_dir))


def cumulative_cases_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running case totals in long form, one series per area."""
    from urbanmove.plans.ingest import loaded_cases

    return cumulative_cases_by_borough_of(loaded_cases(spark, data_dir))
