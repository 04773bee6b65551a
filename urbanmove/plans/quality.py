"""Input validation across the six raw tables.

One aggregate per table counts, for each checked column, the nulls, the
missing markers ('' and 'NULL') and the values not of the expected form; the
per-column counts are then turned into rows. Each table is scanned once and
only its checked columns are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.functions import (
    is_whole_number,
    try_parse_iso_date,
    try_parse_reading_time,
    try_parse_trip_time,
    try_parse_us_date,
)
from urbanmove.sources import tables

# The borough codes a turnstile row may carry.
VALID_BOROUGHS = ("Bx", "Bk", "M", "Q", "SI")


def _valid_form(kind: str, c: "F.Column") -> "F.Column":
    if kind == "us_date":
        return try_parse_us_date(c).isNotNull()
    if kind == "iso_date":
        return try_parse_iso_date(c).isNotNull()
    if kind == "reading_time":
        return try_parse_reading_time(c).isNotNull()
    if kind == "trip_time":
        return try_parse_trip_time(c).isNotNull()
    if kind == "whole_number":
        return is_whole_number(c)
    if kind == "borough":
        return c.isin(*VALID_BOROUGHS)
    raise ValueError(kind)


# Checked columns per table and the form each must have.
CHECKS = {
    "case_counts": [("date_of_interest", "us_date")],
    "transit_ridership": [("date", "us_date")],
    "turnstile_counts": [("date", "iso_date"), ("entries", "whole_number"), ("exits", "whole_number"), ("borough", "borough")],
    "bike_counters": [("installed", "iso_date")],
    "bike_counts": [("date", "reading_time")],
    "bike_trips": [("starttime", "trip_time"), ("stoptime", "trip_time")],
}


def column_report(df: DataFrame, table_name: str, checks) -> DataFrame:
    """Rows, nulls, markers and malformed values of each checked column of one table."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, (name, kind) in enumerate(checks):
        c = F.col(name)
        marker = c.isin("", "NULL")
        aggs += [
            F.count_if(c.isNull()).alias(f"__n{i}"),
            F.count_if(marker).alias(f"__m{i}"),
            F.count_if(c.isNotNull() & ~marker & ~F.coalesce(_valid_form(kind, c), F.lit(False))).alias(f"__b{i}"),
        ]
    per_table = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"__n{i}").alias("nulls"),
                F.col(f"__m{i}").alias("markers"),
                F.col(f"__b{i}").alias("bad"),
            )
            for i, (name, _) in enumerate(checks)
        ]
    )
    return per_table.select(F.lit(table_name).alias("table_name"), F.col("__rows").alias("rows"), F.inline(rows)).select(
        "table_name", "column_name", "rows", "nulls", "markers", "bad"
    )


def input_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, marker and malformed counts of the checked columns of all six raw tables.

    Every declared column must be there, also those without a check; a missing one stops the job.
    """
    parts = [column_report(tables.read_table(spark, data_dir, t), t, checks) for t, checks in CHECKS.items()]
    return reduce(DataFrame.unionByName, parts)
