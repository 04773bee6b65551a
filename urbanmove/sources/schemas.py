"""Declared input schemas of the six raw tables.

Each table lists the columns the jobs rely on, with the Spark type they are
read as. Raw text fields (dates, turnstile measures) stay strings here; the
jobs parse them with the expressions in :mod:`urbanmove.functions`.
"""

from __future__ import annotations

from pyspark.sql import types as T

CASE_COUNTS = T.StructType(
    [
        T.StructField("date_of_interest", T.StringType()),
        T.StructField("case_count", T.LongType()),
        T.StructField("hospitalized_count", T.LongType()),
        T.StructField("death_count", T.LongType()),
        T.StructField("bx_case_count", T.LongType()),
        T.StructField("bk_case_count", T.LongType()),
        T.StructField("mn_case_count", T.LongType()),
        T.StructField("qn_case_count", T.LongType()),
        T.StructField("si_case_count", T.LongType()),
    ]
)

TRANSIT_RIDERSHIP = T.StructType(
    [
        T.StructField("agency", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("current", T.LongType()),
        T.StructField("baseline", T.LongType()),
    ]
)

TURNSTILE_COUNTS = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("entries", T.StringType()),
        T.StructField("exits", T.StringType()),
    ]
)

BIKE_COUNTERS = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("installed", T.StringType()),
        T.StructField("interval_minutes", T.IntegerType()),
    ]
)

BIKE_COUNTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("counts", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("site", T.StringType()),
    ]
)

BIKE_TRIPS = T.StructType(
    [
        T.StructField("tripduration", T.LongType()),
        T.StructField("starttime", T.StringType()),
        T.StructField("stoptime", T.StringType()),
        T.StructField("start_station_id", T.LongType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_station_latitude", T.DoubleType()),
        T.StructField("start_station_longitude", T.DoubleType()),
        T.StructField("end_station_id", T.LongType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_station_latitude", T.DoubleType()),
        T.StructField("end_station_longitude", T.DoubleType()),
        T.StructField("bikeid", T.LongType()),
        T.StructField("usertype", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "case_counts": CASE_COUNTS,
    "transit_ridership": TRANSIT_RIDERSHIP,
    "turnstile_counts": TURNSTILE_COUNTS,
    "bike_counters": BIKE_COUNTERS,
    "bike_counts": BIKE_COUNTS,
    "bike_trips": BIKE_TRIPS,
}
OTHER_NETWORKS = {"counter_feed": BIKE_COUNTS, "west_trips": BIKE_TRIPS}
"""Further counters and a second bike-share network, delivered in the same forms; no report reads them."""
