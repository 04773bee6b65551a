"""Daily counter totals and hourly trip counts kept current while data streams in.

Both jobs read their raw table as a file stream, drop redelivered rows with
streaming deduplication (state checkpointed with the stream), aggregate in
``update`` mode and keep a changelog (see :mod:`urbanmove.streaming.changelog`).
No watermark is used: a late reading or trip still updates its own day or
hour, however old. The deduplication state therefore grows with the number
of distinct keys; a RocksDB state store keeps it on local disk and in the
checkpoint rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanmove.plans.ingest import validated_trips_of
from urbanmove.functions import try_parse_reading_time
from urbanmove.sources import tables
from urbanmove.sources.schemas import BIKE_COUNTS, BIKE_TRIPS
from urbanmove.sources.workspace import job_folder
from urbanmove.streaming.changelog import compact_changes, current_state, run_to_changelog, stream_table

SITE_DAY_SCHEMA = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("readings", T.LongType()),
        T.StructField("nulls", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
HOUR_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("trips", T.LongType()),
        T.StructField("duration_sum", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def site_day_updates(readings: DataFrame) -> DataFrame:
    """Streaming per (site, day) totals over distinct reading ids."""
    distinct = readings.dropDuplicates(["id"])
    return distinct.groupBy("site", F.to_date(try_parse_reading_time("date")).alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("counts").isNull()).alias("nulls"),
        F.sum("counts").alias("total"),
    )


STATION_HOUR_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("start_station_id", T.LongType()),
        T.StructField("trips", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def distinct_valid_trips(trips: DataFrame) -> DataFrame:
    """Streaming valid trips, each once however often it is delivered.

    Exact copies are recognised by a SHA-256 digest of the whole row (its
    JSON form, which keeps nulls and field order apart), so the
    deduplication state holds 32 bytes per distinct row.
    """
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in trips.columns])), 256)
    distinct = trips.withColumn("__row", digest).dropDuplicates(["__row"])
    return validated_trips_of(distinct.drop("__row"))


def hourly_trip_updates(trips: DataFrame) -> DataFrame:
    """Streaming per-hour trip counts and duration sums over distinct valid trips."""
    return distinct_valid_trips(trips).groupBy(F.window("starttime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("tripduration").alias("duration_sum")
    ).select(F.col("w.start").alias("window_start"), "trips", "duration_sum")


def station_hour_updates(trips: DataFrame) -> DataFrame:
    """Streaming departures per hour and known start station over distinct valid trips."""
    known = distinct_valid_trips(trips).filter(F.col("start_station_id").isNotNull())
    hourly = known.groupBy(F.window("starttime", "1 hour").alias("w"), "start_station_id").agg(F.count(F.lit(1)).alias("trips"))
    return hourly.select(F.col("w.start").alias("window_start"), "start_station_id", "trips")


def _run(spark: SparkSession, updates: DataFrame, root: str, name: str, keys: list[str], values: list[str], schema: T.StructType) -> DataFrame:
    """Take in what has arrived since the last run, and return the current totals."""
    run_to_changelog(updates, root, name)
    compact_changes(spark, root, keys, values, schema)
    return current_state(spark, root, keys, values, schema)


def bike_counts_stream_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day bicycle totals from the readings stream, late readings included."""
    path = tables.table_path(data_dir, "bike_counts")
    root = job_folder(spark, "bike_counts_stream", path)
    updates = site_day_updates(stream_table(spark, path, BIKE_COUNTS))
    return _run(spark, updates, root, "bike_counts_stream_daily", ["site", "date"], ["readings", "nulls", "total"], SITE_DAY_SCHEMA)


def trips_stream_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly trip counts and mean duration from the trip-file stream."""
    path = tables.table_path(data_dir, "bike_trips")
    root = job_folder(spark, "trips_stream", path)
    updates = hourly_trip_updates(stream_table(spark, path, BIKE_TRIPS))
    state = _run(spark, updates, root, "trips_stream_hourly", ["window_start"], ["trips", "duration_sum"], HOUR_SCHEMA)
    return state.select("window_start", "trips", (F.col("duration_sum") / F.col("trips")).alias("avg_duration"))


def trips_stream_hourly_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly departures per start station from the trip-file stream."""
    path = tables.table_path(data_dir, "bike_trips")
    root = job_folder(spark, "station_trips_stream", path)
    updates = station_hour_updates(stream_table(spark, path, BIKE_TRIPS))
    return _run(spark, updates, root, "trips_stream_hourly_by_station", ["window_start", "start_station_id"], ["trips"], STATION_HOUR_SCHEMA)
