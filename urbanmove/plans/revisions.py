"""Daily trip totals that are kept up to date with each monthly delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanmove.plans.ingest import loaded_trips
from urbanmove.sources import storage, tables
from urbanmove.sources.workspace import job_folder, path_exists

DAILY_TOTALS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("added_trips", T.LongType()),
        T.StructField("trips", T.LongType()),
        T.StructField("total_duration", T.LongType()),
        T.StructField("file_month", T.StringType()),
    ]
)
APPLIED = T.StructType([T.StructField("file_month", T.StringType()), T.StructField("trips", T.LongType())])


def update_daily_totals(spark: SparkSession, trips: DataFrame, root: str) -> DataFrame:
    """Add deliveries not yet applied to the stored totals under ``root``; return every revision of every day.

    A delivery is all trips of one ``file_month``. Only its own trips are read:
    their sums and counts per day are added to the latest totals of these days,
    and all other days stay untouched. A delivery is applied once its log row is
    written; one that was stopped before is written again in the same place. If a
    month turns out to have grown, it and the months after it are applied anew.
    """
    table, log = f"{root}/revisions", f"{root}/_applied"
    applied = storage.read_log(spark, log, APPLIED).groupBy("file_month").agg(F.max("trips").alias("known"))
    months = trips.groupBy("file_month").agg(F.count(F.lit(1)).alias("trips")).join(applied, "file_month", "left")
    months = sorted((r.file_month, r.trips, r.known) for r in months.collect())  # a row for each delivery
    changed = [month for month, count, known in months if count != known]
    if changed:
        added = (
            trips.where(F.col("file_month") >= changed[0])
            .groupBy(F.to_date("starttime").alias("date"), "file_month")
            .agg(F.count(F.lit(1)).alias("added_trips"), F.sum("tripduration").alias("added_duration"))
        )
        so_far = Window.partitionBy("date").orderBy("file_month")
        totals = added.select("date", "file_month", "added_trips", F.sum("added_trips").over(so_far).alias("trips"), F.sum("added_duration").over(so_far).alias("total_duration"))
        if path_exists(spark, table):
            stored = spark.read.schema(DAILY_TOTALS).parquet(table).where(F.col("file_month") < changed[0])
            latest = stored.groupBy("date").agg(F.max(F.struct("file_month", "trips", "total_duration")).alias("old"))
            total = lambda name: (F.col(name) + F.coalesce(f"old.{name}", F.lit(0))).alias(name)
            totals = totals.join(latest, "date", "left").select("date", "added_trips", total("trips"), total("total_duration"), "file_month")
        storage.replace_partitions(totals, table, ["file_month"])
        storage.append_log(spark, log, [(month, count) for month, count, _ in months if month >= changed[0]], APPLIED)
    if not path_exists(spark, table):
        return spark.createDataFrame([], DAILY_TOTALS)
    return spark.read.schema(DAILY_TOTALS).parquet(table)


def trips_daily_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's trip count and mean duration stood after each monthly delivery."""
    root = job_folder(spark, "daily_totals", tables.find_table(spark, data_dir, "bike_trips"))
    totals = update_daily_totals(spark, loaded_trips(spark, data_dir), root)
    mean = F.col("total_duration") / F.col("trips")
    return totals.select("date", "file_month", "added_trips", "trips", "total_duration", mean.alias("avg_duration"))
