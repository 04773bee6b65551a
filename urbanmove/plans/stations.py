"""Bike-share stations: departures, flows, rankings, the station table and the network.

All jobs work on the validated trip table L. Station-level aggregates use
partial aggregation, so the hub station that starts a large share of trips
sends one partial row per task through the shuffle, not its raw trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanmove.operators.graph import connected_components, pagerank
from urbanmove.operators.joins import reuse_once
from urbanmove.plans.ingest import loaded_trips
from urbanmove.sources import storage, tables
from urbanmove.sources.workspace import checkpoint_root, delivery_folder

TOP_STATIONS = 10


def station_daily_departures_of(trips: DataFrame) -> DataFrame:
    """Trips and mean duration per start station and start date."""
    return (
        trips.filter(F.col("start_station_id").isNotNull())
        .groupBy("start_station_id", F.to_date("starttime").alias("date"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("tripduration").alias("avg_duration"))
    )


def station_daily_net_flow_of(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net gain per station and day.

    Each trip becomes a departure row and an arrival row in one scan
    (``inline``), and one grouped sum combines them: no outer join.
    """
    ends = _trip_ends(trips)
    flows = ends.groupBy("station_id", "date").agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum(1 - F.col("dep")).cast("bigint").alias("arrivals")
    )
    return flows.withColumn("net", F.col("arrivals") - F.col("departures"))


def top_start_stations_of(trips: DataFrame, top: int = TOP_STATIONS) -> DataFrame:
    """The ``top`` busiest start stations of each year (ties to the smaller id)."""
    per_station = (
        trips.filter(F.col("start_station_id").isNotNull())
        .groupBy(F.year("starttime").alias("year"), "start_station_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    w = Window.partitionBy("year").orderBy(F.desc("trips"), F.asc("start_station_id"))
    ranked = per_station.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= top).select("year", "rank", "start_station_id", "trips")


def station_pair_flows_of(trips: DataFrame) -> DataFrame:
    """Trips and mean duration per year and ordered (start, end) station pair."""
    return (
        trips.filter(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy(F.year("starttime").alias("year"), "start_station_id", "end_station_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("tripduration").alias("avg_duration"))
    )


def cumulative_trips_by_station_of(trips: DataFrame) -> DataFrame:
    """Daily departures per start station and their running total over the days.

    The window runs over one row per station and day, never over raw trips.
    """
    daily = (
        trips.filter(F.col("start_station_id").isNotNull())
        .groupBy("start_station_id", F.to_date("starttime").alias("date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    w = Window.partitionBy("start_station_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_trips", F.sum("trips").over(w))


def _trip_ends(trips: DataFrame) -> DataFrame:
    """Two rows per trip from one scan: its start side and its end side.

    Columns: station_id, name, latitude, longitude, date (start date for the
    start side, stop date for the end side) and dep (1 for the start side).
    Sides with a missing station id are dropped.
    """
    def side(prefix, time, dep):
        return F.struct(
            F.col(f"{prefix}_station_id").alias("station_id"),
            F.col(f"{prefix}_station_name").alias("name"),
            F.col(f"{prefix}_station_latitude").alias("latitude"),
            F.col(f"{prefix}_station_longitude").alias("longitude"),
            F.to_date(time).alias("date"),
            F.lit(dep).alias("dep"),
        )

    both = trips.select(F.inline(F.array(side("start", "starttime", 1), side("end", "stoptime", 0))))
    return both.filter(F.col("station_id").isNotNull())


def station_dimension_of(trips: DataFrame) -> DataFrame:
    """One row per station: its usual name and position, first and last day seen, traffic.

    The most frequent value wins; ties go to the smaller name, or the smaller
    latitude then longitude. All trip ends are first reduced to one row per
    (station, name, position, side) with its count and date span, in one scan,
    and checkpointed; names, positions and traffic are read from that small
    table, and each winner is the minimum of (-count, value) per station.
    """
    variants = reuse_once(
        _trip_ends(trips)
        .groupBy("station_id", "name", "latitude", "longitude", "dep")
        .agg(F.count(F.lit(1)).alias("n"), F.min("date").alias("first"), F.max("date").alias("last"))
    )
    names = (
        variants.filter(F.col("name").isNotNull())
        .groupBy("station_id", "name")
        .agg(F.sum("n").alias("n"))
        .groupBy("station_id")
        .agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("name"))).alias("w"))
        .select("station_id", F.col("w.name").alias("name"))
    )
    coords = (
        variants.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("station_id", "latitude", "longitude")
        .agg(F.sum("n").alias("n"))
        .groupBy("station_id")
        .agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("latitude"), F.col("longitude"))).alias("w"))
        .select("station_id", F.col("w.latitude").alias("latitude"), F.col("w.longitude").alias("longitude"))
    )
    traffic = variants.groupBy("station_id").agg(
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.sum(F.when(F.col("dep") == 1, F.col("n")).otherwise(0)).cast("bigint").alias("departures"),
        F.sum(F.when(F.col("dep") == 0, F.col("n")).otherwise(0)).cast("bigint").alias("arrivals"),
    )
    return (
        traffic.join(names, "station_id", "left")
        .join(coords, "station_id", "left")
        .select("station_id", "name", "latitude", "longitude", "first_seen", "last_seen", "departures", "arrivals")
    )


def station_morning_stock_of(trips: DataFrame) -> DataFrame:
    """Bikes and free docks that each station needs at midnight to get through each day.

    Arrivals less departures are added up over the day, those of one moment
    together; the lowest and highest balance tell what must be there in the
    morning. Trips are shuffled once, by station and day.
    """
    events = trips.select(
        F.inline(
            F.array(
                F.struct(F.col("start_station_id").alias("station_id"), F.col("starttime").alias("at"), F.lit(-1).alias("change")),
                F.struct(F.col("end_station_id").alias("station_id"), F.col("stoptime").alias("at"), F.lit(1).alias("change")),
            )
        )
    )
    events = events.filter("station_id is not null").withColumn("date", F.to_date("at"))
    up_to_moment = Window.partitionBy("station_id", "date").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    balances = events.withColumn("balance", F.sum("change").over(up_to_moment))
    days = balances.groupBy("station_id", "date").agg(F.min(F.struct("balance", "at")).alias("low"), F.max("balance").alias("high"))
    zero = F.lit(0).cast("long")
    return days.select(
        "station_id",
        "date",
        F.greatest(-F.col("low.balance"), zero).alias("bikes_needed"),
        F.greatest("high", zero).alias("docks_needed"),
        F.when(F.col("low.balance") < 0, F.col("low.at")).alias("lowest_at"),
    )


def station_morning_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes and free docks each station needs at midnight so that nobody finds it empty or full that day."""
    return station_morning_stock_of(loaded_trips(spark, data_dir))


def _trip_order(prefix: str = "") -> list:
    return [
        F.col(f"{prefix}starttime").asc(),
        F.col(f"{prefix}stoptime").asc(),
        F.col(f"{prefix}end_station_id").asc_nulls_first(),
        F.col(f"{prefix}start_station_id").asc_nulls_first(),
    ]


def _order_struct() -> "F.Column":
    # Null-first ordering of the station ids via a presence flag in front.
    return F.struct(
        F.col("starttime"),
        F.col("stoptime"),
        F.col("end_station_id").isNotNull().alias("e_set"),
        F.col("end_station_id").alias("e"),
        F.col("start_station_id").isNotNull().alias("s_set"),
        F.col("start_station_id").alias("s"),
    )


def bike_relocations_of(trips: DataFrame) -> DataFrame:
    """Per day, consecutive trips of a bike that start away from where the last one ended.

    Consecutive pairs inside one start day come from a window over
    (bike, day); the pair that crosses into a new day comes from a second
    window over one summary row per (bike, day). No task ever holds all of a
    busy bike's trips, only one day of them, and trips are shuffled once.
    """
    t = trips.select("bikeid", "starttime", "stoptime", "start_station_id", "end_station_id").withColumn(
        "day", F.to_date("starttime")
    )

    def moved(end, start) -> "F.Column":
        return F.when(end != start, 1).otherwise(0)  # 0 as well if either is unknown

    within = Window.partitionBy("bikeid", "day").orderBy(*_trip_order())
    per_day = (
        t.withColumn("moved", moved(F.lag("end_station_id").over(within), F.col("start_station_id")))
        .groupBy("bikeid", "day")
        .agg(F.sum("moved").alias("moved"), F.min(_order_struct()).alias("first"), F.max(_order_struct()).alias("last"))
        .select("bikeid", "day", "moved", F.col("first.s").alias("first_start"), F.col("last.e").alias("last_end"))
    )
    days = Window.partitionBy("bikeid").orderBy("day")
    overnight = moved(F.lag("last_end").over(days), F.col("first_start"))
    bike_days = per_day.select("bikeid", F.col("day").alias("date"), (F.col("moved") + overnight).alias("moved"))
    return bike_days.filter("moved > 0").groupBy("date").agg(F.sum("moved").alias("relocations"), F.count("bikeid").alias("bikes"))


def station_pairs_of(trips: DataFrame) -> DataFrame:
    """Trips per (start, end) station pair, nulls kept, checkpointed.

    The graph jobs read nodes and edges from this one small table, so the
    trip table is de-duplicated once and never recomputed by the iterations.
    """
    checkpoint_root(trips.sparkSession)
    pairs = trips.groupBy(F.col("start_station_id").alias("a"), F.col("end_station_id").alias("b")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    return pairs.checkpoint()


def station_rank_of(trips: DataFrame) -> DataFrame:
    """Weighted PageRank (damping 0.85) of stations in the directed trip network.

    Edges count trips between two different known stations; round trips and
    trips with a missing station are left out.
    """
    pairs = station_pairs_of(trips)
    moves = pairs.filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    edges = moves.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.col("trips").cast("double").alias("weight"))
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    ranks = pagerank(nodes, edges)
    return ranks.select(F.col("node").alias("station_id"), "rank")


def station_components_of(trips: DataFrame) -> DataFrame:
    """Connected groups of stations; a component is named by its smallest station id."""
    pairs = station_pairs_of(trips)
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node")))
    nodes = ends.filter(F.col("node").isNotNull()).distinct()
    edges = pairs.filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))).select(
        F.col("a").alias("src"), F.col("b").alias("dst")
    )
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("station_id"), F.col("label").alias("component_id"), "component_size"
    )


def station_daily_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean duration per start station and day."""
    return station_daily_departures_of(loaded_trips(spark, data_dir))


def station_daily_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and net bike gain per station and day."""
    return station_daily_net_flow_of(loaded_trips(spark, data_dir))


def top_start_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest start stations of each year."""
    return top_start_stations_of(loaded_trips(spark, data_dir))


def station_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean duration per ordered station pair and year."""
    return station_pair_flows_of(loaded_trips(spark, data_dir))


def cumulative_trips_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of departures per start station over the days."""
    return cumulative_trips_by_station_of(loaded_trips(spark, data_dir))


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One descriptive row per station, derived from the trips and written as the station table."""
    folder = f"{delivery_folder(spark, 'station_table', tables.find_table(spark, data_dir, 'bike_trips'))}/stations"
    storage.write_once(spark, folder, lambda path: station_dimension_of(loaded_trips(spark, data_dir)).write.mode("overwrite").parquet(path))
    return spark.read.parquet(folder)


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes starting away from where their previous trip ended, per day."""
    return bike_relocations_of(loaded_trips(spark, data_dir))


def station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each station in the trip network by weighted PageRank."""
    return station_rank_of(loaded_trips(spark, data_dir))


def station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of stations in the trip network."""
    return station_components_of(loaded_trips(spark, data_dir))
