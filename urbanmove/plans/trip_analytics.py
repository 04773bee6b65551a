"""Analytics over the validated trip table L (distinct rows, valid times, duration >= 0).

Every job takes L as a DataFrame (``*_of``) so that a pipeline can pass the
stored trip table; the ``(spark, data_dir)`` jobs derive L lazily from the
raw trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanmove.functions import day_type, haversine_km, month_key
from urbanmove.operators.joins import reuse_once
from urbanmove.operators.windows import prefix_sums, trailing_mean
from urbanmove.plans.ingest import loaded_trips

# Rider age bands by age in years: (label, lowest age, highest age); the last is open.
AGE_BANDS = [
    ("under_25", None, 24),
    ("25_34", 25, 34),
    ("35_44", 35, 44),
    ("45_54", 45, 54),
    ("55_64", 55, 64),
    ("65_plus", 65, None),
]
# Birth years before this are implausible and put in the 'unknown' band.
EARLIEST_BIRTH_YEAR = 1900


def _start_date(trips: DataFrame) -> "F.Column":
    return F.to_date(F.col("starttime"))


def trips_by_usertype_daily_of(trips: DataFrame) -> DataFrame:
    """Trips and mean duration per day and user type (null user type is its own group)."""
    return trips.groupBy(_start_date(trips).alias("date"), "usertype").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("tripduration").alias("avg_duration")
    )


def trips_by_hour_of(trips: DataFrame) -> DataFrame:
    """Hour-of-day profile per year and day type, with trips per active day."""
    t = trips.select(
        F.year("starttime").alias("year"),
        day_type(F.col("starttime")).alias("day_type"),
        F.hour("starttime").alias("hour"),
        _start_date(trips).alias("date"),
        "tripduration",
    )
    per_hour = t.groupBy("year", "day_type", "hour").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("tripduration").alias("avg_duration")
    )
    days = t.groupBy("year", "day_type").agg(F.countDistinct("date").alias("days"))
    return per_hour.join(days, ["year", "day_type"], "inner").select(
        "year", "day_type", "hour", "trips", "days", (F.col("trips") / F.col("days")).alias("trips_per_day"), "avg_duration"
    )


def age_band(age, birth_year) -> "F.Column":
    """Band label of a rider age; 'unknown' for implausible birth years or negative ages."""
    expr = F.when((F.col(birth_year) < EARLIEST_BIRTH_YEAR) | (age < 0), F.lit("unknown"))
    for label, low, high in AGE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (age >= low)
        if high is not None:
            cond = cond & (age <= high)
        expr = expr.when(cond, F.lit(label))
    return expr


def rider_age_bands_of(trips: DataFrame) -> DataFrame:
    """Trips per rider age band and year, with the band's share of the year's trips."""
    age = F.year("starttime") - F.col("birth_year")
    per_band = trips.groupBy(F.year("starttime").alias("year"), age_band(age, "birth_year").alias("age_band")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    year_total = F.sum("trips").over(Window.partitionBy("year"))
    return per_band.select("year", "age_band", "trips", (F.col("trips") / year_total).alias("share"))


def trip_distance_daily_of(trips: DataFrame) -> DataFrame:
    """Mean great-circle distance and speed of trips between two different located stations."""
    coords = ["start_station_latitude", "start_station_longitude", "end_station_latitude", "end_station_longitude"]
    located = F.lit(True)
    for c in coords:
        located = located & F.col(c).isNotNull()
    measured = trips.filter(located & (F.col("start_station_id") != F.col("end_station_id"))).select(
        _start_date(trips).alias("date"), haversine_km(*coords).alias("km"), "tripduration"
    )
    kmh = F.when(F.col("tripduration") > 0, F.col("km") / (F.col("tripduration") / F.lit(3600.0)))
    return measured.groupBy("date").agg(
        F.count(F.lit(1)).alias("measured_trips"), F.avg("km").alias("mean_km"), F.avg(kmh).alias("mean_kmh")
    )


def trip_duration_median_daily_of(trips: DataFrame) -> DataFrame:
    """Exact median, minimum and maximum duration per day.

    Instead of gathering a day's durations into one buffer, durations are
    counted per (day, duration): a day has at most as many rows as distinct
    whole-second durations. A running count over that table finds the two
    middle ranks, and the median is their mean.
    """
    counts = trips.groupBy(_start_date(trips).alias("date"), F.col("tripduration").alias("d")).agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("date").orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("upto", F.sum("n").over(w)).withColumn("trips", F.sum("n").over(Window.partitionBy("date")))
    ranked = ranked.withColumn("below", F.col("upto") - F.col("n"))
    lo_rank = F.floor((F.col("trips") + 1) / 2)
    hi_rank = F.floor(F.col("trips") / 2) + 1

    def holds(k):
        return (F.col("below") < k) & (F.col("upto") >= k)

    return ranked.groupBy("date").agg(
        F.first("trips").alias("trips"),
        ((F.max(F.when(holds(lo_rank), F.col("d"))) + F.max(F.when(holds(hi_rank), F.col("d")))) / F.lit(2.0)).alias(
            "median_duration"
        ),
        F.min("d").alias("min_duration"),
        F.max("d").alias("max_duration"),
    )


def distinct_bikes_daily_of(trips: DataFrame) -> DataFrame:
    """Trips, distinct bikes and trips per bike per day (exact)."""
    return trips.groupBy(_start_date(trips).alias("date")).agg(
        F.count(F.lit(1)).alias("trips"), F.countDistinct("bikeid").alias("bikes")
    ).withColumn("trips_per_bike", F.col("trips") / F.col("bikes"))


# Relative standard deviation asked of the HyperLogLog++ sketch; 1% keeps
# almost every estimate well inside a 5% band.
DISTINCT_BIKES_RSD = 0.01


def distinct_bikes_daily_approx_of(trips: DataFrame, rsd: float = DISTINCT_BIKES_RSD) -> DataFrame:
    """Exact trips and a HyperLogLog++ estimate of distinct bikes per day (fixed-size state)."""
    return trips.groupBy(_start_date(trips).alias("date")).agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct("bikeid", rsd).alias("bikes_approx")
    )


# Accuracy of the quantile sketch: rank error about 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def trip_duration_quantiles_approx_of(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Monthly trip count and sketch-based 50th, 90th and 99th percentile durations."""
    q = F.percentile_approx("tripduration", [0.5, 0.9, 0.99], accuracy)
    out = trips.groupBy(month_key("starttime").alias("month")).agg(F.count(F.lit(1)).alias("trips"), q.alias("__q"))
    return out.select(
        "month", "trips", *[F.col("__q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def trips_monthly_of(trips: DataFrame) -> DataFrame:
    """Monthly trips, mean duration, distinct bikes and distinct start stations."""
    return trips.groupBy(month_key("starttime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("tripduration").alias("avg_duration"),
        F.countDistinct("bikeid").alias("bikes"),
        F.countDistinct("start_station_id").alias("start_stations"),
    )


def round_trips_daily_of(trips: DataFrame) -> DataFrame:
    """Share of a day's trips that end at their start station."""
    same = F.col("start_station_id").isNotNull() & (F.col("start_station_id") == F.col("end_station_id"))
    return trips.groupBy(_start_date(trips).alias("date")).agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(same).alias("round_trips")
    ).withColumn("share", F.col("round_trips") / F.col("trips"))


def daily_trips_of(trips: DataFrame) -> DataFrame:
    """Trips per start date."""
    return trips.groupBy(_start_date(trips).alias("date")).agg(F.count(F.lit(1)).alias("trips"))


def trips_7day_average_of(trips: DataFrame) -> DataFrame:
    """Seven-day trailing mean of daily trips over the dates that have trips."""
    return trailing_mean(daily_trips_of(trips), "date", "trips").select("date", "trips", "days_in_window", "avg_7day")


def peak_trips_daily_of(trips: DataFrame) -> DataFrame:
    """Most trips under way at one moment of each day, and the first moment with that many.

    A start adds one trip and a stop takes one away, so the trips under way are
    a running sum. It is built up from minutes: each has its own running sum,
    which is raised by the sum of the day's earlier minutes. What is under way
    at midnight comes from a running sum over one row per day. So no task
    holds more than a minute of single moments, however busy a day was.
    """
    ends = trips.filter(F.col("stoptime") > F.col("starttime")).select(
        F.inline(
            F.array(
                F.struct(F.col("starttime").alias("at"), F.lit(1).alias("change")),
                F.struct(F.col("stoptime").alias("at"), F.lit(-1).alias("change")),
            )
        )
    )
    ends = ends.withColumn("date", F.to_date("at"))

    by_date = Window.orderBy("date")
    days = ends.groupBy("date").agg(F.sum("change").alias("change")).select(
        F.col("date").alias("first"),
        F.coalesce(F.lead("date").over(by_date), F.date_add("date", 1)).alias("next"),
        F.sum("change").over(by_date).alias("after"),
        "change",
    )
    # Days without a start or stop carry on with what was under way before them.
    midnights = days.select("*", F.explode(F.sequence("first", F.date_sub("next", 1))).alias("date")).select(
        F.col("date").cast("timestamp_ntz").alias("at"),
        F.when(F.col("date") == F.col("first"), F.col("after") - F.col("change")).otherwise(F.col("after")).alias("change"),
        "date",
    )

    changes = ends.unionByName(midnights).groupBy("date", "at").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("minute", F.hour("at") * 60 + F.minute("at"))
    inside = F.sum("change").over(Window.partitionBy("date", "minute").orderBy("at"))
    minutes = changes.withColumn("level", inside).groupBy("date", "minute").agg(
        F.sum("change").alias("change"), F.min(F.struct((-F.col("level")).alias("below"), "at")).alias("top")
    )
    before = F.sum("change").over(Window.partitionBy("date").orderBy("minute")) - F.col("change")
    peaks = minutes.withColumn("before", before).groupBy("date").agg(
        F.min(F.struct((F.col("top.below") - F.col("before")).alias("below"), F.col("top.at").alias("at"))).alias("top")
    )
    return peaks.select("date", (-F.col("top.below")).alias("peak_trips"), F.col("top.at").alias("peak_at")).filter("peak_trips > 0")


def fleet_time_by_demand_of(trips: DataFrame) -> DataFrame:
    """How long each year at least n trips were under way at once, for every n up to the year's peak.

    Starts and stops are summed per moment, and a running sum over all moments
    gives the trips under way until the next one. Year borders are moments too,
    so no stretch of time belongs to two years.
    """
    ends = F.array(F.struct(F.col("starttime").alias("at"), F.lit(1).alias("change")), F.struct(F.col("stoptime").alias("at"), F.lit(-1).alias("change")))
    moments = trips.filter(F.col("stoptime") > F.col("starttime")).select(F.inline(ends)).groupBy("at").agg(F.sum("change").alias("change"))
    moments = reuse_once(moments)
    years = moments.agg(F.min(F.year("at")).alias("first"), F.max(F.year("at")).alias("last"))
    borders = years.select(F.explode(F.sequence(F.col("first"), F.col("last") + 1)).alias("year")).select(
        F.make_date("year", F.lit(1), F.lit(1)).cast("timestamp_ntz").alias("at"), F.lit(0).cast("long").alias("change")
    )
    series = moments.unionByName(borders).groupBy("at").agg(F.sum("change").alias("change"))
    levels = prefix_sums(series, "at", {"change": "level"}, next_name="until").filter("level > 0")
    times = levels.groupBy(F.year("at").alias("year"), "level").agg(F.sum(F.timestamp_diff("MILLISECOND", F.col("at"), F.col("until"))).alias("time"))
    rising = Window.partitionBy("year").orderBy("level")
    at_least = F.sum("time").over(Window.partitionBy("year").orderBy(F.desc("level")))
    below = F.coalesce(F.lag("level").over(rising), F.lit(0))
    steps = times.select("year", "level", at_least.alias("milliseconds"), below.alias("below"))
    return steps.select("year", F.explode(F.sequence(F.col("below") + 1, F.col("level"))).alias("trips_under_way"), "milliseconds")


TOGETHER_MS = 60_000
"""Largest difference between the starts, and between the stops, of trips ridden together."""
DAY_MS = 86_400_000


def rides_together_daily_of(trips: DataFrame) -> DataFrame:
    """Trips per day that were ridden side by side with another bike, between the same stations.

    Most trips have no other start on their way within a minute and are left out
    first. The starts and stops of the rest are cut into minutes. Different bikes in one cell (same
    stations, start minute and stop minute) always rode together, however many
    they are. Only trips of a cell with a single bike are compared one by one with
    those of the eight cells around it, so crowds are never paired with each other.
    """
    since = lambda c: F.timestamp_diff("MILLISECOND", F.lit("2000-01-01").cast("timestamp_ntz"), F.col(c))
    way = ["start_station_id", "end_station_id"]
    known = trips.dropna(subset=way)
    starts = known.select(*way, "bikeid", since("starttime").alias("start"), since("stoptime").alias("stop"))
    by_start = Window.partitionBy(*way, F.floor(F.col("start") / DAY_MS)).orderBy("start")
    into_day = F.pmod("start", F.lit(DAY_MS))
    # The neighbours of a trip near midnight may be in the next or last day's window.
    near_midnight = (into_day <= TOGETHER_MS) | (into_day >= DAY_MS - TOGETHER_MS)
    close = (F.col("start") - F.lag("start").over(by_start) <= TOGETHER_MS) | (F.lead("start").over(by_start) - F.col("start") <= TOGETHER_MS)
    rides = starts.withColumn("close", F.coalesce(close, F.lit(False)) | near_midnight).filter("close").groupBy(*way, "bikeid", "start", "stop").agg(F.count(F.lit(1)).alias("n"))
    rides = reuse_once(rides.withColumns({"start_cell": F.floor(F.col("start") / TOGETHER_MS), "stop_cell": F.floor(F.col("stop") / TOGETHER_MS)}))
    cell = [*way, "start_cell", "stop_cell"]
    bikes = rides.groupBy(*cell).agg((F.min("bikeid") != F.max("bikeid")).alias("crowd"))
    marked = rides.join(bikes, cell)
    around = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1) if i or j])
    alone = marked.where("not crowd").select("*", F.inline(around)).withColumns({"start_cell": F.col("start_cell") + F.col("i"), "stop_cell": F.col("stop_cell") + F.col("j")})
    others = rides.select(*cell, F.col("bikeid").alias("other"), F.col("start").alias("other_start"), F.col("stop").alias("other_stop"))
    near = (F.col("other") != F.col("bikeid")) & (F.abs(F.col("other_start") - F.col("start")) <= TOGETHER_MS) & (F.abs(F.col("other_stop") - F.col("stop")) <= TOGETHER_MS)
    ride = [*way, "bikeid", "start", "stop", "n"]
    met = marked.where("crowd").select(*ride).unionByName(alone.join(others, cell).where(near).select(*ride).distinct())
    day = F.date_add(F.lit("2000-01-01").cast("date"), F.floor(F.col("start") / DAY_MS).cast("int"))
    together = met.groupBy(day.alias("date")).agg(F.sum("n").alias("together"))
    daily = known.groupBy(F.to_date("starttime").alias("date")).agg(F.count(F.lit(1)).alias("trips")).join(together, "date", "left").fillna(0, ["together"])
    return daily.select("date", "trips", "together", (F.col("together") / F.col("trips")).alias("share"))


def fleet_time_by_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each year at least n bikes were in use at once, to weigh a larger fleet against hours of shortage."""
    return fleet_time_by_demand_of(loaded_trips(spark, data_dir))


def rides_together_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that people rode side by side, per day, and their share of the day's trips."""
    return rides_together_daily_of(loaded_trips(spark, data_dir))


def peak_trips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most bike-share trips under way at the same moment of each day, to size the fleet."""
    return peak_trips_daily_of(loaded_trips(spark, data_dir))


def trips_by_usertype_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips and mean duration per user type."""
    return trips_by_usertype_daily_of(loaded_trips(spark, data_dir))


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-of-day trip profile per year, weekdays and weekends apart."""
    return trips_by_hour_of(loaded_trips(spark, data_dir))


def rider_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per rider age band per year with each band's share."""
    return rider_age_bands_of(loaded_trips(spark, data_dir))


def trip_distance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean straight-line trip distance and speed per day."""
    return trip_distance_daily_of(loaded_trips(spark, data_dir))


def trip_duration_median_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, minimum and maximum trip duration per day."""
    return trip_duration_median_daily_of(loaded_trips(spark, data_dir))


def distinct_bikes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes in use and trips per bike, per day."""
    return distinct_bikes_daily_of(loaded_trips(spark, data_dir))


def distinct_bikes_daily_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct bikes per day with a fixed-size sketch."""
    return distinct_bikes_daily_approx_of(loaded_trips(spark, data_dir))


def trip_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per month."""
    return trip_duration_quantiles_approx_of(loaded_trips(spark, data_dir))


def trips_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips, mean duration, bikes and active start stations."""
    return trips_monthly_of(loaded_trips(spark, data_dir))


def round_trips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips per day that return to their start station."""
    return round_trips_daily_of(loaded_trips(spark, data_dir))


def trips_7day_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing mean of daily trips."""
    return trips_7day_average_of(loaded_trips(spark, data_dir))
