"""Bicycle counter sites over the typed readings B (one row per distinct reading id).

Jobs here keep every site, listed in the counter table or not, and work on
the readings' own timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanmove.functions import day_type, month_key
from urbanmove.operators.joins import align_by_iso_weekday, reuse_once
from urbanmove.operators.windows import running_total
from urbanmove.plans.ingest import bike_readings, bike_readings_of, loaded_cases
from urbanmove.sources import tables

# Counters report every 15 minutes: 96 intervals per day.
INTERVALS_PER_DAY = 96


def _reading_day(readings: DataFrame) -> "F.Column":
    return F.to_date("reading_start")


def site_completeness_of(readings: DataFrame) -> DataFrame:
    """Per site and day: readings, distinct intervals, missing, null and doubled readings."""
    per_day = readings.groupBy("site", _reading_day(readings).alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("reading_start").alias("intervals"),
        F.count_if(F.col("counts").isNull()).alias("null_readings"),
    )
    return per_day.select(
        "site",
        "date",
        "readings",
        "intervals",
        (F.lit(INTERVALS_PER_DAY) - F.col("intervals")).alias("missing_intervals"),
        "null_readings",
        (F.col("readings") - F.col("intervals")).alias("doubled_readings"),
    )


def _counted(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("counts").isNotNull())


def site_hourly_profile_of(readings: DataFrame) -> DataFrame:
    """Mean count per reading by site, day type and hour of day."""
    r = _counted(readings)
    return r.groupBy("site", day_type(F.col("reading_start")).alias("day_type"), F.hour("reading_start").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("counts").alias("avg_count")
    )


def site_monthly_counts_of(readings: DataFrame) -> DataFrame:
    """Total and mean daily count per site and month, over the days with a reading."""
    r = _counted(readings)
    per_month = r.groupBy("site", month_key("reading_start").alias("month")).agg(
        F.countDistinct(_reading_day(r)).alias("days"), F.sum("counts").alias("total")
    )
    return per_month.withColumn("avg_daily", F.col("total") / F.col("days"))


def site_daily_counts_of(readings: DataFrame) -> DataFrame:
    """Sum of present counts per site and day."""
    r = _counted(readings)
    return r.groupBy("site", _reading_day(r).alias("date")).agg(F.sum("counts").alias("count"))


def site_year_over_year_of(readings: DataFrame, year: int = 2020, base_year: int = 2019) -> DataFrame:
    """A site's daily count beside its own day of the prior year with the same ISO week and weekday."""
    daily = reuse_once(site_daily_counts_of(readings))
    current = daily.filter(F.year("date") == year)
    base = daily.filter(F.year("date") == base_year).select(
        "site", F.col("date").alias("base_date"), F.col("count").alias("baseline_count")
    )
    return align_by_iso_weekday(current, base, extra_keys=["site"]).select("date", "site", "count", "baseline_count")


def site_daily_estimate_of(readings: DataFrame) -> DataFrame:
    """Observed and estimated full-day count per site and day.

    A day that lacks readings is scaled up by what the site usually counts in
    a full day of that type over what it usually counts in the intervals that
    were read. An interval that was read twice counts once, with its mean.
    """
    intervals = _counted(readings).groupBy("site", "reading_start").agg(F.avg("counts").alias("value"))
    hours = reuse_once(
        intervals.groupBy(
            "site",
            F.to_date("reading_start").alias("date"),
            day_type(F.col("reading_start")).alias("day_type"),
            F.hour("reading_start").alias("hour"),
        ).agg(F.count(F.lit(1)).alias("intervals"), F.sum("value").alias("observed"))
    )
    usual = hours.groupBy("site", "day_type", "hour").agg((F.sum("observed") / F.sum("intervals")).alias("usual"))
    full = INTERVALS_PER_DAY / 24 * F.sum("usual").over(Window.partitionBy("site", "day_type"))
    slot = [F.col(f"h.{c}").eqNullSafe(F.col(f"u.{c}")) for c in ("site", "day_type", "hour")]
    days = hours.alias("h").join(usual.withColumn("full", full).alias("u"), slot).groupBy("h.site", "date").agg(
        F.sum("intervals").alias("intervals"),
        F.sum("observed").alias("observed"),
        F.first("full").alias("full"),
        F.sum(F.col("intervals") * F.col("usual")).alias("seen"),
    )
    estimate = F.try_divide(F.col("observed") * F.col("full"), F.col("seen"))
    return days.select("site", "date", "intervals", "observed", estimate.alias("estimate"))


def citywide_daily_counts_of(readings: DataFrame) -> DataFrame:
    """Sum of present counts per day over all sites."""
    r = _counted(readings)
    return r.groupBy(_reading_day(r).alias("date")).agg(F.sum("counts").alias("count"))


def bicycle_daily_vs_cases_of(readings: DataFrame, cases: DataFrame) -> DataFrame:
    """Citywide daily count beside daily new cases and the running case total.

    The running total covers the loaded case dates up to the date.
    """
    running = running_total(cases.select("date", "case_count"), "date", {"case_count": "cumulative_cases"})
    c = running.select("date", F.col("case_count").alias("new_cases"), "cumulative_cases")
    return citywide_daily_counts_of(readings).join(c, "date", "inner").select("date", "count", "new_cases", "cumulative_cases")


# A reading is a spike when it exceeds the site's usual level for that hour and
# day type by this many deviations, and by at least SPIKE_FLOOR.
SPIKE_DEVIATIONS = 6.0
SPIKE_FLOOR = 20
# Median distance from the median, times this, equals a normal distribution's standard deviation.
DEVIATION_SCALE = 1.4826
# Zeros in a row within a day are stuck when this many bicycles would have been usual meanwhile.
STUCK_EXPECTED = 25.0


def counter_anomalies_of(readings: DataFrame) -> DataFrame:
    """Readings that look broken: spikes far above the usual level, and counters stuck at zero.

    The usual level of a reading is the median of its site's counts for the same
    hour of day and day type, and the deviation is the median distance from it:
    a spike moves neither, however few readings there are. Zeros in a row are
    stuck if many bicycles were to be expected in that time, so a quiet night is
    not. One row per flagged reading: id, site, reading_start, counts, kind
    ('spike' or 'stuck_zero') and expected (the usual level).

    Levels are taken from the number of readings per count, a table that does
    not grow with the years; readings in a row are compared within a site's day.
    """
    r = _counted(readings).select(
        "id", "site", "reading_start", "counts", day_type(F.col("reading_start")).alias("day_type"), F.hour("reading_start").alias("hour"), _reading_day(readings).alias("date")
    )
    slot = ["site", "day_type", "hour"]
    seen = reuse_once(r.groupBy(*slot, "counts").agg(F.count(F.lit(1)).alias("n")))
    middle = seen.groupBy(*slot).agg(F.percentile("counts", F.lit(0.5), F.col("n")).alias("expected"))
    distance = F.percentile(F.abs(F.col("counts") - F.col("expected")), F.lit(0.5), F.col("n")) * DEVIATION_SCALE
    usual = seen.join(middle, slot).groupBy(*slot, "expected").agg(distance.alias("deviation"))

    day = Window.partitionBy("site", "date")
    counted_before = F.sum(F.when(F.col("counts") != 0, 1).otherwise(0)).over(day.orderBy("reading_start", "id"))
    scored = r.join(usual, slot).withColumn("run", counted_before)
    in_run = F.sum(F.when(F.col("counts") == 0, F.col("expected"))).over(Window.partitionBy("site", "date", "run"))
    above = F.col("counts") - F.col("expected")
    spike = (above > SPIKE_DEVIATIONS * F.col("deviation")) & (above >= SPIKE_FLOOR)
    stuck = (F.col("counts") == 0) & (in_run >= STUCK_EXPECTED)
    flagged = scored.withColumn("kind", F.when(spike, F.lit("spike")).when(stuck, F.lit("stuck_zero")))
    return flagged.filter(F.col("kind").isNotNull()).select("id", "site", "reading_start", "counts", "kind", "expected")


def site_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counter site and day: reported, missing, null and doubled intervals."""
    return site_completeness_of(bike_readings(spark, data_dir))


def site_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean bicycle count per reading by hour of day, per site and day type."""
    return site_hourly_profile_of(bike_readings(spark, data_dir))


def site_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean daily bicycle count per site and month."""
    return site_monthly_counts_of(bike_readings(spark, data_dir))


def site_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's 2020 daily count beside its aligned 2019 day."""
    return site_year_over_year_of(bike_readings(spark, data_dir))


def site_daily_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated full-day bicycle count per site and day, so that days with missing readings compare fairly."""
    return site_daily_estimate_of(bike_readings(spark, data_dir))


def bicycle_daily_vs_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citywide daily bicycle count beside daily new and cumulative cases."""
    return bicycle_daily_vs_cases_of(bike_readings(spark, data_dir), loaded_cases(spark, data_dir))


def counter_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter readings flagged as spikes or stuck-at-zero days."""
    return counter_anomalies_of(bike_readings(spark, data_dir))


def counter_feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken-looking readings of the counters that send every interval."""
    return counter_anomalies_of(bike_readings_of(tables.read_table(spark, data_dir, "counter_feed")))
