"""Laws the jobs must obey on the real tables, and behaviour on empty input."""

import re

from pyspark.sql import functions as F

from urbanmove.operators.aggregates import DISJOINT_DURATION_BANDS
from urbanmove.plans import cases, ingest, stations, subway, trips
from urbanmove.sources import tables


def test_last_running_total_is_the_column_sum(spark, sf001):
    out = cases.cumulative_cases(spark, sf001)
    raw = tables.case_counts(spark, sf001)
    last = out.withColumn("d", F.to_date("date_of_interest", "MM/dd/yyyy")).orderBy(F.desc("d")).first()
    assert last.cumulative_total == raw.agg(F.sum("case_count")).first()[0]
    assert last.si_cumulative_total == raw.agg(F.sum("si_case_count")).first()[0]
    series = [r.cumulative_total for r in out.withColumn("d", F.to_date("date_of_interest", "MM/dd/yyyy")).orderBy("d").collect()]
    assert series == sorted(series)


def test_daily_equals_boroughs_summed(spark, sf001):
    by_borough = subway.turnstile_by_borough(spark, sf001)
    summed = {r.date: (r.e, r.x) for r in by_borough.groupBy("date").agg(F.sum("entries").alias("e"), F.sum("exits").alias("x")).collect()}
    daily = {r.date: (r.entries, r.exits) for r in subway.turnstile_daily(spark, sf001).collect()}
    assert daily == summed


def test_disjoint_bands_cover_the_non_negative_trips(spark, sf001):
    durations = trips.trip_durations(spark, sf001)
    bands = trips.trip_duration_bands_of(durations, DISJOINT_DURATION_BANDS)
    per_day = {r.date: r.t for r in bands.groupBy("date").agg(F.sum("trips").alias("t")).collect()}
    want = {r.date: r.n for r in durations.filter("duration >= 0").groupBy("date").agg(F.count("*").alias("n")).collect()}
    assert per_day == want


def test_net_flow_balances(spark, sf001):
    flows = stations.station_daily_net_flow(spark, sf001)
    s = flows.agg(F.sum("net"), F.sum("arrivals"), F.sum("departures")).first()
    assert s[0] == s[1] - s[2]


def test_cumulative_departures_end_at_the_station_total(spark, sf001):
    out = stations.cumulative_trips_by_station(spark, sf001)
    last = {r.start_station_id: r.c for r in out.groupBy("start_station_id").agg(F.max("cumulative_trips").alias("c")).collect()}
    total = {r.start_station_id: r.t for r in out.groupBy("start_station_id").agg(F.sum("trips").alias("t")).collect()}
    assert last == total


def test_repartitioning_changes_no_result(spark, sf001):
    raw = tables.turnstile_counts(spark, sf001, ["date", "borough", "entries", "exits"])
    a = sorted(tuple(r) for r in subway.turnstile_by_borough_of(raw).collect())
    b = sorted(tuple(r) for r in subway.turnstile_by_borough_of(raw.repartition(13, "entries")).collect())
    assert a == b
    t = tables.bike_trips(spark, sf001)
    x = sorted(tuple(r) for r in stations.bike_relocations_of(ingest.loaded_trips_of(t)).collect())
    y = sorted(tuple(r) for r in stations.bike_relocations_of(ingest.loaded_trips_of(t.repartition(7))).collect())
    assert x == y


def test_trip_load_accounts_for_every_distinct_row(spark, sf001):
    raw = tables.bike_trips(spark, sf001)
    loaded = ingest.loaded_trips_of(raw).count()
    rejected = ingest.trip_quarantine_of(raw).count()
    assert loaded + rejected == raw.distinct().count()


def scans(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"FileScan parquet", plan)) + len(re.findall(r"BatchScan", plan))


def test_one_fact_scan_per_daily_job(spark, sf001):
    assert scans(subway.turnstile_by_borough(spark, sf001)) == 1
    assert scans(trips.trips_daily(spark, sf001)) == 1
    assert scans(trips.trip_duration_bands(spark, sf001)) == 1


def test_empty_input_gives_empty_results(spark, sf001):
    empty_trips = tables.bike_trips(spark, sf001).limit(0)
    empty_turnstile = tables.turnstile_counts(spark, sf001).limit(0)
    empty_cases = tables.case_counts(spark, sf001).limit(0)
    assert trips.trips_daily_of(trips.trip_durations_of(empty_trips)).count() == 0
    assert subway.turnstile_by_borough_of(empty_turnstile).count() == 0
    assert cases.case_series_of(empty_cases).count() == 0
    assert stations.bike_relocations_of(ingest.loaded_trips_of(empty_trips)).count() == 0
