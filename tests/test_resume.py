"""Persistent jobs: stopping part-way and re-running leaves the same tables."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.support import assert_same_rows
from urbanmove.plans import ingest, reports
from urbanmove.sources import storage, tables


def fresh_root(prefix):
    return tempfile.mkdtemp(prefix=f"urbanmove-{prefix}-", dir="/tmp")


def collect(df):
    return [tuple(r) for r in df.collect()]


def test_trip_load_each_file_once(spark, sf001):
    raw = tables.bike_trips(spark, sf001)
    root = fresh_root("trips")
    first_files = ["tripdata_201903.csv", "tripdata_201904.csv"]
    # A first delivery holding only two monthly files, then the full set, then a re-run.
    part = ingest.load_trip_files_into(spark, raw.filter(F.col("source_file").isin(*first_files)), root)
    assert {r.source_file for r in part.select("source_file").distinct().collect()} == set(first_files)
    full = ingest.load_trip_files_into(spark, raw, root)
    again = ingest.load_trip_files_into(spark, raw, root)
    want = collect(ingest.loaded_trips_of(raw))
    assert_same_rows(collect(full), want, context="after second delivery")
    assert_same_rows(collect(again), want, context="after re-run")
    quarantine = spark.read.parquet(f"{root}/quarantine").drop("file_month")
    assert_same_rows(collect(quarantine.select(*ingest.TRIP_QUARANTINE.fieldNames())), collect(ingest.trip_quarantine_of(raw)))


def test_trip_load_redoes_a_file_whose_commit_was_lost(spark, sf001):
    raw = tables.bike_trips(spark, sf001)
    root = fresh_root("trips-crash")
    ingest.load_trip_files_into(spark, raw, root)
    # Simulate a stop after the partitions were written but before the log row:
    # a fresh log that lists every file but one.
    log = spark.read.parquet(f"{root}/_loaded_files").filter(F.col("source_file") != "tripdata_202005.csv")
    root2 = fresh_root("trips-crash2")
    log.write.parquet(f"{root2}/_loaded_files")
    spark.read.parquet(f"{root}/trips").write.partitionBy("file_month", "source_file").parquet(f"{root2}/trips")
    out = ingest.load_trip_files_into(spark, raw, root2)
    assert_same_rows(collect(out), collect(ingest.loaded_trips_of(raw)))


def test_bike_readings_resume_from_committed_id(spark, data_root):
    raw = tables.bike_counts(spark, os.path.join(data_root, "odd"))
    root = fresh_root("readings")
    # Small batches so that the load needs many; stop after three, then resume.
    partial = ingest.load_bike_counts_into(spark, raw, root, batch_ids=1000, max_batches=3)
    top = raw.agg(F.max("id")).first()[0]
    assert partial.agg(F.max("id")).first()[0] <= 3000 < top
    full = ingest.load_bike_counts_into(spark, raw, root, batch_ids=1000)
    again = ingest.load_bike_counts_into(spark, raw, root, batch_ids=1000)
    want = collect(ingest.bike_readings_of(raw))
    assert_same_rows(collect(full), want)
    assert_same_rows(collect(again), want)
    assert full.count() == full.select("id").distinct().count()


def test_later_readings_are_loaded_whatever_their_ids(spark):
    row = lambda i: (i, 1, "01/02/2020 11:15:00 PM", 0, "7")
    root = fresh_root("readings")
    deliveries = [[-5, 0, 3], [-5, 0, 3, 4, 90_000_000_000], [-5, 0, 3, 4, 90_000_000_000, 90_000_000_001]]
    for ids in deliveries:
        raw = spark.createDataFrame([row(i) for i in ids], "id long, counts long, date string, status int, site string")
        assert sorted(r.id for r in ingest.load_bike_counts_into(spark, raw, root).collect()) == ids


def test_a_second_file_of_a_month_leaves_the_first(spark, sf0001):
    raw = tables.bike_trips(spark, sf0001).filter(F.col("source_file") == "tripdata_202003.csv")
    root = fresh_root("trips")
    first = ingest.load_trip_files_into(spark, raw, root).count()
    second = raw.limit(5).withColumn("source_file", F.lit("tripdata_202003_late.csv"))
    both = ingest.load_trip_files_into(spark, second, root)
    assert both.filter(F.col("source_file") == "tripdata_202003.csv").count() == first > 0
    assert both.count() > first


def test_versioned_merge_is_idempotent(spark, data_root):
    raw = tables.case_counts(spark, os.path.join(data_root, "odd"))
    clean, conflicts = ingest.case_delivery_of(raw)
    root = fresh_root("cases")
    first = collect(storage.merge_versioned(spark, root, clean, ["date"], ingest.CASE_TABLE))
    second = collect(storage.merge_versioned(spark, root, clean, ["date"], ingest.CASE_TABLE))
    assert_same_rows(first, second)
    assert len(first) == len({r[0] for r in first})
    # A later delivery with one changed day replaces that day and keeps the rest.
    changed = clean.filter(F.col("date") == F.lit("2020-03-01").cast("date")).withColumn("case_count", F.lit(-1).cast("long"))
    merged = storage.merge_versioned(spark, root, changed, ["date"], ingest.CASE_TABLE)
    assert merged.count() == len(first)
    assert merged.filter(F.col("case_count") == -1).count() == changed.count()


def test_reports_resume_after_a_stop(spark, sf0001):
    root = fresh_root("reports")
    partial = reports.run_reports_into(spark, sf0001, root, stop_after=5)
    assert partial.count() == 5
    done = reports.run_reports_into(spark, sf0001, root)
    again = reports.run_reports_into(spark, sf0001, root)
    names = [step.name for step in reports.report_steps()]
    assert sorted(r.result for r in done.collect()) == sorted(names)
    assert sorted(collect(done)) == sorted(collect(again))
    from urbanmove.plans import subway, trips

    stored = spark.read.parquet(f"{root}/results/turnstile_vs_cases")
    assert_same_rows(collect(stored), collect(subway.turnstile_vs_cases(spark, sf0001)))
    counts = {r.result: r.rows for r in done.collect()}
    assert counts["trips_vs_cases"] == trips.trips_vs_cases(spark, sf0001).count()


def test_loading_trips_shuffles_only_hashes(spark, sf001):
    raw = tables.bike_trips(spark, sf001)
    loaded = ingest.count_copies(ingest.validated_trips_of(raw), "copies")
    plan = loaded._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if " Exchange hashpartitioning" in line]
    # Whole rows are moved only where their hash repeats.
    assert len(shuffled) == 1 and "LeftSemi" in plan.split(" Exchange hashpartitioning")[1]


def test_partitions_are_written_without_a_sort(spark, tmp_path):
    before = spark.conf.get(storage.OPEN_FILES_KEY, None)
    with storage.unsorted_writes(spark):
        assert int(spark.conf.get(storage.OPEN_FILES_KEY)) == storage.OPEN_FILES
        spark.range(9).selectExpr("id", "id % 3 AS part").write.partitionBy("part").csv(str(tmp_path / "out"))
    assert spark.conf.get(storage.OPEN_FILES_KEY, None) == before
    assert spark.read.csv(str(tmp_path / "out")).count() == 9


def test_file_report_holds_no_whole_rows(spark, sf0001):
    plan = ingest.trip_file_report_of(tables.bike_trips(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan
