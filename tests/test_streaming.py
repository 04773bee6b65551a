"""Streaming jobs: the final state equals the batch result, also after a restart."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from tests.support import assert_same_rows
from urbanmove.plans.ingest import bike_readings_of
from urbanmove.sources import tables
from urbanmove.sources.schemas import BIKE_COUNTS
from urbanmove.sources.storage import current_version
from urbanmove.streaming import changelog, jobs


def test_counter_stream_resumes_and_counts_redeliveries_once(spark, data_root):
    src = tables.bike_counts(spark, os.path.join(data_root, "odd"))
    folder = tempfile.mkdtemp(prefix="urbanmove-stream-in-", dir="/tmp")
    # Two deliveries: the first half of the ids, then the rest plus a redelivery of the first ones.
    first = src.filter(F.col("id") <= 6000)
    second = src.filter(F.col("id") > 6000).unionByName(src.filter(F.col("id") <= 500))
    first.write.parquet(f"{folder}/part=1")
    root = tempfile.mkdtemp(prefix="urbanmove-stream-", dir="/tmp")
    stream = changelog.stream_table(spark, f"{folder}/part=1", BIKE_COUNTS)
    changelog.run_to_changelog(jobs.site_day_updates(stream), root, "counter_stream_part1")
    # A restart of the same query over a folder that now holds both deliveries.
    both = tempfile.mkdtemp(prefix="urbanmove-stream-both-", dir="/tmp")
    for name in os.listdir(f"{folder}/part=1"):
        shutil.copy(os.path.join(folder, "part=1", name), os.path.join(both, name))
    stream = changelog.stream_table(spark, both, BIKE_COUNTS)
    changelog.run_to_changelog(jobs.site_day_updates(stream), root + "-both", "counter_stream_both_a")
    second.write.mode("append").parquet(both)
    stream = changelog.stream_table(spark, both, BIKE_COUNTS)
    changelog.run_to_changelog(jobs.site_day_updates(stream), root + "-both", "counter_stream_both_b")
    got = changelog.current_state(spark, root + "-both", ["site", "date"], ["readings", "nulls", "total"], jobs.SITE_DAY_SCHEMA)
    b = bike_readings_of(src)
    want = b.groupBy("site", F.to_date("reading_start").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("counts").isNull()).alias("nulls"), F.sum("counts").alias("total")
    )
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_trip_stream_rerun_keeps_the_same_result(spark, sf0001):
    first = jobs.trips_stream_hourly(spark, sf0001).collect()
    again = jobs.trips_stream_hourly(spark, sf0001).collect()
    assert_same_rows([tuple(r) for r in first], [tuple(r) for r in again])


def test_stored_state_and_later_batches_give_the_same_totals(spark, data_root):
    src = tables.bike_counts(spark, os.path.join(data_root, "odd"))
    folder, root = (tempfile.mkdtemp(prefix="urbanmove-stream-", dir="/tmp") for _ in range(2))
    state = (["site", "date"], ["readings", "nulls", "total"], jobs.SITE_DAY_SCHEMA)
    for part in range(4):
        src.filter(F.col("id") % 4 == part).coalesce(1).write.mode("append").parquet(folder)
        stream = changelog.stream_table(spark, folder, BIKE_COUNTS, batch_bytes=1)
        changelog.run_to_changelog(jobs.site_day_updates(stream), root, f"compacted_{part}")
        changelog.compact_changes(spark, root, *state, after=2)
    assert current_version(spark, f"{root}/state") is not None
    want = spark.read.schema(jobs.SITE_DAY_SCHEMA).parquet(f"{root}/changes").groupBy("site", "date").agg(F.max("readings"), F.max("nulls"))
    got = changelog.current_state(spark, root, *state)
    assert_same_rows([tuple(r)[:4] for r in got.collect()], [tuple(r) for r in want.collect()])
    assert got.agg(F.sum("readings")).first()[0] == src.select("id").distinct().count()


def test_a_batch_takes_as_many_files_as_fit(spark, sf0001):
    folder, root = (tempfile.mkdtemp(prefix="urbanmove-stream-", dir="/tmp") for _ in range(2))
    tables.bike_counts(spark, sf0001).repartition(6).write.mode("append").parquet(folder)
    changelog.run_to_changelog(jobs.site_day_updates(changelog.stream_table(spark, folder, BIKE_COUNTS)), root, "one_batch")
    assert len([x for x in os.listdir(f"{root}/changes") if x.startswith("batch_id=")]) == 1
