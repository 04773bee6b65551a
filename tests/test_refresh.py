"""Deliveries, revisions and files of mixed layouts: what was there stays, what is new is added."""

import os

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from urbanmove.plans import ingest, refresh, reports, revisions
from urbanmove.sources import sinks, tables
from urbanmove.sources.csv import read_csv_mixed
from urbanmove.sources.tables import MissingColumnError


def collect(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def deliveries(spark, data_root, tmp_path_factory):
    """Trips, readings and cases in two parts, and everything as one folder."""
    root, odd = str(tmp_path_factory.mktemp("deliveries")), os.path.join(data_root, "odd")
    parts = {"bike_trips": F.col("source_file") < "tripdata_202001", "case_counts": F.substring("date_of_interest", 1, 2) < "06"}
    for name in tables.TABLES:
        table = tables.read_table(spark, odd, name)
        table.where(parts.get(name, F.lit(True))).write.parquet(f"{root}/first/{name}.parquet")
        if name in parts:
            table.where(~parts[name]).write.parquet(f"{root}/second/{name}.parquet")
    return root, odd


def log_of(spark, store):
    return {(r.result, r.inputs) for r in spark.read.parquet(f"{store}/_renewed").collect()}


def test_results_follow_their_inputs_only(spark, deliveries):
    root, odd = deliveries
    store = f"{root}/store"
    refresh.refresh_results(spark, f"{root}/first", store, stop_after=7)
    first = {r.result: r.rows for r in refresh.refresh_results(spark, f"{root}/first", store).collect()}
    assert len(first) == 23 and len(log_of(spark, store)) == 23
    second = {r.result: r.rows for r in refresh.refresh_results(spark, f"{root}/second", store).collect()}
    renewed = log_of(spark, store)
    again = {r.result: r.rows for r in refresh.refresh_results(spark, f"{root}/second", store).collect()}
    assert again == second and log_of(spark, store) == renewed

    counts = {name: sum(result == name for result, _ in renewed) for name in second}
    untouched = {"turnstile_by_borough", "turnstile_daily", "agency_ridership", "bicycle_by_site", "load_turnstile", "load_bike_counts_incremental"}
    assert {name for name in untouched if counts[name] == 1} == untouched
    assert counts["trips_daily"] == counts["case_series"] == counts["turnstile_vs_cases"] == 2

    whole = reports.run_reports_into(spark, odd, f"{root}/whole")
    assert {r.result: r.rows for r in whole.collect()} == {name: second[name] for name in second if not name.startswith("load_")}
    latest = {r.result: r.inputs for r in sorted(spark.read.parquet(f"{store}/_renewed").collect())}
    for name in ("trips_vs_cases", "trip_duration_bands", "turnstile_vs_cases"):
        assert_same_rows(collect(spark.read.parquet(f"{store}/results/{name}/{latest[name]}")), collect(spark.read.parquet(f"{root}/whole/results/{name}")), context=name)
    assert second["load_trip_files"] == ingest.loaded_trips_of(tables.bike_trips(spark, odd)).count()


def test_late_trips_revise_only_their_days(spark, deliveries, tmp_path):
    trips = ingest.loaded_trips_of(tables.bike_trips(spark, deliveries[1])).cache()
    months = sorted(r[0] for r in trips.select("file_month").distinct().collect())
    whole = collect(revisions.update_daily_totals(spark, trips, str(tmp_path / "whole")))
    for upto in (months[3], months[3], months[9], months[-1]):
        stepwise = revisions.update_daily_totals(spark, trips.where(F.col("file_month") <= upto), str(tmp_path / "steps"))
    assert_same_rows(collect(stepwise), whole)
    # A month that grows after it was applied changes itself and what came later.
    less = trips.where((F.col("file_month") != months[2]) | (F.dayofmonth("starttime") > 9))
    revisions.update_daily_totals(spark, less, str(tmp_path / "grown"))
    assert_same_rows(collect(revisions.update_daily_totals(spark, trips, str(tmp_path / "grown"))), whole)


def test_larger_files_get_more_writers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_WRITER", 100)
    row = ["2019-03-01 10:00:00.000", "2019-03-01 10:05:00.000"]
    names = {"tripdata_201903.csv": 100, "tripdata_201904.csv": 1000}
    rows = [(name, i, *row) for name, size in names.items() for i in range(size)]
    raw = spark.createDataFrame(rows, "source_file string, tripduration long, starttime string, stoptime string")
    raw = raw.select(*[(F.col(f.name) if f.name in raw.columns else F.when(F.lit(f.name == "bikeid"), F.col("tripduration"))).cast(f.dataType).alias(f.name) for f in tables.TABLES["bike_trips"].fields])
    ingest.load_trip_files_into(spark, raw, str(tmp_path))
    written = {name: sum(f.endswith(".parquet") for f in os.listdir(tmp_path / "trips" / f"file_month={name[9:13]}-{name[13:15]}" / f"source_file={name}")) for name in names}
    assert written["tripdata_201903.csv"] == 1 and written["tripdata_201904.csv"] >= 5


def test_files_of_mixed_layout_and_broken_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text('bike_id,Name\n1," x, ""y""\nz "\n2\n3,\n')
    (tmp_path / "b.csv").write_text("NAME,BIKE ID,extra\nq,4,e\nr,5\n")
    rows, broken = read_csv_mixed(spark, str(tmp_path), ["bike_id", "name"])
    assert {tuple(r) for r in rows.collect()} == {("1", ' x, "y"\nz '), ("3", None), ("4", "q")}
    assert {(r.file.rsplit("/", 1)[1], r.line.strip(), r.filled) for r in broken.collect()} == {("a.csv", "2", 1), ("b.csv", "r,5", 2)}
    assert sorted(r[0] for r in rows.select("bike_id").collect()) == ["1", "3", "4"]
    with pytest.raises(MissingColumnError, match="speed"):
        read_csv_mixed(spark, str(tmp_path), ["speed"])


def test_reports_read_back_from_text_are_the_same(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    plain, text = (str(tmp_path / kind) for kind in ("plain", "text"))
    reports.run_reports_into(spark, odd, plain)
    reports.run_reports_into(spark, odd, text, as_text=True)
    for step in reports.report_steps():
        want = spark.read.parquet(f"{plain}/results/{step.name}")
        assert_same_rows(collect(spark.read.parquet(f"{text}/results/{step.name}")), collect(want), context=step.name)
        if step.name in reports.REPORT_LAYOUTS:
            back = sinks.read_lines(spark, f"{text}/text/{step.name}", reports.REPORT_LAYOUTS[step.name])
            assert back.columns == want.columns


def test_delimited_rows_are_sorted(spark, tmp_path):
    df = spark.createDataFrame([(i * 37 % 101, f"a,{i}", None) for i in range(101)], "n int, t string, e string").repartition(4)
    sinks.write_delimited(df, str(tmp_path / "out"), ["n"])
    lines = [line for name in sorted(os.listdir(tmp_path / "out")) if name.startswith("part") for line in (tmp_path / "out" / name).read_text().splitlines()]
    assert [int(line.split(",")[0]) for line in lines] == list(range(101)) and lines[37] == '37,"a,1",'


def test_large_files_are_read_by_many_tasks(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("id,name\n" + "".join(f'{i},"a, ""{i}"""\n' for i in range(3000)) + "x\n")
    (tmp_path / "breaks.csv").write_text('id,name\n1,"a\nb"\n\n2,c\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        rows, broken = read_csv_mixed(spark, str(tmp_path), ["id", "name"])
        tasks = rows.where(F.col("name").startswith("a, ")).select(F.spark_partition_id()).distinct().count()
        got = {tuple(r) for r in rows.collect()}
        assert [r.line for r in broken.collect()] == ["x"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tasks > 3
    assert got == {(str(i), f'a, "{i}"') for i in range(3000)} | {("1", "a\nb"), ("2", "c")}
