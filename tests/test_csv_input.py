"""Jobs run on raw CSV files as they do on Parquet, take arguments and deliver sorted text."""

import datetime

import pytest
from pyspark.sql import functions as F
from urbanmove.plans import subway, trips
from urbanmove.sources import tables
from urbanmove.sources.sinks import numbered_lines, render_lines


@pytest.fixture(scope="module")
def csv_dir(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("csv"))
    for name in ("case_counts", "transit_ridership", "turnstile_counts", "bike_trips"):
        writer = tables.read_table(spark, sf0001, name).write
        writer = writer.partitionBy("source_file") if name == "bike_trips" else writer
        writer.csv(f"{folder}/{name}.csv", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return folder


@pytest.mark.parametrize("job", [subway.turnstile_by_borough, subway.turnstile_vs_ridership_2019, trips.trips_vs_cases])
def test_csv_and_parquet_give_the_same_rows(spark, sf0001, csv_dir, job):
    rows = lambda folder: sorted(map(repr, job(spark, folder).collect()))
    assert rows(csv_dir) == rows(sf0001) != []


def test_lines_are_numbered_in_order(spark):
    rows = [("b", 2.0), (None, 1.0), ("b", 10.0), ("a", 1.5), ("b", 2.0), (None, None), ('q"x', 12345678.25)]
    df = spark.createDataFrame(rows, "name string, value double")
    got = sorted((r.line_no, r.line) for r in numbered_lines(df, [F.col("name"), F.col("value")]).collect())
    assert got == list(enumerate([",", ",1.0", "a,1.5", "b,2.0", "b,2.0", "b,10.0", '"q""x",12345678.25'], start=1))
    assert {r.value for r in render_lines(df).collect()} == {line for _, line in got}
