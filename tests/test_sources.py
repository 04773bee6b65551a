"""CSV scans and sinks on made-up files: repeated headers, quotes, markers, positions."""

import os
import tempfile

import pytest

from urbanmove.plans import quality
from urbanmove.sources import csv as csv_sources
from urbanmove.sources import sinks, tables
from urbanmove.sources.tables import MissingColumnError


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="urbanmove-csv-", dir="/tmp")


def test_by_header_drops_repeated_headers_and_keeps_markers(spark, folder):
    path = write(
        folder,
        "turnstile.csv",
        'date,borough,entries,exits\n2020-03-01,Bk,100,80\ndate,borough,entries,exits\n2020-03-01,"Bk",NULL,""\n',
    )
    df = csv_sources.read_csv_by_header(spark, path, ["borough", "entries", "date"])
    assert df.columns == ["borough", "entries", "date"]
    assert sorted(tuple(r) for r in df.collect()) == [("Bk", "100", "2020-03-01"), ("Bk", "NULL", "2020-03-01")]
    with pytest.raises(MissingColumnError):
        csv_sources.read_csv_by_header(spark, path, ["station"])


def test_positional_reader_handles_quotes(spark, folder):
    path = write(folder, "counts.csv", 'id,count,date,unused,site\n1,5,"03/01/2020 12:00:00 AM",0,"1""0"\n2,,03/01/2020,0,9\n')
    df = csv_sources.read_csv_positional(spark, path, {"count": 1, "date": 2, "site": 4}, header="id")
    assert sorted((tuple(r) for r in df.collect()), key=str) == [("5", "03/01/2020 12:00:00 AM", '1"0'), (None, "03/01/2020", "9")]


def test_many_files_as_one_table(spark, folder):
    a = write(folder, "a.csv", '"tripduration","starttime"\n200,"2019-03-03 08:00:00"\n')
    b = write(folder, "b.csv", '"tripduration","starttime"\n-5,"2020-03-01 00:00:00"\n')
    df = csv_sources.read_csv_many(spark, [a, b])
    assert sorted(tuple(r) for r in df.collect()) == [("-5", "2020-03-01 00:00:00"), ("200", "2019-03-03 08:00:00")]


def test_table_reader_casts_csv_by_name(spark, folder):
    write(folder, "bike_counters.csv", "name,site,latitude,longitude,installed,interval_minutes\n\"Main St, North\",10,40.1,-73.9,2014-01-01,15\n")
    df = tables.read_table(spark, folder, "bike_counters", fmt="csv")
    row = df.first()
    assert (row.site, row.name, row.latitude, row.interval_minutes) == ("10", "Main St, North", 40.1, 15)


def test_delimited_lines_quote_commas_and_reread(spark, folder):
    df = spark.createDataFrame([("10", "Main St, North", 3), ("9", 'Say "hi"', None)], "site string, name string, n long")
    out = os.path.join(folder, "lines")
    sinks.write_lines(df, out, order_by=["site"])
    back = spark.read.csv(out, escape='"').collect()
    assert sorted((tuple(r) for r in back), key=str) == [("10", "Main St, North", "3"), ("9", 'Say "hi"', None)]
    fmt = os.path.join(folder, "fmt")
    sinks.write_formatted(df, "%s|%s", ["site", "name"], fmt)
    assert sorted(r.value for r in spark.read.text(fmt).collect()) == ["10|Main St, North", '9|Say "hi"']


def test_rendered_rows_quote_commas_quotes_and_line_breaks(spark):
    rows = spark.createDataFrame([("a,b", 'say "x"', None, 1.0), ("two\nlines", "plain", 3, 2.5)], "a string, b string, c long, d double")
    lines = [r.value for r in rows.select(sinks.render_row("a", "b", "c", "d").alias("value")).collect()]
    assert lines == ['"a,b","say ""x""",,1.0', '"two\nlines",plain,3,2.5']


def test_validation_stops_when_an_unchecked_column_is_absent(spark, sf0001, tmp_path):
    for name in quality.CHECKS:
        table = spark.read.parquet(tables.table_path(sf0001, name)).limit(5)
        table.drop("bikeid").write.parquet(tables.table_path(str(tmp_path), name))
    with pytest.raises(MissingColumnError, match="bikeid"):
        quality.input_validation_report(spark, str(tmp_path))
