"""Column expressions: rounding, parsing and calendar keys."""

import datetime as dt
import random

from pyspark.sql import functions as F

from urbanmove.functions import (
    iso_week,
    iso_week_year,
    iso_weekday,
    parse_count,
    round2,
    try_parse_reading_time,
    try_parse_trip_time,
    try_parse_us_date,
)


def test_round2_matches_python_round_on_integer_ratios(spark):
    rng = random.Random(3)
    pairs = [(1, 8), (1, 40), (4497, 8), (5, 400), (7, 16), (-1, 8)]
    pairs += [(rng.randint(-10**6, 10**6), rng.randint(1, 5000)) for _ in range(3000)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = df.select("a", "b", round2(F.col("a") / F.col("b")).alias("r")).collect()
    for a, b, r in got:
        assert r == round(a / b, 2), (a, b, r)


def test_round2_keeps_null(spark):
    assert spark.range(1).select(round2(F.lit(None).cast("double"))).first()[0] is None


def test_reading_time_twelve_hour_clock(spark):
    rows = [
        ("03/01/2020 12:00:00 AM", dt.datetime(2020, 3, 1, 0, 0)),
        ("03/01/2020 12:15:00 PM", dt.datetime(2020, 3, 1, 12, 15)),
        ("03/01/2020 01:45:00 PM", dt.datetime(2020, 3, 1, 13, 45)),
        ("02/30/2020 01:00:00 AM", None),
        ("03/01/2020 13:00:00 PM", None),
        ("03/01/2020 01:00:00", None),
        ("", None),
    ]
    df = spark.createDataFrame([(r,) for r, _ in rows] + [(None,)], "d string")
    got = [r[0] for r in df.select(try_parse_reading_time("d")).collect()]
    assert got == [want for _, want in rows] + [None]


def test_trip_time_needs_milliseconds_and_a_real_date(spark):
    df = spark.createDataFrame(
        [("2019-03-01 08:00:00.123",), ("2019-02-29 08:00:00.000",), ("2019-03-01 08:00:00",), ("n/a",)], "t string"
    )
    got = [r[0] for r in df.select(try_parse_trip_time("t")).collect()]
    assert got == [dt.datetime(2019, 3, 1, 8, 0, 0, 123000), None, None, None]


def test_us_date_lenient(spark):
    df = spark.createDataFrame([("12/31/2019",), ("13/01/2020",), ("1/2/2020",), ("",)], "d string")
    assert [r[0] for r in df.select(try_parse_us_date("d")).collect()] == [dt.date(2019, 12, 31), None, None, None]


def test_iso_calendar_keys(spark):
    days = [dt.date(2019, 1, 1), dt.date(2019, 12, 31), dt.date(2020, 12, 31), dt.date(2021, 1, 3), dt.date(2020, 3, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select(iso_week("d"), iso_weekday("d"), iso_week_year("d")).collect()
    assert [tuple(r) for r in got] == [tuple(d.isocalendar()[i] for i in (1, 2, 0)) for d in days]


def test_parse_count_reads_whole_numbers_only(spark):
    df = spark.createDataFrame([("12",), ("-3",), ("",), ("NULL",), ("1,234",), ("n/a",), (None,), ("99999999999999999999",)], "c string")
    assert [r[0] for r in df.select(parse_count("c")).collect()] == [12, -3, None, None, None, None, None, None]


def test_times_keep_to_the_clock(spark):
    from urbanmove.functions.dates import try_parse_reading_time, try_parse_trip_time

    rows = spark.createDataFrame([("2020-01-02 08:00:60.000", "01/02/2020 12:05:00 AM"), ("2020-01-02 08:00:59.001", "01/02/2020 13:05:00 PM")], "a string, b string")
    got = rows.select(try_parse_trip_time("a").cast("string"), try_parse_reading_time("b").cast("string")).collect()
    assert [tuple(r) for r in got] == [(None, "2020-01-02 00:05:00"), ("2020-01-02 08:00:59.001", None)]
