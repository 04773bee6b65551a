"""Nearest places, running totals over long series and counts in many bands, against brute force."""

import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from urbanmove.functions import parse_count
from urbanmove.operators.aggregates import band_counts, many_band_counts, parse_bands
from urbanmove.operators.joins import join_groups
from urbanmove.operators.nearest import nearest_place
from urbanmove.operators.windows import long_running_total, prefix_sums, running_total


def distance(a, b):
    (p1, l1), (p2, l2) = (map(math.radians, x) for x in (a, b))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def test_nearest_place_matches_all_pairs(spark):
    rnd = random.Random(5)
    anywhere = lambda: (math.degrees(math.asin(rnd.uniform(-1, 1))), rnd.uniform(-180, 180))
    city = lambda: (40.7 + rnd.gauss(0, 0.05), -74 + rnd.gauss(0, 0.05))
    places = [city() for _ in range(150)] + [anywhere() for _ in range(20)] + [(0.0, 179.999), (90.0, 0.0), (-90.0, 7.0)]
    names = [f"p{i}" for i in range(len(places))]
    points = [city() for _ in range(80)] + [anywhere() for _ in range(80)] + [(0.0, -179.999), (89.9, 120.0), (-40.7, 106.0), places[3]]
    table = lambda rows, name: spark.createDataFrame(rows, f"{name} string, latitude double, longitude double")
    filed = table([(n, *p) for n, p in zip(names, places)] + [("a0", *places[3]), ("z", *places[4]), ("none", None, 1.0)], "place")
    asked = table([(str(i), *p) for i, p in enumerate(points)] + [("lost", 1.0, None)], "point")
    got = {r.point: r for r in nearest_place(asked, filed, "point", "place").collect()}
    assert len(got) == len(points)
    for i, point in enumerate(points):
        best = min(range(len(places)), key=lambda k: distance(point, places[k]))
        assert math.isclose(got[str(i)].km, distance(point, places[best]), abs_tol=1e-6)
        assert got[str(i)].place == ("a0" if best == 3 else names[best])
    assert nearest_place(asked, filed.limit(0), "point", "place").count() == 0


def test_long_running_totals_match_one_window(spark):
    rnd = random.Random(2)
    rows = [(rnd.randint(0, 300), rnd.choice([None, 1, 2, -5]), "x") for _ in range(800)] + [(None, 7, "y")]
    df = spark.createDataFrame(rows, "at int, n int, note string").repartition(5)
    want = running_total(df, "at", {"n": "total"})
    got = long_running_total(df, "at", {"n": "total"})
    assert got.columns == want.columns
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    series = df.groupBy("at").agg(F.sum("n").alias("n"))
    following = {r.at: r.after for r in prefix_sums(series, "at", {"n": "total"}, next_name="after").collect()}
    days = sorted({r[0] for r in rows if r[0] is not None})
    assert following == dict(zip([None, *days], [*days, None]))


def test_many_bands_match_one_condition_each(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice("ab"), rnd.choice([None, rnd.randint(-5, 400)])) for _ in range(900)]
    df = spark.createDataFrame(rows, "day string, duration long")
    bands = [("first", 0, 40)] + [(f"b{i}", low := rnd.randint(0, 300), rnd.choice([None, low + rnd.randint(1, 90)])) for i in range(60)]
    want, got = ([tuple(r) for r in count(df, ["day"], "duration", bands).collect()] for count in (band_counts, many_band_counts))
    assert_same_rows(got, want)


def test_bands_are_read_from_text():
    assert parse_bands("0-300,300-600,600-") == [("range_1", 0, 300), ("range_2", 300, 600), ("range_3", 600, None)]


def test_strict_counts_name_the_source_and_the_text(spark):
    df = spark.createDataFrame([("12",), ("NULL",), ("",), (None,), ("1,234",)], "n string")
    assert [r[0] for r in df.select(parse_count("n")).collect()] == [12, None, None, None, None]
    strict = df.select(parse_count("n", "table.n").alias("n"))
    with pytest.raises(PySparkException, match="unreadable count in table.n: '1,234'"):
        strict.collect()
    assert df.limit(4).select(parse_count("n", "table.n")).count() == 4


@pytest.mark.parametrize("rows", [0, 40, 6000])
def test_large_groups_are_joined_in_place(spark, rows):
    # A third of the rows share one key, and some have none.
    df = spark.range(rows).select(F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 11 > 0, F.col("id") % 2500).alias("key"), "id")
    groups = df.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    want = df.join(groups, "key")
    got = join_groups(df, groups, ["key"], "n", rows)
    assert got.columns == want.columns
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
