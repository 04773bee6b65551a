"""Operators against brute-force Python on random small frames (nulls and repeated keys included)."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from urbanmove.operators import joins
from urbanmove.operators.aggregates import CODED_DURATION_BANDS, band_counts, sum_measures
from urbanmove.operators.windows import running_total, trailing_mean

BASE = dt.date(2020, 2, 25)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.integers(min_value=0, max_value=20),
        st.one_of(st.none(), st.integers(min_value=-50, max_value=500)),
    ),
    min_size=0,
    max_size=40,
)


def frame(spark, rows):
    data = [(k, BASE + dt.timedelta(days=d), v) for k, d, v in rows]
    return spark.createDataFrame(data, "k string, d date, v long")


@SETTINGS
@given(rows=rows_strategy)
def test_running_total_matches_brute_force(spark, rows):
    out = running_total(frame(spark, rows), "d", {"v": "cum"}, partition_by=["k"]).collect()
    data = [(k, BASE + dt.timedelta(days=d), v) for k, d, v in rows]
    want = []
    for k, d, v in data:
        earlier = [x for kk, dd, x in data if kk == k and dd <= d and x is not None]
        want.append((k, d, v, sum(earlier) if earlier else None))

    def key(r):
        return (str(r[0]), r[1], -1 if r[2] is None else r[2], -1 if r[3] is None else r[3])

    assert sorted((tuple(r) for r in out), key=key) == sorted(want, key=key)


@SETTINGS
@given(rows=rows_strategy)
def test_trailing_mean_matches_brute_force(spark, rows):
    per_day = {}
    for k, d, v in rows:
        per_day[(k, d)] = v
    data = [(k, BASE + dt.timedelta(days=d), v) for (k, d), v in per_day.items()]
    df = spark.createDataFrame(data, "k string, d date, v long")
    out = {(r.k, r.d): (r.days_in_window, r.avg_7day) for r in trailing_mean(df, "d", "v", 7, ["k"]).collect()}
    for k, d, _ in data:
        window = [x for kk, dd, x in data if kk == k and d - dt.timedelta(days=6) <= dd <= d]
        present = [x for x in window if x is not None]
        days, mean = out[(k, d)]
        assert days == len(window)
        assert (mean is None and not present) or abs(mean - sum(present) / len(present)) < 1e-9


@SETTINGS
@given(durations=st.lists(st.tuples(st.integers(0, 3), st.integers(-20, 2000)), max_size=60))
def test_band_counts_match_brute_force(spark, durations):
    data = [(BASE + dt.timedelta(days=d), v) for d, v in durations]
    df = spark.createDataFrame(data, "date date, duration long")
    got = sorted(tuple(r) for r in band_counts(df, ["date"], "duration", CODED_DURATION_BANDS).collect())
    want = []
    for day in sorted({d for d, _ in data}):
        vals = [v for d, v in data if d == day]
        for i, (label, low, high) in enumerate(CODED_DURATION_BANDS):
            n = sum(1 for v in vals if (v >= low if i == 0 else v > low) and (high is None or v <= high))
            if n:
                want.append((day, label, n, len(vals), round(n / len(vals), 2)))
    assert got == sorted(want)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y"]), st.one_of(st.none(), st.integers(-5, 9)),
                              st.one_of(st.none(), st.integers(-5, 9))), max_size=30))
def test_sum_measures_keeps_groups_with_both_measures(spark, rows):
    df = spark.createDataFrame(rows, "g string, e long, x long")
    got = {r.g: (r.e, r.x) for r in sum_measures(df, ["g"], ["e", "x"]).collect()}
    want = {}
    for g in {g for g, _, _ in rows}:
        es = [e for gg, e, _ in rows if gg == g and e is not None]
        xs = [x for gg, _, x in rows if gg == g and x is not None]
        if es and xs:
            want[g] = (sum(es), sum(xs))
    assert got == want


trip_strategy = st.lists(
    st.tuples(
        st.integers(1, 3),  # bike
        st.integers(0, 4 * 24 * 4),  # start, in quarter hours over four days
        st.integers(1, 8),  # length, in quarter hours
        st.one_of(st.none(), st.integers(1, 4)),  # start station
        st.one_of(st.none(), st.integers(1, 4)),  # end station
    ),
    max_size=40,
)


@SETTINGS
@given(trips=trip_strategy)
def test_relocations_match_a_whole_history_scan(spark, trips):
    from urbanmove.plans.stations import bike_relocations_of

    t0 = dt.datetime(2020, 3, 1)
    data = [
        (b, t0 + dt.timedelta(minutes=15 * s), t0 + dt.timedelta(minutes=15 * (s + n)), a, e) for b, s, n, a, e in trips
    ]
    df = spark.createDataFrame(
        data, "bikeid long, starttime timestamp_ntz, stoptime timestamp_ntz, start_station_id long, end_station_id long"
    )
    got = sorted(tuple(r) for r in bike_relocations_of(df).collect())

    def order(r):
        return (r[1], r[2], (r[4] is not None, r[4] or 0), (r[3] is not None, r[3] or 0))

    per_day = {}
    for bike in {r[0] for r in data}:
        seq = sorted((r for r in data if r[0] == bike), key=order)
        for prev, nxt in zip(seq, seq[1:]):
            if prev[4] is not None and nxt[3] is not None and prev[4] != nxt[3]:
                day = nxt[1].date()
                n, bikes = per_day.get(day, (0, set()))
                per_day[day] = (n + 1, bikes | {bike})
    want = sorted((day, n, len(bikes)) for day, (n, bikes) in per_day.items())
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 2), st.integers(-10, 5000)), min_size=1, max_size=50))
def test_daily_median_matches_python(spark, rows):
    import statistics

    from urbanmove.plans.trip_analytics import trip_duration_median_daily_of

    t0 = dt.datetime(2020, 3, 1, 8)
    df = spark.createDataFrame([(t0 + dt.timedelta(days=d), v) for d, v in rows], "starttime timestamp_ntz, tripduration long")
    got = {r.date: (r.trips, r.median_duration, r.min_duration, r.max_duration) for r in trip_duration_median_daily_of(df).collect()}
    for d in {d for d, _ in rows}:
        vals = [v for dd, v in rows if dd == d]
        assert got[(t0 + dt.timedelta(days=d)).date()] == (len(vals), float(statistics.median(vals)), min(vals), max(vals))


@SETTINGS
@given(
    readings=st.lists(st.tuples(st.sampled_from(["10", "9"]), st.one_of(st.none(), st.integers(0, 200))), max_size=40),
    block=st.integers(1, 7),
)
def test_late_readings_match_a_direct_scan(spark, readings, block):
    from urbanmove.plans.ingest import late_bike_readings_of

    t0 = dt.datetime(2019, 6, 1)
    data = [
        (i + 1, site, None if q is None else t0 + dt.timedelta(minutes=15 * q), 1, 0) for i, (site, q) in enumerate(readings)
    ]
    df = spark.createDataFrame(data, "id long, site string, reading_start timestamp_ntz, counts long, status int")
    got = sorted(tuple(r) for r in late_bike_readings_of(df, block).collect())
    want = []
    for rid, site, start, _, _ in data:
        earlier = [s for i, ss, s, _, _ in data if ss == site and i < rid and s is not None]
        if start is not None and earlier and start < max(earlier):
            latest = max(earlier)
            want.append((rid, site, start, latest, int((latest - start).total_seconds() // 60)))
    assert got == sorted(want)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(edges=st.lists(st.tuples(st.integers(1, 12), st.integers(1, 12)), max_size=14))
def test_components_match_union_find_on_random_graphs(spark, edges):
    from urbanmove.operators.graph import connected_components

    nodes = sorted({n for e in edges for n in e} | {20})
    labels = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"), spark.createDataFrame(edges, "src long, dst long")
    )
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    want = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    assert {r.node: r.label for r in labels.collect()} == want


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(edges=st.lists(st.tuples(st.integers(1, 6), st.integers(1, 6), st.integers(1, 5)), min_size=1, max_size=10))
def test_pagerank_matches_power_iteration_on_random_graphs(spark, edges):
    import numpy as np

    from urbanmove.operators.graph import pagerank

    weights = {}
    for a, b, w in edges:
        if a != b:
            weights[(a, b)] = weights.get((a, b), 0) + w
    nodes = sorted({n for e in weights for n in e} | {7})
    if not weights:
        return
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for (a, b), w in weights.items():
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(3000):
        lost = r[out == 0].sum()
        r = 0.15 / len(nodes) + 0.85 * (m @ np.divide(r, out, out=np.zeros_like(r), where=out > 0) + lost / len(nodes))
    got = pagerank(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame([(a, b, float(w)) for (a, b), w in weights.items()], "src long, dst long, weight double"),
    )
    ranks = {row.node: row.rank for row in got.collect()}
    for n in nodes:
        assert abs(ranks[n] - r[idx[n]]) < 1e-8


@pytest.mark.parametrize("most_repeated", [0, 100])
def test_copies_are_counted_wherever_they_are(spark, monkeypatch, most_repeated):
    monkeypatch.setattr(joins, "MOST_REPEATED", most_repeated)
    rows = [(i % 70, None if i % 3 else "x", -0.0 if i % 2 else 0.0) for i in range(100)] + [(None, None, None)] * 3
    df = spark.createDataFrame(rows, "a int, b string, c double").repartition(5)
    want = {}
    for row in rows:
        want[row] = want.get(row, 0) + 1
    got = [(tuple(r[:3]), r.n) for r in joins.count_copies(df, "n").collect()]
    assert len(got) == len(want) and dict(got) == want


def test_each_task_compares_few_hashes(spark, monkeypatch):
    monkeypatch.setattr(joins, "HASHES_PER_TASK", 50)
    df = spark.range(1000).selectExpr("id % 990 AS a").repartition(1)
    hashes = joins.repeated_hashes(df)
    assert hashes.rdd.getNumPartitions() == 21
    assert hashes.count() == 10


@pytest.mark.parametrize("most_repeated", [0, 1000])
def test_rows_are_dealt_out_before_they_are_compared(spark, monkeypatch, most_repeated):
    monkeypatch.setattr(joins, "MOST_REPEATED", most_repeated)
    monkeypatch.setattr(joins, "HASHES_PER_TASK", 50)
    monkeypatch.setattr(joins, "MANY_COPIES", 20)
    # One row has 100 copies, 300 have two and 100 have none.
    df = spark.range(800).selectExpr("CASE WHEN id < 100 THEN -1 WHEN id < 700 THEN id % 300 ELSE id END AS a", "'x' AS b").repartition(3)
    copies = joins.count_copies(df, "n")
    assert {r.a: r.n for r in copies.collect()} == {-1: 100} | dict.fromkeys(range(300), 2) | dict.fromkeys(range(700, 800), 1)
    assert copies.count() == 401
    plan = copies._jdf.queryExecution().executedPlan().toString()
    assert f", {15 if most_repeated else 17}), REPARTITION_BY_NUM" in plan
