"""Graph iterations against brute force, and the error bounds of the sketches."""

import numpy as np
from pyspark.sql import functions as F

from urbanmove.operators.graph import connected_components, pagerank
from urbanmove.plans import stations, trip_analytics
from urbanmove.plans.ingest import loaded_trips


def brute_pagerank(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[t], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        spread = np.where(out > 0, 0.0, r).sum()
        r = (1 - d) / n + d * (m @ np.divide(r, out, out=np.zeros(n), where=out > 0) + spread / n)
    return {nodes[i]: r[i] for i in range(n)}


def test_pagerank_with_dangling_node(spark):
    edges = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 1.0), (3, 2, 2.0), (1, 4, 1.0)]
    nodes = [1, 2, 3, 4]
    got = pagerank(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "src long, dst long, weight double"),
    )
    want = brute_pagerank(nodes, edges)
    ranks = {r.node: r.rank for r in got.collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-9
    for k, v in want.items():
        assert abs(ranks[k] - v) < 1e-8


def test_station_rank_matches_brute_force(spark, sf0001):
    trips = loaded_trips(spark, sf0001)
    got = {r.station_id: r.rank for r in stations.station_rank(spark, sf0001).collect()}
    moves = trips.filter("start_station_id is not null and end_station_id is not null and start_station_id <> end_station_id")
    edges = [tuple(r) for r in moves.groupBy("start_station_id", "end_station_id").count().collect()]
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    want = brute_pagerank(nodes, [(s, t, float(w)) for s, t, w in edges])
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-8


def test_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (5, 6), (7, 7), (9, 8)]
    nodes = [1, 2, 3, 4, 5, 6, 7, 8, 9]
    got = connected_components(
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
    assert {r.node: r.label for r in got.collect()} == {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_distinct_bikes_estimate_within_five_percent(spark, sf001):
    exact = {r.date: (r.trips, r.bikes) for r in trip_analytics.distinct_bikes_daily(spark, sf001).collect()}
    approx = trip_analytics.distinct_bikes_daily_approx(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        trips, bikes = exact[r.date]
        assert r.trips == trips
        assert abs(r.bikes_approx - bikes) <= 0.05 * bikes


def test_quantiles_respect_rank_error(spark, sf001):
    trips = loaded_trips(spark, sf001).withColumn("month", F.date_format("starttime", "yyyy-MM"))
    values = {}
    for r in trips.select("month", "tripduration").collect():
        values.setdefault(r.month, []).append(r.tripduration)
    for r in trip_analytics.trip_duration_quantiles_approx(spark, sf001).collect():
        v = np.array(values[r.month])
        n = len(v)
        assert r.trips == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (v < got).sum() <= (q + 0.01) * n
            assert (v <= got).sum() >= (q - 0.01) * n


def test_rides_together_across_cells_and_midnight(spark):
    import datetime as dt
    import random

    from urbanmove.plans.trip_analytics import rides_together_daily_of

    random.seed(5)
    midnight = dt.datetime(2020, 3, 2)
    rows = []
    for _ in range(600):
        start = midnight + dt.timedelta(milliseconds=1000 * random.randint(-1500, 1500))
        rows.append((random.randint(1, 3), random.randint(1, 2), random.randint(1, 40), start, start + dt.timedelta(seconds=random.randint(0, 600))))
    rows.append((9, 9, 1, midnight - dt.timedelta(seconds=30), midnight + dt.timedelta(seconds=90)))
    rows.append((9, 9, 2, midnight + dt.timedelta(seconds=30), midnight + dt.timedelta(seconds=150)))
    near = lambda a, b: abs((a - b).total_seconds()) <= 60
    want = {}
    for one in rows:
        met = any(one[:2] == o[:2] and one[2] != o[2] and near(one[3], o[3]) and near(one[4], o[4]) for o in rows)
        trips, together = want.get(one[3].date(), (0, 0))
        want[one[3].date()] = (trips + 1, together + met)
    df = spark.createDataFrame(rows, "start_station_id long, end_station_id long, bikeid long, starttime timestamp_ntz, stoptime timestamp_ntz")
    assert {r.date: (r.trips, r.together) for r in rides_together_daily_of(df).collect()} == want


def test_lone_rides_are_not_compared(spark, monkeypatch):
    import datetime as dt

    from urbanmove.plans import trip_analytics

    stored = []
    monkeypatch.setattr(trip_analytics, "reuse_once", lambda df: stored.append(df.count()) or df)
    noon = dt.datetime(2020, 3, 2, 12)
    rows = [(1, 2, i, noon + dt.timedelta(minutes=2 * i), noon + dt.timedelta(minutes=2 * i + 9)) for i in range(50)]
    df = spark.createDataFrame(rows, "start_station_id long, end_station_id long, bikeid long, starttime timestamp_ntz, stoptime timestamp_ntz")
    assert [(r.trips, r.together) for r in trip_analytics.rides_together_daily_of(df).collect()] == [(50, 0)]
    assert stored == [0]
