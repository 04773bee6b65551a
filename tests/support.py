"""Helpers for comparing job results with reference SQL and with hand-made rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ["case_counts", "transit_ridership", "turnstile_counts", "bike_counters", "bike_counts", "bike_trips"]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__ == "float" and round(v, 6) or v)) for v in row)


def normalize(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def values_equal(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(got, want, rel=1e-9, abs_=1e-9, context=""):
    g, w = normalize(got), normalize(want)
    assert len(g) == len(w), f"{context}: {len(g)} rows, expected {len(w)}"
    for i, (x, y) in enumerate(zip(g, w)):
        assert len(x) == len(y), f"{context}: row width {len(x)} vs {len(y)}"
        for a, b in zip(x, y):
            assert values_equal(a, b, rel, abs_), f"{context}: row {i} differs: {x} vs {y}"


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]
