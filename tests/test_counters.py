"""Counter-site jobs on made-up readings."""

import datetime as dt
import os

from urbanmove.plans import counters, ingest
from urbanmove.sources import tables


def readings_frame(spark, rows):
    return spark.createDataFrame(rows, "id long, site string, reading_start timestamp_ntz, counts long, status int")


def test_late_readings_do_not_depend_on_the_id_block(spark, data_root):
    b = ingest.bike_readings_of(tables.bike_counts(spark, os.path.join(data_root, "odd")))
    results = [sorted(tuple(r) for r in ingest.late_bike_readings_of(b, block).collect()) for block in (7, 100, 10**9)]
    assert results[0] == results[1] == results[2]
    assert len(results[0]) > 0


def test_anomalies_flag_spikes_and_stuck_days(spark):
    rows = []
    start = dt.datetime(2019, 3, 4)
    i = 0
    for day in range(21):
        for q in range(96):
            t = start + dt.timedelta(days=day, minutes=15 * q)
            # Made-up readings: a steady daytime level, one stuck day and one spike.
            daytime = 7 <= t.hour <= 19
            value = 10 if daytime else 1
            if day == 9 and daytime:
                value = 0
            if day == 15 and t.hour == 12 and t.minute == 0:
                value = 400
            i += 1
            rows.append((i, "10", t, value, 0))
    out = counters.counter_anomalies_of(readings_frame(spark, rows)).collect()
    spikes = [r for r in out if r.kind == "spike"]
    stuck = [r for r in out if r.kind == "stuck_zero"]
    assert [(r.reading_start, r.counts) for r in spikes] == [(dt.datetime(2019, 3, 19, 12, 0), 400)]
    assert len(stuck) == 13 * 4 and {r.reading_start.date() for r in stuck} == {dt.date(2019, 3, 13)}


def test_a_spike_among_ten_readings_is_flagged(spark):
    # Made-up readings: one slot with ten of them, one far too high, and zeros in a quiet night.
    week = lambda i: dt.datetime(2019, 3, 4, 12) + dt.timedelta(weeks=i)
    rows = [(i, "7", week(i), 300 if i == 6 else 20 + i % 3, 0) for i in range(10)]
    rows += [(100 + i, "7", dt.datetime(2019, 3, 5, 0) + dt.timedelta(minutes=15 * i), 0, 0) for i in range(20)]
    out = counters.counter_anomalies_of(readings_frame(spark, rows)).collect()
    assert [(r.id, r.kind, r.expected) for r in out] == [(6, "spike", 21.0)]
