"""Hand-made rows covering the tricky semantics of the daily jobs.

All rows below are invented for the tests.
"""

import datetime as dt

import pytest

from urbanmove.operators.aggregates import CODED_DURATION_BANDS, DISJOINT_DURATION_BANDS
from urbanmove.plans import bicycles, cases, subway, trips

D = dt.date


@pytest.fixture(scope="module")
def case_rows(spark):
    rows = [
        ("02/29/2020", 2, None, None, 0, 1, 1, 0, 0),
        ("03/01/2020", 6, None, None, 1, 1, 2, 1, 0),
        ("03/02/2020", 9, 1, 0, 2, 3, 1, 2, 1),
    ]
    return spark.createDataFrame(
        rows,
        "date_of_interest string, case_count long, hospitalized_count long, death_count long, bx_case_count long, "
        "bk_case_count long, mn_case_count long, qn_case_count long, si_case_count long",
    )


@pytest.fixture(scope="module")
def turnstile_rows(spark):
    rows = [
        ("2019-01-01", "Q", "30", "31"),
        ("2019-03-03", "Q", "40", "41"),
        ("2019-12-31", "Q", "60", "61"),
        ("2020-03-01", "Bk", "100", "80"),
        ("2020-03-01", "Bk", "NULL", "20"),
        ("2020-03-01", "Bk", "50", ""),
        ("2020-03-01", "M", "70", "NULL"),
        ("2020-03-01", "", "9", "9"),
        ("2020-03-01", "NULL", "9", "9"),
        ("2020-03-01", None, "9", "9"),
        ("2020-03-01", "XX", "5", "4"),
        ("2020-03-01", "bk", "1,234", "3"),
        ("2020-03-02", "SI", "10", "11"),
    ]
    return spark.createDataFrame(rows, "date string, borough string, entries string, exits string")


@pytest.fixture(scope="module")
def ridership_rows(spark):
    rows = [
        ("New York City MTA Rail", "12/31/2019", 500, 400),
        ("New York City MTA Rail", "03/01/2020", 100, 800),
        ("New York City MTA Rail", "03/02/2020", 10, 400),
        ("New York City MTA Rail", "03/03/2020", None, 400),
        ("New York City MTA Rail", "03/04/2020", 5, 0),
        ("NEW YORK CITY MTA RAIL", "03/01/2020", 1, 1),
        ("Other Agency", "03/01/2020", 1, 1),
    ]
    return spark.createDataFrame(rows, "agency string, date string, current long, baseline long")


@pytest.fixture(scope="module")
def trip_rows(spark):
    rows = [
        (200, "2019-03-03 08:00:00.000", "tripdata_201903.csv"),
        (401, "2019-03-03 09:00:00.000", "tripdata_201903.csv"),
        (-5, "2020-03-01 00:00:00.000", "tripdata_202003.csv"),
        (0, "2020-03-01 01:00:00.000", "tripdata_202003.csv"),
        (300, "2020-03-01 02:00:00.000", "tripdata_202003.csv"),
        (301, "2020-03-01 03:00:00.000", "tripdata_202003.csv"),
        (600, "2020-03-01 04:00:00.000", "tripdata_202003.csv"),
        (900, "2020-03-01 05:00:00.000", "tripdata_202003.csv"),
        (1200, "2020-03-01 06:00:00.000", "tripdata_202003.csv"),
        (1201, "2020-03-01 23:59:59.000", "tripdata_202003.csv"),
        (100, "2020-03-02 00:00:00.000", "tripdata_202003.csv"),
        (100, "2020-02-29 23:00:00.000", "tripdata_202003.csv"),
        (100, "2020-12-01 00:00:00.000", "tripdata_202012.csv"),
    ]
    return spark.createDataFrame(rows, "tripduration long, starttime string, source_file string")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_case_series(case_rows):
    got = rows(cases.case_series_of(case_rows))
    assert got == [
        (D(2020, 2, 29), 2, 2, 0, 0, 1, 1, 1, 1, 0, 0, 0, 0),
        (D(2020, 3, 1), 6, 8, 1, 1, 1, 2, 2, 3, 1, 1, 0, 0),
        (D(2020, 3, 2), 9, 17, 2, 3, 3, 5, 1, 4, 2, 3, 1, 1),
    ]


def test_running_totals_cross_new_year(spark):
    df = spark.createDataFrame(
        [("12/31/2019", 1, 1, 1, 1, 1, 1), ("01/01/2020", 2, 2, 2, 2, 2, 2), ("01/01/2020", 3, 3, 3, 3, 3, 3)],
        "date_of_interest string, case_count long, bx_case_count long, bk_case_count long, mn_case_count long, "
        "qn_case_count long, si_case_count long",
    )
    got = {(r.date_of_interest, r.case_count): r.cumulative_total for r in cases.cumulative_cases_of(df).collect()}
    assert got == {("12/31/2019", 1): 1, ("01/01/2020", 2): 6, ("01/01/2020", 3): 6}


def test_turnstile_measures_cleaned_separately(turnstile_rows):
    got = rows(subway.turnstile_by_borough_of(turnstile_rows))
    assert got == [
        (D(2019, 1, 1), "Q", 30, 31),
        (D(2019, 3, 3), "Q", 40, 41),
        (D(2019, 12, 31), "Q", 60, 61),
        (D(2020, 3, 1), "Bk", 150, 100),
        (D(2020, 3, 1), "XX", 5, 4),
        (D(2020, 3, 2), "SI", 10, 11),
    ]


def test_turnstile_daily_and_cases(case_rows, turnstile_rows):
    by_borough = subway.turnstile_by_borough_of(turnstile_rows)
    daily = subway.turnstile_daily_of(by_borough)
    assert rows(daily) == [
        (D(2019, 1, 1), 30, 31),
        (D(2019, 3, 3), 40, 41),
        (D(2019, 12, 31), 60, 61),
        (D(2020, 3, 1), 155, 104),
        (D(2020, 3, 2), 10, 11),
    ]
    got = rows(subway.turnstile_vs_cases_of(cases.case_series_of(case_rows), by_borough, daily))
    assert got == [
        (D(2020, 3, 1), "Bk", 1, 2, 150, 100),
        (D(2020, 3, 1), "Total", 6, 8, 155, 104),
        (D(2020, 3, 2), "SI", 1, 1, 10, 11),
        (D(2020, 3, 2), "Total", 9, 17, 10, 11),
    ]


def test_calendar_key_matches_twice_without_year(turnstile_rows, ridership_rows):
    daily = subway.turnstile_daily_of(subway.turnstile_by_borough_of(turnstile_rows))
    rail = subway.agency_ridership_of(ridership_rows)
    got = rows(subway.turnstile_vs_ridership_of(daily, rail, 2019, "baseline"))
    assert got == [
        (D(2019, 1, 1), 30, 31, 400),
        (D(2019, 3, 3), 40, 41, 800),
        (D(2019, 12, 31), 60, 61, 400),
    ]


def test_ridership_ratio_rounding_and_zero_baseline(ridership_rows, case_rows):
    rail = subway.agency_ridership_of(ridership_rows)
    got = rows(subway.ridership_change_vs_cases_of(rail, cases.case_series_of(case_rows)))
    assert got == [(D(2020, 3, 1), 100, 800, 700, 0.12, 6, 8), (D(2020, 3, 2), 10, 400, 390, 0.03, 9, 17)]
    lone = rows(rail.filter("date >= '2020-03-03'").select("date", "current", "baseline"))
    assert lone == [(D(2020, 3, 3), None, 400), (D(2020, 3, 4), 5, 0)]
    series = cases.case_series_of(case_rows)
    shifted = series.selectExpr("date_add(date, 3) as date", *[c for c in series.columns if c != "date"])
    out = {r.date: (r.difference, r.ratio) for r in subway.ridership_change_vs_cases_of(rail, shifted).collect()}
    assert out[D(2020, 3, 3)] == (None, None)
    assert out[D(2020, 3, 4)] == (-5, None)


def test_bicycle_sites_compare_as_text_and_repeat_listings(spark, case_rows):
    counts = spark.createDataFrame(
        [
            (5, "03/01/2020 12:00:00 AM", "10"),
            (7, "03/01/2020 12:15:00 AM", "10"),
            (None, "03/01/2020 12:30:00 AM", "10"),
            (3, "03/01/2020 12:00:00 AM", "9"),
            (8, "03/01/2020 12:00:00 AM", "77"),
            (4, "03/03/2019 12:00:00 AM", "10"),
            (6, "03/02/2020 12:00:00 AM", "9"),
            (9, "03/04/2018 12:00:00 AM", "10"),
        ],
        "counts long, date string, site string",
    )
    counters = spark.createDataFrame([("North Bridge", "10"), ("River Path", "9")], "name string, site string")
    by_site = bicycles.bicycle_by_site_of(counts, counters)
    assert rows(by_site) == [
        (D(2019, 3, 3), "10", "North Bridge", 4),
        (D(2020, 3, 1), "10", "North Bridge", 12),
        (D(2020, 3, 1), "9", "River Path", 3),
        (D(2020, 3, 2), "9", "River Path", 6),
    ]
    yoy = bicycles.bicycle_year_over_year_of(by_site)
    assert rows(yoy) == [(D(2020, 3, 1), 15, 4)]
    monthly = bicycles.bicycle_monthly_vs_cases_of(yoy, cases.case_series_of(case_rows))
    assert rows(monthly) == [("2020-03", 15.0, 4.0, 7.5)]
    twice = counters.unionByName(counters.filter("site = '9'"))
    assert rows(bicycles.bicycle_by_site_of(counts, twice)).count((D(2020, 3, 1), "9", "River Path", 3)) == 2


def test_trip_daily_stats_and_bands(trip_rows, case_rows):
    durations = trips.trip_durations_of(trip_rows)
    assert durations.count() == 12
    daily = trips.trips_daily_of(durations)
    assert rows(daily) == [
        (D(2019, 3, 3), 2, 300.5),
        (D(2020, 2, 29), 1, 100.0),
        (D(2020, 3, 1), 8, 562.12),
        (D(2020, 3, 2), 1, 100.0),
    ]
    assert rows(trips.trips_year_over_year_of(daily)) == [(D(2020, 3, 1), 8, 562.12, 2, 300.5)]
    coded = rows(trips.trip_duration_bands_of(durations, CODED_DURATION_BANDS))
    assert [r for r in coded if r[0] != D(2020, 2, 29)] == [
        (D(2019, 3, 3), "range_1", 1, 2, 0.5),
        (D(2019, 3, 3), "range_2", 1, 2, 0.5),
        (D(2020, 3, 1), "range_1", 2, 8, 0.25),
        (D(2020, 3, 1), "range_2", 2, 8, 0.25),
        (D(2020, 3, 1), "range_3", 1, 8, 0.12),
        (D(2020, 3, 1), "range_4", 2, 8, 0.25),
        (D(2020, 3, 1), "range_5", 1, 8, 0.12),
        (D(2020, 3, 2), "range_1", 1, 1, 1.0),
    ]
    disjoint = {(r[0], r[1]): r[2:] for r in trips.trip_duration_bands_of(durations, DISJOINT_DURATION_BANDS).collect()}
    assert disjoint[(D(2020, 3, 1), "range_4")] == (1, 8, 0.12)
    assert rows(trips.trips_vs_cases_of(daily, cases.case_series_of(case_rows))) == [
        (D(2020, 2, 29), 1, 100.0, 2, 2),
        (D(2020, 3, 1), 8, 562.12, 6, 8),
        (D(2020, 3, 2), 1, 100.0, 9, 17),
    ]


def test_alignment_against_brute_force(spark):
    days = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(0, 731, 1)]
    daily = spark.createDataFrame([(d, i, float(i)) for i, d in enumerate(days)], "date date, trips long, avg_duration double")
    key = {d: (d.isocalendar()[1], d.isocalendar()[2]) for d in days}
    base = [d for d in days if d.year == 2024]
    loose_want = sorted(
        (c, key[c], b) for c in days if c.year == 2025 for b in base if key[b] == key[c]
    )
    strict_want = [(c, k, b) for c, k, b in loose_want if b.isocalendar()[0] == c.isocalendar()[0] - 1]

    def got(strict):
        out = trips.trips_year_over_year_of(daily, 2025, 2024, strict=strict).collect()
        return sorted((r.date, key[r.date], days[r.baseline_trips]) for r in out)

    loose, strict = got(False), got(True)
    assert loose == loose_want
    assert strict == strict_want
    assert len({c for c, _, _ in strict}) == len(strict)
    assert len(loose) > len(strict)
