"""Joins between series: by period, by calendar key, and dimension lookups.

Join strategy is left to Spark. Every join here meets two inputs that have
already been aggregated (to days, months or site-days), and adaptive query
execution turns a sort-merge join into a broadcast join at run time when the
measured size of a side is under ``spark.sql.autoBroadcastJoinThreshold``;
nothing is broadcast on a guess.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanmove.functions import iso_week, iso_week_year, iso_weekday
from urbanmove.sources.workspace import checkpoint_root


def with_calendar_key(df: DataFrame, date_col: str = "date", strict: bool = False, year_shift: int = 0) -> DataFrame:
    """Add the (ISO week, ISO weekday) key, and the ISO week-based year when strict."""
    d = F.col(date_col)
    out = df.withColumn("__week", iso_week(d)).withColumn("__weekday", iso_weekday(d))
    if strict:
        out = out.withColumn("__week_year", iso_week_year(d) + F.lit(year_shift))
    return out


def align_by_iso_weekday(
    current: DataFrame,
    base: DataFrame,
    date_col: str = "date",
    base_date_col: str = "base_date",
    strict: bool = False,
    year_gap: int = 1,
    extra_keys=(),
) -> DataFrame:
    """Inner-join two dated series on ISO week number and ISO weekday.

    With ``strict=False`` the key has no year, so one day can meet two base
    days (2019-01-01 and 2019-12-31 are both week 1, Tuesday). With
    ``strict=True`` the base day's ISO week-based year must be exactly
    ``year_gap`` less, giving at most one partner. Do not replace this with
    ``date - 364``, which drifts after a 53-week year.

    The base date is ``base_date_col``; other columns of ``base`` must not clash
    with those of ``current`` apart from ``extra_keys`` (e.g. a site), which
    join as well.
    """
    keys = ["__week", "__weekday", *(["__week_year"] if strict else []), *extra_keys]
    left = with_calendar_key(current, date_col, strict)
    right = with_calendar_key(base, base_date_col, strict, year_shift=year_gap)
    return left.join(right, keys, "inner").drop("__week", "__weekday", "__week_year")


def join_on_period(left: DataFrame, right: DataFrame, key) -> DataFrame:
    """Inner equi-join of two series on a date or month key (unmatched rows vanish)."""
    return left.join(right, key, "inner")


def lookup_dimension(facts: DataFrame, dim: DataFrame, key) -> DataFrame:
    """Inner join facts to a descriptive table; a key listed twice doubles its rows."""
    return facts.join(dim, key, "inner")


def join_on_date_and_area(left: DataFrame, right: DataFrame, keys=("date", "borough")) -> DataFrame:
    """One inner join on (date, area) instead of one join per area."""
    return left.join(right, list(keys), "inner")


def combine_measures(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Put separately computed measures of the same keys side by side (inner join)."""
    return left.join(right, list(keys), "inner")


def attach_group_count(df: DataFrame, keys, name: str = "group_rows") -> DataFrame:
    """Add each row's group size as a denominator.

    The sizes come from a partial/final aggregate joined back on the keys,
    not from a window, so a hot group is never buffered in one task.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return df.join(sizes, list(keys), "inner")


LARGE_GROUPS = 1000
"""Groups that can be larger than this part of all rows, at most: few enough to send to every task."""


def join_groups(rows: DataFrame, groups: DataFrame, keys, size: str, total: int) -> DataFrame:
    """Inner join of raw rows with one row per group, in which no task gets all rows of a large group.

    ``size`` is a column of ``groups`` with the number of ``rows`` in each group, and ``total`` is at least
    the number of all rows. Fewer than ``LARGE_GROUPS`` groups can hold more than ``total / LARGE_GROUPS``
    rows. These are broadcast, so their rows stay where they are; only the rest is shuffled.
    Groups that aren't listed vanish, as do null keys.
    """
    keys = list(keys)
    is_large = F.col(size) > total / LARGE_GROUPS
    large = groups.filter(is_large)
    in_place = rows.join(F.broadcast(large), keys)
    rest = rows.join(F.broadcast(large.select(*keys)), keys, "left_anti")
    return in_place.unionByName(rest.join(groups.filter(~is_large), keys))


def reuse_once(series: DataFrame) -> DataFrame:
    """Materialise a small aggregated series before it is used twice.

    A year-over-year job filters one daily series into a current and a base
    year; Catalyst pushes each filter below the aggregate, so without this the
    raw table would be scanned once per side. The series (one row per day,
    or per site and day) is checkpointed to the shared checkpoint folder, and
    both sides read it.
    """
    checkpoint_root(series.sparkSession)
    return series.checkpoint()


MOST_REPEATED = 2_000_000
"""Hashes of repeated rows that are sent to every task, at most."""
HASHES_PER_TASK = 500_000
"""Hashes, or rows that may have copies, that one task compares, on average."""
MANY_COPIES = 50_000
"""Rows with more copies than this are counted where they are read; there can't be many different ones."""


def repeated_hashes(rows: DataFrame, total: int | None = None) -> DataFrame:
    """Hashes that occur more than once among the rows' hashes (column ``__hash``), with their number ``n``.

    They are dealt out before they are counted, to as many tasks as the rows need. Nearly all differ, so counting them
    where the rows are read would save nothing and hold the hashes of a whole input file. ``total`` is the number of rows, if known.
    """
    tasks = (rows.count() if total is None else total) // HASHES_PER_TASK + 1
    hashes = rows.select(F.xxhash64(*rows.columns).alias("__hash")).repartition(tasks, "__hash")
    return reuse_once(hashes.groupBy("__hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))


def count_copies(rows: DataFrame, name: str) -> DataFrame:
    """Distinct rows with the number of their copies, made for large tables of which few rows repeat.

    Only a hash of each row is shuffled. A row whose hash occurs once has no copy and stays where it is; the
    others are compared in all columns. With more than ``MOST_REPEATED`` hashes that repeat, all rows are.
    Rows to compare are dealt out to as many tasks as they need, so no task holds the different rows of a whole input file.
    """
    columns, total = rows.columns, rows.count()
    repeated = repeated_hashes(rows, total)
    hashes, compared, frequent = repeated.agg(F.count(F.lit(1)), F.sum("n"), F.count_if(F.col("n") > MANY_COPIES)).first()

    def compare(part: DataFrame, tasks: int = 1) -> DataFrame:
        dealt = part.repartition(tasks, "__hash") if tasks > 1 else part
        return dealt.groupBy("__hash", *columns).agg(F.count(F.lit(1)).alias(name)).drop("__hash")

    rest, parts = rows.withColumn("__hash", F.xxhash64(*columns)), []
    if hashes <= MOST_REPEATED:
        again = F.broadcast(repeated.select("__hash"))
        parts.append(rest.join(again, "__hash", "left_anti").select(*columns, F.lit(1).cast("long").alias(name)))
        rest = rest.join(again, "__hash", "left_semi")
    else:
        compared = total
    if frequent:
        often = F.broadcast(repeated.filter(F.col("n") > MANY_COPIES).select("__hash"))
        parts.append(compare(rest.join(often, "__hash", "left_semi")))
        rest = rest.join(often, "__hash", "left_anti")
    return reduce(DataFrame.unionByName, [*parts, compare(rest, (compared or 0) // HASHES_PER_TASK + 1)])
