"""Running totals and trailing means over daily series.

Both operators first reduce the input to one row per (partition, order key)
with an ordinary partial/final aggregate, run the window over that reduced
table and join the result back. The window therefore sorts at most one row
per day and key, whatever the number of raw rows per day, and a hot key can
no longer pile its raw rows into one window task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanmove.sources.workspace import checkpoint_root


def _null_safe_on(left: DataFrame, right: DataFrame, keys) -> "F.Column":
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def running_total(df: DataFrame, order_by: str, values: dict[str, str], partition_by=()) -> DataFrame:
    """Add ``SUM(v) OVER (PARTITION BY p ORDER BY o RANGE UNBOUNDED PRECEDING)``.

    ``values`` maps each source column to the name of its running total.
    Rows sharing an order value share one total that includes all of them;
    nulls add nothing. Every input row is kept, repeats included.
    """
    keys = [*partition_by, order_by]
    per_key = df.groupBy(*keys).agg(*[F.sum(src).alias(f"__sum_{i}") for i, src in enumerate(values)])
    w = Window.partitionBy(*partition_by).orderBy(order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_key.select(
        *keys, *[F.sum(f"__sum_{i}").over(w).alias(out) for i, out in enumerate(values.values())]
    )
    r = totals.alias("__r")
    joined = df.alias("__l").join(r, _null_safe_on(df.alias("__l"), r, keys), "inner")
    return joined.select("__l.*", *[F.col(f"__r.{out}") for out in values.values()])


def prefix_sums(series: DataFrame, order_by: str, values: dict[str, str], next_name: str | None = None) -> DataFrame:
    """Running totals over a series with one row per order value, too long for one task.

    The series is cut into ranges of its order. Each range has its own running
    totals, which are raised by the totals of the ranges before it; only these
    (one row per range) meet in one task. ``next_name`` adds the next order value.
    """
    checkpoint_root(series.sparkSession)
    # The ranges are stored, as their borders may differ when they are computed again.
    ranges = series.repartitionByRange(order_by).withColumn("__range", F.spark_partition_id()).checkpoint()
    by_range, inside = Window.orderBy("__range"), Window.partitionBy("__range").orderBy(order_by)
    earlier = by_range.rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("__range").agg(*[F.sum(v).alias(f"__{v}") for v in values], F.min(order_by).alias("__first"))
    totals = totals.select(
        F.col("__range").alias("__of"), *[F.sum(f"__{v}").over(earlier).alias(f"__{v}") for v in values], F.lead("__first").over(by_range).alias("__next")
    )
    own = {out: F.sum(v).over(inside) for v, out in values.items()}
    following = {next_name: F.lead(order_by).over(inside)} if next_name else {}
    placed = ranges.select("*", *[c.alias(f"__own_{out}") for out, c in {**own, **following}.items()]).join(totals, F.col("__range") == F.col("__of"))
    added = {out: F.coalesce(F.col(f"__own_{out}") + F.col(f"__{v}"), f"__own_{out}", f"__{v}").alias(out) for v, out in values.items()}
    if next_name:
        added[next_name] = F.coalesce(f"__own_{next_name}", "__next").alias(next_name)
    return placed.select(*series.columns, *added.values())


def long_running_total(df: DataFrame, order_by: str, values: dict[str, str]) -> DataFrame:
    """:func:`running_total` without partitions, for so many order values that no task may hold them all."""
    per_key = df.groupBy(order_by).agg(*[F.sum(v).alias(v) for v in values])
    totals = prefix_sums(per_key, order_by, values).select(F.col(order_by).alias("__order"), *values.values())
    return df.join(totals, F.col(order_by).eqNullSafe(F.col("__order"))).drop("__order")


def trailing_mean(
    df: DataFrame,
    date_col: str,
    value: str,
    days: int = 7,
    partition_by=(),
    mean_name: str = "avg_7day",
    count_name: str = "days_in_window",
) -> DataFrame:
    """Mean of ``value`` over the dates from ``date - (days-1)`` to ``date``.

    ``df`` must hold one row per (partition, date). Absent dates are not
    zeros; null values are skipped and the mean is null when all are null.
    ``count_name`` counts the dates present in the window.
    """
    day_no = F.unix_date(F.col(date_col))
    w = Window.partitionBy(*partition_by).orderBy(day_no).rangeBetween(-(days - 1), 0)
    return df.withColumn(count_name, F.count(F.lit(1)).over(w)).withColumn(mean_name, F.avg(value).over(w))
