"""Grouped measures: per-measure sums, means, bands, shares and correlations.

All of them are single ``groupBy().agg()`` calls, so Spark runs a partial
aggregate before the shuffle (map-side combine) and a final one after; a hot
key sends one partial row per task across the network, not its raw rows.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanmove.functions import round2


def sum_measures(df: DataFrame, keys, measures) -> DataFrame:
    """Sum each measure over its own valid (non-null) rows.

    A row with a missing value in one measure still adds its other measures.
    A group is kept only when every measure has at least one valid value;
    dropping nulls before the aggregate would be wrong.
    """
    out = df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
    return out.dropna(subset=list(measures))


def mean_by(df: DataFrame, keys, values: dict[str, str], count_name: str | None = None) -> DataFrame:
    """Integer sum over row count, rounded like Python's ``round(x, 2)``.

    ``values`` maps each source column to its output name. The denominator
    is the number of rows in the group.
    """
    aggs = [round2(F.sum(src) / F.count(F.lit(1))).alias(out) for src, out in values.items()]
    if count_name:
        aggs.insert(0, F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


# Trip duration bands in seconds as (label, low, high): low < d <= high, except
# that the first band also includes its low end (0) and an open high is None.
# These are the default (coded) bands; range_4 overlaps range_3.
CODED_DURATION_BANDS = [
    ("range_1", 0, 300),
    ("range_2", 300, 600),
    ("range_3", 600, 900),
    ("range_4", 600, 1200),
    ("range_5", 1200, None),
]
# The same bands made disjoint: range_4 starts at 900.
DISJOINT_DURATION_BANDS = [
    ("range_1", 0, 300),
    ("range_2", 300, 600),
    ("range_3", 600, 900),
    ("range_4", 900, 1200),
    ("range_5", 1200, None),
]


def parse_bands(text: str) -> list[tuple[str, int, int | None]]:
    """Bands written as ``0-300,300-600,600-``, labelled ``range_1`` and so on; the last may be open."""
    edges = [band.partition("-")[::2] for band in text.split(",")]
    return [(f"range_{i}", int(low), int(high) if high.strip() else None) for i, (low, high) in enumerate(edges, 1)]


def band_predicate(value, low, high, closed_low: bool):
    v = F.col(value)
    cond = (v >= low) if closed_low else (v > low)
    if high is not None:
        cond = cond & (v <= high)
    return cond


def band_counts(df: DataFrame, keys, value: str, bands, total_name: str = "day_trips") -> DataFrame:
    """Rows per group and labelled range, beside the group's total and share.

    One aggregate computes the group total and one ``count_if`` per band in a
    single pass; ``inline`` then turns the band counts into rows. Ranges may
    overlap. A band with no row gives no output row. The share's denominator
    is every row of the group, including rows in no band.
    """
    aggs = [F.count(F.lit(1)).alias(total_name)]
    labels = []
    for i, (label, low, high) in enumerate(bands):
        aggs.append(F.count_if(band_predicate(value, low, high, closed_low=(i == 0))).alias(f"__b{i}"))
        labels.append(label)
    per_group = df.groupBy(*keys).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(lbl).alias("band"), F.col(f"__b{i}").alias("trips")) for i, lbl in enumerate(labels)])
    long = per_group.select(*keys, total_name, F.inline(rows))
    return long.filter(F.col("trips") > 0).select(
        *keys, "band", "trips", total_name, round2(F.col("trips") / F.col(total_name)).alias("share")
    )


def many_band_counts(df: DataFrame, keys, value: str, bands, total_name: str = "day_trips") -> DataFrame:
    """:func:`band_counts` for very many bands.

    Values are counted once between neighbouring band borders. A running sum
    over these counts tells how many values lie up to each border, and a band's
    count is the difference of two such sums.
    """
    # Counting downwards from above makes a band closed at its high end, as Bucketizer closes the low end.
    edges = [(math.nextafter(low, -math.inf) if i == 0 else low, math.inf if high is None else high) for i, (_, low, high) in enumerate(bands)]
    borders = sorted({-float(x) for edge in edges for x in edge if x != math.inf})
    place = {-x: i + 1.0 for i, x in enumerate(borders)} | {math.inf: 0.0}
    bucketizer = Bucketizer(splits=[-math.inf, *borders, math.inf], inputCol="__down", outputCol="__place", handleInvalid="keep")
    rows = df.select(*keys, (-F.col(value).cast("double")).alias("__down"))
    placed = bucketizer.transform(rows.where("__down is not null")).unionByName(rows.where("__down is null").withColumn("__place", F.lit(len(borders) + 1.0)))
    counts = placed.groupBy(*keys, "__place").agg(F.count(F.lit(1)).alias("__n"))
    totals = counts.groupBy(*keys).agg(F.sum("__n").alias(total_name))
    ends = [(label, place[float(edge[side])], sign) for (label, *_), edge in zip(bands, edges) for side, sign in ((0, 1), (1, -1))]
    ends = F.array(*[F.struct(F.lit(label).alias("band"), F.lit(at).alias("__place"), F.lit(sign).alias("__sign")) for label, at, sign in ends])
    asked = totals.select(*keys, total_name, F.inline(ends))
    before = F.sum("__n").over(Window.partitionBy(*keys).orderBy("__place").rangeBetween(Window.unboundedPreceding, -1))
    both = counts.unionByName(asked, allowMissingColumns=True).withColumn("__before", F.coalesce(before, F.lit(0)))
    found = both.where("band is not null").groupBy(*keys, "band").agg(F.sum(F.col("__sign") * F.col("__before")).alias("trips"), F.first(total_name).alias(total_name))
    return found.where("trips > 0").select(*keys, "band", "trips", total_name, round2(F.col("trips") / F.col(total_name)).alias("share"))


def pearson(x: str, y: str, min_rows: int = 3):
    """Pearson correlation as an aggregate column, null when it is undefined.

    Null when fewer than ``min_rows`` pairs or when either side has zero
    variance (where Spark's ``corr`` would give NaN).
    """
    n = F.count(F.lit(1))
    defined = (n >= min_rows) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0)
    return F.when(defined, F.corr(x, y))


def sum_by(df: DataFrame, keys, value: str, name: str | None = None) -> DataFrame:
    """Sum one value by one key or several."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name or value))


def count_by(df: DataFrame, keys, name: str = "rows") -> DataFrame:
    """Rows per key (rows, not distinct values)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def roll_up(df: DataFrame, keys, measures) -> DataFrame:
    """Re-aggregate a result to a coarser grain by summing its measures."""
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def with_total_rows(df: DataFrame, keys, area: str, measures, total_label: str = "Total") -> DataFrame:
    """Detail rows per (keys, area) plus one ``total_label`` row per key, in one aggregate.

    ``rollup`` computes both grouping levels from one scan and one shuffle;
    the grand-total level is dropped.
    """
    grouped = df.rollup(*keys, area).agg(*[F.sum(m).alias(m) for m in measures], F.grouping_id().alias("__level"))
    # Level 0 is (keys, area), level 1 is (keys); coarser levels are dropped.
    detail_or_key_total = grouped.filter(F.col("__level") <= 1)
    label = F.when(F.col("__level") == 1, F.lit(total_label)).otherwise(F.col(area))
    return detail_or_key_total.select(*keys, label.alias(area), *measures)


def share_of_total(df: DataFrame, keys, predicate, count_name: str = "rows", share_name: str = "share") -> DataFrame:
    """Rows per group, rows matching ``predicate`` and their share of all rows, rounded to 2 places."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.count_if(predicate).alias("matching"),
        round2(F.count_if(predicate) / F.count(F.lit(1))).alias(share_name),
    )
