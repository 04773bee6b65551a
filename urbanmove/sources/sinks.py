"""Text and table sinks.

Sorting happens only here, at the sink: ``orderBy`` range-partitions the
rows, so a sorted write is spread over many tasks and never funnels through
one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _field(name: str) -> Column:
    text = F.col(name).cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    text = F.when((F.typeof(F.col(name)) == "double") & text.contains("E"), F.coalesce(plain, text)).otherwise(text)
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[",\\n\\r]'), quoted).otherwise(text), F.lit(""))


def render_row(*columns: str) -> Column:
    """One comma-joined text value of the given columns.

    Numbers print as Spark casts them to text (``1081.0`` for doubles), but without exponents, and a
    field holding a comma, quote or line break is quoted, so the line re-reads
    as CSV. Nulls print as empty fields.
    """
    return F.concat_ws(",", *[_field(c) for c in columns])


def render_lines(df: DataFrame, columns=None) -> DataFrame:
    """One comma-joined text line per row (``value`` column, see :func:`render_row`)."""
    return df.select(render_row(*(columns or df.columns)).alias("value"))


def write_delimited(df: DataFrame, path: str, order_by=None, mode: str = "overwrite") -> None:
    """Headerless comma-separated rows, sorted by ``order_by`` when given."""
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode(mode).csv(
        path, escape='"', header=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def write_formatted(df: DataFrame, pattern: str, columns, path: str, mode: str = "overwrite") -> None:
    """One printf-formatted line per row."""
    df.select(F.format_string(pattern, *[F.col(c) for c in columns]).alias("value")).write.mode(mode).text(path)


def write_lines(df: DataFrame, path: str, order_by=None, mode: str = "overwrite") -> None:
    """Comma-joined lines (see :func:`render_lines`), sorted by ``order_by``."""
    out = df.orderBy(*order_by) if order_by else df
    render_lines(out).write.mode(mode).text(path)


def read_lines(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Rows that :func:`write_lines` wrote, their fields typed by position from ``layout`` (``date date, trips long``).

    Empty fields are null. A line that doesn't fit the layout stops the job.
    """
    return spark.read.schema(layout).csv(path, escape='"', multiLine=True, mode="FAILFAST")


def numbered_lines(df: DataFrame, order_by: list[Column]) -> DataFrame:
    """The rows as comma-joined lines with their number, from 1, in the order of ``order_by``.

    Equal rows are counted first. Lines are then numbered within each value of
    the first key, after the lines of all smaller values, so no task sorts the whole table.
    """
    keys = [key.alias(f"k{i}") for i, key in enumerate(order_by)]
    lines = df.select(F.struct(*keys).alias("key"), render_row(*df.columns).alias("line")).groupBy("key", "line").count()
    parts = lines.groupBy(F.col("key.k0").alias("part")).agg(F.sum("count").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    parts = parts.select("part", before.alias("before"))
    last = F.col("before") + F.sum("count").over(Window.partitionBy("key.k0").orderBy("key", "line"))
    placed = lines.join(parts, F.col("key.k0").eqNullSafe(F.col("part"))).withColumn("last", last)
    return placed.select(F.explode(F.sequence(F.col("last") - F.col("count") + 1, "last")).alias("line_no"), "line")
