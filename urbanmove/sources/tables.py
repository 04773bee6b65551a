"""Readers for the six raw tables.

A table is read from ``<data_dir>/<name>.parquet`` (or ``<name>.csv``, or a
folder of part files under either name). Only declared columns are selected,
so Catalyst prunes the scan to what a job actually uses; a missing required
column fails loudly instead of being read as null.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.sources.schemas import OTHER_NETWORKS, TABLES
from urbanmove.sources.workspace import path_exists


class MissingColumnError(ValueError):
    """A raw table lacks a column that the job needs."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def find_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path of a raw table: its Parquet file or folder if there is one, else its CSV file or folder."""
    path = table_path(data_dir, name)
    csv = table_path(data_dir, name, "csv")
    return csv if not path_exists(spark, path) and path_exists(spark, csv) else path


def check_columns(df: DataFrame, name: str, required) -> None:
    have = set(df.columns)
    missing = [c for c in required if c not in have]
    if missing:
        raise MissingColumnError(f"table {name!r} lacks required column(s) {missing}; has {sorted(have)}")


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None, fmt: str | None = None) -> DataFrame:
    """Read one raw table with its declared columns cast to their declared types.

    ``columns`` narrows the read to the fields a job needs; by default all
    declared columns are returned. Extra source columns are ignored. Without
    ``fmt`` the table is read as Parquet if it is there, else as CSV.
    """
    schema = (TABLES | OTHER_NETWORKS)[name]
    wanted = list(columns) if columns is not None else [f.name for f in schema.fields]
    path = table_path(data_dir, name, fmt) if fmt else find_table(spark, data_dir, name)
    fmt = fmt or path.rsplit(".", 1)[1]
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        # Read every field as text and cast by name: a partial schema would be
        # applied by position and silently read the wrong column.
        df = spark.read.csv(path, header=True, escape='"')
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    check_columns(df, name, wanted)
    types = {f.name: f.dataType for f in schema.fields}
    out = []
    for c in wanted:
        col = F.col(c)
        if df.schema[c].dataType != types[c]:
            col = col.cast(types[c])
        out.append(col.alias(c))
    return df.select(*out)


def case_counts(spark, data_dir, columns=None):
    return read_table(spark, data_dir, "case_counts", columns)


def transit_ridership(spark, data_dir, columns=None):
    return read_table(spark, data_dir, "transit_ridership", columns)


def turnstile_counts(spark, data_dir, columns=None):
    return read_table(spark, data_dir, "turnstile_counts", columns)


def bike_counters(spark, data_dir, columns=None):
    return read_table(spark, data_dir, "bike_counters", columns)


def bike_counts(spark, data_dir, columns=None):
    return read_table(spark, data_dir, "bike_counts", columns)


def bike_trips(spark, data_dir, columns=None):
    return read_table(spark, data_dir, "bike_trips", columns)


def sql_over_view(spark: SparkSession, df: DataFrame, name: str, query: str) -> DataFrame:
    """Register ``df`` as a temporary view and run a SQL query over it."""
    df.createOrReplaceTempView(name)
    return spark.sql(query)
