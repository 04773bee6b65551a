"""Committed writes for jobs that must survive stops and re-runs.

Three patterns, all built on Parquet folders in the shared workspace and on
Spark's own job commit (a folder's files appear only when its write job
commits):

* **commit log** - a Parquet folder of small rows appended after a unit of
  work is written. A unit is done exactly when its row is there, so a
  restart redoes only units without a row.
* **partition replace** - dynamic partition overwrite: rewriting a unit
  replaces only its own partitions, so redoing a unit never doubles it.
* **versioned table** - a keyed table rewritten to a new version folder on
  each merge; the version becomes current when its commit row is appended.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from urbanmove.sources.workspace import path_exists


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a commit log, or an empty frame when nothing was committed yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def append_log(spark: SparkSession, path: str, rows: list[tuple], schema: T.StructType) -> None:
    """Append commit rows (a handful of small values) to a commit log."""
    values = F.array(*[F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows])
    # Built from literals, the rows need no Python worker.
    spark.range(1, numPartitions=1).select(F.inline(values)).write.mode("append").parquet(path)


OPEN_FILES = 64
OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"


BATCH_BYTES = 4 << 20
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def _setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def unsorted_writes(spark: SparkSession):
    """Let each task write up to ``OPEN_FILES`` partitions side by side, instead of holding all its rows to sort them by partition."""
    return _setting(spark, OPEN_FILES_KEY, OPEN_FILES)


def small_batches(spark: SparkSession):
    """Let jobs that run meanwhile hand at most ``BATCH_BYTES`` to a Python worker at once, however long the texts of the rows are."""
    return _setting(spark, BATCH_BYTES_KEY, BATCH_BYTES)


def replace_partitions(df: DataFrame, path: str, partition_by, rows_per_file: int = 0) -> None:
    """Write ``df`` replacing exactly the partitions it holds, leaving the others; ``rows_per_file`` cuts larger files."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", rows_per_file)
    with unsorted_writes(df.sparkSession):
        writer.partitionBy(*partition_by).parquet(path)


VERSIONS_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("rows", T.LongType())])


def current_version(spark: SparkSession, root: str) -> int | None:
    log = read_log(spark, f"{root}/_versions", VERSIONS_SCHEMA)
    latest = log.agg(F.max("version")).first()[0]
    return None if latest is None else int(latest)


def read_versioned(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """The current version of a versioned table, or None before the first merge."""
    v = current_version(spark, root)
    if v is None:
        return None
    return spark.read.schema(schema).parquet(f"{root}/v={v}")


def merge_versioned(spark: SparkSession, root: str, delivered: DataFrame, keys, schema: T.StructType) -> DataFrame:
    """Upsert ``delivered`` into a keyed table: its keys replace stored rows, new keys are added.

    The merged table is written as the next version and committed by one log
    row; a stop before the commit leaves the previous version current, and
    merging the same delivery again gives the same table.
    """
    delivered = delivered.select(*[f.name for f in schema.fields])
    stored = read_versioned(spark, root, schema)
    merged = delivered if stored is None else stored.join(delivered.select(*keys), list(keys), "left_anti").unionByName(delivered)
    version = (current_version(spark, root) or 0) + 1
    target = f"{root}/v={version}"
    merged.write.mode("overwrite").parquet(target)
    written = spark.read.schema(schema).parquet(target)
    append_log(spark, f"{root}/_versions", [(version, written.count())], VERSIONS_SCHEMA)
    return written


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def write_once(spark: SparkSession, path: str, write) -> None:
    """Run ``write(path)`` unless an earlier write to ``path`` already committed.

    Results derived from immutable inputs are written once; a re-run reads
    the committed files instead of replacing them under readers that still
    hold the earlier result.
    """
    if not is_committed(spark, path):
        write(path)
