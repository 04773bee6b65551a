"""Running a streaming aggregate to a replayable changelog and reading its current state.

A streaming aggregate in ``update`` mode emits, per micro-batch, the keys
whose values changed. ``foreachBatch`` writes those rows to a folder named by
the batch id, replacing it when Spark replays a batch after a failure, so the
changelog is exactly-once. The current result is the row of each key from
its latest batch. Once many batches have come, their result is stored as a
table of its own, and only later batches are read beside it. Offsets and operator
state live in the checkpoint folder, so a stopped stream resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.sources.storage import VERSIONS_SCHEMA, append_log, current_version
from urbanmove.sources.workspace import is_file

BATCH_BYTES = 16 << 30
"""Size of the files that one micro-batch reads; a larger file is a batch of its own."""
COMPACT_AFTER = 20
"""Batches in the changelog after which their result is stored."""


def stream_table(spark: SparkSession, table_path: str, schema, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A file stream over a table's files, as many per micro-batch as fit ``batch_bytes``.

    ``table_path`` may be a folder of Parquet files or a single Parquet file;
    for a file, its folder is streamed with a filter on the file name.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if is_file(spark, table_path):
        folder, name = table_path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(table_path)


def run_to_changelog(updates: DataFrame, root: str, query_name: str) -> None:
    """Run a streaming aggregate over all available input, writing changed rows per batch."""
    changes = f"{root}/changes"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    query = (
        updates.writeStream.queryName(query_name)
        .outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_state(spark: SparkSession, root: str, keys, values, schema) -> DataFrame:
    """Each key's values from the latest batch that changed it."""
    changes = spark.read.schema(schema).parquet(f"{root}/changes")
    stored = current_version(spark, f"{root}/state")
    if stored is not None:
        state = spark.read.schema(schema).parquet(f"{root}/state/v={stored}").withColumn("batch_id", F.lit(stored))
        changes = changes.filter(F.col("batch_id") > stored).unionByName(state)
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def compact_changes(spark: SparkSession, root: str, keys, values, schema, after: int = COMPACT_AFTER) -> None:
    """Store the current state if ``after`` batches or more have come since it was last stored.

    Call it only when no stream writes to the changelog. A stop before the
    log row is written leaves the earlier state in use.
    """
    stored = current_version(spark, f"{root}/state")
    changes = spark.read.schema(schema).parquet(f"{root}/changes").filter(F.col("batch_id") > (-1 if stored is None else stored))
    last, batches = changes.agg(F.max("batch_id"), F.count_distinct("batch_id")).first()
    if batches and batches >= after:
        folder = f"{root}/state/v={last}"
        current_state(spark, root, keys, values, schema).write.mode("overwrite").parquet(folder)
        append_log(spark, f"{root}/state/_versions", [(last, spark.read.parquet(folder).count())], VERSIONS_SCHEMA)
