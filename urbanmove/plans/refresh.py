"""Keep all loaded tables and reports up to date as source data is delivered.

Results form a dependency graph: loaded tables and first reports read raw
tables, later reports read earlier ones. Each result is logged with a
fingerprint of what it read and one of what it holds. After a delivery, a
result is renewed only if a fingerprint of its inputs has changed, so new trips
don't touch the subway reports, and a renewed report that came out the same
doesn't touch those behind it.

Everything is stored before it is logged, in a folder named by its
fingerprint. After a stop, the next run finds what is logged and redoes the rest
in the same folders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanmove.plans import ingest
from urbanmove.plans.reports import ReportOptions, ReportStep, report_steps
from urbanmove.sources import storage, tables
from urbanmove.sources.workspace import checkpoint_root, path_exists

DELIVERED = T.StructType([T.StructField("table", T.StringType()), T.StructField("content", T.StringType())])
RENEWED = T.StructType(
    [
        T.StructField("step", T.LongType()),
        T.StructField("result", T.StringType()),
        T.StructField("inputs", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def content_of(df: DataFrame) -> tuple[int, str]:
    """Row count and a fingerprint of the rows, whatever their order."""
    row = F.struct(*[F.xxhash64(F.lit(i), F.col(name), F.col(name).isNull()) for i, name in enumerate(df.columns)])
    one, two = (F.xxhash64(F.lit(seed), row) for seed in (1, 2))
    rows, total, mixed = df.agg(F.count(F.lit(1)), F.sum(one.cast("decimal(38,0)")), F.bit_xor(two)).first()
    return rows, hashlib.sha1(f"{rows} {total} {mixed}".encode()).hexdigest()


def loading_steps(spark: SparkSession, root: str) -> list[ReportStep]:
    """The typed tables. Trips and readings are stored by their own loads, which only read what is new."""

    def whole(name: str, table: str, build: Callable[[DataFrame], DataFrame]) -> ReportStep:
        return ReportStep(name, {table: None}, [], build)

    return [
        whole("load_case_counts", "case_counts", ingest.loaded_cases_of),
        whole("load_ridership", "transit_ridership", ingest.loaded_ridership_of),
        whole("load_turnstile", "turnstile_counts", ingest.loaded_turnstile_of),
        whole("load_bike_counts_incremental", "bike_counts", lambda raw: ingest.load_bike_counts_into(spark, raw, f"{root}/readings")),
        whole("load_trip_files", "bike_trips", lambda raw: ingest.load_trip_files_into(spark, raw, f"{root}/trips")),
    ]


STORED_BY_THEIR_LOAD = {"load_bike_counts_incremental", "load_trip_files"}


def accept_delivery(spark: SparkSession, delivery_dir: str, root: str) -> None:
    """Add the delivered rows of each raw table to the stored ones, unless the same delivery is there already."""
    known = {tuple(r) for r in storage.read_log(spark, f"{root}/_delivered", DELIVERED).collect()}
    for name in tables.TABLES:
        if path_exists(spark, tables.find_table(spark, delivery_dir, name)):
            rows = tables.read_table(spark, delivery_dir, name)
            count, content = content_of(rows)
            if count and (name, content) not in known:
                rows.write.mode("overwrite").parquet(f"{root}/delivered/{name}/{content}")
                storage.append_log(spark, f"{root}/_delivered", [(name, content)], DELIVERED)


def refresh_results(
    spark: SparkSession, delivery_dir: str, root: str, options: ReportOptions = ReportOptions(), stop_after: int | None = None
) -> DataFrame:
    """Take in a delivery (a folder with any of the raw tables) and renew what depends on it; one row per result.

    ``root`` keeps everything delivered and every result. ``stop_after`` ends the
    run after that many renewed results. A monthly trip file must arrive whole,
    and later readings need higher ids.
    """
    checkpoint_root(spark)
    accept_delivery(spark, delivery_dir, root)
    delivered: dict[str, list[str]] = {name: [] for name in tables.TABLES}
    for row in storage.read_log(spark, f"{root}/_delivered", DELIVERED).collect():  # a row for each table and delivery
        delivered[row.table].append(row.content)
    log = sorted(storage.read_log(spark, f"{root}/_renewed", RENEWED).collect())
    current = {row.result: row for row in log}

    def raw(name: str, columns: list[str] | None) -> DataFrame:
        schema, folders = tables.TABLES[name], [f"{root}/delivered/{name}/{content}" for content in sorted(delivered[name])]
        df = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
        return df.select(*(columns or df.columns))

    def folder(row) -> str:
        return f"{root}/results/{row.result}/{row.inputs}"

    renewed = 0
    for step in [*loading_steps(spark, root), *report_steps(options)]:
        read = [f"{name} {sorted(delivered[name])}" for name in step.tables] + [current[name].content for name in step.reports]
        inputs = hashlib.sha1("\n".join([repr(options), *read]).encode()).hexdigest()
        if step.name in current and current[step.name].inputs == inputs:
            continue
        if renewed == stop_after:
            break
        row = T.Row(*RENEWED.fieldNames())(len(log), step.name, inputs, inputs, 0)
        result = step.build(*[raw(*table) for table in step.tables.items()], *[spark.read.parquet(folder(current[name])) for name in step.reports])
        if step.name in STORED_BY_THEIR_LOAD:
            rows, content = result.count(), inputs
        else:
            result.write.mode("overwrite").parquet(folder(row))
            rows, content = content_of(spark.read.parquet(folder(row)))
        row = T.Row(*RENEWED.fieldNames())(len(log), step.name, inputs, content, rows)
        storage.append_log(spark, f"{root}/_renewed", [tuple(row)], RENEWED)
        log.append(row)
        current[step.name] = row
        renewed += 1
    return spark.createDataFrame([(row.result, row.rows) for row in current.values()], "result string, rows long")
