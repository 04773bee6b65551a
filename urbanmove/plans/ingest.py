"""Loading the raw tables into typed, validated tables.

* trips: one typed table partitioned by the delivering file's month, each
  monthly file loaded exactly once, rejected rows quarantined beside it;
* turnstile: measure text validated, markers turned into nulls, unreadable
  rows quarantined;
* bicycle readings: appended batch by batch above a committed high-water id;
* cases and ridership: merged (upserted) into keyed tables, conflicting
  deliveries reported instead of loaded.

Each loader has a pure transform (``*_of``) that later jobs reuse lazily, and
a job that persists the result in the shared workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanmove.functions import (
    is_missing_marker,
    parse_count,
    parse_iso_date,
    try_parse_iso_date,
    try_parse_reading_time,
    try_parse_trip_time,
)
from urbanmove.operators.joins import count_copies
from urbanmove.sources import storage, tables
from urbanmove.sources.csv import read_csv_mixed
from urbanmove.sources.schemas import BIKE_TRIPS
from urbanmove.sources.workspace import checkpoint_root, delivery_folder, job_folder, path_exists

# ---- trips -----------------------------------------------------------------------

LOADED_TRIPS = T.StructType(
    [
        T.StructField("tripduration", T.LongType()),
        T.StructField("starttime", T.TimestampNTZType()),
        T.StructField("stoptime", T.TimestampNTZType()),
        *[f for f in BIKE_TRIPS.fields if f.name not in ("tripduration", "starttime", "stoptime")],
        T.StructField("file_month", T.StringType()),
    ]
)
TRIP_QUARANTINE = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("starttime", T.StringType()),
        T.StructField("stoptime", T.StringType()),
        T.StructField("tripduration", T.LongType()),
        T.StructField("bikeid", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)
ROWS_PER_WRITER = 2_000_000
"""Rows of a monthly file that go into one file of the trip table, at most."""
FILE_PATTERN = r"(\d{4})(\d{2})"


def file_month(source_file) -> "F.Column":
    """``yyyy-MM`` from a monthly file name such as ``tripdata_201903.csv``."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.concat_ws("-", F.regexp_extract(c, FILE_PATTERN, 1), F.regexp_extract(c, FILE_PATTERN, 2))


def _trip_checks(raw: DataFrame) -> DataFrame:
    return raw.withColumn("__start", try_parse_trip_time("starttime")).withColumn(
        "__stop", try_parse_trip_time("stoptime")
    )


def _trip_reason() -> "F.Column":
    bad_time = F.col("__start").isNull() | F.col("__stop").isNull()
    return F.when(bad_time, F.lit("bad_time")).when(F.col("tripduration") < 0, F.lit("negative_duration"))


def loaded_trips_of(raw: DataFrame) -> DataFrame:
    """The validated trip table L: distinct rows with parseable times and duration >= 0.

    Start and stop become zone-less timestamps holding the same wall-clock
    values; ``file_month`` is the month of the delivering file, so a file's
    late rows keep their own times but their file's month.
    """
    return validated_trips_of(raw.distinct())


def validated_trips_of(rows: DataFrame) -> DataFrame:
    """Typed trip rows with parseable times and duration >= 0 (no de-duplication).

    Row-wise only, so it also applies to a stream that was de-duplicated upstream.
    """
    return _typed_trips(_trip_checks(rows).filter(_trip_reason().isNull()))


def _typed_trips(checked: DataFrame) -> DataFrame:
    out = [
        F.col("__start").alias("starttime") if f.name == "starttime"
        else F.col("__stop").alias("stoptime") if f.name == "stoptime"
        else file_month("source_file").alias("file_month") if f.name == "file_month"
        else F.col(f.name)
        for f in LOADED_TRIPS.fields
    ]
    return checked.select(*out)


def trip_quarantine_of(raw: DataFrame) -> DataFrame:
    """Distinct rejected trip rows with the reason: ``bad_time`` or ``negative_duration``."""
    rejected = _trip_checks(raw).withColumn("reason", _trip_reason()).filter(F.col("reason").isNotNull())
    return rejected.distinct().select(*[f.name for f in TRIP_QUARANTINE.fields])


def trip_file_report_of(raw: DataFrame) -> DataFrame:
    """Per delivering file: rows, exact repeats, late rows, rejects and start-time span.

    Copies are found by the hashes of the rows, so no task has to hold
    whole rows, and the file totals are summed where the rows are read.
    """
    copies = count_copies(raw, "__copies")
    checked = _trip_checks(copies)
    month_start = F.to_date(F.concat(file_month("source_file"), F.lit("-01")))
    start_day = try_parse_iso_date(F.substring("starttime", 1, 10))
    late = F.when(start_day < month_start, F.col("__copies")).otherwise(0)
    rejected = F.when(_trip_reason().isNotNull(), F.col("__copies")).otherwise(0)
    report = checked.groupBy("source_file").agg(
        F.sum("__copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(late).alias("late_rows"),
        F.sum(rejected).alias("rejected_rows"),
        F.min("__start").alias("first_start"),
        F.max("__start").alias("last_start"),
    )
    return report.select(
        "source_file",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "late_rows",
        "rejected_rows",
        "first_start",
        "last_start",
    )


LOADED_FILES = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("file_month", T.StringType())])


def load_trip_files_into(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Load the monthly files not yet recorded under ``root`` and return the whole table.

    Valid rows of pending files go to the trip table and rejected ones to the
    quarantine, each write replacing exactly the pending files' partitions; other
    files of the same month stay. Rows are written where they are read: only
    their hashes are shuffled, to find copies. The files are then recorded in the file
    log. A stop before the log row leaves the files pending, and the next run
    rewrites their partitions: no file is skipped or doubled.
    """
    checkpoint_root(spark)
    log_path, table_path, quarantine_path = f"{root}/_loaded_files", f"{root}/trips", f"{root}/quarantine"
    loaded = storage.read_log(spark, log_path, LOADED_FILES)
    files = raw.select("source_file").distinct().withColumn("file_month", file_month("source_file"))
    pending = files.join(loaded.select("source_file"), "source_file", "left_anti")
    # File names are metadata: one row per delivered file.
    pending_files = [(r.source_file, r.file_month) for r in pending.collect()]
    if pending_files:
        batch = raw.filter(F.col("source_file").isin(*[name for name, _ in pending_files]))
        unit = ["file_month", "source_file"]
        trips = count_copies(validated_trips_of(batch), "__copies").drop("__copies")
        storage.replace_partitions(trips, table_path, unit, ROWS_PER_WRITER)
        quarantine = trip_quarantine_of(batch).withColumn("file_month", file_month("source_file"))
        storage.replace_partitions(quarantine, quarantine_path, unit, ROWS_PER_WRITER)
        storage.append_log(spark, log_path, pending_files, LOADED_FILES)
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], LOADED_TRIPS)
    return spark.read.schema(LOADED_TRIPS).parquet(table_path).select(*[f.name for f in LOADED_TRIPS.fields])


def load_mixed_trips_into(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load monthly CSV files of any column order and header spelling into the trip table under ``root``.

    Broken lines go to ``broken_lines`` there, with their file; rows that the load rejects to its quarantine.
    """
    rows, broken = read_csv_mixed(spark, folder, BIKE_TRIPS.fieldNames())
    broken.write.mode("overwrite").parquet(f"{root}/broken_lines")
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in BIKE_TRIPS.fields])
    # The load reads its input several times, which is cheaper than parsing the text again.
    typed.write.mode("overwrite").parquet(f"{root}/read_lines")
    return load_trip_files_into(spark, spark.read.schema(BIKE_TRIPS).parquet(f"{root}/read_lines"), root)


def _raw_trips(spark, data_dir):
    return tables.bike_trips(spark, data_dir)


def load_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated trip table, each monthly file loaded once; resumes after a stop."""
    root = job_folder(spark, "trip_table_by_file", tables.find_table(spark, data_dir, "bike_trips"))
    return load_trip_files_into(spark, _raw_trips(spark, data_dir), root)


def trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows the load rejects, with the reason."""
    return trip_quarantine_of(_raw_trips(spark, data_dir))


def trip_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, repeats, late rows, rejects and start span per monthly trip file."""
    return trip_file_report_of(_raw_trips(spark, data_dir))


def loaded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated trip table L, as the trip load stores it.

    Loads any monthly file not yet loaded (nothing, once all are), then reads
    the stored table, which is partitioned by file month and already
    de-duplicated, so jobs built on L do not repeat the load's work.
    """
    return load_trip_files(spark, data_dir)


# ---- turnstile -------------------------------------------------------------------

LOADED_TURNSTILE = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("entries", T.LongType()),
        T.StructField("exits", T.LongType()),
    ]
)


def _readable(c: str) -> "F.Column":
    """A marker or a whole number; one beyond 64 bits can't be stored and isn't readable."""
    return is_missing_marker(c) | parse_count(c).isNotNull()


def loaded_turnstile_of(raw: DataFrame) -> DataFrame:
    """Distinct turnstile rows whose measures are numbers or missing markers, typed.

    Markers become null, boroughs '' and 'NULL' become null (other text is
    kept as written), and corrections of a station-day are all kept.
    """
    b = F.col("borough")
    return (
        raw.distinct()
        .filter(_readable("entries") & _readable("exits"))
        .select(
            parse_iso_date("date").alias("date"),
            "station_id",
            "station_name",
            F.when(b.isin("", "NULL"), F.lit(None).cast("string")).otherwise(b).alias("borough"),
            parse_count("entries").alias("entries"),
            parse_count("exits").alias("exits"),
        )
    )


def turnstile_quarantine_of(raw: DataFrame) -> DataFrame:
    """Distinct turnstile rows with unreadable measure text, and which measure failed."""
    bad_e, bad_x = ~_readable("entries"), ~_readable("exits")
    reason = (
        F.when(bad_e & bad_x, F.lit("bad_both")).when(bad_e, F.lit("bad_entries")).when(bad_x, F.lit("bad_exits"))
    )
    return (
        raw.distinct()
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("date", "station_id", "borough", "entries", "exits", "reason")
    )


def turnstile_conflicts_of(raw: DataFrame) -> DataFrame:
    """Station-days delivered in more than one version (exact copies are one version)."""
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_day = versions.groupBy("station_id", "date").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("__copies").alias("rows")
    )
    return per_day.filter(F.col("versions") >= 2).select(
        "station_id", parse_iso_date("date").alias("date"), "versions", "rows"
    )


def _raw_turnstile(spark, data_dir):
    return tables.turnstile_counts(spark, data_dir)


def load_turnstile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed turnstile table written to the workspace, unreadable rows quarantined beside it."""
    raw = _raw_turnstile(spark, data_dir)
    root = delivery_folder(spark, "turnstile_table", tables.find_table(spark, data_dir, "turnstile_counts"))
    storage.write_once(spark, f"{root}/quarantine", turnstile_quarantine_of(raw).write.mode("overwrite").parquet)
    storage.write_once(spark, f"{root}/turnstile", loaded_turnstile_of(raw).write.mode("overwrite").parquet)
    return spark.read.schema(LOADED_TURNSTILE).parquet(f"{root}/turnstile")


def turnstile_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnstile rows whose entries or exits text is neither a number nor a marker."""
    return turnstile_quarantine_of(_raw_turnstile(spark, data_dir))


def turnstile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days delivered in more than one version."""
    return turnstile_conflicts_of(_raw_turnstile(spark, data_dir))


# ---- bicycle readings ------------------------------------------------------------

BIKE_READINGS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("reading_start", T.TimestampNTZType()),
        T.StructField("counts", T.LongType()),
        T.StructField("status", T.IntegerType()),
    ]
)
BATCH_LOG = T.StructType(
    [
        T.StructField("first_id", T.LongType()),
        T.StructField("last_id", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)
DEFAULT_BATCH_IDS = 50_000_000
"""Width of the id range that one batch covers, from the first id not yet loaded."""


def bike_readings_of(raw: DataFrame) -> DataFrame:
    """One typed row per distinct reading id (copies of an id are identical deliveries)."""
    return raw.dropDuplicates(["id"]).select(
        "id", "site", try_parse_reading_time("date").alias("reading_start"), "counts", "status"
    )


def load_bike_counts_into(
    spark: SparkSession, raw: DataFrame, root: str, batch_ids: int = DEFAULT_BATCH_IDS, max_batches: int | None = None
) -> DataFrame:
    """Append readings in id-range batches above the committed high-water id.

    A batch starts at the smallest id above the highest one loaded and is
    written to its own folder, named by that id. It is then committed by a log
    row with the highest id it holds, so later deliveries continue there; a stop before the commit leaves
    the batch to be rewritten (same folder, same rows) on the next run. Only
    committed folders are read back. ``max_batches`` bounds one run's work.
    """
    log_path = f"{root}/_batches"
    log = storage.read_log(spark, log_path, BATCH_LOG)
    high = log.agg(F.max("last_id")).first()[0]
    done = 0
    while max_batches is None or done < max_batches:
        pending = raw if high is None else raw.filter(F.col("id") > high)
        first = pending.agg(F.min("id")).first()[0]
        if first is None:
            break
        folder = f"{root}/batches/first_id={first}"
        bike_readings_of(pending.filter(F.col("id") < first + batch_ids)).write.mode("overwrite").parquet(folder)
        high, rows = spark.read.schema(BIKE_READINGS).parquet(folder).agg(F.max("id"), F.count("*")).first()
        storage.append_log(spark, log_path, [(first, high, rows)], BATCH_LOG)
        done += 1
    committed = [f"{root}/batches/first_id={r.first_id}" for r in storage.read_log(spark, log_path, BATCH_LOG).collect()]
    if not committed:
        return spark.createDataFrame([], BIKE_READINGS)
    return spark.read.schema(BIKE_READINGS).parquet(*committed)


def _raw_bike_counts(spark, data_dir):
    return tables.bike_counts(spark, data_dir)


def load_bike_counts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bicycle readings appended batch by batch; resumes from the committed id."""
    root = job_folder(spark, "bike_readings", tables.find_table(spark, data_dir, "bike_counts"))
    return load_bike_counts_into(spark, _raw_bike_counts(spark, data_dir), root)


def bike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed readings B, as the incremental load stores them.

    Appends any batch above the committed high-water id (nothing, once all
    are loaded), then reads the committed batches.
    """
    return load_bike_counts_incremental(spark, data_dir)


DEFAULT_ID_BLOCK = 1_000_000


def late_bike_readings_of(readings: DataFrame, id_block: int = DEFAULT_ID_BLOCK) -> DataFrame:
    """Readings older than the latest earlier-delivered reading of the same site.

    ``latest_before`` is a running maximum over ids within each site. To keep a
    busy site from becoming one task, ids are cut into blocks: each (site,
    block) computes its own running maximum, the block maxima get a prefix
    maximum per site (one row per block), and the two are combined. The
    result does not depend on ``id_block``.
    """
    r = readings.withColumn("__block", F.floor(F.col("id") / F.lit(id_block)))
    block_max = r.groupBy("site", "__block").agg(F.max("reading_start").alias("__block_max"))
    earlier_blocks = Window.partitionBy("site").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("site", "__block", F.max("__block_max").over(earlier_blocks).alias("__prefix"))
    within = Window.partitionBy("site", "__block").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("__within", F.max("reading_start").over(within))
    r = r.join(prefix, ["site", "__block"], "inner")
    latest = F.greatest(F.col("__prefix"), F.col("__within"))
    return (
        r.withColumn("latest_before", latest)
        .filter(F.col("reading_start") < F.col("latest_before"))
        .select(
            "id",
            "site",
            "reading_start",
            "latest_before",
            F.timestamp_diff("MINUTE", F.col("reading_start"), F.col("latest_before")).alias("delay_minutes"),
        )
    )


def late_bike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bicycle readings delivered after a later reading of the same site."""
    return late_bike_readings_of(bike_readings(spark, data_dir))


# ---- cases and ridership ---------------------------------------------------------

CASE_TABLE = T.StructType(
    [
        T.StructField("date", T.DateType()),
        *[
            T.StructField(c, T.LongType())
            for c in (
                "case_count",
                "hospitalized_count",
                "death_count",
                "bx_case_count",
                "bk_case_count",
                "mn_case_count",
                "qn_case_count",
                "si_case_count",
            )
        ],
    ]
)
RIDERSHIP_TABLE = T.StructType(
    [
        T.StructField("agency", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("current", T.LongType()),
        T.StructField("baseline", T.LongType()),
    ]
)


def _split_conflicts(rows: DataFrame, keys) -> tuple[DataFrame, DataFrame]:
    """Collapse exact copies; keys delivered with differing rows become conflicts."""
    distinct = rows.distinct()
    versions = distinct.groupBy(*keys).agg(F.count(F.lit(1)).alias("versions"))
    clean = distinct.join(versions.filter(F.col("versions") == 1).select(*keys), list(keys), "left_semi")
    return clean.select(*rows.columns), versions.filter(F.col("versions") > 1)


def case_delivery_of(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per conflict-free date, conflicting dates) of a case delivery."""
    typed = raw.select(
        F.to_date("date_of_interest", "MM/dd/yyyy").alias("date"), *[f.name for f in CASE_TABLE.fields[1:]]
    )
    return _split_conflicts(typed, ["date"])


def ridership_delivery_of(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per conflict-free agency and date, conflicting keys) of a ridership delivery."""
    typed = raw.select("agency", "mode", F.to_date("date", "MM/dd/yyyy").alias("date"), "current", "baseline")
    return _split_conflicts(typed, ["agency", "date"])


def loaded_cases_of(raw: DataFrame) -> DataFrame:
    """The case table of one delivery: one row per date, conflicting dates left out."""
    return case_delivery_of(raw)[0]


def loaded_ridership_of(raw: DataFrame) -> DataFrame:
    """The ridership table of one delivery: one row per (agency, date), conflicts left out."""
    return ridership_delivery_of(raw)[0]


def load_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the case delivery into the case table keyed by date; conflicts reported beside it."""
    root = job_folder(spark, "case_table", tables.find_table(spark, data_dir, "case_counts"))
    clean, conflicts = case_delivery_of(tables.case_counts(spark, data_dir))
    storage.write_once(spark, f"{delivery_folder(spark, 'case_conflicts', tables.find_table(spark, data_dir, 'case_counts'))}/conflicts", conflicts.write.mode("overwrite").parquet)
    return storage.merge_versioned(spark, f"{root}/table", clean, ["date"], CASE_TABLE)


def load_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ridership delivery into a table keyed by agency and date; conflicts reported."""
    root = job_folder(spark, "ridership_table", tables.find_table(spark, data_dir, "transit_ridership"))
    clean, conflicts = ridership_delivery_of(tables.transit_ridership(spark, data_dir))
    storage.write_once(spark, f"{delivery_folder(spark, 'ridership_conflicts', tables.find_table(spark, data_dir, 'transit_ridership'))}/conflicts", conflicts.write.mode("overwrite").parquet)
    return storage.merge_versioned(spark, f"{root}/table", clean, ["agency", "date"], RIDERSHIP_TABLE)


def loaded_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row-per-date case table computed lazily (no write)."""
    return loaded_cases_of(tables.case_counts(spark, data_dir))


def loaded_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row-per-key ridership table computed lazily (no write)."""
    return loaded_ridership_of(tables.transit_ridership(spark, data_dir))

