"""CSV readers for raw files as the city portals publish them.

* :func:`read_csv_inferred` - header plus inferred types, for small files.
* :func:`read_csv_by_header` - columns found by header name, in any order.
* :func:`read_csv_positional` - columns addressed by position, for files
  whose header names are unreliable; the header line and any repeated header
  lines are dropped.
* :func:`read_csv_many` - several files with their own headers as one table.
* :func:`read_csv_mixed` - files whose headers differ, with broken lines set aside.

All of them are distributed scans; no file is parsed on the driver.
"""

from __future__ import annotations

import csv
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.sources.tables import MissingColumnError


def read_csv_inferred(spark: SparkSession, path) -> DataFrame:
    """Header plus inferred column types (one extra pass over the data)."""
    return spark.read.csv(path, header=True, inferSchema=True, escape='"')


def read_csv_by_header(spark: SparkSession, path, columns) -> DataFrame:
    """Text columns selected by header name; a missing name is an error."""
    df = spark.read.csv(path, header=True, escape='"')
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{path}: header lacks {missing}")
    return drop_header_rows(df.select(*columns), columns[0], columns[0])


def read_csv_positional(spark: SparkSession, path, fields: dict[str, int], header: str | None = None) -> DataFrame:
    """Text columns picked by 0-based position and renamed.

    Every line is a row. If the files have header lines, ``header`` names
    their first field, and rows that start with it are dropped wherever they occur.
    """
    df = spark.read.csv(path, header=False, escape='"')
    cols = [F.col(f"_c{pos}").alias(name) for name, pos in fields.items()]
    rows = df if header is None else df.filter(~F.col("_c0").eqNullSafe(F.lit(header)))
    return rows.select(*cols)


def read_csv_many(spark: SparkSession, paths, columns=None) -> DataFrame:
    """Several files, each with its own header, read as one table.

    Spark reads the files in one scan and matches their fields by position,
    like a plain concatenation of the files.
    """
    df = spark.read.csv(list(paths), header=True, escape='"')
    if columns:
        df = df.select(*columns)
    return drop_header_rows(df, df.columns[0], df.columns[0])


BROKEN_LINE = "_broken_line"
WHOLE_LINE = r'\A(?![\x00-\x20]+\z)(?:"(?:[^"]++|"")*+"|[^",]*+)(?:,(?:"(?:[^"]++|"")*+"|[^",]*+))*+\z'
"""A line that ends outside quotes, so that the next one is a row of its own."""


def plain_name(name: str) -> str:
    """A header name without case, spaces and underscores."""
    return re.sub(r"[\s_]", "", name).lower()


def read_csv_mixed(spark: SparkSession, folder: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Files whose headers order and spell the columns differently, as one table of text, and their broken lines.

    Files with the same header are read together; a header that lacks one of
    ``columns`` is an error. Fields keep their text, line breaks included; empty
    ones are null. A line with fewer fields than its header is broken: it is left
    out of the table and returned with its file and the number of fields that are filled.
    Many tasks share a large file, unless it has line breaks within fields.
    """
    headers: dict[str, list[str]] = {}
    for path, line in first_lines(spark, folder):
        headers.setdefault(line, []).append(path)
    jvm = spark.sparkContext._jvm
    lines = spark.read.text([path for paths in headers.values() for path in paths]) if headers else None
    open_ended = lines.where(~F.col("value").rlike(WHOLE_LINE)).select("_metadata.file_path").distinct().collect() if headers else []
    undivided = {jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(row.file_path)).toString() for row in open_ended}
    read = []
    for line, undividable, paths in [
        (line, kind, some) for line, paths in headers.items() for kind in (False, True) if (some := [path for path in paths if (path in undivided) == kind])
    ]:
        fields = next(csv.reader([line]), [])
        names = {plain_name(name): f"c{i}" for i, name in enumerate(fields)}
        missing = [c for c in columns if plain_name(c) not in names]
        if missing:
            raise MissingColumnError(f"{paths[0]}: header lacks {missing}")
        schema = ", ".join([*(f"c{i} string" for i in range(len(fields))), f"{BROKEN_LINE} string"])
        # Without pruning, a line's fields are counted whatever columns are asked for.
        reader = spark.read.schema(schema).option("columnPruning", False)
        df = reader.csv(paths, header=True, escape='"', multiLine=undividable, mode="PERMISSIVE", columnNameOfCorruptRecord=BROKEN_LINE)
        filled = sum(F.col(f"c{i}").isNotNull().cast("int") for i in range(len(fields)))
        read.append(df.select(*[F.col(names[plain_name(c)]).alias(c) for c in columns], BROKEN_LINE, filled.alias("__filled"), F.col("_metadata.file_path").alias("__file")))
    if not read:
        text = ", ".join(f"`{c}` string" for c in columns)
        return spark.createDataFrame([], text), spark.createDataFrame([], "file string, line string, filled int")
    rows = reduce(DataFrame.unionByName, read)
    return rows.where(F.col(BROKEN_LINE).isNull()).select(*columns), rows.where(F.col(BROKEN_LINE).isNotNull()).select(F.col("__file").alias("file"), F.col(BROKEN_LINE).alias("line"), F.col("__filled").alias("filled"))


def first_lines(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Path and first line of every file below a folder; empty and hidden files are left out."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = fs.listFiles(root, True), []
    while files.hasNext():
        path = files.next().getPath()
        if not path.getName().startswith(("_", ".")):
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
            line = reader.readLine()
            reader.close()
            if line:
                found.append((path.toString(), line))
    return sorted(found)


def drop_header_rows(df: DataFrame, column: str, header_text: str) -> DataFrame:
    """Drop rows whose ``column`` repeats the header text, in plain or quoted form.

    The ``header`` option only removes the first line of each file; repeated
    headers in concatenated files survive it.
    """
    c = F.col(column)
    quoted = '"' + header_text + '"'
    return df.filter(c.isNull() | ~c.isin(header_text, quoted))
