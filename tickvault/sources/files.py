"""CSV files: the landed raw file and run-stamped cleaned snapshots.

Every CSV is written with a header and read back with every column as text,
binding columns by header name (so a snapshot that writes ``symbol`` before
``volume`` reads back correctly). Writers never emit exponent notation:
prices are ``DECIMAL(18,4)`` and are formatted as plain text before writing.
"""

from __future__ import annotations

import csv
import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickvault.schemas import BAR_COLUMNS, RUN_ID_STRFTIME
from tickvault.session import first_lines, path_exists, write_marker

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}
# An unquoted empty field is null and a quoted one ("") is empty text. Spark
# compares every field with ``nullValue``, so reading uses a marker no landed
# value holds; the CSV parser still turns unquoted empty fields into it.
_NULL_MARKER = "\u0000null\u0000"
_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "nullValue": _NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
}


class MissingColumns(ValueError):
    """Raised when a CSV file's header lacks a column that is needed."""


def new_run_id(now: dt.datetime | None = None) -> str:
    """A run id: the UTC start of the run as ``yyyyMMdd_HHmmss``."""
    return (now or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime(RUN_ID_STRFTIME)


def _as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    out = []
    for c in columns:
        t = dict(df.dtypes)[c]
        if t.startswith("decimal"):
            out.append(F.col(c).cast("string").alias(c))
        elif t == "date":
            out.append(F.date_format(F.col(c), "yyyy-MM-dd").alias(c))
        else:
            out.append(F.col(c).cast("string").alias(c))
    return df.select(*out)


def write_csv(df: DataFrame, path: str, columns: list[str] = BAR_COLUMNS, mode: str = "overwrite") -> None:
    """Writes ``columns`` of ``df`` as a headed CSV folder at ``path``.

    Null is written as an empty field and an empty string as ``""``, so both
    read back as they were; values with commas, quotes or line breaks are quoted.
    """
    _as_text(df, columns).write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def files_by_header(spark: SparkSession, path: str | list[str]) -> dict[tuple[str, ...], list[str]]:
    """The CSV files under ``path``, grouped by the column names in their first lines. Empty files are left out."""
    found = spark.read.format("text").option("recursiveFileLookup", "true").load(path).inputFiles()
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, line in first_lines(spark, found):
        if line:
            groups.setdefault(tuple(next(csv.reader([line.removeprefix("\ufeff")]))), []).append(file)
    return groups


def read_csv_strings(
    spark: SparkSession,
    path: str | list[str],
    columns: list[str] = BAR_COLUMNS,
    file: str | None = None,
    modified: str | None = None,
) -> DataFrame:
    """Reads headed CSV files with every column as text, bound by each file's own header.

    Files of different column orders and with further columns can lie in one folder. The result has ``columns``
    in the given order, then the path and the modification time of each row's file if ``file`` and ``modified``
    name columns for them. Only the first line of a file is its header, whatever its other rows hold. Fails if a
    file lacks one of the columns.
    """
    extra = {file: "file_path", modified: "file_modification_time"}
    kept = [F.col(f"_metadata.{source}").alias(name) for name, source in extra.items() if name]
    parts = []
    for header, files in files_by_header(spark, path).items():
        if missing := [c for c in columns if c not in header]:
            raise MissingColumns(f"no header with the columns {', '.join(missing)} in {', '.join(files[:5])}")
        by_place = StructType([StructField(f"_{i}", StringType()) for i in range(len(header))])
        named = [F.col(f"_{header.index(c)}").alias(c) for c in columns]
        parts.append(spark.read.schema(by_place).options(**_READ_OPTIONS, recursiveFileLookup="true").csv(files).select(*named, *kept))
    if parts:
        return reduce(DataFrame.union, parts)
    times = {file: "string", modified: "timestamp"}
    fields = [*(f"`{c}` string" for c in columns), *(f"`{name}` {kind}" for name, kind in times.items() if name)]
    return spark.createDataFrame([], ", ".join(fields))


def write_raw_csv(df: DataFrame, path: str) -> bool:
    """Replaces the raw file at ``path`` with ``df``'s bars; an empty ``df`` leaves it alone.

    Returns whether anything was written. Write errors propagate.
    """
    if df.isEmpty():
        return False
    write_csv(df, path, BAR_COLUMNS, mode="overwrite")
    return True


def snapshot_path(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/cleaned_data/csv_output_{run_id}.csv"


def write_snapshot(spark: SparkSession, bars: DataFrame, root: str, run_id: str | None = None) -> str:
    """Writes cleaned bars as ``cleaned_data/csv_output_<run_id>.csv/`` under ``root``.

    The folder gets part files with a header in raw column order. The output
    committer writes the empty ``_SUCCESS`` object at job commit, after every
    part file is in place; loaders trust only folders that hold it. A run that is
    repeated under its id keeps a finished snapshot and writes an unfinished one
    anew. Returns the folder path.
    """
    run_id = run_id or new_run_id()
    path = snapshot_path(root, run_id)
    if path_exists(spark, f"{path}/_SUCCESS"):
        return path
    write_csv(bars, path, BAR_COLUMNS, mode="overwrite")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write_marker(spark, f"{path}/_SUCCESS")
    return path
