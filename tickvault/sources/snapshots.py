"""The cleaned-snapshot store: listing, run completeness and batch selection.

Each cleaning run writes ``cleaned_data/csv_output_<run_id>.csv``: either a
folder of ``part-*.csv`` files that gets an empty ``_SUCCESS`` object once the
run succeeded, or (older single-file cleaners) one plain CSV file. The run id is
the UTC start ``yyyyMMdd_HHmmss``, so text order is time order.

A listing is a DataFrame ``(path, size, modified_at)`` - built from storage
with :func:`list_snapshot_store` or read from a stored listing table. Runs are
derived from it with string expressions and one aggregation, so a store with
millions of objects is handled by executors, not the driver.

The rule "newest file by base name" picks a stale part file of a folder run;
:func:`latest_file_by_name` reports that pick for inspection, while loaders use
:func:`latest_complete_run`.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tickvault.schemas import BAR_COLUMNS
from tickvault.session import list_objects, matching_paths
from tickvault.sources.files import read_csv_strings

# path = <location> [ '/' <member> ]; location ends in csv_output_<run_id>.csv
_RUN_PATH = r"^(.*?csv_output_(.*?)\.csv)(.*)$"

LISTING_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("size", LongType()),
        StructField("modified_at", TimestampType()),
    ]
)


def list_snapshot_store(spark: SparkSession, root: str) -> DataFrame:
    """Lists every object under ``root`` (markers included), paths relative to ``root``'s parent."""
    base = root.rstrip("/")
    parent = base.rsplit("/", 1)[0]
    rows = []
    for path, size, mtime in list_objects(spark, base):
        rel = path.split(parent.split(":", 1)[-1] + "/", 1)[-1] if parent else path
        rows.append((rel, size, datetime.fromtimestamp(mtime / 1000, tz=timezone.utc)))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def csv_objects(listing: DataFrame) -> DataFrame:
    """Objects whose path ends in ``.csv``: ``path``, ``name`` (base name) and ``run_id``.

    ``run_id`` is the text between the first ``csv_output_`` and the next
    ``.csv``, or null when the path has no ``csv_output_``.
    """
    run_id = F.when(
        F.col("path").contains("csv_output_"), F.regexp_extract("path", _RUN_PATH, 2)
    )
    return listing.where(F.col("path").endswith(".csv")).select(
        "path",
        F.substring_index("path", "/", -1).alias("name"),
        run_id.alias("run_id"),
    )


def classify_objects(listing: DataFrame) -> DataFrame:
    """Tags each snapshot object with its run.

    Adds ``run_id``, ``location`` (the file or folder of the run), ``member``
    (path inside the folder, empty for a single-file snapshot), ``single``
    (single-file snapshot), ``marker`` (``_SUCCESS`` directly in the folder) and
    ``direct_csv`` (a CSV file directly in the folder). Objects that belong to
    no run are dropped.
    """
    rest = F.regexp_extract("path", _RUN_PATH, 3)
    tagged = listing.where(F.col("path").rlike(_RUN_PATH)).select(
        "*",
        F.regexp_extract("path", _RUN_PATH, 2).alias("run_id"),
        F.regexp_extract("path", _RUN_PATH, 1).alias("location"),
        rest.alias("_rest"),
    )
    tagged = tagged.where((F.col("_rest") == "") | F.col("_rest").startswith("/"))
    member = F.expr("substring(_rest, 2)")
    return tagged.select(
        *[c for c in listing.columns],
        "run_id",
        "location",
        member.alias("member"),
        (F.col("_rest") == "").alias("single"),
        (member == "_SUCCESS").alias("marker"),
        (member.endswith(".csv") & ~member.contains("/")).alias("direct_csv"),
    )


def snapshot_runs(listing: DataFrame) -> DataFrame:
    """One row per run: ``run_id, location, single, complete, csv_files, objects, last_modified``.

    A single-file snapshot is complete; a folder is complete when it holds
    ``_SUCCESS`` directly. ``csv_files`` counts CSV objects directly in the
    run (1 for a single file); ``objects`` counts everything under it.
    """
    objs = classify_objects(listing)
    runs = objs.groupBy("location", "run_id").agg(
        F.max(F.col("single").cast("int")).alias("_single"),
        F.max(F.col("marker").cast("int")).alias("_marker"),
        F.sum(F.when(F.col("single") | F.col("direct_csv"), 1).otherwise(0)).alias("csv_files"),
        F.count("*").alias("objects"),
        F.max("modified_at").alias("last_modified"),
    )
    return runs.select(
        "run_id",
        "location",
        (F.col("_single") == 1).alias("single"),
        ((F.col("_single") == 1) | (F.col("_marker") == 1)).alias("complete"),
        F.col("csv_files").cast("int").alias("csv_files"),
        "objects",
        "last_modified",
    )


def latest_complete_run(listing: DataFrame) -> DataFrame:
    """The complete run with the greatest run id: ``run_id, location, csv_files`` (0 or 1 row)."""
    runs = snapshot_runs(listing).where("complete")
    best = runs.agg(F.max_by(F.struct("run_id", "location", "csv_files"), F.col("run_id")).alias("r"))
    return best.where(F.col("r").isNotNull()).select("r.*")


def incomplete_runs(listing: DataFrame) -> DataFrame:
    """Folder runs without ``_SUCCESS``: ``run_id, folder, objects, last_modified``."""
    return (
        snapshot_runs(listing)
        .where(~F.col("complete"))
        .select("run_id", F.col("location").alias("folder"), "objects", "last_modified")
    )


def latest_file_by_name(listing: DataFrame) -> DataFrame:
    """The CSV object a "greatest base name" rule would pick: ``path, name`` (0 or 1 row)."""
    files = csv_objects(listing)
    best = files.agg(F.max_by(F.struct("path", "name"), F.struct("name", "path")).alias("f"))
    return best.where(F.col("f").isNotNull()).select("f.*")


def run_files(listing: DataFrame, complete_only: bool = True) -> DataFrame:
    """CSV data files of snapshot runs: ``path, run_id``.

    A single-file snapshot contributes itself; a folder run contributes the CSV
    files directly in it (never ``_temporary`` leftovers). With
    ``complete_only`` the runs without ``_SUCCESS`` are skipped.
    """
    objs = classify_objects(listing)
    files = objs.where(F.col("single") | F.col("direct_csv")).select("path", "run_id", "location")
    if not complete_only:
        return files.select("path", "run_id")
    done = snapshot_runs(listing).where("complete").select("location", "run_id")
    return files.join(done, ["location", "run_id"], "left_semi").select("path", "run_id")


def latest_run_files(listing: DataFrame) -> DataFrame:
    """Data files of the latest complete run: ``path, run_id``."""
    latest = latest_complete_run(listing).select("run_id")
    return run_files(listing).join(latest, "run_id", "left_semi")


def rows_of_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Snapshot data lines of the given files, with the file's ``run_id``.

    ``files`` holds one row per file. Adaptive execution sees its real size
    after it is computed and ships it to every task when it is small, instead
    of shuffling the data lines.
    """
    return rows.join(files.select("path", "run_id"), "path")


def complete_run_paths(spark: SparkSession, root: str) -> list[str]:
    """Where the complete runs of the store under ``root`` are: single files, and folders with ``_SUCCESS``.

    Looks at runs only, not at the files within them.
    """
    runs = f"{root.rstrip('/')}/cleaned_data/csv_output_*.csv"
    single = [path for path, is_folder in matching_paths(spark, runs) if not is_folder]
    return sorted(single + [path.rsplit("/", 1)[0] for path, _ in matching_paths(spark, f"{runs}/_SUCCESS")])


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The data lines of all complete runs in the store under ``root`` as text, with their ``run_id``.

    Each file's own header names its fields. Fails when no run is complete.
    """
    paths = complete_run_paths(spark, root)
    if not paths:
        raise NoCompleteSnapshot(f"no complete snapshot run under {root}")
    rows = read_csv_strings(spark, paths, file="_file")
    return rows.select(*BAR_COLUMNS, F.regexp_extract("_file", _RUN_PATH, 2).alias("run_id"))


class NoCompleteSnapshot(RuntimeError):
    """Raised when the snapshot store holds no complete run."""


def latest_run(listing: DataFrame) -> tuple[str, str]:
    """``(run_id, location)`` of the latest complete run; raises when there is none."""
    found = latest_complete_run(listing).select("run_id", "location").collect()
    if not found:
        raise NoCompleteSnapshot("no complete snapshot run in the cleaned-data store")
    return found[0]["run_id"], found[0]["location"]


def latest_batch_rows(listing: DataFrame, rows: DataFrame) -> DataFrame:
    """Data lines of the latest complete run, with ``run_id``.

    The run's location is resolved first (one row), so the scan of the data
    lines gets a literal path-prefix filter that Parquet can push down.
    """
    run_id, location = latest_run(listing)
    in_run = (F.col("path") == location) | F.col("path").startswith(location + "/")
    files = run_files(listing).where(F.col("run_id") == run_id)
    return rows_of_files(rows.where(in_run), files)
