"""The snapshot store: run completeness, latest run, naive pick, and real folders written and listed."""

import datetime as dt

from pyspark.sql import functions as F

from tickvault.operators.warehouse import Warehouse
from tickvault.plans.load import load_snapshot
from tickvault.schemas import BAR_COLUMNS
from tickvault.sources import snapshots as store
from tickvault.sources.files import read_csv_strings, write_snapshot

from test_bars import DIRTY, RAW

T = dt.datetime(2024, 10, 18, 1, 0, 0)
PATHS = [
    "cleaned_data/csv_output_20241016_010000.csv",
    "cleaned_data/csv_output_20241017_010000.csv/_SUCCESS",
    "cleaned_data/csv_output_20241017_010000.csv/part-00000-ffff.csv",
    "cleaned_data/csv_output_20241017_010000.csv/part-00001-ffff.csv",
    "cleaned_data/csv_output_20241018_010000.csv/_SUCCESS",
    "cleaned_data/csv_output_20241018_010000.csv/part-00000-aaaa.csv",
    "cleaned_data/csv_output_20241018_010000.csv/part-00001-aaaa.csv",
    "cleaned_data/csv_output_20241019_010000.csv/part-00000-bbbb.csv",
    "cleaned_data/csv_output_20241019_010000.csv/_temporary/0/part-00003.csv",
    "cleaned_data/notes.txt",
]


def _listing(spark):
    return spark.createDataFrame([(p, 10, T) for p in PATHS], store.LISTING_SCHEMA)


def test_runs(spark):
    listing = _listing(spark)
    latest = store.latest_complete_run(listing).collect()
    assert [(r["run_id"], r["location"], r["csv_files"]) for r in latest] == [
        ("20241018_010000", "cleaned_data/csv_output_20241018_010000.csv", 2)
    ]
    incomplete = store.incomplete_runs(listing).collect()
    assert [(r["run_id"], r["objects"]) for r in incomplete] == [("20241019_010000", 2)]
    naive = store.latest_file_by_name(listing).collect()
    # the naive rule even picks a leftover of a failed write
    assert naive[0]["name"] == "part-00003.csv"
    files = {r["path"] for r in store.run_files(listing).collect()}
    assert "cleaned_data/csv_output_20241016_010000.csv" in files
    assert not any("20241019" in p for p in files)
    names = {r["path"]: r["run_id"] for r in store.csv_objects(listing).collect()}
    assert "cleaned_data/notes.txt" not in names and len(names) == 7


def test_load_reads_every_part_of_the_latest_run(spark, scratch):
    listing = _listing(spark)
    part0 = "cleaned_data/csv_output_20241018_010000.csv/part-00000-aaaa.csv"
    part1 = "cleaned_data/csv_output_20241018_010000.csv/part-00001-aaaa.csv"
    stale = "cleaned_data/csv_output_20241017_010000.csv/part-00001-ffff.csv"
    rows = [(part0 if i % 2 else part1, i + 2) + r for i, r in enumerate(DIRTY)]
    rows += [(stale, 2, "2024-10-17", "1", "1", "1", "1", "1", "STALE")]
    df = spark.createDataFrame(rows, "path string, line_no int, " + RAW)
    wh = Warehouse(spark, scratch + "/wh")
    result = load_snapshot(wh, listing, df, "global", run_id="20241018_020000")
    assert result.counts == {"rows_read": 10, "rows_typed": 10, "rows_after_cutoff": 10, "rows_offered": 6}
    assert result.facts.count() == 6
    assert {r["symbol"] for r in wh.stocks().collect()} == {"AAA", "BBB", "NA"}


def test_written_snapshot_lists_and_reads_back(spark, scratch):
    bars = spark.createDataFrame(DIRTY, RAW).select(
        F.col("date").cast("date").alias("date"), *[F.col(c) for c in BAR_COLUMNS[1:]]
    )
    path = write_snapshot(spark, bars, scratch, run_id="20241020_010000")
    listing = store.list_snapshot_store(spark, scratch + "/cleaned_data")
    latest = store.latest_complete_run(listing).collect()
    assert latest[0]["run_id"] == "20241020_010000" and latest[0]["csv_files"] >= 1
    assert path.endswith("cleaned_data/csv_output_20241020_010000.csv")
    back = read_csv_strings(spark, path)
    assert back.count() == len(DIRTY)
    assert back.where("symbol = 'NA'").count() == 1
