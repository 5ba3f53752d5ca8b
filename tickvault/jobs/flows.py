"""Flows that write: cleaning, extraction, loads and table creation.

Each job reads the stored tables under ``root`` and writes only into a fresh
folder under the session's shared checkpoint folder. Loads run against a
shallow clone of the stored warehouse (a dry run that reads the stored tables
in place and writes only the rows it adds), so the result shows exactly what
the load appends while the stored tables stay untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions.bars import fill_volume, quarantined_bars, typed_bars
from tickvault.operators.clean import first_landed
from tickvault.operators.incremental import global_cutoff
from tickvault.operators.warehouse import Warehouse
from tickvault.plans import daily, extract, load
from tickvault.plans.clean import clean_bars as _clean_bars
from tickvault.plans.load import typed_batch
from tickvault.schemas import BAR_COLUMNS, MEASURE_COLUMNS
from tickvault.session import fresh_dir
from tickvault.sources.files import read_csv_strings, write_raw_csv as _write_raw_csv
from tickvault.sources.snapshots import latest_run
from tickvault.sources.tables import read_table

FACT_COLUMNS = ["symbol", "stock_id", "id", "date", *MEASURE_COLUMNS]


def _clone(spark: SparkSession, root: str, label: str) -> Warehouse:
    """A shallow clone of the stored warehouse: reads it in place, appends to a fresh folder."""
    return Warehouse(spark, root).shallow_clone_to(fresh_dir(spark, label))


def clean_bars(spark: SparkSession, root: str) -> DataFrame:
    """Cleans all landed rows into a new snapshot folder and returns the cleaned bars."""
    out = fresh_dir(spark, "clean")
    result = _clean_bars(spark, read_table(spark, root, "raw_bars"), out)
    return typed_batch(read_csv_strings(spark, result.path)).select(*BAR_COLUMNS)


def write_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Writes the cleaned landed rows as a snapshot and reads it back, typed."""
    return clean_bars(spark, root)


def write_raw_csv(spark: SparkSession, root: str) -> DataFrame:
    """Writes all landed rows as the raw CSV and reads them back as text."""
    path = fresh_dir(spark, "raw") + "/rawdata/raw_data.csv"
    raw = read_table(spark, root, "raw_bars").select(*BAR_COLUMNS)
    _write_raw_csv(raw, path)
    return read_csv_strings(spark, path)


def extract_increment(spark: SparkSession, root: str) -> DataFrame:
    """Bars of the received responses newer than the overall checkpoint, written as the raw CSV.

    The rejected responses are written beside it, as ``rejected``.
    """
    cutoff = global_cutoff(read_table(spark, root, "load_marks"))
    work = fresh_dir(spark, "extract")
    path = work + "/rawdata/raw_data.csv"
    result = extract.extract_increment(read_table(spark, root, "quote_responses"), cutoff, path)
    result.rejected.write.parquet(work + "/rejected")
    return result.bars


def extract_runs_in_order(spark: SparkSession, root: str) -> DataFrame:
    """Replays the daily extraction run by run, each run's cutoff from the previous raw file."""
    path = fresh_dir(spark, "extract-runs") + "/rawdata/raw_data.csv"
    return extract.extract_runs(read_table(spark, root, "watchlist"), read_table(spark, root, "quote_responses"), path)


def _snapshot_load(spark: SparkSession, root: str, scope: str, label: str) -> DataFrame:
    wh = _clone(spark, root, label)
    result = load.load_snapshot(
        wh, read_table(spark, root, "snapshot_files"), read_table(spark, root, "snapshot_rows"), scope
    )
    return result.facts.select(*FACT_COLUMNS)


def load_increment(spark: SparkSession, root: str) -> DataFrame:
    """Loads the latest complete snapshot after the overall checkpoint; returns the facts appended."""
    return _snapshot_load(spark, root, "global", "load")


def load_increment_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Loads the latest complete snapshot with per-symbol checkpoints; returns the facts appended."""
    return _snapshot_load(spark, root, "symbol", "load-symbol")


def load_symbol_marks(spark: SparkSession, root: str) -> DataFrame:
    """The checkpoint rows that a load with per-symbol checkpoints appends, under the snapshot's run id."""
    listing = read_table(spark, root, "snapshot_files")
    run_id, _ = latest_run(listing)
    wh = _clone(spark, root, "symbol-marks")
    marks = load.load_snapshot(wh, listing, read_table(spark, root, "snapshot_rows"), "symbol", run_id).marks
    if marks is None:
        return wh.marks().where("false").select("run_id", "symbol", "high_water")
    return marks.select(F.lit(run_id).alias("run_id"), "symbol", "high_water")


def apply_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Restates stored facts by the last landed bars of their days; returns the facts this changes."""
    wh = _clone(spark, root, "corrections")
    bars = typed_bars(read_table(spark, root, "raw_bars").select(*BAR_COLUMNS, "landed_at"))
    return load.apply_corrections(wh, bars)


def replay_without_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """Reloads the latest complete snapshot with no checkpoint; stored keys are kept."""
    return _snapshot_load(spark, root, "none", "replay")


def rerun_load(spark: SparkSession, root: str) -> DataFrame:
    """Stops a load after its dimension write, runs it again, and returns the whole fact table."""
    wh = _clone(spark, root, "rerun")
    listing = read_table(spark, root, "snapshot_files")
    rows = read_table(spark, root, "snapshot_rows")
    load.load_snapshot(wh, listing, rows, "global", run_id="interrupted", stop_after_stocks=True)
    load.load_snapshot(wh, listing, rows, "global")
    stocks = wh.stocks().groupBy("stock_id").agg(F.min("symbol").alias("symbol"))
    return wh.prices().join(stocks, "stock_id", "left").select(
        "id", "symbol", "date", *MEASURE_COLUMNS
    )


def first_load(spark: SparkSession, root: str) -> DataFrame:
    """Builds a new warehouse from the whole landed history; returns its facts."""
    wh = Warehouse(spark, fresh_dir(spark, "first-load"))
    return load.first_load(wh, read_table(spark, root, "raw_bars")).facts.select(*FACT_COLUMNS)


def load_whole_files(spark: SparkSession, root: str) -> DataFrame:
    """Loads each landed file completely or not at all; returns the facts added, with their file.

    The refused files are written beside the warehouse, as ``refused_files``.
    """
    wh = _clone(spark, root, "whole-files")
    result, refused = load.load_whole_files(wh, read_table(spark, root, "raw_bars"))
    refused.write.parquet(wh.path("refused_files"))
    return result.facts.select(*FACT_COLUMNS, "source_file")


def load_prices(spark: SparkSession, root: str) -> DataFrame:
    """Appends the first landing of each landed bar of a known stock; returns the facts appended.

    The symbols that the stock dimension lacks are written beside the warehouse, as ``unknown_symbols``.
    """
    wh = _clone(spark, root, "load-prices")
    raw = read_table(spark, root, "raw_bars")
    wh.append_quarantine(quarantined_bars(raw.select(*BAR_COLUMNS, "source_file")), "load-prices")
    bars = fill_volume(typed_bars(raw.select(*BAR_COLUMNS, "landed_at")))
    batch = first_landed(bars).drop("landed_at")
    result = wh.load(batch, None, marks=None, add_symbols=False)
    result.unknown_symbols.write.parquet(wh.path("unknown_symbols"))
    return result.facts.select("id", "stock_id", "date", *MEASURE_COLUMNS)


def unknown_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Typed landed symbols missing from the stock dimension (reported by a price-only load)."""
    bars = typed_bars(read_table(spark, root, "raw_bars").select(*BAR_COLUMNS))
    stocks = read_table(spark, root, "stock_table")
    return bars.select("symbol").distinct().join(stocks.select("symbol"), "symbol", "left_anti")


def replay_runs_in_order(spark: SparkSession, root: str) -> DataFrame:
    """Loads every complete snapshot run in order with the overall checkpoint; facts with run id."""
    wh = _clone(spark, root, "replay-runs")
    return load.replay_runs(
        wh, read_table(spark, root, "snapshot_files"), read_table(spark, root, "snapshot_rows"), "global"
    )


def catch_up_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Loads every complete snapshot run in order with per-symbol checkpoints; facts with run id."""
    wh = _clone(spark, root, "catch-up")
    return load.replay_runs(
        wh, read_table(spark, root, "snapshot_files"), read_table(spark, root, "snapshot_rows"), "symbol"
    )


def daily_run(spark: SparkSession, root: str) -> DataFrame:
    """Runs extract, clean and load on the received responses; returns the facts appended."""
    work = fresh_dir(spark, "daily")
    wh = Warehouse(spark, root).shallow_clone_to(work + "/warehouse")
    result = daily.daily_run(spark, read_table(spark, root, "quote_responses"), wh, work + "/landing")
    return result.facts


def create_tables(spark: SparkSession, root: str) -> DataFrame:
    """Creates the warehouse tables that are missing beside the stored ones; lists all columns as stored."""
    wh = _clone(spark, root, "create")
    wh.create_tables()
    return wh.describe()
