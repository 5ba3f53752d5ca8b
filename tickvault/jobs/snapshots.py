"""Reports over the cleaned-snapshot store (``snapshot_files`` listing and ``snapshot_rows``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions.bars import date_text_after, typed_bars
from tickvault.operators import clean as cleaning
from tickvault.operators import warehouse as wh
from tickvault.operators.incremental import global_cutoff
from tickvault.plans.load import batch_counts as _batch_counts
from tickvault.plans.load import prepare_batch, typed_batch
from tickvault.schemas import BAR_COLUMNS
from tickvault.session import fresh_dir
from tickvault.sources import snapshots as store
from tickvault.sources import turnover
from tickvault.sources.files import new_run_id
from tickvault.sources.tables import read_table


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_files")


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_rows")


def _batch(spark: SparkSession, root: str) -> DataFrame:
    return store.latest_batch_rows(_listing(spark, root), _rows(spark, root))


def list_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """CSV objects of the store with base name and run id; fails when there are none."""
    files = store.csv_objects(_listing(spark, root)).checkpoint(eager=True)
    if files.isEmpty():
        raise ValueError("no CSV files in the cleaned-data store")
    return files


def latest_file_by_name(spark: SparkSession, root: str) -> DataFrame:
    """The file a newest-by-base-name rule would load (often a stale part file)."""
    return store.latest_file_by_name(_listing(spark, root))


def latest_complete_run(spark: SparkSession, root: str) -> DataFrame:
    """The newest finished snapshot run, its location and number of CSV files."""
    return store.latest_complete_run(_listing(spark, root))


def incomplete_runs(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot folders without ``_SUCCESS``: never loaded, safe to clean up."""
    return store.incomplete_runs(_listing(spark, root))


def union_layouts(spark: SparkSession, root: str) -> DataFrame:
    """All data lines of all complete runs, both column layouts, with their run id."""
    rows = store.rows_of_files(_rows(spark, root), store.run_files(_listing(spark, root)))
    return rows.select("run_id", "path", "line_no", *BAR_COLUMNS)


def scan_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of the newest complete run; fails when no run is complete."""
    return _batch(spark, root).select("path", "line_no", *BAR_COLUMNS)


def sort_bars(spark: SparkSession, root: str) -> DataFrame:
    """The latest run's typed bars numbered per symbol in date order."""
    return cleaning.sort_bars(typed_batch(_batch(spark, root)))


def first_per_key(spark: SparkSession, root: str) -> DataFrame:
    """One bar per (symbol, date) of the latest run: the smallest measures win, nulls last."""
    return cleaning.first_per_key(typed_batch(_batch(spark, root)).select(*BAR_COLUMNS)).select(*BAR_COLUMNS)


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stage counts of the latest run's load batch."""
    return _batch_counts(_batch(spark, root), read_table(spark, root, "load_marks"))


def _global_batch(spark: SparkSession, root: str) -> DataFrame:
    return prepare_batch(_batch(spark, root), read_table(spark, root, "load_marks"), "global")


def lookup_stock_id(spark: SparkSession, root: str) -> DataFrame:
    """Each typed batch row with the stock key of its exact symbol (null when unknown)."""
    rows = typed_bars(_batch(spark, root).select(*BAR_COLUMNS, "path", "line_no"))
    keyed = wh.lookup_stock_id(rows, read_table(spark, root, "stock_table"))
    return keyed.select("path", "line_no", "symbol", "date", "stock_id")


def new_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Batch symbols that the stock dimension lacks."""
    bars = typed_bars(_batch(spark, root).select(*BAR_COLUMNS))
    return wh.new_symbols(bars, read_table(spark, root, "stock_table"))


def assign_stock_ids(spark: SparkSession, root: str) -> DataFrame:
    """New batch symbols with their new keys: greatest stored key plus rank by symbol."""
    bars = typed_bars(_batch(spark, root).select(*BAR_COLUMNS))
    return wh.assign_stock_ids(bars, read_table(spark, root, "stock_table"))


def load_stocks(spark: SparkSession, root: str) -> DataFrame:
    """The stock dimension after adding the symbols of the batch after the overall checkpoint.

    The new rows are appended to a shallow clone of the stored warehouse, which is read back.
    """
    target = wh.Warehouse(spark, root).shallow_clone_to(fresh_dir(spark, "load-stocks"))
    target.create_tables()
    target.append_stocks(wh.assign_stock_ids(_global_batch(spark, root), target.stocks()).checkpoint())
    return target.stocks().select("stock_id", "symbol")


def assign_price_ids(spark: SparkSession, root: str) -> DataFrame:
    """New facts of the batch with their keys: greatest stored id plus rank by (stock_id, date)."""
    facts = _planned_facts(spark, root)
    return facts.select("id", "stock_id", "date")


def _planned_facts(spark: SparkSession, root: str, batch: DataFrame | None = None) -> DataFrame:
    stocks = read_table(spark, root, "stock_table")
    prices = read_table(spark, root, "price_table")
    batch = _global_batch(spark, root) if batch is None else batch
    new = wh.assign_stock_ids(batch, stocks)
    keys = wh.stock_keys(stocks).unionByName(new.select("symbol", "stock_id"))
    keyed = batch.join(keys, "symbol")
    return wh.assign_price_ids(wh.missing_facts(keyed, prices), prices)


def advance_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """The checkpoint rows of a load of the batch, per symbol and overall.

    They are appended to a shallow clone of the stored warehouse after its facts, and read back.
    """
    marks = read_table(spark, root, "load_marks")
    typed = typed_batch(_batch(spark, root))
    cut = global_cutoff(marks)
    if cut is not None:
        typed = typed.where(F.col("date") > F.lit(cut))
    target = wh.Warehouse(spark, root).shallow_clone_to(fresh_dir(spark, "advance"))
    run_id = new_run_id()
    target.load(cleaning.first_per_key(typed.select(*BAR_COLUMNS)), run_id, marks="all")
    return target.marks().where(F.col("run_id") == run_id).select("symbol", "high_water")


def new_price_rows(spark: SparkSession, root: str) -> DataFrame:
    """For the landed rows after the overall checkpoint: which price rows load, under which stock ids.

    Per (symbol, date) the earliest landing wins (ties: smallest measures,
    nulls last); known symbols keep their key, new ones get the greatest
    stored key plus their rank by symbol.
    """
    from tickvault.functions.bars import fill_volume

    raw = read_table(spark, root, "raw_bars")
    marks = read_table(spark, root, "load_marks")
    cut = global_cutoff(marks)
    if cut is not None:
        raw = raw.where(date_text_after(cut))
    bars = fill_volume(typed_bars(raw.select(*BAR_COLUMNS, "landed_at")))
    if cut is not None:
        bars = bars.where(F.col("date") > F.lit(cut))
    batch = cleaning.first_landed(bars).drop("landed_at")
    stocks = read_table(spark, root, "stock_table")
    new = wh.assign_stock_ids(batch, stocks)
    keys = wh.stock_keys(stocks).unionByName(new.select("symbol", "stock_id"))
    return batch.join(keys, "symbol").select("stock_id", *BAR_COLUMNS)


def symbol_turnover(spark: SparkSession, root: str) -> DataFrame:
    """How many symbols came and went between any two complete runs, estimated from a summary of each run."""
    summaries = turnover.RunSummaries(spark, fresh_dir(spark, "turnover"))
    summaries.add(_listing(spark, root), _rows(spark, root))
    return turnover.symbol_turnover(summaries.read())
