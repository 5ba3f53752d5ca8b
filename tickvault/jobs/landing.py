"""Reports over the landed raw rows (``raw_bars``) and the checkpoint history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions.bars import (
    date_text_after,
    fill_volume,
    measure_value,
    parse_date_text,
    quarantined_bars,
    type_bars,
    typed_bars,
)
from tickvault.operators import clean as cleaning
from tickvault.operators import history, incremental, quality
from tickvault.operators.warehouse import Warehouse, stock_keys
from tickvault.schemas import BAR_COLUMNS, MEASURE_COLUMNS
from tickvault.session import fresh_dir
from tickvault.sources.tables import read_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_bars")


def _set_aside(spark: SparkSession, rows: DataFrame, run_id: str) -> DataFrame:
    """Writes ``rows`` to the quarantine of a new work folder and reads them back."""
    store = Warehouse(spark, fresh_dir(spark, run_id))
    store.append_quarantine(rows, run_id)
    return store.quarantine().select(*rows.columns)


def scan_raw_strings(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows as stored: seven text columns and ``source_file``."""
    return _raw(spark, root).select(*BAR_COLUMNS, "source_file")


def scan_raw_typed(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows that type cleanly, typed, with ``source_file`` and ``landed_at``; nothing filled.

    The others go to the quarantine of a new work folder.
    """
    _set_aside(spark, quarantine_bad_bars(spark, root), "scan-typed")
    return typed_bars(_raw(spark, root).select(*BAR_COLUMNS, "source_file", "landed_at"))


def quarantine_bad_bars(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows that do not type, text unchanged, with the first failing column as ``reason``."""
    return quarantined_bars(_raw(spark, root).select(*BAR_COLUMNS, "source_file"))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count of each raw column, in file order."""
    return quality.null_profile(_raw(spark, root))


def filter_null(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows whose open price is null."""
    return quality.filter_null(_raw(spark, root).select(*BAR_COLUMNS, "source_file"), "open")


def check_row_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows the warehouse would refuse, one row per broken rule; also kept in a new quarantine."""
    return _set_aside(spark, quality.check_row_constraints(_raw(spark, root)), "row-constraints")


def preview(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 landed rows in a fixed total order."""
    order = ["landed_at", "source_file", "symbol", "date", "open", "high", "low", "close", "volume"]
    cols = BAR_COLUMNS + ["source_file", "landed_at"]
    return quality.preview(_raw(spark, root).select(*cols), 20, order)


def dedupe_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct typed, volume-filled bars with the number of landed copies of each."""
    from tickvault.functions.bars import fill_volume

    return cleaning.count_copies(fill_volume(typed_bars(_raw(spark, root).select(*BAR_COLUMNS))))


def text_variant_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Bars that landed in several textual forms."""
    return cleaning.text_variant_duplicates(_raw(spark, root))


def clean_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: rows read, set aside, volumes filled and bars kept."""
    return cleaning.clean_report(_raw(spark, root))


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """The greatest usable bar date of the landed rows: the extraction cutoff."""
    return incremental.high_water_mark(_raw(spark, root))


def symbol_high_water(spark: SparkSession, root: str) -> DataFrame:
    """The greatest usable bar date per symbol."""
    return incremental.symbol_high_water(_raw(spark, root))


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct date text with its date (time of day dropped) or null when not a date."""
    texts = _raw(spark, root).select(F.col("date").alias("date_text")).where(F.col("date_text").isNotNull()).distinct()
    d = parse_date_text("date_text")
    return texts.select("date_text", d.alias("date"), d.isNotNull().alias("valid"))


def parse_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Each measure column's distinct texts: valid or not, and the exact decimal value."""
    raw = _raw(spark, root)
    stacked = raw.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("column_name"), F.col(m).alias("text")) for m in MEASURE_COLUMNS])).alias("m")
    ).select("m.*").where(F.col("text").isNotNull()).distinct()
    value = (
        F.when(F.col("column_name") == "volume", measure_value("volume", F.col("text")).cast("decimal(18,4)"))
        .otherwise(measure_value("open", F.col("text")))
    )
    missing = F.col("text") == "NaN"
    return stacked.select(
        "column_name",
        "text",
        (missing | value.isNotNull()).alias("valid"),
        F.when(~missing, value).cast("decimal(18,4)").alias("value"),
    )


def filter_after_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Typed landed rows dated after the overall checkpoint, with ``source_file``."""
    cutoff = incremental.global_cutoff(read_table(spark, root, "load_marks"))
    raw = _raw(spark, root)
    if cutoff is not None:
        raw = raw.where(date_text_after(cutoff))
    bars = typed_bars(raw.select(*BAR_COLUMNS, "source_file"))
    return incremental.after_cutoff(bars, cutoff)


def filter_after_symbol_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Typed landed rows dated after their own symbol's checkpoint, with ``source_file``."""
    marks = read_table(spark, root, "load_marks")
    bars = typed_bars(_raw(spark, root).select(*BAR_COLUMNS, "source_file"))
    return incremental.after_symbol_cutoff(bars, marks)


def distinct_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols with a typed landed bar newer than the overall checkpoint."""
    return filter_after_cutoff(spark, root).select("symbol").distinct()


def bar_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each landed bar, with the time from which and until which it held."""
    bars = typed_bars(read_table(spark, root, "raw_bars").select(*BAR_COLUMNS, "landed_at"))
    return history.bar_versions(fill_volume(bars))


def late_bars(spark: SparkSession, root: str) -> DataFrame:
    """Typed landed bars that arrived after a newer bar of their symbol."""
    bars = typed_bars(_raw(spark, root).select(*BAR_COLUMNS, "source_file", "landed_at"))
    return incremental.late_bars(bars)


def approx_distinct_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct symbols per landed file, by one sketch for each file.

    The sketch keeps small sets exactly and errs by about 1% on large ones.
    """
    marked = F.concat(F.lit("."), "symbol")  # the sketch leaves out empty texts
    sketch = F.hll_sketch_agg(marked, F.lit(14))
    return _raw(spark, root).groupBy("source_file").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("symbols")
    )


def read_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """The committed checkpoint: latest mark per symbol and overall."""
    return incremental.read_checkpoint(read_table(spark, root, "load_marks"))


def stalled_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols whose checkpoint lags the overall one, with the days behind."""
    return incremental.stalled_symbols(read_table(spark, root, "load_marks"))


def new_prices(spark: SparkSession, root: str) -> DataFrame:
    """Distinct landed (symbol, date) keys that the price fact does not hold."""
    bars = typed_bars(_raw(spark, root).select(*BAR_COLUMNS)).select("symbol", "date").distinct()
    stocks = read_table(spark, root, "stock_table")
    prices = read_table(spark, root, "price_table")
    keyed = bars.join(stock_keys(stocks), "symbol", "left")
    stored = prices.select("stock_id", "date").where(F.col("stock_id").isNotNull()).distinct()
    return keyed.join(stored, ["stock_id", "date"], "left_anti").select("symbol", "date")


def lost_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars that disagree with the stored fact of the same stock and day."""
    from tickvault.functions.bars import fill_volume

    bars = fill_volume(typed_bars(_raw(spark, root).select(*BAR_COLUMNS)))
    return quality.lost_corrections(
        bars, read_table(spark, root, "stock_table"), read_table(spark, root, "price_table")
    )


__all__ = [n for n in dir() if not n.startswith("_")] + ["type_bars"]
