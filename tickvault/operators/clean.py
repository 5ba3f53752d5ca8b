"""Cleaning operators over typed bars.

All per-key choices are aggregates over a struct sort key (``min``/``max`` of
``struct(key..., payload...)``) instead of ``row_number`` windows: Spark then
combines rows map-side before the shuffle, so a ticker landed over and over
collapses early and no single task has to sort all of its copies.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.functions.bars import fill_volume, measure_order, type_bars, typed_bars
from tickvault.operators.ids import number_rows
from tickvault.schemas import BAR_COLUMNS, MEASURE_COLUMNS


def dedupe_bars(bars: DataFrame) -> DataFrame:
    """One row per distinct typed bar (all seven columns; null equals null)."""
    return bars.select(*BAR_COLUMNS).dropDuplicates()


def count_copies(bars: DataFrame) -> DataFrame:
    """Distinct typed bars with ``copies``, the number of input rows equal to each."""
    return bars.groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def _pick(bars: DataFrame, keys: list[str], order: list, pick=F.min) -> DataFrame:
    payload = [c for c in bars.columns if c not in keys]
    ordered = F.struct(
        *[o.alias(f"_k{i}") for i, o in enumerate(order)],
        *[F.col(c) for c in payload],
    )
    return bars.groupBy(*keys).agg(pick(ordered).alias("_best")).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in payload]
    )


def first_per_key(bars: DataFrame, keys=("symbol", "date")) -> DataFrame:
    """Keeps, per key, the bar with the smallest (open, high, low, close, volume), nulls last."""
    return _pick(bars, list(keys), measure_order())


def first_landed(bars: DataFrame, landed: str = "landed_at", keys=("symbol", "date")) -> DataFrame:
    """Keeps, per key, the bar that landed first; ties go to the smallest measures, nulls last."""
    return _pick(bars, list(keys), [F.col(landed)] + measure_order())


def clean(raw: DataFrame) -> DataFrame:
    """Typed, volume-filled, de-duplicated bars of raw text rows (rows that do not type are left out)."""
    return dedupe_bars(fill_volume(typed_bars(raw.select(*BAR_COLUMNS))))


def sort_bars(bars: DataFrame) -> DataFrame:
    """Numbers each symbol's bars ``seq`` = 1, 2, ... by date, ties by measures ascending, nulls last.

    Rows are range-partitioned on (symbol, date, measures), so a ticker with a
    huge history is spread over several tasks and numbered with per-partition
    offsets; output is laid out symbol by symbol in date order, ready for writing.
    """
    order = [F.col("symbol"), F.col("date")]
    for m in MEASURE_COLUMNS:
        order.append(F.col(m).asc_nulls_last())
    numbered = number_rows(bars.select(*BAR_COLUMNS), order, "seq", within=["symbol"])
    return numbered.select(*BAR_COLUMNS, F.col("seq").cast("int").alias("seq"))


def text_variant_duplicates(raw: DataFrame) -> DataFrame:
    """Typed bars that arrived in two or more distinct texts, with ``variants``."""
    typed = type_bars(raw.select(*BAR_COLUMNS), keep_text=True).where(F.col("fault").isNull())
    texts = fill_volume(typed).select(*BAR_COLUMNS, "text").dropDuplicates()
    return (
        texts.groupBy(*BAR_COLUMNS)
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
    )


def clean_report(raw: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per landed file: rows read, rows that do not type, volumes filled, distinct bars kept."""
    typed = type_bars(raw.select(*BAR_COLUMNS, file_col)).withColumn("_filled", F.col("volume").isNull())
    good = F.col("fault").isNull()
    bars = fill_volume(typed).groupBy(file_col, *BAR_COLUMNS, "fault").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if("_filled").alias("_filled")
    )
    return bars.groupBy(file_col).agg(
        F.sum("_rows").alias("rows_read"),
        F.sum(F.when(good, 0).otherwise(F.col("_rows"))).alias("rows_bad"),
        F.sum(F.when(good, F.col("_filled")).otherwise(0)).alias("volumes_filled"),
        F.count_if(good).alias("bars_kept"),
    )


__all__ = [
    "MEASURE_COLUMNS",
    "dedupe_bars",
    "count_copies",
    "first_per_key",
    "first_landed",
    "clean",
    "sort_bars",
    "text_variant_duplicates",
    "clean_report",
]
