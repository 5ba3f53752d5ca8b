"""Checkpoints, cutoffs and lateness.

Progress is kept in ``load_marks`` ``(run_id, symbol, high_water, written_at)``:
one row per loaded symbol with the latest date loaded, plus a row with a null
symbol for the run as a whole. A *global* cutoff is the greatest overall mark;
a *per-symbol* cutoff is the greatest mark of that exact symbol, so a new
ticker keeps its whole history and a ticker that failed for some days catches
up. Rows are kept when strictly newer than their cutoff.

A global cutoff is one date: it is read once and applied as a literal, so the
filter reaches the Parquet scan. Per-symbol cutoffs are a small table (one row
per ticker) joined to the bars.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.functions.bars import parse_bar_date


def read_checkpoint(marks: DataFrame) -> DataFrame:
    """Latest mark per symbol, plus one row with a null symbol for the overall mark."""
    return marks.groupBy("symbol").agg(F.max("high_water").alias("high_water"))


def global_cutoff(marks: DataFrame) -> dt.date | None:
    """The greatest overall (null-symbol) mark, or ``None`` when there is none."""
    row = marks.where(F.col("symbol").isNull()).agg(F.max("high_water").alias("m")).collect()
    return row[0]["m"] if row else None


def symbol_cutoffs(marks: DataFrame) -> DataFrame:
    """``(symbol, cutoff)``: the greatest mark of each exact symbol."""
    return (
        marks.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.max("high_water").alias("cutoff"))
    )


def after_cutoff(bars: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """Bars dated strictly after ``cutoff``; every bar when it is ``None``."""
    if cutoff is None:
        return bars
    return bars.where(F.col("date") > F.lit(cutoff))


def after_symbol_cutoff(bars: DataFrame, marks: DataFrame) -> DataFrame:
    """Bars dated after their own symbol's mark; symbols without a mark keep everything."""
    cut = symbol_cutoffs(marks)
    joined = bars.join(cut, "symbol", "left")
    return joined.where(F.col("cutoff").isNull() | (F.col("date") > F.col("cutoff"))).select(*bars.columns)


def high_water_mark(raw: DataFrame) -> DataFrame:
    """One row: the greatest usable bar date in landed rows (null when there is none)."""
    return raw.agg(F.max(parse_bar_date("date")).alias("high_water"))


def symbol_high_water(raw: DataFrame) -> DataFrame:
    """Greatest usable bar date per non-null symbol."""
    d = parse_bar_date("date")
    return (
        raw.where(F.col("symbol").isNotNull() & d.isNotNull())
        .groupBy("symbol")
        .agg(F.max(d).alias("high_water"))
    )


def new_marks(bars: DataFrame) -> DataFrame:
    """Checkpoint rows for a loaded batch: greatest date per symbol plus the overall one.

    The overall row is derived from the per-symbol maxima (one row per
    ticker), not from the bars again. Empty input gives no rows.
    """
    per_symbol = bars.groupBy("symbol").agg(F.max("date").alias("high_water"))
    overall = per_symbol.agg(F.max("high_water").alias("high_water")).where(
        F.col("high_water").isNotNull()
    )
    return per_symbol.unionByName(overall.select(F.lit(None).cast("string").alias("symbol"), "high_water"))


def stalled_symbols(marks: DataFrame) -> DataFrame:
    """Symbols whose latest mark is earlier than the overall mark, with the days behind."""
    overall = global_cutoff(marks)
    per = symbol_cutoffs(marks).withColumnRenamed("cutoff", "last_high")
    if overall is None:
        per = per.where(F.lit(False))
    return per.where(F.col("last_high") < F.lit(overall)).select(
        "symbol",
        "last_high",
        F.lit(overall).cast("date").alias("overall"),
        F.datediff(F.lit(overall), F.col("last_high")).cast("int").alias("behind_days"),
    )


def late_bars(bars: DataFrame) -> DataFrame:
    """Bars that landed after a newer bar of the same symbol had already landed.

    ``prior_high`` is the greatest date of the symbol among rows landed
    strictly earlier. Rows are first reduced to one per (symbol, landing) with
    its greatest date, so the running maximum walks landings, not rows; the
    window is per symbol and ordered by landing time.
    """
    from pyspark.sql import Window

    per_landing = bars.groupBy("symbol", "landed_at").agg(F.max("date").alias("_landing_high"))
    w = Window.partitionBy("symbol").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_landing.select("symbol", "landed_at", F.max("_landing_high").over(w).alias("prior_high"))
    return (
        bars.join(prior, ["symbol", "landed_at"])
        .where(F.col("prior_high") > F.col("date"))
        .select("symbol", "date", "source_file", "landed_at", "prior_high")
        .dropDuplicates(["symbol", "date", "source_file"])
    )
