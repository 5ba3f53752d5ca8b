"""Loading snapshots into the warehouse.

A *batch* is the typed bars of one snapshot run: rows that do not type are
quarantined, a missing volume becomes 0, the cutoff is applied, and of several
rows for one (symbol, date) the smallest (open, high, low, close, volume),
nulls last, is kept. The batch is then loaded insert-only (see
:class:`tickvault.operators.warehouse.Warehouse`).

Two cutoff scopes are supported: ``"global"`` keeps dates after the overall
mark (a new ticker gets no history, a ticker that failed for a day keeps the
gap), ``"symbol"`` keeps dates after each ticker's own mark.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tickvault.functions.bars import date_text_after, fill_volume, first_fault, quarantined_bars, type_bars
from tickvault.operators.clean import first_landed, first_per_key
from tickvault.operators.history import corrected_prices
from tickvault.operators.ids import number_rows
from tickvault.operators.incremental import after_cutoff, after_symbol_cutoff, global_cutoff, read_checkpoint, symbol_cutoffs
from tickvault.operators.warehouse import LoadResult, Warehouse, missing_facts, stock_keys
from tickvault.schemas import BAR_COLUMNS, MEASURE_COLUMNS
from tickvault.session import path_exists
from tickvault.sources.files import new_run_id
from tickvault.sources.snapshots import latest_batch_rows, read_snapshots, rows_of_files, run_files


def _claiming(plan: Callable) -> Callable:
    """Makes a plan claim its warehouse before anything else, so that a refused run changes nothing."""

    @wraps(plan)
    def run(warehouse: Warehouse, *args, **options):
        with warehouse.claim():
            return plan(warehouse, *args, **options)

    return run


def typed_batch(rows: DataFrame, keep=()) -> DataFrame:
    """Typed, volume-filled bars of text rows (rows that do not type are dropped)."""
    typed = type_bars(rows.select(*BAR_COLUMNS, *keep))
    return fill_volume(typed.where(F.col("fault").isNull()).drop("fault"))


def apply_cutoff(bars: DataFrame, marks: DataFrame, scope: str) -> DataFrame:
    if scope == "global":
        return after_cutoff(bars, global_cutoff(marks))
    if scope == "symbol":
        return after_symbol_cutoff(bars, marks)
    if scope == "none":
        return bars
    raise ValueError(f"unknown cutoff scope {scope!r}")


def batch_counts(rows: DataFrame, marks: DataFrame, scope: str = "global") -> DataFrame:
    """One row of stage counts for a batch: read, typed, after the cutoff, offered.

    All four counts come from one aggregation over the batch; ``offered`` is
    the number of distinct (symbol, date) keys after the cutoff.
    """
    typed = type_bars(rows.select(*BAR_COLUMNS))
    ok = F.col("fault").isNull()
    if scope == "global":
        cut = global_cutoff(marks)
        after = ok & (F.col("date") > F.lit(cut)) if cut is not None else ok
    elif scope == "none":
        after = ok
    else:
        typed = typed.join(symbol_cutoffs(marks), "symbol", "left")
        after = ok & (F.col("cutoff").isNull() | (F.col("date") > F.col("cutoff")))
    key = F.when(after, F.struct("symbol", "date"))
    return typed.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(ok).alias("rows_typed"),
        F.count_if(after).alias("rows_after_cutoff"),
        F.count_distinct(key).alias("rows_offered"),
    )


def prepare_batch(
    rows: DataFrame,
    marks: DataFrame,
    scope: str = "global",
    observe: tuple[Observation, Observation] | None = None,
) -> DataFrame:
    """The load batch of snapshot rows: typed, filled, cut off, one row per (symbol, date).

    With a global cutoff the date text is pre-filtered first, so the scan of
    the rows can skip what is older than the checkpoint. ``observe`` takes two
    observations that receive ``rows`` (typed rows after the cutoff) and
    ``keys`` (rows of the batch) when the batch is first computed.
    """
    if scope == "global":
        cut = global_cutoff(marks)
        if cut is not None:
            rows = rows.where(date_text_after(cut))
        bars = after_cutoff(typed_batch(rows), cut)
    else:
        bars = apply_cutoff(typed_batch(rows), marks, scope)
    bars = bars.select(*BAR_COLUMNS)
    if observe is None:
        return first_per_key(bars)
    after, offered = observe
    batch = first_per_key(bars.observe(after, F.count(F.lit(1)).alias("rows")))
    return batch.observe(offered, F.count(F.lit(1)).alias("keys"))


@_claiming
def load_snapshot(
    warehouse: Warehouse,
    listing: DataFrame,
    rows: DataFrame,
    scope: str = "global",
    run_id: str | None = None,
    stop_after_stocks: bool = False,
) -> LoadResult:
    """Loads the latest complete snapshot run into ``warehouse``.

    Quarantines the rows that do not type, counts the batch's rows (read,
    typed, after the cutoff, offered; in ``result.counts``, observed during
    the quarantine write and the batch checkpoint, so counting costs no scan of
    its own), applies the checkpoint of
    ``scope`` (``"global"``, ``"symbol"`` or ``"none"`` when the checkpoint is
    lost), keeps one row per (symbol, date), appends new symbols and facts, and
    then the checkpoint rows for a non-empty batch.
    """
    run_id = run_id or new_run_id()
    warehouse.create_tables()
    batch_rows = latest_batch_rows(listing, rows)
    # the stage counts are observed while the rows are written or checkpointed anyway
    tag = uuid.uuid4().hex[:12]
    read, after, offered = (Observation(f"{stage}-{tag}") for stage in ("read", "after", "offered"))
    observed = batch_rows.select(*BAR_COLUMNS, "path", "line_no").observe(
        read, F.count(F.lit(1)).alias("rows"), F.count_if(first_fault().isNull()).alias("typed")
    )
    warehouse.append_quarantine(quarantined_bars(observed), run_id)
    batch = prepare_batch(batch_rows, warehouse.marks(), scope, observe=(after, offered))
    marks = {"global": "global", "symbol": "symbol", "none": "global"}[scope]
    result = warehouse.load(batch, run_id, marks=marks, stop_after_stocks=stop_after_stocks)
    result.counts = {
        "rows_read": int(read.get["rows"]),
        "rows_typed": int(read.get["typed"]),
        "rows_after_cutoff": int(after.get["rows"]),
        "rows_offered": int(offered.get["keys"]),
    }
    return result


@_claiming
def first_load(warehouse: Warehouse, raw: DataFrame, run_id: str | None = None) -> LoadResult:
    """Loads the whole landed history, into an empty warehouse or beside what it holds.

    Per (symbol, date) the row that landed first wins (ties: smallest measures,
    nulls last); the checkpoint gets each symbol's greatest date.
    """
    run_id = run_id or new_run_id()
    warehouse.create_tables()
    warehouse.append_quarantine(quarantined_bars(raw.select(*BAR_COLUMNS, "source_file")), run_id)
    bars = typed_batch(raw, keep=("landed_at",))
    batch = first_landed(bars.select(*BAR_COLUMNS, "landed_at")).drop("landed_at")
    return warehouse.load(batch, run_id, marks="all")


@_claiming
def load_whole_files(warehouse: Warehouse, raw: DataFrame, run_id: str | None = None) -> tuple[LoadResult, DataFrame]:
    """Loads each landed file completely or not at all; returns what was added and the refused files.

    A file is refused when one of its rows does not type: it adds neither facts nor symbols, its faulty rows go to
    the quarantine, and the report has ``source_file, rows, faulty_rows`` and ``reason``, the faults' columns. Of the
    others, the one that landed first decides on a (symbol, date), and within it the smallest measures. The facts
    keep their ``source_file``.
    """
    run_id = run_id or new_run_id()
    rows = raw.select(*BAR_COLUMNS, "source_file", "landed_at")
    fault = first_fault()
    files = rows.groupBy("source_file").agg(
        F.min("landed_at").alias("file_landed_at"),
        F.count("*").alias("rows"),
        F.count(fault).alias("faulty_rows"),
        F.array_join(F.array_sort(F.collect_set(fault)), ", ").alias("reason"),
    ).checkpoint()
    warehouse.append_quarantine(quarantined_bars(rows.drop("landed_at")), run_id)
    accepted = files.where("faulty_rows = 0").select("source_file", F.struct("file_landed_at", "source_file").alias("turn"))
    bars = typed_batch(rows.join(accepted, "source_file"), keep=("source_file", "turn"))
    result = warehouse.load(first_landed(bars, landed="turn").drop("turn"), run_id, marks="all")
    return result, files.where("faulty_rows > 0").select("source_file", "rows", "faulty_rows", "reason")


@_claiming
def apply_corrections(warehouse: Warehouse, bars: DataFrame) -> DataFrame:
    """Restates the stored facts that later landed ``bars`` correct; returns the facts changed.

    No fact is added or removed, and applying the same bars again changes nothing.
    """
    changed = corrected_prices(bars, warehouse.stocks(), warehouse.prices()).checkpoint()
    warehouse.restate_prices(changed)
    return changed


@_claiming
def rebuild(warehouse: Warehouse, store: str) -> LoadResult:
    """Builds ``warehouse`` from the CSV files of every complete run under the folder ``store``.

    Per (symbol, date) the earliest run wins, within it the smallest measures. Rows that do not type are
    quarantined. The facts returned carry the ``run_id`` that won. Fails when no run is complete.
    """
    rows = read_snapshots(warehouse.spark, store)
    run_id = new_run_id()
    warehouse.create_tables()
    warehouse.append_quarantine(quarantined_bars(rows).withColumnRenamed("run_id", "snapshot_run"), run_id)
    batch = first_landed(typed_batch(rows, keep=("run_id",)), landed="run_id")
    return warehouse.load(batch, run_id, marks="all")


@_claiming
def seed_checkpoint(warehouse: Warehouse, stocks: DataFrame, prices: DataFrame, text_file: str) -> DataFrame:
    """Starts the checkpoint of ``warehouse`` from an older loader's; returns the marks appended.

    ``text_file`` holds the date of the last load, with or without a time; a missing or blank file gives no
    overall mark, any other text fails. Each symbol's mark is the greatest date of its facts. Marks that the
    checkpoint has reached already are not appended again.
    """
    spark, text = warehouse.spark, None
    if path_exists(spark, text_file):
        text = "".join(r.value for r in spark.read.text(text_file, wholetext=True).collect()).strip()
    facts = prices.where("stock_id is not null").groupBy("stock_id").agg(F.max("date").alias("high_water"))
    marks = facts.join(stocks, "stock_id").groupBy("symbol").agg(F.max("high_water").alias("high_water"))
    if text:
        overall = dt.datetime.fromisoformat(text).date()
        marks = marks.unionByName(spark.createDataFrame([(None, overall)], "symbol string, high_water date"))
    reached = read_checkpoint(warehouse.marks()).select(F.col("symbol").alias("_of"), F.col("high_water").alias("_high"))
    known = F.col("symbol").eqNullSafe(F.col("_of")) & (F.col("high_water") <= F.col("_high"))
    marks = marks.join(reached, known, "left_anti").checkpoint()
    warehouse.append_marks(marks, new_run_id())
    return marks


@_claiming
def replay_runs(
    warehouse: Warehouse,
    listing: DataFrame,
    rows: DataFrame,
    scope: str = "global",
) -> DataFrame:
    """Loads every complete snapshot run in run order, each after the previous one's checkpoint.

    The sequence needs no driver loop. With a global checkpoint, a run keeps
    the dates after the greatest date of all earlier runs (or the starting
    mark); with per-symbol checkpoints the same holds per ticker. So each
    run's cutoff is a running maximum over runs, computed with one window over
    (run) or (symbol, run) maxima. A (symbol, date) is then added by the
    earliest run that keeps it, unless it was already stored (only stored
    keys within the replayed dates are read, by year partition). New symbols get
    ids in (first run, symbol) order and facts in (run, stock_id, date) order,
    as sequential loads would assign them.

    Returns the facts added with ``symbol`` and the ``run_id`` that added them.
    """
    warehouse.create_tables()
    marks = warehouse.marks()
    files = run_files(listing)
    bars = typed_batch(rows_of_files(rows, files), keep=("run_id",))
    per_run_key = ["run_id"] if scope == "global" else ["symbol", "run_id"]
    group = [] if scope == "global" else ["symbol"]
    maxima = bars.groupBy(*per_run_key).agg(F.max("date").alias("_run_high"))
    spec = Window.partitionBy(*group).orderBy("run_id") if group else Window.orderBy("run_id")
    w = spec.rowsBetween(Window.unboundedPreceding, -1)
    marks_before = maxima.select(*per_run_key, F.max("_run_high").over(w).alias("_earlier"))
    if scope == "global":
        start = global_cutoff(marks)
        marks_before = marks_before.withColumn("_start", F.lit(start).cast("date"))
    else:
        marks_before = marks_before.join(
            symbol_cutoffs(marks).withColumnRenamed("cutoff", "_start"), "symbol", "left"
        )
    cut = F.greatest("_earlier", "_start")
    kept = bars.join(marks_before, per_run_key).where(cut.isNull() | (F.col("date") > cut))
    per_run = first_per_key(kept.select(*BAR_COLUMNS, "run_id"), keys=("run_id", "symbol", "date"))
    first = per_run.groupBy("symbol", "date").agg(
        F.min_by(F.struct(*MEASURE_COLUMNS, "run_id"), F.col("run_id")).alias("b")
    ).select("symbol", "date", "b.*").checkpoint(eager=True)

    stocks = warehouse.stocks()
    firsts = first.groupBy("symbol").agg(F.min("run_id").alias("first_run"))
    fresh_symbols = firsts.join(stocks.select("symbol"), "symbol", "left_anti")
    base = warehouse.max_key("stock_table", "stock_id")
    new_stocks = number_rows(fresh_symbols, ["first_run", "symbol"], "stock_id", base=base).select(
        "stock_id", "symbol"
    )
    if not new_stocks.isEmpty():
        warehouse.append_stocks(new_stocks)
    keyed = first.join(stock_keys(warehouse.stocks()), "symbol")
    fresh = missing_facts(keyed, warehouse.prices(with_year=True))
    id_base = warehouse.max_key("price_table", "id")
    facts = number_rows(fresh, ["run_id", "stock_id", "date"], "id", base=id_base)
    facts = facts.select("symbol", "stock_id", "id", "date", *MEASURE_COLUMNS, "run_id").checkpoint(eager=True)
    if not facts.isEmpty():
        warehouse.append_prices(facts)
    advanced = kept.groupBy("run_id", "symbol").agg(F.max("date").alias("high_water"))
    if scope == "global":
        advanced = advanced.groupBy("run_id").agg(F.max("high_water").alias("high_water")).select(
            "run_id", F.lit(None).cast("string").alias("symbol"), "high_water"
        )
    warehouse.append_mark_rows(advanced.select("run_id", "symbol", "high_water"))
    return facts
