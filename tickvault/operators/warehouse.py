"""The stock dimension and price fact warehouse, loaded insert-only.

Tables are Parquet folders under one root:

- ``stock_table.parquet``: ``stock_id BIGINT, symbol STRING``; one row per
  exact, case-sensitive symbol (``NA`` is a symbol, ``qxza`` is not ``QXZA``);
- ``price_table.parquet``: ``id BIGINT, stock_id BIGINT, date DATE,
  open/high/low/close DECIMAL(18,4), volume BIGINT``; one row per stock and
  day. It is stored partitioned by ``year`` so that the conflict check of a
  load reads only the years the batch touches; readers never see ``year``. It
  changes in whole commits (see ``sources.commits``): loads add facts,
  corrections and compaction replace the years they touch;
- ``load_marks.parquet``: the checkpoint history (see ``incremental``).

A load never updates or deletes: it appends the symbols the dimension lacks,
then the (stock, day) facts the fact table lacks, then the checkpoint. Each
step recomputes "what is missing" from the stored tables, so a load that
stopped anywhere can simply be run again: a rerun appends only what the first
attempt did not. A writer claims the warehouse first, so that of two loads
started together one fails before it changes anything.

Keys are assigned deterministically: new symbols get the greatest stored
``stock_id`` plus their rank in code-point order, new facts the greatest stored
``id`` plus their rank in (stock_id, date) order, both computed with
:func:`tickvault.operators.ids.number_rows` rather than a one-task ranking.
"""

from __future__ import annotations

import datetime as dt
import time
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tickvault.operators.ids import number_rows
from tickvault.operators.incremental import new_marks
from tickvault.schemas import BAR_COLUMNS, MARK_SCHEMA, MEASURE_COLUMNS, PRICE_SCHEMA, STOCK_SCHEMA
from tickvault.session import create_text, is_directory, list_children, path_exists, read_text
from tickvault.sources.commits import ALL, CommittedTable, Staged

STOCKS = "stock_table"
PRICES = "price_table"
MARKS = "load_marks"
QUARANTINE = "quarantine"
CLAIMS = "_claims"
CLAIM_HOURS = 12.0
MOST_KEYS = 1_000_000  # of 12 bytes each, sent to all tasks

YEAR = StructField("year", IntegerType())
_STORED_PRICE_SCHEMA = StructType([*PRICE_SCHEMA.fields, YEAR])
PRICE_COLUMNS_OUT = [f.name for f in PRICE_SCHEMA.fields]


def stock_keys(stocks: DataFrame) -> DataFrame:
    """``(symbol, stock_id)``, one row per symbol (the smallest id if a symbol is stored twice)."""
    return stocks.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.min("stock_id").alias("stock_id"))


def _scalar(df: DataFrame, expr) -> object:
    return df.agg(expr.alias("v")).collect()[0]["v"]


def footer_max(spark: SparkSession, path: str, column: str, schema: StructType | None = None) -> object:
    """Greatest value of ``column`` in the Parquet files under ``path``, read from file footers.

    The greatest stored key is needed by every load, and scanning the key
    column of a large fact table for it would cost a pass over every file.
    Parquet footers carry each column's min/max statistics, and Spark's
    file-source-v2 Parquet reader answers ``max`` from them when aggregate
    pushdown is on. Both settings are made on a separate session (sharing the
    SparkContext) so the caller's session is untouched. A file without
    statistics makes the pushed-down read fail; the key column is then scanned.
    """
    meta = spark.newSession()
    v1 = meta.conf.get("spark.sql.sources.useV1SourceList")
    meta.conf.set("spark.sql.sources.useV1SourceList", ",".join(f for f in v1.split(",") if f.strip() != "parquet"))
    meta.conf.set("spark.sql.parquet.aggregatePushdown", "true")

    def read(session: SparkSession) -> DataFrame:
        reader = session.read if schema is None else session.read.schema(schema)
        return reader.option("recursiveFileLookup", "true").parquet(path).select(column)

    try:
        return _scalar(read(meta), F.max(column))
    except Exception:
        return _scalar(read(spark), F.max(column))


def new_symbols(batch: DataFrame, stocks: DataFrame) -> DataFrame:
    """Distinct batch symbols that no dimension row holds exactly."""
    return (
        batch.select("symbol")
        .where(F.col("symbol").isNotNull())
        .distinct()
        .join(stocks.select("symbol"), "symbol", "left_anti")
    )


def assign_stock_ids(batch: DataFrame, stocks: DataFrame, base: int | None = None) -> DataFrame:
    """``(symbol, stock_id)`` for new symbols: greatest stored id (``base`` when known) plus rank by symbol."""
    base = (_scalar(stocks, F.max("stock_id")) if base is None else base) or 0
    return number_rows(new_symbols(batch, stocks), ["symbol"], "stock_id", base=base).select(
        "symbol", "stock_id"
    )


def lookup_stock_id(bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Adds the ``stock_id`` of each bar's exact symbol (null when the dimension lacks it)."""
    return bars.join(stock_keys(stocks), "symbol", "left")


def stored_price_keys(
    prices: DataFrame, first: dt.date | None, last: dt.date | None, years: list[int] | None = None
) -> DataFrame:
    """Stored (stock_id, date) keys within [first, last], and of ``years`` if given.

    When ``prices`` carries the ``year`` partition column the same range is
    also stated on it, so only the partitions of those years are listed and read.
    """
    keys = prices
    if first is not None:
        keys = keys.where(F.col("date") >= F.lit(first))
        if "year" in prices.columns:
            keys = keys.where(F.col("year") >= F.lit(first.year))
    if last is not None:
        keys = keys.where(F.col("date") <= F.lit(last))
        if "year" in prices.columns:
            keys = keys.where(F.col("year") <= F.lit(last.year))
    if years is not None and "year" in prices.columns:
        keys = keys.where(F.col("year").isin(years))
    return keys.select("stock_id", "date")


def missing_facts(keyed: DataFrame, prices: DataFrame, bars: DataFrame | None = None) -> DataFrame:
    """Keyed bars whose (stock_id, date) the fact table does not hold.

    Only the years that the bars are of are read: one late bar does not open all years since. The keys of up to
    ``MOST_KEYS`` bars go to all tasks, so that of the stored facts only those found again are shuffled. ``bars`` may
    give a stored table with the same dates and no fewer rows, which is cheaper to look through than ``keyed``.
    """
    years = F.collect_set(F.year("date")).alias("years")
    dates = keyed if bars is None else bars
    bounds = dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi"), years, F.count("*").alias("n")).collect()[0]
    stored = stored_price_keys(prices, bounds["lo"], bounds["hi"], sorted(bounds["years"]))
    if bounds["n"] <= MOST_KEYS:
        stored = stored.join(F.broadcast(keyed.select("stock_id", "date")), ["stock_id", "date"], "left_semi")
    return keyed.join(stored, ["stock_id", "date"], "left_anti")


def assign_price_ids(facts: DataFrame, prices: DataFrame, base: int | None = None) -> DataFrame:
    """Adds ``id``: greatest stored id (``base`` when known) plus rank in (stock_id, date) order."""
    base = (_scalar(prices, F.max("id")) if base is None else base) or 0
    return number_rows(facts, ["stock_id", "date"], "id", base=base)


class WarehouseBusy(RuntimeError):
    """Raised when another run is writing to the warehouse. Nothing was changed."""


class BrokenRule(ValueError):
    """Raised when facts would break a declared key. Nothing was changed."""


@dataclass
class LoadResult:
    """What one load appended: the new dimension rows, facts and checkpoint rows."""

    stocks: DataFrame
    facts: DataFrame
    marks: DataFrame | None
    unknown_symbols: DataFrame | None = None
    counts: dict | None = None


class Warehouse:
    """A warehouse root holding the dimension, fact and checkpoint tables.

    With ``base`` the warehouse is a *shallow clone*: it reads the base
    warehouse's tables in place, united with the rows appended under its own
    root, and writes only under its own root. A dry run or what-if load then
    costs the rows it adds, not a copy of the fact table.
    """

    def __init__(self, spark: SparkSession, root: str, base: "Warehouse | None" = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.facts = CommittedTable(spark, self.path(PRICES), PRICE_SCHEMA, YEAR)
        self._claimed = False

    @contextmanager
    def claim(self, hours: float = CLAIM_HOURS) -> Iterator[None]:
        """Keeps other writers out while the body runs; fails if one is at work.

        A claim is a file that must not exist yet, and ends with a second one. That of a run which died ends by
        itself after ``hours``. Should that run still be alive, its facts are refused, as the table has changed.
        """
        if self._claimed:
            yield
            return
        names = list_children(self.spark, f"{self.root}/{CLAIMS}")
        last = max((int(name.split(".")[0]) for name in names), default=0)
        if last and f"{last}.done" not in names:
            since = float(read_text(self.spark, f"{self.root}/{CLAIMS}/{last}.run"))
            if time.time() - since < hours * 3600:
                raise WarehouseBusy(f"another run is writing to {self.root}; nothing was changed")
        own = f"{self.root}/{CLAIMS}/{last + 1}"
        if not create_text(self.spark, f"{own}.run", str(time.time())):
            raise WarehouseBusy(f"another run is writing to {self.root}; nothing was changed")
        self._claimed = True
        try:
            yield
        finally:
            self._claimed = False
            create_text(self.spark, f"{own}.done", "")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    # -- reading -------------------------------------------------------------
    def _read(self, table: str, schema: StructType) -> DataFrame:
        """The stored table (united with the base's), or an empty one when it was never created."""
        path = self.path(table)
        if not path_exists(self.spark, path):
            own = self.spark.createDataFrame([], schema)
        else:
            own = self.spark.read.schema(schema).parquet(path)
        return own if self.base is None else own.unionByName(self.base._read(table, schema))

    def stocks(self) -> DataFrame:
        return self._read(STOCKS, STOCK_SCHEMA)

    def prices(self, with_year: bool = False, years: list[int] | None = None) -> DataFrame:
        """The facts, or those of some ``years``. ``with_year`` keeps the partition column."""
        path = self.path(PRICES)
        if path_exists(self.spark, path) and not is_directory(self.spark, path):  # written by another loader
            stored = self.spark.read.schema(PRICE_SCHEMA).parquet(path).withColumn("year", F.year("date"))
            stored = stored if years is None else stored.where(F.col("year").isin(years))
        else:
            stored = self.facts.read(years)
        if self.base is not None:
            inherited = self.base.prices(True, years)
            replaced = self.facts.replaced()
            if ALL in replaced:
                inherited = inherited.limit(0)
            elif replaced:
                inherited = inherited.where(~F.col("year").isin([int(year) for year in replaced]))
            stored = stored.unionByName(inherited)
        return stored if with_year else stored.select(*PRICE_COLUMNS_OUT)

    def marks(self) -> DataFrame:
        return self._read(MARKS, MARK_SCHEMA)

    def max_key(self, table: str, column: str) -> int:
        """Greatest stored ``column`` of ``table`` (0 when empty), from Parquet footers."""
        path = self.path(table)
        schemas = {STOCKS: STOCK_SCHEMA, PRICES: PRICE_SCHEMA, MARKS: MARK_SCHEMA}
        own = None
        if path_exists(self.spark, path):
            own = footer_max(self.spark, path, column, schemas[table])
        inherited = self.base.max_key(table, column) if self.base is not None else 0
        return max(own or 0, inherited)

    # -- schema --------------------------------------------------------------
    def create_tables(self) -> list[str]:
        """Creates each missing table, empty; existing tables and rows are left alone.

        A shallow clone has the tables of its base. Returns the names of the tables it created.
        """
        created = []
        for table, schema in ((STOCKS, STOCK_SCHEMA), (PRICES, PRICE_SCHEMA), (MARKS, MARK_SCHEMA)):
            if self._stored_at(table) is None:
                if table == PRICES:
                    self.facts.create()
                else:
                    self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(self.path(table))
                created.append(table)
        return created

    def _stored_at(self, table: str) -> str | None:
        """Where ``table`` is stored: here, or else in the base."""
        if path_exists(self.spark, self.path(table)):
            return self.path(table)
        return self.base._stored_at(table) if self.base is not None else None

    def describe(self) -> DataFrame:
        """``table_name, column_name, data_type, position`` of the dimension and fact tables as stored."""
        rows = []
        for table, stored in ((STOCKS, self.stocks()), (PRICES, self.prices())):
            for i, f in enumerate(stored.schema.fields, start=1):
                rows.append((table, f.name, f.dataType.simpleString().upper(), i))
        return self.spark.createDataFrame(
            rows, "table_name string, column_name string, data_type string, position int"
        )

    # -- copying -------------------------------------------------------------
    def shallow_clone_to(self, target_root: str) -> "Warehouse":
        """A warehouse at ``target_root`` that reads this one in place and appends only to itself."""
        return Warehouse(self.spark, target_root, base=self)

    def clone_to(self, target_root: str) -> "Warehouse":
        """Copies the three tables to a new root and returns that warehouse.

        Used for dry runs and what-if loads: the copy can be loaded into while
        the source stays untouched. The source may be any Parquet layout; the
        copy uses this module's layout (facts partitioned by year).
        """
        target = Warehouse(self.spark, target_root)
        self.stocks().write.mode("errorifexists").parquet(target.path(STOCKS))
        target.append_prices(self.prices())
        self.marks().write.mode("errorifexists").parquet(target.path(MARKS))
        return target

    # -- appending -----------------------------------------------------------
    def append_stocks(self, stocks: DataFrame) -> None:
        stocks.select("stock_id", "symbol").write.mode("append").parquet(self.path(STOCKS))

    def _stage_prices(self, facts: DataFrame, after: int | None = None) -> Staged:
        dated = facts.select(*PRICE_COLUMNS_OUT).withColumn("year", F.year("date"))
        # few files a year, however many tasks found the facts
        return self.facts.stage(dated.repartitionByRange("year", "date").sortWithinPartitions("date", "stock_id"), after)

    def append_prices(self, facts: DataFrame) -> None:
        """Adds facts as they are, all at once."""
        self.facts.publish(self._stage_prices(facts))

    def restate_prices(self, changed: DataFrame) -> None:
        """Replaces the stored facts that have the ids of ``changed`` by these, all at once.

        Only the years that hold such facts are written anew. Whoever reads the table meanwhile sees the old facts.
        """
        with self.claim():
            version = self.facts.version()
            years = [row.year for row in changed.select(F.year("date").alias("year")).distinct().collect()]
            if not years:
                return
            new = F.struct(*MEASURE_COLUMNS).alias("_new")
            both = self.prices(years=years).join(changed.select("id", new), "id", "left")
            found = F.col("_new").isNotNull()
            measures = [F.when(found, F.col(f"_new.{m}")).otherwise(F.col(m)).alias(m) for m in MEASURE_COLUMNS]
            staged = self._stage_prices(both.select("id", "stock_id", "date", *measures), version)
            self.facts.publish(staged, years)

    def compact(self, most_files: int = 1) -> list[int]:
        """Rewrites the years that have more than ``most_files`` files into few; returns these years.

        No fact changes. The facts of a stock come to lie together, in files that are sorted by stock and day. A
        stop midway leaves the table as it was, and whoever reads it meanwhile sees each fact once.
        """
        with self.claim():
            version, files = self.facts.version(), Counter()
            for year, folder in self.facts.current():
                files[int(year)] += sum(name.endswith(".parquet") for name in list_children(self.spark, folder))
            years = sorted(year for year, n in files.items() if n > most_files)
            if years:
                facts = self.prices(with_year=True, years=years).repartitionByRange("year", "stock_id", "date")
                staged = self.facts.stage(facts.sortWithinPartitions("year", "stock_id", "date"), version)
                self.facts.publish(staged, years)
            return years

    def append_marks(self, marks: DataFrame, run_id: str, written_at: dt.datetime | None = None) -> None:
        at = written_at or dt.datetime.now(dt.timezone.utc)
        marks.select(
            F.lit(run_id).alias("run_id"),
            "symbol",
            "high_water",
            F.lit(at).cast("timestamp").alias("written_at"),
        ).write.mode("append").parquet(self.path(MARKS))

    def append_mark_rows(self, rows: DataFrame, written_at: dt.datetime | None = None) -> None:
        """Appends checkpoint rows that carry their own ``run_id``."""
        at = written_at or dt.datetime.now(dt.timezone.utc)
        rows.select(
            "run_id", "symbol", "high_water", F.lit(at).cast("timestamp").alias("written_at")
        ).write.mode("append").parquet(self.path(MARKS))

    def quarantine(self) -> DataFrame:
        """Rows set aside by loads: their text, origin, ``reason`` and ``run_id``."""
        stored = self.spark.read.option("mergeSchema", "true").parquet(self.path(QUARANTINE))
        return stored.withColumn("run_id", F.col("run_id").cast("string"))

    def append_quarantine(self, rows: DataFrame, run_id: str) -> None:
        """Keeps rows that could not be loaded, tagged with the load's ``run_id``.

        A run that is repeated under its id replaces its own rows only.
        """
        tagged = rows.withColumn("run_id", F.lit(run_id)).write.partitionBy("run_id").mode("overwrite")
        tagged.option("partitionOverwriteMode", "dynamic").parquet(self.path(QUARANTINE))

    # -- loading -------------------------------------------------------------
    def load(
        self,
        batch: DataFrame,
        run_id: str | None,
        marks: str | None = "global",
        stop_after_stocks: bool = False,
        add_symbols: bool = True,
    ) -> LoadResult:
        """Loads a batch of bars (one row per symbol and date) insert-only.

        ``batch`` has ``symbol, date, open, high, low, close, volume``; the facts
        returned keep any further columns. Steps:
        create missing tables; append new symbols; append facts whose (stock,
        day) is not stored; then, for a non-empty batch, append checkpoint rows
        (``marks``: ``"global"`` for the overall mark, ``"symbol"`` for per-symbol
        marks, which leave later global loads alone, ``"all"`` for both, ``None`` for none). ``stop_after_stocks``
        ends the load right after the dimension write, as a crash there would.
        Without ``add_symbols`` only bars of known symbols load.
        """
        with self.claim():
            return self._load(batch, run_id, marks, stop_after_stocks, add_symbols)

    def _load(self, batch: DataFrame, run_id: str | None, marks: str | None, stop_after_stocks: bool, add_symbols: bool) -> LoadResult:
        self.create_tables()
        version = self.facts.version()
        batch = batch.checkpoint(eager=True)
        absent = new_symbols(batch, self.stocks()).checkpoint()
        new_stocks = self.spark.createDataFrame([], "symbol string, stock_id long")
        fresh = add_symbols and not absent.isEmpty()
        if fresh:
            new_stocks = number_rows(absent, ["symbol"], "stock_id", base=self.max_key(STOCKS, "stock_id")).checkpoint()
        if stop_after_stocks:
            self.append_stocks(new_stocks)
            return LoadResult(new_stocks, None, None)

        keyed = batch.join(stock_keys(self.stocks().unionByName(new_stocks)), "symbol")
        facts = number_rows(
            missing_facts(keyed, self.prices(with_year=True), batch), ["stock_id", "date"], "id", base=self.max_key(PRICES, "id")
        )
        further = [c for c in batch.columns if c not in BAR_COLUMNS]
        facts = facts.select("symbol", "stock_id", "id", "date", *MEASURE_COLUMNS, *further).checkpoint()
        some = not facts.isEmpty()
        if some and not facts.groupBy("stock_id", "date").count().where("count > 1").isEmpty():
            raise BrokenRule("the batch has several facts for one stock and day; nothing was changed")
        staged = self._stage_prices(facts, version) if some else None
        if fresh:
            self.append_stocks(new_stocks)
        if staged:
            self.facts.publish(staged)

        written = None
        if marks is not None and run_id is not None and not batch.isEmpty():
            written = new_marks(batch)
            if marks == "global":
                written = written.where(F.col("symbol").isNull())
            elif marks == "symbol":
                written = written.where(F.col("symbol").isNotNull())
            written = written.checkpoint(eager=True)
            self.append_marks(written, run_id)
        return LoadResult(new_stocks, facts, written, None if add_symbols else absent)
