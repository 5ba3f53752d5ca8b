"""Profiling and constraint checks for landed rows and the stored warehouse.

The warehouse is plain Parquet, which enforces no primary key, uniqueness,
``NOT NULL`` or foreign key. These operators state those constraints as
queries: each returns the violating rows or counts, never fails the job.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.functions.bars import parse_bar_date
from tickvault.schemas import BAR_COLUMNS, MAX_SYMBOL_LENGTH, MEASURE_COLUMNS


def null_profile(raw: DataFrame, columns=BAR_COLUMNS) -> DataFrame:
    """``(column_name, null_count)`` per column, in the given order, from a single scan."""
    counts = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count"))
                    for c in columns
                ]
            )
        )
    )


def filter_null(raw: DataFrame, column: str = "open") -> DataFrame:
    """Rows whose ``column`` is null (text such as ``NaN`` is not null)."""
    return raw.where(F.col(column).isNull())


def preview(raw: DataFrame, n: int = 20, order=None) -> DataFrame:
    """A repeatable first page: the first ``n`` rows in a total order, nulls first.

    ``orderBy`` + ``limit`` plans as a top-k: each task keeps its own best
    ``n`` rows, so only ``n`` rows per task are shuffled.
    """
    order = order or raw.columns
    return raw.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def check_row_constraints(raw: DataFrame, keep=("source_file",)) -> DataFrame:
    """One row per landed row and broken warehouse rule: ``rule, <keep>, date, symbol``.

    Rules: ``null symbol``; ``long symbol`` (over 255 characters); ``null date``
    (no usable date). Null prices, negative volume and high below low break none.
    """
    rule = F.explode(
        F.filter(
            F.array(
                F.when(F.col("symbol").isNull(), F.lit("null symbol")),
                F.when(F.length("symbol") > MAX_SYMBOL_LENGTH, F.lit("long symbol")),
                F.when(parse_bar_date("date").isNull(), F.lit("null date")),
            ),
            lambda r: r.isNotNull(),
        )
    )
    return raw.select(rule.alias("rule"), *keep, "date", "symbol")


def duplicate_keys(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Every unique-key value of the warehouse held by more than one row.

    ``table_name, key_name, key_value, copies``; keys with a null part never count.
    """

    def dups(df, table, name, cols):
        text = F.concat_ws(
            ",",
            *[
                F.date_format(c, "yyyy-MM-dd") if dict(df.dtypes)[c] == "date" else F.col(c).cast("string")
                for c in cols
            ],
        )
        return (
            df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(name).alias("key_name"), text.alias("key_value"), "copies")
        )

    return (
        dups(stocks, "stock_table", "stock_id", ["stock_id"])
        .unionByName(dups(stocks, "stock_table", "symbol", ["symbol"]))
        .unionByName(dups(prices, "price_table", "id", ["id"]))
        .unionByName(dups(prices, "price_table", "stock_id,date", ["stock_id", "date"]))
    )


def orphan_prices(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Facts whose non-null ``stock_id`` is missing from the dimension."""
    keys = stocks.select("stock_id").where(F.col("stock_id").isNotNull())
    return prices.where(F.col("stock_id").isNotNull()).join(keys, "stock_id", "left_anti").select(*prices.columns)


def warehouse_integrity(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Violation counts for the eight declared checks, zeros included."""
    dup = duplicate_keys(stocks, prices)
    names = {
        ("stock_table", "stock_id"): "duplicate stock_id",
        ("stock_table", "symbol"): "duplicate symbol",
        ("price_table", "id"): "duplicate id",
        ("price_table", "stock_id,date"): "duplicate stock_id,date",
    }
    check = F.create_map(*[x for (t, k), v in names.items() for x in (F.lit(t + "/" + k), F.lit(v))])
    dup_counts = dup.groupBy(check[F.concat_ws("/", "table_name", "key_name")].alias("check_name")).agg(
        F.count(F.lit(1)).alias("violations")
    )
    orphans = orphan_prices(prices, stocks).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("orphan stock_id").alias("check_name"), "violations"
    )
    stock_checks = stocks.agg(
        F.count_if(F.col("symbol").isNull()).alias("null symbol"),
        F.count_if(F.length("symbol") > MAX_SYMBOL_LENGTH).alias("long symbol"),
    )
    stock_rows = stock_checks.select(
        F.inline(
            F.array(
                F.struct(F.lit("null symbol").alias("check_name"), F.col("`null symbol`").alias("violations")),
                F.struct(F.lit("long symbol").alias("check_name"), F.col("`long symbol`").alias("violations")),
            )
        )
    )
    null_dates = prices.agg(F.count_if(F.col("date").isNull()).alias("violations")).select(
        F.lit("null date").alias("check_name"), "violations"
    )
    all_names = list(names.values()) + ["orphan stock_id", "null symbol", "long symbol", "null date"]
    spine = prices.sparkSession.createDataFrame([(n,) for n in all_names], "check_name string")
    found = dup_counts.unionByName(orphans).unionByName(stock_rows).unionByName(null_dates)
    return spine.join(found, "check_name", "left").select(
        "check_name", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")
    )


def lost_corrections(bars: DataFrame, stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Distinct typed bars whose stored fact (same stock and day) holds other measures.

    A bar is reported when its (stock_id, date) is stored and none of the
    stored rows for that key equals it (nulls equal nulls).
    """
    from tickvault.operators.warehouse import stock_keys

    keyed = bars.select(*BAR_COLUMNS).dropDuplicates().join(stock_keys(stocks), "symbol")
    stored = prices.select("stock_id", "date", F.struct(*MEASURE_COLUMNS).alias("stored"))
    same = F.struct(*MEASURE_COLUMNS).eqNullSafe(F.col("stored")).alias("same")
    found = keyed.join(stored, ["stock_id", "date"]).select("stock_id", *BAR_COLUMNS, same)
    return found.groupBy("stock_id", *BAR_COLUMNS).agg(F.max("same").alias("same")).where("not same").select(*BAR_COLUMNS)


def reconcile(bars: DataFrame, stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """The typed ``bars`` that the warehouse lacks (``missing``) or stores with other values (``different``).

    ``bars`` has one row per symbol and date. A bar is stored if any fact of its symbol and date has its five
    measures. Stored facts that ``bars`` lacks are no finding.
    """
    facts = prices.join(stocks.select("stock_id", "symbol"), "stock_id").select(
        "symbol", "date", F.struct(*MEASURE_COLUMNS).alias("stored")
    )
    same = F.struct(*MEASURE_COLUMNS).eqNullSafe(F.col("stored"))
    found = bars.where("symbol is not null").join(facts, ["symbol", "date"], "left")
    found = found.groupBy("symbol", "date").agg(
        F.count("stored").alias("facts"), F.max(same).alias("same"), F.first(F.struct(*MEASURE_COLUMNS)).alias("bar")
    )
    status = F.when(F.col("facts") == 0, "missing").when(~F.col("same"), "different")
    return found.withColumn("status", status).where("status is not null").select("symbol", "date", "status", "bar.*")
