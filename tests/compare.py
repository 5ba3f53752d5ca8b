"""Row comparison of Spark results with DuckDB statements over the same tables."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "watchlist", "quote_responses", "raw_bars", "snapshot_files", "snapshot_rows",
    "stock_table", "price_table", "load_marks",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def compare(spark_df, con, sql: str, ordered: bool = False):
    """Returns (missing_from_spark, extra_in_spark) as Counters; both empty when equal."""
    got = [tuple(r) for r in spark_df.collect()]
    want = con.execute(sql).fetchall()
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        w = [tuple(_norm(v) for v in r) for r in want]
        return (Counter(w) - Counter(g), Counter(g) - Counter(w)) if g != w else (Counter(), Counter())
    g, w = rows_of(got), rows_of(want)
    return w - g, g - w
