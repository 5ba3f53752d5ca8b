"""Reports on small made-up tables, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from tickvault.jobs import landing, snapshots
from tickvault.schemas import BAR_COLUMNS, PRICE_SCHEMA

RAW = ", ".join(f"{c} string" for c in BAR_COLUMNS) + ", source_file string, landed_at timestamp"
LONG = "L" * 256


def day(n):
    return dt.date(2024, 10, n)


def at(n):
    return dt.datetime(2024, 11, n)


def bar(date, price, volume, symbol, landed):
    return (date, price, price, price, price, volume, symbol, f"run_{landed}.csv", at(landed))


LANDED = [
    bar("2024-10-16", "10", "5", "AA", 1),
    bar("2024-10-16", "10.0", "5", "AA", 1),  # the same bar in other text
    bar("2024-10-18", "12", None, "AA", 1),
    bar("2024-10-17", "11", "NaN", "AA", 2),  # after the 18th had landed
    bar("2024-10-16", "99", "5", "AA", 2),  # corrects the 16th, also late
    bar("2024-10-17", None, "1", "aa", 2),
    bar("17.10.2024", "1", "1", None, 2),
    bar(None, "1", "1", "BB", 3),
    bar("2024-10-30", "1", "1", LONG, 3),
    bar("2024-10-15", "7", "1", "BB", 3),
]
FACTS = [
    (1, 1, day(16), *[Decimal(10)] * 4, 5),
    (2, 1, day(17), *[Decimal(11)] * 4, 0),
    (3, 2, day(15), *[Decimal(8)] * 4, 1),
    (4, 2, day(15), *[Decimal(9)] * 4, 1),
    (4, 9, day(15), *[Decimal(7)] * 4, 1),
    (6, None, None, None, None, None, None, None),
]
MARKS = [("r1", "AA", day(16)), ("r1", "BB", day(10)), ("r1", None, day(16)), ("r2", "AA", day(17)), ("r2", None, day(17)), ("r2", "CC", day(17))]
RESPONSES = [
    (1, 1, "AA", 503, None, "HTTP 503", at(1)),
    (1, 2, "AA", 200, '{"Time Series (Daily)": {"2024-10-16": {"1. open": "1", "2. high": "1", "3. low": "1", "4. close": "1", "5. volume": "1"}}}', None, at(1)),
    (2, 1, "BB", 200, '{"Error Message": "unknown symbol"}', None, at(1)),
]
TABLES = {
    "raw_bars": (LANDED, RAW),
    "stock_table": ([(1, "AA"), (2, "BB"), (3, "BB"), (4, LONG)], "stock_id long, symbol string"),
    "price_table": (FACTS, PRICE_SCHEMA),
    "load_marks": ([(*m, at(1)) for m in MARKS], "run_id string, symbol string, high_water date, written_at timestamp"),
    "watchlist": ([(1, "r1", "AA"), (2, "r1", "BB"), (3, "r1", "CC"), (4, "r1", None), (5, "r2", "AA")], "request_id long, run_id string, symbol string"),
    "quote_responses": (RESPONSES, "request_id long, attempt int, symbol string, status int, body string, error string, fetched_at timestamp"),
    "snapshot_files": ([("cleaned_data/csv_output_20241101_000000.csv", 1, at(1))], "path string, size long, modified_at timestamp"),
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, (rows, schema) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    lines = [(TABLES["snapshot_files"][0][0][0], i, *row[:7]) for i, row in enumerate(LANDED)]
    columns = "path string, line_no long, " + ", ".join(f"{c} string" for c in BAR_COLUMNS)
    spark.createDataFrame(lines, columns).write.parquet(f"{folder}/snapshot_rows.parquet")
    return folder


def test_batch_counts(spark, root):
    """Ten lines, of which seven type; only the 18th is after the overall mark."""
    assert tuple(snapshots.batch_counts(spark, root).first()) == (10, 7, 1, 1)


def test_preview_is_the_first_page_in_order(spark, root):
    """By landing time, then symbol with null first, then date and price text."""
    assert [tuple(r) for r in landing.preview(spark, root).collect()] == [LANDED[i] for i in (0, 1, 2, 6, 4, 3, 5, 7, 9, 8)]
