"""Typing, cleaning, CSV round trips and request addresses on small hand-built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tickvault.functions.bars import parse_bar_date, parse_date_text, quarantined_bars, type_bars, typed_bars
from tickvault.operators import clean, quality
from tickvault.operators.ids import number_rows
from tickvault.schemas import BAR_COLUMNS
from tickvault.sources.files import read_csv_strings, write_csv

RAW = "date string, open string, high string, low string, close string, volume string, symbol string"

# Made-up landed rows with the faults a landing zone collects.
DIRTY = [
    ("2024-10-16", "10.0", "11.0", "9.0", "10.5", "100", "AAA"),
    ("2024-10-17", "10.5", "12.0", "10.0", "11.0", "200", "AAA"),
    ("2024-10-17", "10.5", "12.0", "10.0", "11.0", "200", "AAA"),
    ("2024-10-17", "10.50", "12.0", "10.0", "11.0", "200.0", "AAA"),
    ("2024-10-17", "20.0", "21.0", "19.0", "20.5", None, "BBB"),
    ("2024-10-17", "20.0", "21.0", "19.0", "20.5", "0", "BBB"),
    ("2024-10-18", None, "22.0", "20.0", "21.0", "300", "BBB"),
    ("2024-10-18", "11.0", "13.0", "10.5", "12.0", "400", "AAA"),
    ("2024-10-18", "11.0", "13.0", "10.5", "12.5", "400", "AAA"),
    ("2024-10-15", "5.0", "6.0", "4.0", "5.5", "50", "NA"),
]

BAD = [
    ("2024-02-30", "1", "1", "1", "1", "1", "X"),
    ("20240315", "1", "1", "1", "1", "1", "X"),
    ("15/03/2024", "1", "1", "1", "1", "1", "X"),
    ("2024-03-15", "abc", "1", "1", "1", "1", "X"),
    ("2024-03-15", "1", "1,204.50", "1", "1", "1", "X"),
    ("2024-03-15", "1", "1", "-", "1", "1", "X"),
    ("2024-03-15", "1", "1", "1", "12.3.4", "1", "X"),
    ("2024-03-15", "1", "1", "1", "1", "n/a", "X"),
    ("2024-03-15", "1", "1", "1", "1", "1", None),
    ("2024-03-15", "1", "1", "1", "1", "1", "Y" * 256),
    (" ", "1", "1", "1", "1", "1", "X"),
]


def test_typing_rules(spark):
    df = spark.createDataFrame(DIRTY + BAD, RAW)
    reasons = [r["reason"] for r in quarantined_bars(df).collect()]
    assert sorted(reasons) == sorted(
        ["date", "date", "date", "open", "high", "low", "close", "volume", "symbol", "symbol", "date"]
    )
    ok = spark.createDataFrame(
        [("2024-03-15 00:00:00", "NaN", "-1.00005", "0.00005", "7", "-1", "Y" * 255), ("2024-03-15", "", "1", "1", "1", "2.5", " abc")],
        RAW,
    )
    rows = typed_bars(ok).orderBy("symbol").collect()
    assert rows[0]["symbol"] == " abc" and rows[0]["open"] is None and rows[0]["volume"] == 3
    assert rows[1]["date"] == dt.date(2024, 3, 15)
    assert rows[1]["high"] == Decimal("-1.0001") and rows[1]["low"] == Decimal("0.0001")
    assert rows[1]["volume"] == -1




def test_date_texts(spark):
    df = spark.createDataFrame([("2024-03-15 13:45:10",), ("2024-03-15 25:00:00",), ("2024-03-15",), ("2024-13-01",)], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", parse_date_text("t").alias("d")).collect()}
    assert got == {
        "2024-03-15 13:45:10": dt.date(2024, 3, 15),
        "2024-03-15 25:00:00": None,
        "2024-03-15": dt.date(2024, 3, 15),
        "2024-13-01": None,
    }


def test_clean_and_first_per_key(spark):
    df = spark.createDataFrame(DIRTY, RAW)
    profile = {r["column_name"]: r["null_count"] for r in quality.null_profile(df).collect()}
    assert profile == {"date": 0, "open": 1, "high": 0, "low": 0, "close": 0, "volume": 1, "symbol": 0}
    cleaned = clean.clean(df)
    assert cleaned.count() == 7
    first = clean.first_per_key(cleaned).collect()
    assert len(first) == 6
    aaa = [r for r in first if r["symbol"] == "AAA" and r["date"] == dt.date(2024, 10, 18)][0]
    assert aaa["close"] == Decimal("12.0000")


def test_text_variants_and_copies(spark):
    df = spark.createDataFrame(DIRTY, RAW)
    variants = clean.text_variant_duplicates(df).collect()
    got = {(r["symbol"], r["date"]): r["variants"] for r in variants}
    assert got == {("AAA", dt.date(2024, 10, 17)): 2, ("BBB", dt.date(2024, 10, 17)): 2}


def test_csv_round_trip_keeps_text(spark, scratch):
    # made-up awkward values: leading spaces, commas, quotes, empty text, long tickers
    rows = [
        (" 2024-01-02", "1,204.50", 'a"b', "", None, "NaN", " x" * 150),
        ("2024-01-03", "  ", "line\nbreak", "-", "12.3.4", "0", "qxza"),
    ]
    df = spark.createDataFrame(rows, RAW)
    path = scratch + "/raw"
    write_csv(df, path, BAR_COLUMNS)
    back = sorted(tuple(r) for r in read_csv_strings(spark, path).collect())
    assert back == sorted(rows)


def test_number_rows_is_a_global_rank(spark):
    df = spark.range(0, 5000).select(F.format_string("S%05d", (F.col("id") * 7919) % 5000).alias("symbol"))
    out = number_rows(df, ["symbol"], "n", base=41, partitions=7).collect()
    ranks = {r["symbol"]: r["n"] for r in out}
    expected = {s: 42 + i for i, s in enumerate(sorted(ranks))}
    assert ranks == expected


def test_number_rows_within_groups(spark):
    data = [("HOT", d) for d in range(3000)] + [("COLD", d) for d in range(5)]
    df = spark.createDataFrame(data, "symbol string, d int")
    out = number_rows(df, ["symbol", "d"], "seq", within=["symbol"], partitions=6).collect()
    for r in out:
        assert r["seq"] == r["d"] + 1


def test_bar_dates_are_real_days_and_read_without_a_date_format(spark):
    """A format parser makes the typing code too large for the JVM to compile, which triples its time."""
    texts = {"2024-02-29 00:00:00": "2024-02-29", "1582-10-10": "1582-10-10", "2023-02-29": None, "2024-13-01": None, "2024-2-1": None}
    rows = spark.createDataFrame([(t,) for t in texts], "date string").select("date", parse_bar_date("date").cast("string").alias("day"))
    assert dict(map(tuple, rows.collect())) == texts
    assert "gettimestamp" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_each_text_is_parsed_once(spark):
    """The fault of a row is worked out from its typed values, not from its texts again."""
    plan = type_bars(spark.createDataFrame(DIRTY + BAD, RAW))._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"RLIKE({c}#") for c in BAR_COLUMNS[:6]] == [1] * 6
