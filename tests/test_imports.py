"""Landed files of several layouts, made up for the tests."""

import os

import pytest
from tickvault.sources.files import read_csv_strings, write_csv

FILES = {
    "a.csv": "date,open,high,low,close,volume,symbol\n2024-10-16,1,2,3,4,100,AAA\ndate,open,high,low,close,volume,symbol\n",
    "b.csv": "currency,symbol,volume,close,low,high,open,exchange,date\nUSD,BBB,,4,3,2,1,\"N,Y\",2024-10-16\nUSD,B,1,1,1,1,x,,2024-10-17\n",
    "c.csv": "\ufeffdate,open,high,low,close,symbol,volume\n2024-10-16,1,2,3,4,\"C\nC\",5\n",
    "d.csv": "",
}
ROWS = {
    ("2024-10-16", "1", "2", "3", "4", "100", "AAA", "a.csv", None),
    ("date", "open", "high", "low", "close", "volume", "symbol", "a.csv", "date"),
    ("2024-10-16", "1", "2", "3", "4", None, "BBB", "b.csv", None),
    ("2024-10-17", "x", "1", "1", "1", "1", "B", "b.csv", "open"),
    ("2024-10-16", "1", "2", "3", "4", "5", "C\nC", "c.csv", None),
}


@pytest.fixture()
def landing(scratch):
    os.makedirs(scratch + "/landing")
    for name, text in FILES.items():
        with open(f"{scratch}/landing/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    return scratch + "/landing"


def found(rows):
    return {(*r[:7], os.path.basename(r.source_file), r.reason) for r in rows.collect()}


def test_rows_that_repeat_the_header_are_written_and_read_back(spark, scratch):
    names = ["date", "open", "high", "low", "close", "volume", "symbol"]
    rows = spark.createDataFrame([tuple(names), ("2024-10-16", "1", "2", "3", "4", "5", None)], [f"{c}" for c in names])
    write_csv(rows, scratch + "/raw")
    assert sorted(read_csv_strings(spark, scratch + "/raw").collect(), key=str) == sorted(rows.collect(), key=str)
