"""Runs repeated under their own id, checkpoints of different scope, and readers of mixed files."""

import datetime as dt

import pytest

from tickvault.functions.bars import parse_bar_date, parse_price
from tickvault.jobs import landing
from tickvault.operators.warehouse import Warehouse
from tickvault.schemas import BAR_COLUMNS
from tickvault.sources.files import read_csv_strings

RAW = ", ".join(f"{c} string" for c in BAR_COLUMNS)
BARS = "symbol string, date date, open decimal(18,4), high decimal(18,4), low decimal(18,4), close decimal(18,4), volume long"


def test_a_load_by_symbol_leaves_later_global_loads_alone(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")

    def bar(symbol, day):
        return spark.createDataFrame([(symbol, dt.date(2024, 10, day), None, None, None, None, 1)], BARS)

    wh.load(bar("AAA", 17), "r1", marks="symbol")
    assert [r.symbol for r in wh.marks().collect()] == ["AAA"]
    wh.load(bar("BBB", 16), "r2", marks="all")
    assert sorted(str(r.symbol) for r in wh.marks().where("run_id = 'r2'").collect()) == ["BBB", "None"]


def test_quarantine_of_a_repeated_run_replaces_only_its_own_rows(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    rows = spark.createDataFrame([("a", "date")], "symbol string, reason string")
    for run_id in ("20241017_010000", "20241018_010000", "20241017_010000"):
        wh.append_quarantine(rows, run_id)
    assert sorted(r.run_id for r in wh.quarantine().collect()) == ["20241017_010000", "20241018_010000"]


def test_files_of_both_column_orders_read_alike(spark, scratch):
    for name, header, row in (
        ("a", "date,open,high,low,close,volume,symbol", "2024-10-16,1,2,3,4,100,AAA"),
        ("b", "date,open,high,low,close,symbol,volume", "2024-10-16,1,2,3,4,AAA,100"),
    ):
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write(f"{header}\n{row}\n")
    rows = read_csv_strings(spark, scratch).collect()
    assert [tuple(r) for r in rows] == [("2024-10-16", "1", "2", "3", "4", "100", "AAA")] * 2
    with open(f"{scratch}/c.csv", "w") as f:
        f.write("2024-10-16,1,2,3,4,AAA,100\n")
    with pytest.raises(Exception, match="no header"):
        read_csv_strings(spark, scratch).collect()


def test_text_with_a_line_break_does_not_type(spark):
    row = spark.createDataFrame([("1\n", "2024-10-17\n")], "n string, d string").select(parse_price("n"), parse_bar_date("d"))
    assert tuple(row.first()) == (None, None)


def test_sketched_symbol_counts(spark, scratch):
    """Files of no, one, a hundred and several thousand symbols."""
    sizes = {"none": 0, "one": 1, "hundred": 100, "many": 5000}
    rows = [(f"S{i}", name) for name, n in sizes.items() for i in range(n)] * 2 + [(None, "none")]
    table = spark.createDataFrame(rows, "symbol string, source_file string")
    table.write.parquet(scratch + "/raw_bars.parquet")
    found = {r.source_file: r.symbols for r in landing.approx_distinct_symbols(spark, scratch).collect()}
    assert [found[n] for n in ("none", "one", "hundred")] == [0, 1, 100] and abs(found["many"] - 5000) < 250
