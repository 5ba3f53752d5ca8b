"""Taking over what older loaders left: snapshot files, a text checkpoint, a stored warehouse."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tickvault.operators.warehouse import Warehouse
from tickvault.plans.load import rebuild, seed_checkpoint
from tickvault.schemas import PRICE_SCHEMA
from tickvault.sources.snapshots import NoCompleteSnapshot

DAY = dt.date(2025, 6, 2)


def _write(path, *lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_rebuild_reads_both_column_orders(spark, scratch):
    store = f"{scratch}/store"
    with pytest.raises(NoCompleteSnapshot):
        rebuild(Warehouse(spark, f"{scratch}/none"), store)
    runs = f"{store}/cleaned_data/csv_output_2025060"
    _write(f"{runs}3_010000.csv", "date,open,high,low,close,volume,symbol", "2025-06-02,1,1,1,1,7,AA", "soon,1,1,1,1,7,AA")
    _write(f"{runs}4_010000.csv/part-0.csv", "date,open,high,low,close,symbol,volume", "2025-06-02,2,2,2,2,AA,8", "2025-06-02,2,2,2,2,NA,")
    _write(f"{runs}4_010000.csv/_SUCCESS")
    _write(f"{runs}5_010000.csv/part-0.csv", "date,open,high,low,close,symbol,volume", "2025-06-04,3,3,3,3,AA,9")  # unfinished
    wh = Warehouse(spark, f"{scratch}/warehouse")
    got = {(r.symbol, r.date, int(r.open), r.volume, r.run_id) for r in rebuild(wh, store).facts.collect()}
    assert got == {("AA", DAY, 1, 7, "20250603_010000"), ("NA", DAY, 2, 0, "20250604_010000")}
    assert [r.reason for r in wh.quarantine().collect()] == ["date"]
    assert rebuild(wh, store).facts.count() == 0 and wh.prices().count() == 2


def _stored(spark):
    stocks = spark.createDataFrame([(4, "AA"), (5, "NA"), (6, "x" * 256), (7, "AA")], "stock_id long, symbol string")
    one = Decimal(1)
    facts = [(i, s, DAY, one, None, one, one, i) for i, s in ((11, 4), (12, 7), (13, None), (14, 99), (15, 6))]
    return stocks, spark.createDataFrame(facts, PRICE_SCHEMA)


@pytest.mark.parametrize("text, overall", [(" 2024-10-16 00:00:00\n", dt.date(2024, 10, 16)), ("2024-10-16", dt.date(2024, 10, 16)), (" ", None), (None, None)])
def test_seeded_checkpoint(spark, scratch, text, overall):
    if text is not None:
        _write(f"{scratch}/last.txt", text)
    wh = Warehouse(spark, f"{scratch}/warehouse")
    marks = {r.symbol: r.high_water for r in seed_checkpoint(wh, *_stored(spark), f"{scratch}/last.txt").collect()}
    assert marks == {"AA": DAY, "x" * 256: DAY} | ({None: overall} if overall else {})
    assert seed_checkpoint(wh, *_stored(spark), f"{scratch}/last.txt").count() == 0
    assert wh.marks().count() == len(marks)


def test_checkpoint_text_that_is_no_date_fails(spark, scratch):
    _write(f"{scratch}/last.txt", "yesterday")
    with pytest.raises(ValueError):
        seed_checkpoint(Warehouse(spark, f"{scratch}/warehouse"), *_stored(spark), f"{scratch}/last.txt")
