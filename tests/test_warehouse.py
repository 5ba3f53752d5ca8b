"""The insert-only load sequence: first load, replay, corrections, new tickers, lost checkpoints, reruns."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tickvault.operators import quality, warehouse
from tickvault.operators.warehouse import Warehouse, missing_facts
from tickvault.plans.load import prepare_batch

from test_bars import DIRTY, RAW

LATER = [
    ("2024-10-18", "11.0", "13.0", "10.5", "99.0", "400", "AAA"),
    ("2024-10-21", "12.0", "14.0", "11.5", "13.0", "500", "AAA"),
    ("2024-10-16", "5.5", "6.5", "4.5", "6.0", "60", "NA"),
    ("2024-10-01", "1.0", "1.0", "1.0", "1.0", "10", "ABC"),
]


def _load(spark, wh, rows, scope, run_id):
    batch = prepare_batch(spark.createDataFrame(rows, RAW), wh.marks(), scope)
    return wh.load(batch, run_id, marks=scope)


def _facts(wh):
    return {(r["stock_id"], r["date"]): r for r in wh.prices().collect()}


def _ids(wh):
    return {r["symbol"]: r["stock_id"] for r in wh.stocks().collect()}


def test_global_sequence(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    _load(spark, wh, DIRTY, "global", "r1")
    assert len(_facts(wh)) == 6
    assert _ids(wh) == {"AAA": 1, "BBB": 2, "NA": 3}
    marks = wh.marks().where("symbol IS NULL").collect()
    assert [m["high_water"] for m in marks] == [dt.date(2024, 10, 18)]
    first = _facts(wh)

    _load(spark, wh, DIRTY, "global", "r2")
    assert _facts(wh) == first

    _load(spark, wh, LATER, "global", "r3")
    facts = _facts(wh)
    assert len(facts) == 7 and "ABC" not in _ids(wh)
    assert facts[(1, dt.date(2024, 10, 18))]["close"] == Decimal("12.0000")

    # checkpoint lost: reloading the first batch adds nothing and ids stay put
    lost = Warehouse(spark, wh.root)
    batch = prepare_batch(spark.createDataFrame(DIRTY, RAW), lost.marks().where(F.lit(False)), "none")
    lost.load(batch, "r4", marks="global")
    assert _facts(lost) == facts
    assert quality.duplicate_keys(lost.stocks(), lost.prices()).count() == 0
    assert quality.orphan_prices(lost.prices(), lost.stocks()).count() == 0


def test_symbol_sequence(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    _load(spark, wh, DIRTY, "symbol", "r1")
    na = wh.marks().where("symbol = 'NA'").collect()
    assert na[0]["high_water"] == dt.date(2024, 10, 15)
    _load(spark, wh, DIRTY, "symbol", "r2")
    _load(spark, wh, LATER, "symbol", "r3")
    facts = _facts(wh)
    assert len(facts) == 9
    assert _ids(wh) == {"AAA": 1, "BBB": 2, "NA": 3, "ABC": 4}
    assert facts[(1, dt.date(2024, 10, 18))]["close"] == Decimal("12.0000")
    ids = sorted(r["id"] for r in wh.prices().collect())
    assert ids == list(range(1, 10))


def test_case_variants_are_separate_stocks(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    rows = [("2024-10-16", "1", "1", "1", "1", "1", s) for s in ("QXZA", "qxza", " QXZA", "NA")]
    _load(spark, wh, rows, "global", "r1")
    assert _ids(wh) == {" QXZA": 1, "NA": 2, "QXZA": 3, "qxza": 4}


def test_rerun_after_stop_equals_one_clean_run(spark, scratch):
    clean_run = Warehouse(spark, scratch + "/a")
    _load(spark, clean_run, DIRTY, "global", "r1")
    stopped = Warehouse(spark, scratch + "/b")
    batch = prepare_batch(spark.createDataFrame(DIRTY, RAW), stopped.marks(), "global")
    stopped.load(batch, "r1", marks="global", stop_after_stocks=True)
    assert stopped.prices().count() == 0 and stopped.marks().count() == 0
    _load(spark, stopped, DIRTY, "global", "r1")
    def strip(rows):
        return sorted(tuple(r) for r in rows)

    assert strip(stopped.prices().collect()) == strip(clean_run.prices().collect())
    assert strip(stopped.stocks().collect()) == strip(clean_run.stocks().collect())
    assert stopped.marks().count() == clean_run.marks().count() == 1


def test_create_tables_is_idempotent(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    assert sorted(wh.create_tables()) == ["load_marks", "price_table", "stock_table"]
    _load(spark, wh, DIRTY, "global", "r1")
    assert wh.create_tables() == []
    assert wh.prices().count() == 6
    cols = [(r["table_name"], r["column_name"], r["data_type"]) for r in wh.describe().collect()]
    assert ("price_table", "open", "DECIMAL(18,4)") in cols and ("stock_table", "stock_id", "BIGINT") in cols
    assert len(cols) == 10


def test_greatest_keys_come_from_footers(spark, data_dir, scratch):
    empty = Warehouse(spark, scratch + "/empty")
    empty.create_tables()
    assert empty.max_key("price_table", "id") == 0 and empty.max_key("stock_table", "stock_id") == 0
    stored = os.path.join(data_dir, "sf0.01")
    clone = Warehouse(spark, stored).shallow_clone_to(scratch + "/clone")
    for table, column in (("price_table", "id"), ("stock_table", "stock_id")):
        scanned = spark.read.parquet(f"{stored}/{table}.parquet").agg(F.max(column)).collect()[0][0]
        assert clone.max_key(table, column) == scanned
    clone.create_tables()
    facts = spark.createDataFrame(
        [(10**9, 1, dt.date(2031, 1, 2), None, None, None, None, 0)],
        "id bigint, stock_id bigint, date date, open decimal(18,4), high decimal(18,4), "
        "low decimal(18,4), close decimal(18,4), volume bigint",
    )
    clone.append_prices(facts)
    assert clone.max_key("price_table", "id") == 10**9
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") != "true"


def test_stored_facts_stay_in_place_when_a_small_batch_looks_for_its_keys(spark, monkeypatch, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to send
    try:
        days = spark.range(40).selectExpr("id % 4 stock_id", "date_add(date'2024-01-01', int(id / 4)) date")
        stored, batch = days.where("stock_id < 3").checkpoint(), days.where("stock_id > 1").checkpoint()
        plans, found = [], []
        for most in (warehouse.MOST_KEYS, 0):
            monkeypatch.setattr(warehouse, "MOST_KEYS", most)
            fresh = missing_facts(batch, stored)
            found.append(sorted(map(tuple, fresh.collect())))
            missing_facts(batch, stored).explain()
            plans.append(capsys.readouterr().out)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found[0] == found[1] == sorted(map(tuple, batch.where("stock_id = 3").collect()))
    # Read from the bottom up, the stored facts meet the keys of the batch before any shuffle.
    assert "BroadcastHashJoin" in plans[0] and "BroadcastHashJoin" not in plans[1]
    below = plans[0].split("BroadcastHashJoin")[1]
    assert "Exchange hashpartitioning" not in below
