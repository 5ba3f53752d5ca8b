"""Whole files or nothing, one writer at a time, and compaction; all rows are made up for the tests."""

import datetime as dt
import os

import pytest

from tickvault.jobs import flows, reference_sql
from tickvault.operators.warehouse import BrokenRule, Warehouse, WarehouseBusy
from tickvault.plans.load import first_load, load_whole_files
from tickvault.session import create_text, list_objects
from tickvault.sources.commits import ConcurrentWrite

from compare import compare, duck

RAW = "date string, open string, high string, low string, close string, volume string, symbol string, source_file string, landed_at timestamp"


def at(day):
    return dt.datetime(2025, 6, day)


def raw(spark, *rows):
    return spark.createDataFrame([(d, c, c, c, c, "5", s, f, at(day)) for d, c, s, f, day in rows], RAW)


def facts(wh):
    names = {r.stock_id: r.symbol for r in wh.stocks().collect()}
    return {(names[r.stock_id], r.date.day): (float(r.close), r.id) for r in wh.prices().collect()}


def test_a_file_loads_completely_or_not_at_all(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    rows = raw(
        spark,
        ("2025-06-02", "1", "A", "late", 5), ("2025-06-02", "2", "A", "early", 4), ("2025-06-02", "3", "A", "early", 4),
        ("2025-06-03", "1", "A", "bad", 1), ("2025-06-03", "n/a", "B", "bad", 1), ("soon", "1", "C", "bad", 1),
        ("2025-06-03", "9", "A", "late", 6),
    )
    result, refused = load_whole_files(wh, rows)
    assert {r.symbol: r.source_file for r in result.facts.where("close = 2").collect()} == {"A": "early"}
    assert {k: v[0] for k, v in facts(wh).items()} == {("A", 2): 2, ("A", 3): 9}
    assert [tuple(r) for r in refused.collect()] == [("bad", 3, 2, "date, open")]
    assert [r.symbol for r in wh.stocks().collect()] == ["A"] and wh.quarantine().count() == 2
    assert load_whole_files(wh, rows)[0].facts.count() == 0


def test_whole_files_equal_their_reference(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        tables = os.path.join(data_dir, folder)
        found = flows.load_whole_files(spark, tables).drop("stock_id", "id")
        missing, extra = compare(found, duck(tables), reference_sql.LOAD_WHOLE_FILES)
        assert not missing and not extra


def test_a_second_writer_is_refused_before_it_changes_anything(spark, scratch):
    wh, other = Warehouse(spark, scratch + "/wh"), Warehouse(spark, scratch + "/wh")
    rows = raw(spark, ("2025-06-02", "1", "A", "f", 2))
    wh.create_tables()
    before = {path for path, _, _ in list_objects(spark, wh.root) if "_claims" not in path}
    with wh.claim():
        with pytest.raises(WarehouseBusy):
            first_load(other, rows)
        assert {path for path, _, _ in list_objects(spark, wh.root) if "_claims" not in path} == before
    assert first_load(other, rows).facts.count() == 1


def test_a_dead_writer_blocks_no_one_for_good_and_cannot_come_back(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    wh.create_tables()
    create_text(spark, wh.root + "/_claims/1.run", "0")  # since 1970
    started = wh.facts.stage(wh.prices(with_year=True))
    assert first_load(wh, raw(spark, ("2025-06-02", "1", "A", "f", 2))).facts.count() == 1
    with pytest.raises(ConcurrentWrite):
        wh.facts.publish(started)


def test_a_batch_with_a_repeated_key_leaves_both_tables_alone(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    first_load(wh, raw(spark, ("2025-06-02", "1", "A", "f", 2)))
    bars = spark.createDataFrame(
        [(dt.date(2025, 6, 3), "B"), (dt.date(2025, 6, 3), "B")], "date date, symbol string"
    ).selectExpr("*", *[f"cast(1 as decimal(18, 4)) {c}" for c in ("open", "high", "low", "close")], "1L volume")
    before = facts(wh)
    with pytest.raises(BrokenRule):
        wh.load(bars, "r2")
    assert facts(wh) == before and wh.stocks().count() == 1


def test_compaction_changes_no_fact(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    for day in (2, 3, 4):
        first_load(wh, raw(spark, (f"2025-06-0{day}", str(day), "A", "f", day), (f"2024-06-0{day}", "1", "B", "f", day)))
    before, reader = facts(wh), wh.prices()
    assert wh.compact() == [2024, 2025] and wh.compact() == []
    assert len(wh.facts.current()) == 2
    assert facts(wh) == before and reader.count() == 6
    first_load(wh, raw(spark, ("2025-06-05", "5", "A", "f", 5)))
    assert len(facts(wh)) == 7
