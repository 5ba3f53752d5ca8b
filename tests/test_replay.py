"""Replaying all snapshot runs in one plan equals loading them one after another."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickvault.operators.warehouse import Warehouse
from tickvault.plans.load import prepare_batch, replay_runs
from tickvault.session import fresh_dir
from tickvault.sources import snapshots as store
from tickvault.sources.tables import read_table

COLS = ["symbol", "stock_id", "id", "date", "open", "high", "low", "close", "volume", "run_id"]


def _sequential(spark, tables, scope):
    wh = Warehouse(spark, tables).clone_to(fresh_dir(spark, "seq"))
    listing = read_table(spark, tables, "snapshot_files")
    rows = read_table(spark, tables, "snapshot_rows")
    files = store.run_files(listing)
    runs = sorted(r["run_id"] for r in files.select("run_id").distinct().collect())
    added = Counter()
    for run in runs:
        run_rows = store.rows_of_files(rows, files.where(F.col("run_id") == run))
        batch = prepare_batch(run_rows, wh.marks(), scope)
        result = wh.load(batch, run, marks=scope)
        for r in result.facts.collect():
            added[tuple(r[c] for c in COLS[:-1]) + (run,)] += 1
    return added


@pytest.mark.parametrize("scope", ["global", "symbol"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_equals_sequential_loads(spark, data_dir, folder, scope):
    tables = os.path.join(data_dir, folder)
    wh = Warehouse(spark, tables).clone_to(fresh_dir(spark, "replay"))
    declarative = replay_runs(
        wh, read_table(spark, tables, "snapshot_files"), read_table(spark, tables, "snapshot_rows"), scope
    )
    got = Counter(tuple(r[c] for c in COLS) for r in declarative.collect())
    assert got == _sequential(spark, tables, scope)
