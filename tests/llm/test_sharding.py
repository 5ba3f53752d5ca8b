from collections import Counter

import numpy as np
from tables import ODD, documents, read

from tickvault.llm import sharding


def size(text):
    return len((text or "").encode()) + 16


def loads(df):
    found = Counter()
    for r in df.select("text", "shard").collect():
        found[r.shard] += size(r.text)
    return found


def test_flow_is_the_cheapest():
    """Small made-up problems, against every way to send whole units."""
    rng = np.random.default_rng(5)

    def best(supply, room, cost):
        if not supply.any():
            return 0
        i = int(supply.argmax())
        options = []
        for j in np.flatnonzero(room):
            less, tight = supply.copy(), room.copy()
            less[i] -= 1
            tight[j] -= 1
            options.append(cost[i, j] + best(less, tight, cost))
        return min(options)

    for _ in range(30):
        supply, cost = rng.integers(0, 3, 3), rng.integers(0, 9, (3, 3)).astype(float)
        room = rng.multinomial(supply.sum(), [1 / 3] * 3)
        sent = sharding.cheapest_flow(supply, room, cost)
        assert (sent.sum(axis=1) == supply).all() and (sent.sum(axis=0) == room).all() and (sent >= 0).all()
        assert (sent * cost).sum() == best(supply, room, cost)


def test_shards_are_balanced_and_little_moves(spark, data_dir, scratch):
    docs = read(spark, data_dir + "/sf0.1", "documents")
    by_source = docs.selectExpr("*", "cast(crc32(cast(source as binary)) % 10 as int) shard")
    table = sharding.store(by_source, scratch + "/shards", 12)
    new, old = loads(table.read()), loads(by_source)
    average = sum(new.values()) / 12
    assert len(new) == 12 and max(new.values()) - min(new.values()) < average * 0.01
    placed = sharding.place(by_source, 12)
    moved = sum(size(r.text) for r in placed.where("shard <> to").select("text").collect())
    assert moved < sum(max(0, n - average) for n in old.values()) + average * 0.05
    assert table.read().drop("shard").exceptAll(docs).isEmpty() and table.read().count() == docs.count()
    assert sharding.reshard(table, 12) == []


def test_only_changed_shards_are_written(spark, scratch):
    """Two shards of three differ; the third is just right."""
    rows = [(i, "x" * 84, 0 if i < 30 else 1 if i < 40 else 2) for i in range(60)]
    table = sharding.store(spark.createDataFrame(rows, "doc_id long, text string, shard int"), scratch + "/t", 3)
    kept = {r.doc_id for r in table.read([2]).collect()}
    assert loads(table.read()) == {0: 2000, 1: 2000, 2: 2000} and kept == set(range(40, 60))
    files = dict(table.current())
    table.publish(table.stage(spark.createDataFrame([(99, "y" * 1984, 0)], "doc_id long, text string, shard int")))
    assert sharding.reshard(table, 4) == [0, 3]
    assert loads(table.read()) == {0: 2000, 1: 2000, 2: 2000, 3: 2000}
    assert dict(table.current())["1"] == files["1"] and dict(table.current())["2"] == files["2"]


def test_odd_rows(spark, scratch):
    docs = documents(spark, ODD).selectExpr("*", "cast(if(doc_id % 2 = 0, null, 7) as int) shard")
    table = sharding.store(docs, scratch + "/odd", 3)
    assert table.read().drop("shard").exceptAll(docs.drop("shard")).isEmpty()
    assert table.read().count() == len(ODD)
    slots = Counter((r.shard, r.slot) for r in sharding.slots(table.read().select("doc_id", "shard")).collect())
    assert max(slots.values()) == 1
    assert all(slot == 0 or (shard, slot - 1) in slots for shard, slot in slots)
    assert sharding.store(docs.limit(0), scratch + "/none", 3).read().count() == 0
