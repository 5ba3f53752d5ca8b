"""Balancing a corpus over shards by moving as few bytes as possible.

The sizes of the shards and the room in each give a transport problem: bytes that stay cost nothing, bytes that
move cost one each. It is solved as a minimum-cost flow. Documents then follow it in blocks: small ones by a hash of
their ids, large ones alone. The number of blocks depends on the number of shards, not on that of documents.
"""

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField

from tickvault.operators.ids import number_rows
from tickvault.sources.commits import CommittedTable

GRAINS = 500
SHARD = StructField("shard", IntegerType())


def size_of() -> Column:
    """The bytes a document takes: those of its text, and 16 more."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16


def cheapest_flow(supply: np.ndarray, room: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """How much to send from each place of ``supply`` to each place with ``room`` at the least total ``cost``.

    Whole numbers; the room must suffice. Each step sends what it can along the cheapest way that is left, which may
    take back what was sent before.
    """
    supply, room, sent = supply.astype(np.int64), room.astype(np.int64), np.zeros(cost.shape, dtype=np.int64)
    while supply.any():
        here, there = np.where(supply > 0, 0.0, np.inf), np.full(len(room), np.inf)
        via, origin = np.full(len(supply), -1), np.full(len(room), -1)
        while True:  # the cheapest ways, by one more edge in each round
            ways = here[:, None] + cost
            nearer = ways.min(axis=0) < there - 1e-9
            origin[nearer], there[nearer] = ways.argmin(axis=0)[nearer], ways.min(axis=0)[nearer]
            back = np.where(sent > 0, there - cost, np.inf)
            better = back.min(axis=1) < here - 1e-9
            via[better], here[better] = back.argmin(axis=1)[better], back.min(axis=1)[better]
            if not better.any():
                break
        end = int(np.where(room > 0, there, np.inf).argmin())
        path, at = [], end
        while True:
            start = int(origin[at])
            path.append((start, at))
            if via[start] < 0:
                break
            at = int(via[start])
            path.append((start, at))
        amount = min([supply[start], room[end], *(sent[edge] for edge in path[1::2])])
        for step, edge in enumerate(path):
            sent[edge] += -amount if step % 2 else amount
        supply[start] -= amount
        room[end] -= amount
    return sent


def _blocks(docs: DataFrame, sizes: dict[int | None, int], grain: int) -> DataFrame:
    """Adds ``_bytes`` and ``_block``: blocks of about ``grain`` bytes, and one for each larger document."""
    counts = [(shard, max(1, size // grain)) for shard, size in sizes.items()]
    parts = docs.sparkSession.createDataFrame(counts, "_from int, _parts long")
    keyed = docs.withColumn("_bytes", size_of()).withColumn("_key", F.xxhash64("doc_id", "text"))
    keyed = keyed.join(F.broadcast(parts), F.col("shard").eqNullSafe(F.col("_from")))
    block = F.when(F.col("_bytes") >= grain, F.col("_key")).otherwise(F.pmod("_key", "_parts"))
    return keyed.withColumn("_block", block).drop("_key", "_parts", "_from")


def _follow(blocks: pd.DataFrame, flow: dict[int | None, np.ndarray], room: np.ndarray) -> list[int]:
    """The new shard of each block, largest first: where the flow from its shard and the room still take most."""
    left, room = {shard: sent.astype(float) for shard, sent in flow.items()}, room.astype(float)
    found = []
    for shard, size in zip(blocks["shard"], blocks["bytes"], strict=True):
        sent = left[None if pd.isna(shard) else int(shard)]
        to = int(np.minimum(sent, room).argmax())
        sent[to] -= size
        room[to] -= size
        found.append(to)
    return found


def place(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with a column ``to``: the shard from 0 to ``shards`` - 1 that each row belongs in.

    ``shard`` says where a row is now; null is for rows that are in none yet. The shards get nearly equal bytes
    (see :func:`size_of`), and as many rows as possible stay where they are. Null texts count as empty; rows with
    one id and text stay together. An empty table has nothing to place.
    """
    total = docs.groupBy("shard").agg(F.sum(size_of()).alias("bytes")).collect()
    sizes = {row.shard: row.bytes for row in total}
    whole = sum(sizes.values())
    room = np.array([whole // shards + (shard < whole % shards) for shard in range(shards)])
    cost = np.array([[float(old != new) for new in range(shards)] for old in sizes]).reshape(len(sizes), shards)
    flow = dict(zip(sizes, cheapest_flow(np.array([*sizes.values()]), room, cost), strict=True))
    dealt = _blocks(docs, sizes, max(1, whole // shards // GRAINS))
    blocks = dealt.groupBy("shard", "_block").agg(F.sum("_bytes").alias("bytes")).toPandas()
    blocks = blocks.sort_values(["bytes", "_block", "shard"], ascending=[False, True, True])
    found = zip(blocks["shard"], blocks["_block"], _follow(blocks, flow, room), strict=True)
    rows = [(None if pd.isna(shard) else int(shard), int(block), to) for shard, block, to in found]
    moves = docs.sparkSession.createDataFrame(rows, "_from int, _of long, to int")
    same = F.col("shard").eqNullSafe(F.col("_from")) & (F.col("_block") == F.col("_of"))
    return dealt.join(F.broadcast(moves), same).drop("_from", "_of", "_block", "_bytes")


def _written(rows: DataFrame, table: CommittedTable, replaces: list[int]) -> None:
    """Stores rows under their shard ``to``, each shard in a few files."""
    rows = rows.drop("shard").withColumnRenamed("to", "shard")
    salt = F.pmod(F.xxhash64("doc_id", "text"), F.lit(8))
    table.publish(table.stage(rows.repartition("shard", salt)), replaces)


def store(docs: DataFrame, path: str, shards: int) -> CommittedTable:
    """Writes ``docs`` as a new table of ``shards`` balanced shards; a column ``shard`` says where rows are now."""
    own = [field for field in docs.schema.fields if field.name != "shard"]
    table = CommittedTable(docs.sparkSession, path, type(docs.schema)(own), SHARD)
    table.create()
    _written(place(docs, shards), table, [])
    return table


def reshard(table: CommittedTable, shards: int) -> list[int]:
    """Balances a stored table over ``shards`` shards; returns those that were written anew.

    The files of shards that neither give nor take rows stay as they are.
    """
    placed = place(table.read(), shards)
    moves = defaultdict(set)
    for row in placed.select("shard", "to").distinct().collect():
        moves[row.shard].add(row.to)
    changed = {shard for old, new in moves.items() if new != {old} for shard in {old, *new}}
    if changed:
        _written(placed.where(F.col("shard").isin(*changed)), table, sorted(changed))
    return sorted(changed)


def slots(docs: DataFrame) -> DataFrame:
    """Adds ``slot``: the place of each row in its shard, from 0, in order of ``doc_id``."""
    return number_rows(docs, ["shard", "doc_id"], "slot", base=-1, within=["shard"])
