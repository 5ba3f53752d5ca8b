"""Near-duplicate documents by SimHash: fingerprints of word shingles, linked by a trie self-join.

Two fingerprints are linked when they differ in few bits. The join walks a binary trie of the
fingerprints against itself: it visits pairs of nodes, adds up the bits in which their paths differ, and
drops a pair once that exceeds the allowed distance. To share the walk out among tasks, the trie is cut
into groups that agree on one block of bits; with one block more than the allowed distance, every linked
pair agrees on at least one block. A group that is too large for a task is cut again by blocks of its
remaining bits in the same way, so that no pair is lost and no task gets an unbounded group.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.batches import map_texts, texts_of
from tickvault.llm.components import connected
from tickvault.llm.keys import free_name, row_key

GROUP = 200
ALL_BITS = (1 << 64) - 1


def fingerprint(text: str, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, or 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), 42)]
    else:
        digest = xxhash.xxh64_intdigest
        hashes = [digest(s, 42) for s in map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))]
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[start : start + (1 << 16)], ">u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, *keys: str) -> DataFrame:
    """``doc_id``, the texts in ``keys`` and the fingerprint of each text, as a signed long.

    A null text counts as empty.
    """

    def work(batch: pa.RecordBatch) -> dict:
        prints = np.array([fingerprint(t, shingle) for t in texts_of(batch)], np.uint64).view(np.int64)
        return {c: batch.column(c) for c in ("doc_id", *keys)} | {"fingerprint": prints}

    schema = ", ".join(["doc_id long", *(f"{key} string" for key in keys), "fingerprint long"])
    return map_texts(docs.select(F.col("doc_id").cast("long"), *keys, "text"), work, schema)


def close_pairs(values: np.ndarray, groups: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within ``distance`` bits of each other in the same group.

    ``values`` are unsigned and ascending within each run of ``groups``. A trie node is a range of
    positions that share their first bits; a pair of nodes also carries the bits that differ so far.
    """
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else np.zeros(0, int)
    ends = np.r_[starts[1:], len(groups)] if len(groups) else starts
    a0 = b0 = starts
    a1 = b1 = ends
    errors = np.zeros(len(starts), int)
    for bit in range(63, -1, -1):
        ones = np.r_[0, np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)]
        a_mid, b_mid = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        crossed = a0 != b0  # a node paired with itself gives its two children once
        parts = [
            (a0, a_mid, b0, b_mid, errors),
            (a_mid, a1, b_mid, b1, errors),
            (a0, a_mid, b_mid, b1, errors + 1),
            tuple(x[crossed] for x in (a_mid, a1, b0, b_mid, errors + 1)),
        ]
        a0, a1, b0, b1, errors = (np.concatenate(x) for x in zip(*parts, strict=True))
        alive = (a0 < a1) & (b0 < b1) & (errors <= distance) & ((a0 != b0) | (a1 - a0 > 1))
        a0, a1, b0, b1, errors = (x[alive] for x in (a0, a1, b0, b1, errors))
    return a0, b0


def _forest(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links each fingerprint of a group to the least one that it reaches inside the group."""
    for batch in batches:
        members = batch.column("members")
        sizes = members.value_lengths().to_numpy(zero_copy_only=False)
        groups = np.repeat(np.arange(len(sizes)), sizes)
        values = members.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        order = np.lexsort((values, groups))
        values = values[order]
        x, y = close_pairs(values, groups, distance)
        least = np.arange(len(values))
        while True:
            before = least.copy()
            low = np.minimum(least[x], least[y])
            np.minimum.at(least, x, low)
            np.minimum.at(least, y, low)
            least = least[least]
            if (least == before).all():
                break
        linked = least != np.arange(len(values))
        ends = [values[linked].view(np.int64), values[least[linked]].view(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(e) for e in ends], ["a", "b"])


def _blocks(free: int, parts: int) -> list[int]:
    """Masks that share out the set bits of ``free`` among ``parts`` runs, from the highest bit."""
    bits = [1 << i for i in range(63, -1, -1) if free >> i & 1]
    return [sum(bits[len(bits) * i // parts : len(bits) * (i + 1) // parts]) for i in range(parts)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Edges that join all of the distinct ``fingerprint`` values within ``distance`` bits into components."""
    masks = _blocks(ALL_BITS, distance + 1)
    rows, found = prints, None
    while True:
        options = F.array(*(F.lit(_signed(m)) for m in masks))
        rows = rows.select("fingerprint", F.explode(options).alias("mask"))
        rows = rows.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
        keys = rows.groupBy("mask", "value").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
        shared = rows.join(keys, ["mask", "value"])
        groups = shared.where(F.col("n") <= GROUP).groupBy("mask", "value")
        groups = groups.agg(F.collect_list("fingerprint").alias("members")).select("members")
        links = groups.mapInArrow(lambda batches: _forest(batches, distance), "a long, b long")
        found = links if found is None else found.union(links)
        large = [r.mask & ALL_BITS for r in keys.where(F.col("n") > GROUP).select("mask").distinct().collect()]
        if not large:
            return found
        # Distinct fingerprints that agree on all but a few bits are few, so this ends.
        deeper = {m: [m | b for b in _blocks(ALL_BITS & ~m, distance + 1)] for m in large}
        masks = sorted({m for own in deeper.values() for m in own})
        rows = shared.where(F.col("n") > GROUP).select("fingerprint").distinct().checkpoint()


def _rooted(prints: DataFrame, distance: int) -> DataFrame:
    """``fingerprint, first_id, root``: each fingerprint, its smallest ``doc_id`` and what stands for its group."""
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected(close_links(distinct.select("fingerprint"), distance))
    roots = roots.withColumnRenamed("node", "fingerprint").checkpoint()
    known = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    return known.checkpoint()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Groups documents whose fingerprints differ in at most ``distance`` bits, directly or by a chain.

    Returns ``doc_id, fingerprint, component_id`` with one row for each row of ``docs``; ``component_id``
    is the smallest id of the group, the document's own included. Null and empty texts have fingerprint 0
    and are linked like any other. Rows that repeat an id each keep their own fingerprint. Rows without an
    id take part in links but never name a group; a group of such rows alone has a null ``component_id``.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    known = _rooted(prints, distance)
    names = known.groupBy("root").agg(F.min("first_id").alias("component_id")).checkpoint()
    known = known.join(names, "root").select("fingerprint", "component_id").checkpoint()
    return prints.join(known, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row of each group of near-copies, with all columns of ``docs``.

    It is the row with the smallest ``doc_id``; rows without an id come last. Rows are told apart by id and
    text, so another text under the same id, or without one, stays if its own group has no better row.
    """
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, row_key("doc_id"))
    prints = fingerprints(docs.select("doc_id", "text", row_key("doc_id").alias("row_key")), shingle, "row_key").checkpoint()
    rows = prints.join(_rooted(prints, distance).drop("first_id"), "fingerprint")
    rows = rows.groupBy("row_key", "doc_id", "root").agg(F.count("*").alias("n")).checkpoint()
    best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key", "n")).alias("best")
    first = rows.groupBy("root").agg(best).select("best.row_key", "best.n").checkpoint()
    repeated = first.where("n > 1").select(F.col("row_key").alias(key)).checkpoint()
    others = rows.join(first, "row_key", "left_anti").select("row_key").union(repeated).toDF(key).checkpoint()
    once = keyed.join(others, key, "left_anti").select(docs.columns)
    return once.union(keyed.join(repeated, key, "left_semi").dropDuplicates([key]).select(docs.columns))
