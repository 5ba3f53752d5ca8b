"""Exact search for the vectors with the largest inner products, by columnar branch and bound.

Vectors are stored in blocks, one row for each dimension. For a query, products are added up a few
dimensions at a time over a whole block. The lengths of what is left of both vectors bound what can still
be added; vectors that cannot reach the query's k-th best score any more are dropped, and the rest moves
together for the next dimensions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEP = 16
CANDIDATES, QUERIES = 10_000, 1_000
EXACT = 2.0**53


def _packed(vectors: DataFrame, rows: int, prefix: str) -> DataFrame:
    """Blocks of at most ``rows`` vectors, with the values of each dimension together."""
    schema = f"{prefix}_ids array<long>, {prefix}_values binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                column = part.column("vector")
                sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                block = np.zeros((int(sizes.max()), len(sizes)))
                which = np.repeat(np.arange(len(sizes)), sizes)
                at = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                block[at, which] = column.flatten().to_numpy(zero_copy_only=False)
                ids = pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64()))
                values = pa.array([block.tobytes()], pa.binary())
                yield pa.RecordBatch.from_arrays([ids, values], [f"{prefix}_ids", f"{prefix}_values"])

    blocks = -(-vectors.count() // rows)
    return vectors.repartition(max(1, blocks)).mapInArrow(run, schema).checkpoint()


def _first_places(ids: np.ndarray) -> np.ndarray:
    """Where each distinct id stands first, in order."""
    return np.sort(np.unique(ids, return_index=True)[1])


def best_in_block(queries: np.ndarray, q_ids: np.ndarray, block: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """``(query id, id, score)`` of each query's k best ids in a block, all with one row a dimension.

    An id with several vectors counts by its best one and takes one place.
    """
    dims = min(len(queries), len(block))
    queries, block = queries[:dims], block[:dims]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(block).max(initial=0)) * max(1, dims)
    if largest >= EXACT:  # too large for exact sums of floating-point numbers
        queries, block = (np.vectorize(int, otypes=[object])(m) for m in (queries, block))
    steps = range(0, dims, STEP)

    def lengths(m: np.ndarray) -> list[np.ndarray]:
        """What is left of each vector's length from each step on, rounded up a little."""
        m = m.astype(float)
        return [np.sqrt((m[s:] ** 2).sum(axis=0)) * (1 + 1e-9) for s in steps] + [np.zeros(m.shape[1])]

    left, q_left = lengths(block), lengths(queries)
    longest = np.argsort(-left[0], kind="stable")
    longest = longest[_first_places(ids[longest])[: max(64, 4 * k)]]
    sample = queries.T @ block[:, longest]
    found = []
    for q, q_id in enumerate(q_ids):
        query = queries[:, q]
        first = np.sort(sample[q][ids[longest] != q_id])
        least = first[-k] if len(first) >= k else -np.inf
        alive = np.flatnonzero(ids != q_id)
        sums = np.zeros(len(alive), block.dtype)
        for i, s in enumerate(steps):
            sums = sums + query[s : s + STEP] @ block[s : s + STEP, alive]
            reach = sums + left[i + 1][alive] * q_left[i + 1][q]
            near = reach >= least
            alive, sums = alive[near], sums[near]
        order = np.lexsort((ids[alive], -sums))
        order = order[_first_places(ids[alive[order]])[:k]]
        found += [(int(q_id), int(ids[alive[o]]), int(sums[o])) for o in order]
    return found


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector``, whose values are whole numbers; a query does not find its own
    id. Ties go to the smaller ``vec_id``. Rows without an id or vector take no part and equal rows count
    once; an id with several vectors is found by its best one. Missing last dimensions count as 0.

    The set of queries meets all vectors, a block of one at a time with a block of the other.
    """
    known = [t.select("vec_id", "vector").where("vec_id is not null and vector is not null") for t in (vectors, queries)]
    blocks = _packed(known[0].distinct(), CANDIDATES, "block")
    asked = _packed(known[1].distinct(), QUERIES, "query")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sides = []
                for side in ("query", "block"):
                    ids = np.array(batch.column(f"{side}_ids")[row].as_py(), np.int64)
                    values = np.frombuffer(batch.column(f"{side}_values")[row].as_buffer(), float)
                    sides += [values.reshape(-1, len(ids)), ids]
                found = np.array(best_in_block(*sides, k), object).reshape(-1, 3).T
                limit = 2**63 - 1
                scores = [max(-limit - 1, min(limit, s)) for s in found[2]]
                columns = [pa.array(list(c), pa.int64()) for c in (found[0], found[1], scores)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    found = blocks.crossJoin(asked).mapInArrow(run, "query_id long, vec_id long, score long")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def scaled(embeddings: DataFrame, factor: int = 256) -> DataFrame:
    """``vec_id, vector``: each component times ``factor``, rounded down.

    Leaves out vectors that are null or hold a null, NaN or infinite component.
    """
    value = F.col("embedding").cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = embeddings.where(value.isNotNull() & ~bad)
    vector = F.transform(value, lambda x: F.floor(x * factor).cast("double"))
    return good.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
