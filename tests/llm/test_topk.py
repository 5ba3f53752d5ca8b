import math
from collections import defaultdict

import numpy as np
from tables import read

from tickvault.llm import topk


def plain(vectors, queries, k=5):
    best = defaultdict(dict)
    for q, a in queries:
        for i, b in vectors:
            if i != q:
                score = sum(x * y for x, y in zip(a, b, strict=False))
                best[q][i] = max(score, best[q].get(i, score))
    rows = set()
    for q, scores in best.items():
        order = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]
        rows |= {(q, rank, i, s) for rank, (i, s) in enumerate(order, 1)}
    return rows


def test_equals_all_products(spark, data_dir):
    embeddings = read(spark, data_dir + "/sf0.01", "embeddings")
    vectors = topk.scaled(embeddings)
    found = {tuple(r) for r in topk.top_products(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    rows = [(r.vec_id, [math.floor(256 * x) for x in r.embedding]) for r in embeddings.collect()]
    assert found == plain(rows, [r for r in rows if r[0] % 50 == 0])


def test_odd_vectors(spark):
    """Ties, repeated rows and ids, other lengths; nulls, NaN and infinity take no part."""
    odd = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0]), (3, [1.0]), (3, [2.0, 0.1])]
    bad = [(4, None), (5, [1.0, None]), (6, [float("nan")]), (7, [float("inf")]), (None, [9.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in odd + bad], "vec_id long, embedding array<float>, rank int")
    vectors = topk.scaled(table)
    found = {tuple(r) for r in topk.top_products(vectors, vectors.where("vec_id < 2"), 2).collect()}
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in odd]
    assert found == plain(rows, [r for r in rows if r[0] < 2], 2)
    assert topk.top_products(vectors.limit(0), vectors).count() == 0


def test_bounds_drop_no_match_even_for_large_numbers():
    rng = np.random.default_rng(5)
    for scale in (10, 2**28):
        block = np.floor(rng.normal(size=(40, 500)) * scale)
        ids = np.arange(500)
        found = topk.best_in_block(block[:, :20], ids[:20], block, ids, 5)
        rows = [(int(i), [int(x) for x in block[:, i]]) for i in ids]
        want = {(q, i, s) for q, _, i, s in plain(rows, rows[:20])}
        assert set(found) == want


def test_vectors_of_one_id_take_one_place():
    values = np.array([[9.0, 8, 7, 6, 5, 4, 3, 2]])
    ids = np.array([1, 1, 1, 1, 1, 2, 3, 4])
    found = topk.best_in_block(np.ones((1, 1)), np.array([0]), values, ids, 3)
    assert found == [(0, 1, 9), (0, 2, 4), (0, 3, 3)]
