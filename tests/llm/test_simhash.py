from collections import Counter

import numpy as np
import xxhash
from tables import ODD, documents, read

from tickvault.llm import simhash
from tickvault.llm.components import connected


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(rows, distance):
    root = {p: p for _, p in rows}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    prints = sorted(root)
    for i, a in enumerate(prints):
        for b in prints[i + 1 :]:
            if (a ^ b).bit_count() <= distance:
                root[find(a)] = find(b)
    least = {}
    for doc_id, p in rows:
        if doc_id is not None:
            least[find(p)] = min(doc_id, least.get(find(p), doc_id))
    return Counter((d, p, least.get(find(p))) for d, p in rows)


def found(df):
    return Counter((r.doc_id, r.fingerprint & (1 << 64) - 1, r.component_id) for r in df.collect())


def test_groups_equal_a_comparison_of_all_pairs(spark, data_dir):
    docs = read(spark, data_dir + "/sf0.01", "documents")
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    assert found(simhash.near_duplicates(docs)) == plain_components(rows, 2)


def test_odd_rows(spark):
    docs = documents(spark, ODD)
    rows = [(i, plain_fingerprint(t)) for i, t in ODD]
    assert found(simhash.near_duplicates(docs)) == plain_components(rows, 2)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_a_large_cluster_is_cut_without_losing_links(spark):
    """Thousands of fingerprints around one centre agree on whole blocks, more than a task takes at once."""
    rng = np.random.default_rng(3)
    centre = 0x0123456789ABCDEF
    values = {centre ^ sum(1 << int(b) for b in rng.choice(63, 3, replace=False)) for _ in range(1500)}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r.node: r.root for r in connected(simhash.close_links(prints, 2)).collect()}
    want = plain_components([(v, v) for v in values], 2)
    groups = {}
    for _, value, least in want.elements():
        groups.setdefault(least, set()).add(value)
    got = {}
    for v in values:
        got.setdefault(roots.get(v, v), set()).add(v)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, groups.values()))


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 900), (500, 501)], "x long, y long")
    roots = {r.node: r.root for r in connected(edges).collect()}
    assert roots == {i: 0 for i in range(301)} | {500: 500, 501: 500}


def test_one_row_of_each_group_stays(spark):
    own = [" ".join(f"{c}{i}" for i in range(40)) for c in "abcde"]
    rows = [(1, ""), (None, ""), (None, own[0]), (None, own[1]), (None, own[1]), (2, own[2]), (3, own[2]), (3, own[3]), (3, own[4]), (3, own[4])]
    docs = documents(spark, rows)
    kept = sorted((r.text, r.doc_id) for r in simhash.keep_one(docs).collect())
    assert kept == [("", 1), (own[0], None), (own[1], None), (own[2], 2), (own[3], 3), (own[4], 3)]
    assert simhash.keep_one(docs).columns == docs.columns
