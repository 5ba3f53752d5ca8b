import re
from collections import Counter

import numpy as np
from tables import ODD, documents, read

from tickvault.llm import contamination


def shingles(text):
    words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()) if w]
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def plain(docs, items):
    """The most similar window of each item's size in each text."""
    found = {}
    for doc_id, text in docs:
        own = shingles(text)
        for item_id, item in items:
            want = Counter(shingles(item))
            size = want.total()
            if not size or not want.keys() & set(own):
                continue
            for start in range(max(1, len(own) - size + 1)):
                window = Counter(own[start : start + size])
                common = (window & want).total()
                similarity = common / (window.total() + size - common)
                if similarity >= 0.8 and similarity > found.get((doc_id, item_id), (0, 0))[1]:
                    found[doc_id, item_id] = (start, similarity)
    return found


def test_equals_a_comparison_of_all_windows(spark, data_dir):
    docs, items = (read(spark, data_dir + "/sf0.01", t) for t in ("documents", "benchmark"))
    want = plain([(r.doc_id, r.text) for r in docs.collect()], [tuple(r) for r in items.collect()])
    found = {(r.doc_id, r.item_id): (r.start_word, r.similarity) for r in contamination.find_benchmark(docs, items).collect()}
    assert found == want and len(want) > 5


def test_near_copies_are_found_and_odd_rows_are_not(spark):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in rng.integers(0, 10**6, 60)]
    changed = [*words[:58], "other", "end"]
    broken = [w if i % 6 else "x" for i, w in enumerate(words)]
    texts = [
        (30, "before, " + " ".join(changed).upper() + " after"),
        (31, " ".join(broken)),
        (32, " ".join(words[:30])),
    ]
    items = spark.createDataFrame(
        [(1, " ".join(words), 0), (2, None, 0), (3, "one two", 0), (4, "", 0), (None, "a b c d e f", 0), (1, " ".join(words), 0)],
        "item_id long, text string, size int",
    )
    docs = documents(spark, [*ODD, *texts])
    found = contamination.find_benchmark(docs, items)
    assert [(r.doc_id, r.item_id, r.start_word) for r in found.collect()] == [(30, 1, 1)]
    assert contamination.find_benchmark(docs.limit(0), items).count() == 0
    assert contamination.find_benchmark(docs, items.limit(0)).count() == 0


def test_a_repeated_row_hides_no_item(spark):
    item = " ".join(f"w{i}" for i in range(30))
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = contamination.find_benchmark(documents(spark, [(7, item), (7, item)]), items).collect()
    assert [(r.doc_id, r.similarity) for r in found] == [(7, 1.0)]


def test_repeated_rows_and_missing_ids_hide_no_item(spark):
    item, other = (" ".join(f"{c}{i}" for i in range(30)) for c in "ab")
    items = spark.createDataFrame([(1, item), (1, other), (None, other)], "item_id long, text string")
    docs = documents(spark, [(7, f"so {item}"), (7, f"so {item}"), (8, other), (None, item), (None, "a clean text"), (9, "clean")])
    found = sorted(map(str, map(tuple, contamination.find_benchmark(docs, items).collect())))
    assert found == ["(7, 1, 1, 1.0)", "(8, 1, 0, 1.0)", "(8, None, 0, 1.0)", "(None, 1, 0, 1.0)"]
    assert {r.text for r in contamination.without_leaks(docs, items).collect()} == {"a clean text", "clean"}
