"""Small made-up tables with odd rows, and plain Python versions of what the jobs compute."""

import os

DOCUMENTS = (
    "doc_id long, text string, lang string, source string, n_chars long, score string, words int, "
    "id string, label string, limit string, row_key string"
)
LONG = "The quick brown fox jumps over a lazy dog near the old river bank today. " * 3000


def documents(spark, rows):
    """A table of documents with extra columns whose names the jobs also use."""
    full = [(i, t, "en", "src0", len(t) if t is not None else None, "x", 1, "i", "l", "m", "k") for i, t in rows]
    return spark.createDataFrame(full, DOCUMENTS)


ODD = [
    (1, None),
    (2, ""),
    (3, " \n "),
    (4, LONG),
    (5, "one two"),
    (5, "one two"),
    (None, "a text without an id, as it happens here"),
    (6, "ünïcode Straße 東京 é \U0001f600 ok"),
    (7, "x" * 50_000),
]


def read(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, name + ".parquet"))
