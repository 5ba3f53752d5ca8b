"""Spelling variants: words one letter apart, each led to its more frequent form.

The letters of a word are a binary vector with a place for each letter's first, second, ... occurrence. One
inserted or deleted letter changes one place, a replaced one two. The places are dealt into ``PARTS`` parts, and
a word gets one signature for each choice of one or two parts to leave out: vectors that differ in no more places
agree on what is left for some choice. Words that share a signature are then compared letter by letter.
"""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickvault.llm.batches import map_texts

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
PARTS = 6
MIX = np.uint64(0x9E3779B97F4A7C15)


def count_words(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word, n`` of the runs of letters in ``text`` that have ``shortest`` letters and occur ``least`` times.

    Only A-Z is lower-cased. Null and empty texts have no words.
    """

    def count(batch: pa.RecordBatch) -> dict:
        found: Counter[str] = Counter()
        for text in batch.column("text").to_pylist():
            found.update(LETTERS.findall((text or "").encode("utf-8", "replace").lower().decode()))
        found = {word: n for word, n in found.items() if len(word) >= shortest}
        return {"word": list(found), "n": list(found.values())}

    counts = map_texts(docs.select("text"), count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scatters 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * MIX
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _part_sums(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The length of each word, and a sum of hashes of its letters for each part."""
    sizes = np.array([len(word) for word in words], dtype=np.int64)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), sizes)
    order = np.lexsort((letters, owner))
    letters = letters[order]
    place = np.arange(len(letters))
    fresh = np.ones(len(letters), dtype=bool)
    fresh[1:] = (letters[1:] != letters[:-1]) | (owner[1:] != owner[:-1])
    occurrence = place - np.maximum.accumulate(np.where(fresh, place, 0))
    code = _mixed((letters << 20 | occurrence).astype(np.uint64) + np.uint64(1))
    sums = np.zeros((len(words), PARTS), dtype=np.uint64)
    np.add.at(sums, (owner, (code % np.uint64(PARTS)).astype(np.int64)), _mixed(code))
    return sizes, sums


def _signatures(words: DataFrame, longer: bool) -> DataFrame:
    """``key, word, n`` for each signature: of equal lengths, and of words with one letter more or less.

    A word with a letter too many (``longer``) meets the words that are one letter shorter.
    """
    schema = "key long, word string, n long"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def sign(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes, sums = _part_sums(batch.column("word").to_pylist())
            total = sums.sum(axis=1)
            keys = []
            for a, b in combinations(range(PARTS), 2):
                label = (sizes * 100 + a * 10 + b).astype(np.uint64)
                keys.append(_mixed(total - sums[:, a] - sums[:, b] + _mixed(label)))
            for a in range(PARTS):
                label = ((sizes - longer) * 100 + a * 11).astype(np.uint64)
                keys.append(_mixed(total - sums[:, a] + _mixed(label)))
            for key in keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), batch.column("word"), batch.column("n")], schema=arrow
                )

    return words.select("word", "n").mapInArrow(sign, schema)


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: every pair of words one insertion, deletion or replacement apart, both ways.

    ``words`` has distinct words with their counts ``n``. A word of a given length has a limited number of
    neighbours, however many words there are.
    """
    a, b = _signatures(words, longer=False).alias("a"), _signatures(words, longer=True).alias("b")
    once = (F.length("a.word") < F.length("b.word")) | (F.col("a.word") < F.col("b.word"))
    close = F.levenshtein("a.word", "b.word", 1) == 1
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & once & close)
    pairs = pairs.selectExpr("struct(a.word, a.n) one", "struct(b.word, b.n) other").distinct()
    pair = "named_struct('word', {0}.word, 'n', {0}.n, 'near', {1}.word, 'near_n', {1}.n)"
    return pairs.selectExpr(f"inline(array({pair.format('one', 'other')}, {pair.format('other', 'one')}))")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms of each word lead. Every round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further")
        longer = longer.checkpoint()
        if longer.where("further is not null").isEmpty():
            return roots
        roots = longer.drop("further")


def group_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``words``, which has distinct words with counts ``n``.

    ``form`` is the near word of greatest ``n`` (ties: the first in code-point order) if it is at least twice as
    frequent, else null. ``root`` is the last of the forms that follow from a word, or the word itself. ``n_near``
    counts the near words.
    """
    words = words.select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    led = F.col("best.less") <= F.col("n") * -2
    found = words.join(near, "word", "left").select(
        "word",
        F.when(led, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(led, -F.col("best.less")).alias("form_n"),
    )
    found = found.checkpoint()
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
