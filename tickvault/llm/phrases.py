"""Phrases that occur together more often than their parts suggest, for each language.

Every run of words gets a Rabin-Karp fingerprint from prefix sums of a polynomial over the words' hashes. A first
pass counts the fingerprints; the frequent ones go into a bitmap of fixed size. A second pass takes the runs in the
bitmap, with the place of one occurrence each, compares the others with it word by word, and writes out the words.
These are counted as text, so that equal fingerprints of different phrases do no harm.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.batches import text_slices

TOKEN = re.compile(rb"[^ \t.,;:!?\n-\r]+|[.,;:!?\n-\r]")
BREAKS = frozenset(b".,;:!?\n\v\f\r")
BASE = 0x9E3779B97F4A7C15
FILTER_BITS = 28
COUNTED_BITS = 48  # of a fingerprint; the other bits of a number hold how often it occurs
NO_LANGUAGE = "und"
SCHEMA = "lang string, phrase string, size int, n long, doc_id long"


class Runs:
    """The words of a slice of texts, and the fingerprints of all runs of them."""

    def __init__(self, batch: pa.RecordBatch):
        tokens: list[bytes] = []
        ends = []
        for text in pc.fill_null(batch.column("text").cast(pa.binary()), b"").to_pylist():
            tokens += TOKEN.findall(text.lower())
            tokens.append(b"\n")
            ends.append(len(tokens))
        coded = pa.array(tokens, pa.binary()).dictionary_encode()
        del tokens
        words, self.words = coded.dictionary.to_pylist(), coded.dictionary.cast(pa.string())
        self.codes = coded.indices.to_numpy()
        self.texts = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        self.ids = batch.column("doc_id")
        breaks = np.array([len(w) == 1 and w[0] in BREAKS for w in words])[self.codes]
        self.broken = np.concatenate(([0], np.cumsum(breaks)))
        self.langs = pc.fill_null(batch.column("lang"), NO_LANGUAGE).to_pylist()
        lang_hash = np.array([xxhash.xxh3_64_intdigest(lang.encode()) for lang in self.langs], dtype=np.uint64)
        self.lang_hash = lang_hash[self.texts]
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], dtype=np.uint64)[self.codes]
        self.powers = np.cumprod(np.full(len(self.codes), BASE, dtype=np.uint64))
        self.inverse = np.cumprod(np.full(len(self.codes), pow(BASE, -1, 1 << 64), dtype=np.uint64))
        self.prefix = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * self.powers, dtype=np.uint64)))

    def whole(self, size: int) -> np.ndarray:
        """Where a run of ``size`` words starts that no mark or text end breaks."""
        if len(self.codes) < size:
            return np.zeros(0, dtype=np.int64)
        return np.flatnonzero(self.broken[size:] == self.broken[:-size])

    def fingerprints(self, starts: np.ndarray, size: int) -> np.ndarray:
        """A 64-bit fingerprint of each run's words, its size and its language."""
        run = (self.prefix[starts + size] - self.prefix[starts]) * self.inverse[starts]
        return run + self.lang_hash[starts] * np.uint64(2 * size + 1)

    def distinct(self, starts: np.ndarray, size: int, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of one occurrence of each different run, and how often it occurs.

        Runs of one fingerprint are compared with the first of them word by word; others are listed one by one.
        """
        which, found = pd.factorize(prints)
        first, n = np.zeros(len(found), dtype=np.int64), np.bincount(which, minlength=len(found))
        first[which[::-1]] = starts[::-1]  # the last one written is the first in the text
        other = np.zeros(len(starts), dtype=bool)
        for k in range(size):
            other |= self.codes[starts + k] != self.codes[first[which] + k]
        n -= np.bincount(which[other], minlength=len(n))
        return np.concatenate((first, starts[other])), np.concatenate((n, np.ones(other.sum(), dtype=np.int64)))

    def rows(self, starts: np.ndarray, size: int, n: np.ndarray) -> pa.RecordBatch:
        """The runs as rows of ``SCHEMA``."""
        texts = self.texts[starts]
        words = [self.words.take(pa.array(self.codes[starts + k])) for k in range(size)]
        phrases = pc.binary_join_element_wise(*words, " ") if size else pa.array([""] * len(starts), pa.string())
        columns = [pa.array(self.langs).take(pa.array(texts)), phrases]
        columns += [pa.array(np.full(len(starts), size, dtype=np.int32)), pa.array(n)]
        columns.append(self.ids.take(pa.array(texts)))
        return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "size", "n", "doc_id"])


def _map_runs(docs: DataFrame, work: Callable[[Runs], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield from work(Runs(batch))

    return docs.selectExpr("cast(doc_id as long) doc_id", "lang", "text").mapInArrow(run, schema)


def _frequent_bits(docs: DataFrame, longest: int, least: int) -> np.ndarray:
    """A bitmap of the fingerprints of runs up to ``longest`` words that occur ``least`` times.

    Its size is fixed. As it fills up, the second pass writes out more runs than it must, but it never loses one.
    The same holds for runs whose fingerprints differ only beyond ``COUNTED_BITS``: they are counted together.
    """
    own, most = (1 << COUNTED_BITS) - 1, (1 << 63 - COUNTED_BITS) - 1
    if least > most:
        raise ValueError(f"phrases are counted up to {most} a slice, so least cannot be more")

    def count(runs: Runs) -> Iterator[pa.RecordBatch]:
        found = [runs.fingerprints(runs.whole(size), size) for size in range(1, longest + 1)]
        keys, n = np.unique(np.concatenate(found) & np.uint64(own), return_counts=True)
        counted = keys.view(np.int64) | np.minimum(n, most) << COUNTED_BITS
        yield pa.RecordBatch.from_arrays([pa.array(counted)], names=["counted"])

    # Most fingerprints are rare, so counting them before the shuffle as well would cost more than it saves.
    fingerprint = F.col("counted").bitwiseAND(F.lit(own))
    counts = _map_runs(docs, count, "counted long").repartition(fingerprint)
    counts = counts.groupBy(fingerprint.alias("fingerprint")).agg(F.sum(F.shiftright("counted", COUNTED_BITS)).alias("n"))
    place = F.col("fingerprint").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    frequent = counts.where(F.col("n") >= least).select(place.alias("place"))
    bits = F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))")
    found = frequent.groupBy(F.shiftright("place", 6).alias("cell")).agg(bits).toArrow()
    bitmap = np.zeros(1 << FILTER_BITS - 6, dtype=np.int64)
    bitmap[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return bitmap.view(np.uint64)


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """``lang, phrase, size, n, first_id`` of all phrases up to ``longest`` words that occur ``least`` times in a language.

    Words are lower-cased (A-Z only) and joined by spaces; phrases do not go across marks or line ends. ``first_id``
    is the smallest ``doc_id`` that has the phrase. The row of ``size`` 0 has the number of all words of the
    language. A null text is empty, a null language is ``und``, and repeated rows count each time.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(_frequent_bits(docs, longest, least))

    def is_frequent(prints: np.ndarray) -> np.ndarray:
        place = prints & np.uint64((1 << FILTER_BITS) - 1)
        return (bitmap.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)

    def count(runs: Runs) -> Iterator[pa.RecordBatch]:
        words = runs.whole(1)
        _, first, n = np.unique(runs.lang_hash[words], return_index=True, return_counts=True)
        yield runs.rows(words[first], 0, n)
        for size in range(1, longest + 1):
            starts = runs.whole(size)
            prints = runs.fingerprints(starts, size)
            known = is_frequent(prints)
            starts, n = runs.distinct(starts[known], size, prints[known])
            yield runs.rows(starts, size, n)

    counts = _map_runs(docs, count, SCHEMA)
    found = counts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"), F.min("doc_id").alias("first_id"))
    return found.where((F.col("n") >= least) | (F.col("size") == 0))


def _cuts(phrases: DataFrame) -> DataFrame:
    """The phrases of several words, once for each way to cut them in two: ``k, left, right``."""
    words = F.split("phrase", " ")
    cut = phrases.where("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    left, right = F.slice(words, 1, F.col("k")), F.slice(words, F.col("k") + 1, F.col("size"))
    return cut.withColumn("left", F.array_join(left, " ")).withColumn("right", F.array_join(right, " "))


def _inner(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, around``: for each phrase within longer ones, the count of the most frequent of these."""
    words, long = F.split("phrase", " "), phrases.where("size > 2")
    runs = long.withColumn("_size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    runs = runs.withColumn("_at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("_size") + 1)))
    inner = F.array_join(F.slice(words, F.col("_at"), F.col("_size")), " ")
    return runs.groupBy("lang", inner.alias("phrase")).agg(F.max("n").alias("around"))


def collocations(docs: DataFrame, most: int = 2000, longest: int = 3, least: int = 10, share: int = 50) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score, first_id``: the ``most`` best phrases of each language.

    A phrase that occurs ``a`` times is cut where its parts, which occur ``l`` and ``r`` times, suggest it most:
    where ``score``, a million times a * a / (l * r) rounded down, is least. A phrase is left out if one that holds
    it has at least ``share`` percent of its occurrences. ``n`` counts the words of the language. Ties go to the
    more frequent phrase, then to the first in byte order. See :func:`frequent_phrases` for odd rows.
    """
    found = frequent_phrases(docs, longest, least).checkpoint()
    part = found.where("size > 0").select("lang", "phrase", "n")
    left, right = (part.toDF("lang", side, f"n_{side}") for side in ("left", "right"))
    wide = {name: F.col(name).cast("decimal(19, 0)") for name in ("n", "n_left", "n_right")}
    score = F.call_function("div", wide["n"] * wide["n"] * 1_000_000, wide["n_left"] * wide["n_right"])
    cuts = _cuts(found).join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    worst = F.min(F.struct("score", "k", F.col("n_left").alias("l"), F.col("n_right").alias("r"))).alias("cut")
    scored = cuts.groupBy("lang", "phrase", F.col("n").alias("a"), "first_id").agg(worst)
    held = F.coalesce(F.col("around") * 100 >= F.col("a") * share, F.lit(False))
    scored = scored.join(_inner(found), ["lang", "phrase"], "left").where(~held).select("*", "cut.*")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part_of = F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("part")  # the best of each part come first, then of all
    few = scored.select("*", part_of)
    for group in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(*best))
        few = few.withColumn("rank", rank.cast("long")).where(F.col("rank") <= most)
    columns = ["lang", "rank", "phrase", "a", "l", "r", "n", "score", "first_id"]
    return few.join(found.where("size = 0").select("lang", "n"), "lang").select(*columns)
