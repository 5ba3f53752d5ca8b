"""Removal of passages that repeat across documents.

Texts are split into units: lines, the sentences of lines that hold several, and short sentences together
with as many neighbours as it takes to tell a passage from a chance repeat. Units are compared by a digest of
their words in lower case. The document with the smallest id keeps a repeated unit, at its first place there;
it is cut from all other places.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.batches import map_texts, texts_of

LINE = re.compile(r"[^\n]+\n*|\n+")
SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]+\s*|[^.!?\n]+")
LINE_WORDS, SENTENCE_WORDS = 5, 8


def _digest(unit: str, least: int) -> bytes | None:
    """The digest of a unit's words, or none if it has too few: short ones repeat by chance."""
    words = unit.encode("utf-8", "surrogatepass").lower().split()
    return xxhash.xxh3_128_digest(b" ".join(words)) if len(words) >= least else None


def _runs(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """For each last sentence, the shortest run up to it of ``SENTENCE_WORDS`` words, if that takes several."""
    first = total = 0
    for last, size in enumerate(sizes):
        total += size
        while total - sizes[first] >= SENTENCE_WORDS:
            total -= sizes[first]
            first += 1
        if first < last and total >= SENTENCE_WORDS:
            yield first, last


def units(text: str) -> Iterator[tuple[int, int, bytes]]:
    """``(start, end, digest)`` of each line, each sentence, and each run of sentences around a short one.

    Runs go on across lines. They begin and end between words, and each short sentence begins one and ends one,
    so wherever a passage of short sentences stands, the runs inside it are the same and cover it.
    """
    starts, ends, sizes = [], [], []
    for line in LINE.finditer(text):
        if digest := _digest(line[0], LINE_WORDS):
            yield line.start(), line.end(), digest
        sentences = list(SENTENCE.finditer(text, line.start(), line.end()))
        for s in sentences:
            if len(sentences) > 1 and (digest := _digest(s[0], SENTENCE_WORDS)):
                yield s.start(), s.end(), digest
            size, inside = len(s[0].split()), bool(starts) and not text[s.start() - 1].isspace()
            if starts and (inside or not size):
                ends[-1] = s.end()
                sizes[-1] += size - inside
            else:
                starts.append(s.start())
                ends.append(s.end())
                sizes.append(size)
    n = len(sizes) - 1
    for first, last in {*_runs(sizes), *((n - b, n - a) for a, b in _runs(sizes[::-1]))}:
        if digest := _digest(text[starts[first] : ends[last]], SENTENCE_WORDS):
            yield starts[first], ends[last], digest


def kept_spans(text: str, repeated: set[bytes]) -> list[tuple[int, int]]:
    """What stays of a text: all but ``repeated`` units and later places of its own units."""
    first_end: dict[bytes, int] = {}
    kept: list[tuple[int, int]] = []
    at = 0
    for start, end, digest in sorted(units(text)):
        if digest in repeated or first_end.setdefault(digest, end) <= start:
            if at < start:
                kept.append((at, start))
            at = max(at, end)
    return [*kept, (at, len(text))] if at < len(text) else kept


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, text, kept, n_removed`` for each row: what is left, where it stood, characters cut.

    ``kept`` lists ``start, end`` in the original text, which joined give ``text``. Ties go to the smallest
    ``doc_id``; rows that repeat an id count as one document and both keep its units. Rows without an id keep
    all but their own repeats. Lines of fewer than five words and sentences of fewer than eight are cut only
    with repeated neighbours. Null texts give empty ones.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")

    def digests(batch: pa.RecordBatch) -> dict:
        ids, found = [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch), strict=True):
            own = {digest for _, _, digest in units(text)}
            found += own
            ids += [doc_id] * len(own)
        return {"digest": found, "doc_id": ids}

    places = map_texts(docs.where("doc_id is not null"), digests, "digest binary, doc_id long")
    first = places.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    first = first.where("first_id < last_id").select("digest", "first_id").checkpoint()
    later = places.join(first, "digest").where("doc_id > first_id")
    cut = later.groupBy("doc_id").agg(F.collect_set("digest").alias("repeated")).checkpoint()

    def clean(batch: pa.RecordBatch) -> dict:
        texts, kept = texts_of(batch), []
        for text, repeated in zip(texts, batch.column("repeated").to_pylist(), strict=True):
            kept.append(kept_spans(text, set(repeated or ())))
        left = ["".join(t[a:b] for a, b in spans) for t, spans in zip(texts, kept, strict=True)]
        return {
            "doc_id": batch.column("doc_id"),
            "text": left,
            "kept": [[{"start": a, "end": b} for a, b in spans] for spans in kept],
            "n_removed": [len(a) - len(b) for a, b in zip(texts, left, strict=True)],
        }

    schema = "doc_id long, text string, kept array<struct<start: long, end: long>>, n_removed long"
    return map_texts(docs.join(cut, "doc_id", "left"), clean, schema)
