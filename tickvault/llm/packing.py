"""Packing tokenised documents into training windows of equal size with hardly any padding.

A document is cut into full windows and a rest. The rests are shared out by Karmarkar-Karp differencing:
each rest starts as a partial partition of its own, and the two most uneven partitions are merged again and
again, the fullest windows of one with the emptiest of the other, until one nearly even partition is left.
What then exceeds a window's capacity is cut off and opens further windows in the next round.
"""

import heapq
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickvault.llm.batches import text_slices, texts_of

PIECES = 600
CACHED_WORDS = 1_200_000
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
LETTERS = frozenset(b"abcdefghijklmnopqrstuvwxyz")
SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


class WordIds(dict):
    """Token ids by word, as packed unsigned 32-bit numbers; a word's ids do not depend on its neighbours."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(MARKS)
        if stem != word and stem and stem[-1] in LETTERS and b"<|" not in word:
            ids = self[stem] + self[word[len(stem) :]]  # marks after a letter are tokens of their own
        else:
            encoded = self.tokenizer.encode(word.decode(), add_special_tokens=False)
            ids = array("I", encoded.ids).tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        """The ids of a whole text. The vocabulary has no capital letters, so A-Z are lowered first."""
        if len(self) > CACHED_WORDS:
            self.clear()
        raw = text.encode("utf-8", "replace")
        raw = raw if b"<|" in raw else raw.lower()
        return b"".join(map(self.__getitem__, raw.replace(b"\n", b" ").split(b" ")))


@cache
def word_ids(path: str) -> WordIds:
    """One cache for each Python worker."""
    return WordIds(path)


def differencing(sizes: list[int], windows: int) -> list[tuple[int, list[int]]]:
    """Shares out ``sizes`` among at most ``windows`` windows: the load and the members of each."""
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    count = len(sizes)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        shared = max(0, len(a) + len(b) - windows)
        whole_a, whole_b = len(a) - shared, len(b) - shared
        merged = a[:whole_a] + b[:whole_b]
        merged += [(x[0] + y[0], (x[1], y[1])) for x, y in zip(a[whole_a:], reversed(b[whole_b:]), strict=True)]
        merged.sort(key=lambda window: -window[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], count, merged))
        count += 1
    return [(load, _members(tree)) for load, tree in (heap[0][2] if heap else [])]


def _members(tree: int | tuple) -> list[int]:
    found, left = [], [tree]
    while left:
        node = left.pop()
        if isinstance(node, tuple):
            left.extend(node)
        else:
            found.append(node)
    return found


class Packer:
    """Collects the pieces of one task's documents and gives out finished windows.

    A piece is ``(doc_id, start, ids, doc_tokens)``.
    """

    def __init__(self, size: int, first_window: int) -> None:
        self.size, self.window = size, first_window
        self.rests: list[tuple] = []
        self.rows: list[tuple] = []

    def _put(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // 4
            self.rows.append((doc_id, start, length, zlib.crc32(ids), total, self.window, offset))
            offset += length
        self.window += 1

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, step = len(ids) // 4, self.size * 4
        full = len(ids) - len(ids) % step
        for at in range(0, full, step):
            self._put([(doc_id, at // 4, ids[at : at + step], total)])
        if full < len(ids):
            self.rests.append((doc_id, full // 4, ids[full:], total))
        if len(self.rests) >= PIECES:
            self._share_out()

    def _share_out(self) -> None:
        """Fills as many windows as the rests have tokens for; what exceeds them stays."""
        sizes = [len(p[2]) // 4 for p in self.rests]
        windows = max(1, sum(sizes) // self.size)
        over = []
        for load, members in differencing(sizes, windows):
            pieces = sorted((self.rests[i] for i in members), key=lambda p: len(p[2]))
            excess = load - self.size
            while excess > 0:
                doc_id, start, ids, total = pieces.pop()
                kept = max(0, len(ids) // 4 - excess)
                excess -= len(ids) // 4 - kept
                if kept:
                    pieces.append((doc_id, start, ids[: kept * 4], total))
                over.append((doc_id, start + kept, ids[kept * 4 :], total))
            self._put(pieces)
        self.rests = over

    def finish(self) -> None:
        while self.rests:
            self._share_out()

    def take(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Packs all texts into windows of at most ``size`` tokens; every token lies in exactly one piece.

    ``tokenizer`` is the path of the word tokenizer's file, which every executor can read; each text is
    followed by ``end_id``. Returns a row for each piece: ``doc_id``, ``start`` in its document, ``length``,
    ``ids_crc32`` of its ids as little-endian 32-bit numbers, ``doc_tokens``, and its place ``sequence_id,
    offset``. Null and empty texts consist of the end id alone; repeated rows are packed once each.

    Each task packs its own documents, so nothing is shuffled and a lost task is simply run again.
    """
    arrow = to_arrow_schema(StructType.fromDDL(SCHEMA))
    end = array("I", [end_id]).tobytes()

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = np.array([r[1:] for r in rows], np.int64).reshape(-1, 6).T
        ids = pa.array([r[0] for r in rows], pa.int64())
        return pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        packer = Packer(size, TaskContext.get().partitionId() << 33)
        for batch in text_slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch), strict=True):
                packer.add(doc_id, words.of(text) + end)
            yield table(packer.take())
        packer.finish()
        yield table(packer.take())

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCHEMA)


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
