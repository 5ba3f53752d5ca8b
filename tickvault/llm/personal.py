"""Personal data in texts: exact patterns, and further spans found by weak supervision.

E-mail and IP addresses, payment cards and phone numbers have exact patterns. Secrets and account numbers
have none. For these, several labelers vote on each candidate: its form, a list of known prefixes, the words
before it and its mix of characters. No labeler is trusted beforehand: expectation-maximisation over the
vote patterns of the whole corpus estimates how reliable each one is, and trains a classifier of spans.
"""

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickvault.llm.batches import map_texts, text_slices, texts_of

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "account")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")  # a match always begins with a whole number
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SECRET = re.compile(r"(?<![A-Za-z0-9_/+=-])[A-Za-z0-9_/+=-]{16,}")
ACCOUNT = re.compile(r"(?<![0-9A-Za-z])[0-9]{8,19}(?![0-9A-Za-z])")
#: Prefixes of well-known kinds of keys.
PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "github_pat_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-", "AIza", "eyJ")
SECRET_WORDS = re.compile(r"(token|secret|passw(or)?d|pwd|api[ _-]?key|private[ _-]?key|bearer|credential)\W{0,6}$", re.I)
ACCOUNT_WORDS = re.compile(r"(account|acct|iban|passport|ssn|tax id|customer|policy|konto|cuenta|compte)\W{0,4}(no|nr|number)?\W{0,6}$", re.I)
HEX = re.compile(r"[0-9a-fA-F]{24,}\Z")
LABELERS, CONTEXT = 4, 40

Span = tuple[int, int, int]


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def _luhn(digits: list[int]) -> bool:
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """All matches of ``EMAIL``, found from the @ backwards so that long words are read once."""
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in EMAIL_NAME:
            start -= 1
        found = EMAIL.match(text, start) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of all exact finds, in order; positions count characters."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _votes(kind: int, text: str, start: int, end: int) -> tuple[int, ...]:
    """Each labeler's vote on a candidate: 1 for, -1 against, 0 none."""
    span, before = text[start:end], text[max(0, start - CONTEXT) : start]
    if kind == 4:
        letters, digits = any(c.isalpha() for c in span), any(c.isdigit() for c in span)
        spread = len(set(span)) / math.sqrt(len(span))
        return (
            1 if HEX.match(span) else -1 if span.isalpha() else 0,
            1 if span.startswith(PREFIXES) else 0,
            1 if SECRET_WORDS.search(before) else -1,
            1 if letters and digits and spread > 1.5 else -1,
        )
    return (
        1 if 9 <= len(span) <= 12 else -1,
        0,
        1 if ACCOUNT_WORDS.search(before) else -1,
        -1 if len(set(span)) < 4 else 0,
    )


def candidates(text: str, base: list[Span]) -> Iterator[tuple[Span, tuple[int, ...]]]:
    """Possible secrets and account numbers that touch no exact find, with their votes."""
    starts, ends = [start for start, _, _ in base], list(accumulate((end for _, _, end in base), max))
    for kind, pattern in ((4, SECRET), (5, ACCOUNT)):
        for m in pattern.finditer(text):
            start, end = m.span()
            before = bisect_left(starts, end)  # the exact finds that begin before this one ends
            if not before or ends[before - 1] <= start:
                yield (start, kind, end), (kind, *_votes(kind, text, start, end))


@dataclass
class SpanClassifier:
    """Weights of the votes for each kind; a span is taken from a probability of one half."""

    weights: dict[int, np.ndarray]

    def accepts(self, votes: tuple[int, ...]) -> bool:
        weights = self.weights.get(votes[0])
        return weights is not None and float(_design([votes[1:]])[0] @ weights) > 0

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """The exact finds, and all spans."""
        base = base_spans(text)
        added = [span for span, votes in candidates(text, base) if self.accepts(votes)]
        return base, sorted(base + added)


def _design(votes: list[tuple[int, ...]]) -> np.ndarray:
    v = np.array(votes).reshape(-1, LABELERS)
    return np.c_[np.ones(len(v)), v == 1, v == -1].astype(float)


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each vote pattern marks personal data, by expectation-maximisation.

    It starts from the majority of the votes; each labeler then has its own chances of every vote for true
    and for false candidates.
    """
    truth = 1 / (1 + np.exp(-2.0 * votes.sum(axis=1)))
    for _ in range(rounds):
        logs = []
        for share in (truth, 1 - truth):
            weight = share * counts
            odds = np.log((weight.sum() + 1) / (counts.sum() + 2))
            for column in votes.T:
                chances = np.array([weight[column == v].sum() + 1 for v in (-1, 0, 1)])
                odds = odds + np.log(chances / chances.sum())[column + 1]
            logs.append(odds)
        truth = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -30, 30)))
    return truth


def fit(patterns: dict[tuple[int, ...], int]) -> SpanClassifier:
    """Trains the classifier from the counts of all vote patterns; a kind without candidates gets none."""
    weights = {}
    for kind in sorted({p[0] for p in patterns}):
        own = [(p[1:], n) for p, n in sorted(patterns.items()) if p[0] == kind]
        votes, counts = np.array([v for v, _ in own]), np.array([n for _, n in own], float)
        truth, x = reliabilities(votes, counts), _design([v for v, _ in own])
        # Every possible pattern counts a little by its votes, so that unseen ones are judged sensibly.
        usual = np.array(list(product((-1, 0, 1), repeat=LABELERS)))
        x = np.r_[x, _design([tuple(v) for v in usual])]
        truth = np.r_[truth, usual.sum(axis=1) > 0]
        counts = np.r_[counts, np.full(len(usual), 0.1)]
        w = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            bend = (x * (counts * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
            w += np.linalg.solve(bend, x.T @ (counts * (truth - p)) - 0.1 * w)
        weights[kind] = w
    return SpanClassifier(weights)


def train(docs: DataFrame) -> SpanClassifier:
    """Counts the vote patterns of all candidates in ``docs``; there are at most a few hundred patterns."""

    def work(batch: pa.RecordBatch) -> dict:
        seen = Counter(votes for text in texts_of(batch) for _, votes in candidates(text, base_spans(text)))
        return {"votes": [list(v) for v in seen], "n": list(seen.values())}

    counts = map_texts(docs.select("text"), work, "votes array<int>, n long").groupBy("votes").sum("n")
    return fit({tuple(votes): n for votes, n in counts.collect()})


def find(docs: DataFrame, model: SpanClassifier) -> DataFrame:
    """``doc_id, base, spans`` for each row: the exact finds and all spans, as ``kind, start, end``.

    Both are in order of start and then kind; positions count characters. A null text has no spans.
    """

    def structs(spans: list[Span]) -> list[dict]:
        return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans]

    def work(batch: pa.RecordBatch) -> dict:
        found = [model.spans(t) for t in texts_of(batch)]
        base, spans = [structs(b) for b, _ in found], [structs(s) for _, s in found]
        return {"doc_id": batch.column("doc_id"), "base": base, "spans": spans}

    kind = "array<struct<kind: string, start: long, end: long>>"
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    return map_texts(rows, work, f"doc_id long, base {kind}, spans {kind}")


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by the kind of the first one."""
    parts, end = [], 0
    for start, kind, stop in spans:
        if start >= end:
            parts += [text[end:start], f"[{KINDS[kind].upper()}]"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def redact(docs: DataFrame, model: SpanClassifier) -> DataFrame:
    """``docs`` with all spans masked in ``text``; ``n_chars``, if there, is counted anew where it changes.

    Null texts and rows without personal data stay as they are.
    """
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            new = [t and masked(t, model.spans(t)[1]) for t in texts]
            columns = {name: batch.column(i) for i, name in enumerate(names)}
            columns["text"] = pa.array(new, batch.column("text").type)
            if "n_chars" in columns:
                old = columns["n_chars"]
                sizes = [n if a == b else len(b) for n, a, b in zip(old.to_pylist(), texts, new, strict=True)]
                columns["n_chars"] = pa.array(sizes, old.type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)
