"""Toxic texts: a support vector machine with a subsequence kernel over words.

The kernel compares two words by the letter triples that both contain in order, gaps allowed: each triple
counts less the wider it is spread. So an insult still resembles itself with letters inserted, masked or
drawn apart. A Nyström sample of landmark words gives each word coordinates in the kernel's space, where a
linear machine is trained. As the kernel is a sum over triples, the trained machine folds into one weight
for each triple, and a text is scored by table lookups. A text is as toxic as its worst words.
"""

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.batches import map_texts, texts_of
from tickvault.llm.training import MOST_ROWS, labelled_texts

#: Distances from the first letter of a triple to the second, and from there to the third.
SPREADS = [(1, 1), (1, 2), (2, 1), (2, 2), (1, 3), (3, 1)]
DECAY, LETTERS, GAP, LONGEST = 0.7, 32, b"\0" * 4, 40
LANDMARKS, MOST_WORDS = 300, 12_000
#: What is longer than ``LONGEST`` without marks is scored in pieces; half a piece of it stands whole in one.
PIECE = 24
#: Marks between words; those that often mask a letter are not among them.
MARKS = re.compile("[\x00-&(),-/:-@\\[-`{-}\x7f-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf\u2000-\u206f\u3000-\u303f\uff00-\uff0f\uff1a-\uff20]+")
#: Letters are 1 to 26, other bytes of letters beyond ASCII 27 to 30, all else 31; 0 stands between words.
CODES = np.array(
    [0] + [b - 96 if 97 <= b <= 122 else 27 + b % 4 if b > 127 else 31 for b in range(1, 256)], np.int32
)


def _codes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All words as one row of letter codes, each after a gap, and where each begins."""
    raw = np.frombuffer(GAP + b"".join(b"\1" + w + GAP for w in words), np.uint8)
    sizes = np.fromiter((len(w) + 1 + len(GAP) for w in words), np.int64, len(words))
    return CODES[raw], np.r_[len(GAP), len(GAP) + np.cumsum(sizes)[:-1]].astype(np.int64)


def _lengths(starts: np.ndarray, total: int) -> np.ndarray:
    return np.diff(np.r_[starts, total]) - len(GAP)


def _norms(lengths: np.ndarray) -> np.ndarray:
    """The norm of a word's triples, taken as distinct; any positive scale of a word keeps it a kernel."""
    each = [DECAY ** (2 * (a + b - 2)) * np.maximum(0, lengths - a - b) for a, b in SPREADS]
    return np.sqrt(np.maximum(1.0, np.sum(each, axis=0)))


def _triples(codes: np.ndarray, a: int, b: int) -> np.ndarray:
    """The triple that begins at each position, or 0 where it leaves the word."""
    x, y, z = codes[: -a - b], codes[a:-b], codes[a + b :]
    return np.where((x > 0) & (y > 0) & (z > 0), (x * LETTERS + y) * LETTERS + z, 0)


def word_scores(words: list[bytes], weights: np.ndarray) -> np.ndarray:
    """The sum of each word's triple weights, over its norm; a column for each column of ``weights``."""
    if not words:
        return np.zeros((0, *weights.shape[1:]))
    codes, starts = _codes(words)
    sums = np.zeros((len(codes), *weights.shape[1:]), weights.dtype)
    for a, b in SPREADS:
        sums[: -a - b] += weights.dtype.type(DECAY ** (a + b - 2)) * weights[_triples(codes, a, b)]
    return (np.add.reduceat(sums, starts).T / _norms(_lengths(starts, len(codes)))).T


def _profile(word: bytes) -> np.ndarray:
    """A word's own triples as weights, so that ``word_scores`` gives the kernel with that word."""
    codes, starts = _codes([word])
    weights = np.zeros(LETTERS**3)
    for a, b in SPREADS:
        np.add.at(weights, _triples(codes, a, b), DECAY ** (a + b - 2))
    weights[0] = 0
    return weights / _norms(_lengths(starts, len(codes)))[0]


def _parts(word: bytes) -> list[bytes]:
    """A word, or what stands between the marks of a long one."""
    if len(word) <= LONGEST:
        return [word]
    return [p.encode("utf-8", "surrogatepass") for p in MARKS.split(word.decode("utf-8", "surrogatepass"))]


def _pieces(word: bytes) -> set[bytes]:
    """Overlapping pieces that cover a long word."""
    return {word[i : i + PIECE] for i in [*range(0, len(word) - PIECE, PIECE // 2), len(word) - PIECE]}


def words_of(text: str) -> set[bytes]:
    """A text's distinct words in lower case, without marks at their ends and also without those inside.

    Single letters in a row are joined to a word as well. Long words are parted at their marks, and what is
    still long, as in scripts without blanks, gives overlapping pieces.
    """
    if not text.isascii():
        text = " ".join(text.split())  # also at blanks beyond ASCII
    raw = text.encode("utf-8", "surrogatepass").lower().split()
    sizes = list(map(len, raw))
    if max(sizes, default=0) > LONGEST:
        raw = [part for word in raw for part in _parts(word)]
        sizes = list(map(len, raw))
    found, spelled = set(raw), []
    if sizes.count(1) > 3:
        for word in [*raw, b"--"]:
            if len(word) == 1 and word.isalnum():
                spelled.append(word)
            elif spelled:
                if len(spelled) > 3:
                    found.add(b"".join(spelled))
                spelled = []
    found = {w.strip(b".,;:!?\"'()[]*#$%&|-_") for w in found}
    found |= {w.translate(None, b"-_.*'~+") for w in found}
    long = [w for w in found if len(w) > LONGEST]
    return {w for w in found if 3 <= len(w) <= LONGEST}.union(*map(_pieces, long))


@dataclass
class ToxicityModel:
    weights: np.ndarray
    offset: float
    slopes: np.ndarray

    def worst(self, texts: list[str]) -> np.ndarray:
        """The scores of each text's two worst words."""
        own = [words_of(t) for t in texts]
        vocabulary = list(set().union(*own))
        scores = dict(zip(vocabulary, word_scores(vocabulary, self.weights) + self.offset, strict=True))
        return np.array([_worst([scores[w] for w in ws]) for ws in own]).reshape(-1, 2)

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic."""
        return _logistic(_design(self.worst(texts)) @ self.slopes)


def _worst(scores: list[float]) -> list[float]:
    top = max(scores, default=-1.0)
    if scores:
        scores.remove(top)
    return [top, max(scores, default=-1.0)]


def _design(worst: np.ndarray) -> np.ndarray:
    return np.c_[np.ones(len(worst)), np.clip(worst, -1.5, 1.5)]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps; the last weight is the offset."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        xs, s = x[inside], weight[inside]
        new = np.linalg.solve((xs * s[:, None]).T @ xs + ridge * np.eye(len(w)), (xs * s[:, None]).T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = w + 0.7 * (new - w)
    return w


def _calibrate(worst: np.ndarray, y: np.ndarray) -> np.ndarray:
    x = _design(worst)
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = _logistic(x @ w)
        step = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w += np.linalg.solve(step, x.T @ (y - p) - 0.1 * w)
    return w


def fit(insults: list[tuple[bytes, int]], clean: list[bytes], seed: int = 7) -> tuple[np.ndarray, float]:
    """The triple weights and the offset that tell insults, with their counts, from clean words.

    Each insult is also learned with one character inserted.
    """
    rng = np.random.default_rng(seed)
    bad = [w for w, _ in insults]
    spoiled = []
    for word in bad:
        at = int(rng.integers(1, len(word)))
        spoiled.append(word[:at] + (b"x", b"*", b".")[int(rng.integers(3))] + word[at:])
    words = bad + spoiled + clean
    y = np.r_[np.ones(2 * len(bad)), -np.ones(len(clean))]
    counts = np.r_[[n for _, n in insults] * 2, np.ones(len(clean))]
    weight = np.where(y > 0, counts / counts[y > 0].sum(), 4 / len(clean)) * 100

    marks, rest = bad[: LANDMARKS // 6], bad[LANDMARKS // 6 :]
    marks = marks + [rest[i] for i in rng.permutation(len(rest))[: LANDMARKS // 3]]
    marks += [clean[i] for i in rng.permutation(len(clean))[: LANDMARKS - len(marks)]]
    profiles = np.array([_profile(w) for w in marks])
    columns = np.ascontiguousarray(profiles.T, np.float32)
    kernel = np.concatenate([word_scores(words[i : i + 500], columns) for i in range(0, len(words), 500)])
    values, vectors = np.linalg.eigh(word_scores(marks, columns).astype(float))
    kept = values > 1e-6 * values.max()
    axes = vectors[:, kept] / np.sqrt(values[kept])
    w = _machine(kernel @ axes, y, weight)
    return (axes @ w[:-1]) @ profiles, float(w[-1])


def _word_counts(batch: pa.RecordBatch) -> dict:
    """How many toxic and how many clean texts of a slice each word stands in."""
    bad, good = Counter(), Counter()
    for text, label in zip(texts_of(batch), batch.column("label").to_pylist(), strict=True):
        (bad if label else good).update(words_of(text))
    words = list(bad.keys() | good.keys())
    return {"word": words, "bad": [bad[w] for w in words], "good": [good[w] for w in words]}


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_ROWS) -> ToxicityModel:
    """Learns column ``toxic`` of ``labels`` from about ``most`` labelled documents.

    A word is taken as an insult if it stands in at least two toxic texts and far more often there than in
    clean ones; clean words are those of clean texts. About ``MOST_WORDS`` words come to the driver.
    Without insults, every text gets the share of toxic labels.
    """
    sample = labelled_texts(docs, labels, "toxic", most)
    total = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, other = total.get(1, 0), total.get(0, 0)
    counts = map_texts(sample, _word_counts, "word binary, bad long, good long").groupBy("word")
    counts = counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).checkpoint()
    often = F.col("bad") * max(1, other) > 20 * (F.col("good") + 0.2) * max(1, toxic)
    insults = counts.where((F.col("bad") >= 2) & often).orderBy(F.desc("bad"), "word").limit(MOST_WORDS // 4)
    good = counts.where("good > 0 and bad < 20 * (good + 0.2)")
    # A text has few words that stand in one clean text of fifty, so only few rows are sorted.
    usual = good.where(F.col("good") * 50 >= other).orderBy(F.desc("good"), "word").limit(MOST_WORDS // 4)
    share = min(1.0, MOST_WORDS / 2 / max(1, good.count()))
    others = good.where(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30)))
    bad = [(bytes(r.word), r.bad) for r in insults.collect()]
    clean = sorted(bytes(r.word) for r in usual.union(others).collect())
    if not bad or not clean:
        rate = (toxic + 0.5) / (toxic + other + 1)
        return ToxicityModel(np.zeros(LETTERS**3), -1.0, np.array([np.log(rate / (1 - rate)), 0, 0]))
    model = ToxicityModel(*fit(bad, clean), np.zeros(3))

    def work(batch: pa.RecordBatch) -> dict:
        worst = model.worst(texts_of(batch))
        return {"top": worst[:, 0], "next": worst[:, 1], "label": batch.column("label")}

    rows = map_texts(sample, work, "top double, next double, label int").toArrow()
    top, after, label = (rows.column(c).to_numpy() for c in ("top", "next", "label"))
    model.slopes = _calibrate(np.c_[top, after], label.astype(float))
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for each row; a null text scores like the empty one.

    Other columns of ``docs`` are ignored, and repeated rows each get their score.
    """

    def work(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column("doc_id"), "score": model.score(texts_of(batch))}

    return map_texts(docs.selectExpr("cast(doc_id as long) doc_id", "text"), work, "doc_id long, score double")
