"""A generalised additive model with pairwise interactions for yes-or-no labels.

Boosting goes round the features in turn and adds one shallow tree of a single feature at a time, so that
all trees of a feature sum up to one lookup table. Then the pairs of features that explain most of what is
left get tables of their own in the same way. Scoring adds up one table entry for each feature and pair.
"""

from dataclasses import dataclass, field

import numpy as np

BINS, COARSE, ROUNDS, PAIR_ROUNDS, PAIRS, RATE, RIDGE = 32, 8, 150, 40, 6, 0.2, 5.0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _cuts(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + RIDGE)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """The step of each bin, by a tree that halves the range of bins ``depth`` times where it helps most."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if depth and len(g) > 1:
        gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(gains.argmax()) + 1
        return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + RIDGE))


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain and the steps of the tree that cuts both features of a pair once."""

    def corners(x: np.ndarray) -> list[np.ndarray]:
        low = x.cumsum(0).cumsum(1)
        both, rows, cols, total = low[:-1, :-1], low[:-1, -1:], low[-1:, :-1], low[-1, -1]
        return [both, rows - both, cols - both, total - rows - cols + both]

    gs, hs = corners(g), corners(h)
    gains = sum(_gain(a, b) for a, b in zip(gs, hs, strict=True))
    i, j = np.unravel_index(int(gains.argmax()), gains.shape)
    steps = np.empty_like(g)
    areas = [np.s_[: i + 1, : j + 1], np.s_[: i + 1, j + 1 :], np.s_[i + 1 :, : j + 1], np.s_[i + 1 :, j + 1 :]]
    for area, a, b in zip(areas, gs, hs, strict=True):
        steps[area] = a[i, j] / (b[i, j] + RIDGE)
    return float(gains[i, j] - _gain(g.sum(), h.sum())), steps


@dataclass
class AdditiveModel:
    base: float = 0.0
    cuts: list = field(default_factory=list)
    tables: list = field(default_factory=list)
    coarse: list = field(default_factory=list)
    pairs: dict = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        margin = np.full(len(x), self.base)
        for f, (cuts, table) in enumerate(zip(self.cuts, self.tables, strict=True)):
            margin += table[np.searchsorted(cuts, x[:, f], side="right")]
        for (i, j), table in self.pairs.items():
            at = [np.searchsorted(self.coarse[f], x[:, f], side="right") for f in (i, j)]
            margin += table[at[0], at[1]]
        return _sigmoid(margin)


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Learns from rows of features and labels 0 or 1. Without rows, every score is one half."""
    if not len(y):
        return AdditiveModel()
    rate = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(base=float(np.log(rate / (1 - rate))))
    model.cuts = [_cuts(c, BINS) for c in x.T]
    model.coarse = [_cuts(c, COARSE) for c in x.T]
    at = [np.searchsorted(c, v, side="right") for c, v in zip(model.cuts, x.T, strict=True)]
    model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
    margin = np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = _sigmoid(margin)
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for where, table in zip(at, model.tables, strict=True):
            g, h = (np.bincount(where, s, len(table)) for s in slopes())
            step = RATE * _tree(g, h)
            table += step
            margin += step[where]

    at = [np.searchsorted(c, v, side="right") for c, v in zip(model.coarse, x.T, strict=True)]
    widths = [len(c) + 1 for c in model.coarse]

    def grid(i: int, j: int) -> tuple[float, np.ndarray]:
        cell = at[i] * widths[j] + at[j]
        return _quadrants(*(np.bincount(cell, s, widths[i] * widths[j]).reshape(widths[i], -1) for s in slopes()))

    usable = [f for f, n in enumerate(widths) if n > 1]
    found = {(i, j): grid(i, j)[0] for i in usable for j in usable if i < j}
    for pair in sorted(found, key=found.get, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros([widths[f] for f in pair])
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in model.pairs.items():
            step = RATE * grid(i, j)[1]
            table += step
            margin += step[at[i], at[j]]
    return model
