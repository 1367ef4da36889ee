"""An additive model of a yes/no label: a lookup table per feature and pair.

Each feature is cut into bins.  Shallow trees are boosted over the bins of one
feature after the other, in many small rounds, and add up to one table per
feature.  What the single features leave over is then learnt from the pairs of
features that explain most of it.  A score is a sum of looked-up values.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 32
# A pair's table is coarser: this many bins of each feature.
PAIR_BINS = 8
PAIRS = 10
ROUNDS = 300
RATE = 0.1
# Least weight (sum of p * (1 - p)) on each side of a cut.
MIN_WEIGHT = 2.0


@dataclass
class AdditiveModel:
    """``edges`` between the bins of each feature, a ``table`` of values per
    feature, and one per pair of features."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of ``features``."""
        bins = _bins(features, self.edges)
        total = np.full(len(features), self.start)
        for column, table in zip(bins.T, self.tables):
            total += table[column]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[_coarse(bins[:, a]), _coarse(bins[:, b])]
        return 1 / (1 + np.exp(-total))


def _bins(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(own, column, "right") for own, column in zip(edges, features.T)], axis=1)


def _coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def _gain(gradient, weight):
    return gradient ** 2 / (weight + 1)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values of a shallow tree over neighbouring bins, one per bin."""
    g, w = gradient.sum(), weight.sum()
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gains = np.where((left_w >= MIN_WEIGHT) & (w - left_w >= MIN_WEIGHT),
                     _gain(left_g, left_w) + _gain(g - left_g, w - left_w), -1.0)
    if depth == 0 or not len(gains) or gains.max() <= _gain(g, w):
        return np.full(len(gradient), g / (w + 1))
    cut = int(gains.argmax()) + 1
    return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1),
                           _tree(gradient[cut:], weight[cut:], depth - 1)])


def _square_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best cut of a pair's bins along both axes, as leaf values, and its gain."""
    def corners(values):
        inner = values.cumsum(axis=0).cumsum(axis=1)
        rows, columns = inner[:-1, -1:], inner[-1:, :-1]
        low = inner[:-1, :-1]
        return np.stack([low, rows - low, columns - low, inner[-1, -1] - rows - columns + low])
    g, w = corners(gradient), corners(weight)
    gains = _gain(g, w).sum(axis=0)
    a, b = np.unravel_index(gains.argmax(), gains.shape)
    leaves = (g / (w + 1))[:, a, b].reshape(2, 2)
    upper = np.arange(len(gradient))
    return leaves[(upper > a).astype(int)][:, (upper > b).astype(int)], float(gains[a, b])


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the model to rows of ``features`` with 0/1 ``labels``.

    Without rows every score is one half; with one label only, close to it.
    """
    edges = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS)) if len(column) else np.empty(0)
             for column in features.T]
    bins = _bins(features, edges)
    rate = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(rate / (1 - rate)))
    total = np.full(len(labels), start)
    tables = [np.zeros(BINS) for _ in edges]

    def sums(places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return (np.bincount(places, labels - chance, size), np.bincount(places, chance * (1 - chance), size))
    for _ in range(ROUNDS):
        for column, table in zip(bins.T, tables):
            step = RATE * _tree(*sums(column, BINS))
            table += step
            total += step[column]
    coarse, square = _coarse(bins), (PAIR_BINS, PAIR_BINS)

    def best_cut(a: int, b: int) -> tuple[np.ndarray, float]:
        found = sums(coarse[:, a] * PAIR_BINS + coarse[:, b], PAIR_BINS ** 2)
        return _square_tree(*[values.reshape(square) for values in found])
    pairs = sorted(combinations(range(len(edges)), 2), key=lambda pair: -best_cut(*pair)[1])[:PAIRS]
    pair_tables = [np.zeros(square) for _ in pairs]
    for _ in range(ROUNDS // 3):
        for (a, b), table in zip(pairs, pair_tables):
            step = RATE * best_cut(a, b)[0]
            table += step
            total += step[coarse[:, a], coarse[:, b]]
    return AdditiveModel(start, edges, tables, pairs, pair_tables)
