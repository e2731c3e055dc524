"""Histogram gradient-boosted trees for a yes/no label, in NumPy.

Training takes a bounded sample that fits one machine.  The trees are complete
binary trees kept in flat arrays, so that a task scores a whole batch of rows
with a few array operations per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """``features[t, i]`` and ``thresholds[t, i]`` split inner node ``i`` of tree ``t``
    (children ``2i + 1`` and ``2i + 2``); ``values[t]`` holds its leaves."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of a (rows, features) array."""
        rows = np.ascontiguousarray(rows, dtype=np.float32)
        total = np.full(len(rows), self.start)
        every, inner = np.arange(len(rows)), self.features.shape[1]
        for features, thresholds, values in zip(self.features, self.thresholds, self.values):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, features[node]] > thresholds[node])
            total += values[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.15,
        bins: int = 64, smoothing: float = 5.0, min_rows: int = 8) -> BoostedTrees:
    """Fit trees to ``labels`` (0 or 1) by Newton steps on the logistic loss.

    Values are replaced once by the number of their quantile bin.  A level of a
    tree then needs one weighted histogram over (node, feature, bin).  With no
    rows, or one label only, the result is a constant.
    """
    rows, labels = np.asarray(rows, dtype=np.float32), np.asarray(labels, dtype=np.float64)
    inner = 2**depth - 1
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(mean / (1 - mean)))
    if not len(rows) or labels.min() == labels.max():
        return BoostedTrees(start, np.zeros((0, inner), np.int64), np.zeros((0, inner), np.float32),
                            np.zeros((0, inner + 1)))
    count, width = rows.shape
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])).astype(np.float32)
             for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], rows[:, f], side="left") for f in range(width)], axis=1)
    cells = binned + np.arange(width) * bins
    score = np.full(count, start)
    features = np.zeros((trees, inner), dtype=np.int64)
    thresholds = np.full((trees, inner), np.inf, dtype=np.float32)
    values = np.zeros((trees, inner + 1))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(count, dtype=np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            place = ((node - first)[:, None] * (width * bins) + cells).ravel()
            size = nodes * width * bins
            sums = [np.bincount(place, np.repeat(x, width), size).reshape(nodes, width, bins)
                    for x in (slope, weight, np.ones(count))]
            gain, at = _best_splits(*sums, smoothing, min_rows)
            for i in np.flatnonzero(gain > 1e-6):
                feature, cut = divmod(int(at[i]), bins)
                if cut < len(edges[feature]):
                    features[t, first + i], thresholds[t, first + i] = feature, edges[feature][cut]
            node = 2 * node + 1 + (rows[np.arange(count), features[t, node]] > thresholds[t, node])
        leaf = node - inner
        values[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + smoothing)
        score += values[t, leaf]
    return BoostedTrees(start, features, thresholds, values)


def _best_splits(slope: np.ndarray, weight: np.ndarray, rows: np.ndarray, smoothing: float,
                 min_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Per node the best gain and its place in (feature, bin)."""
    left = [np.cumsum(x, axis=2) for x in (slope, weight, rows)]
    right = [x[:, :, -1:] - x for x in left]
    gain = sum(s * s / (w + smoothing) for s, w, _ in (left, right))
    gain = gain - (slope.sum(2) ** 2 / (weight.sum(2) + smoothing))[:, :, None]
    gain[(left[2] < min_rows) | (right[2] < min_rows)] = 0
    flat = gain.reshape(len(gain), -1)
    return flat.max(axis=1), flat.argmax(axis=1)
