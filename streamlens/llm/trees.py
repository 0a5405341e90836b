"""Gradient-boosted trees and isotonic calibration for a few dense features."""

from __future__ import annotations

import numpy as np

from .linear import sigmoid


class BoostedTrees:
    """Trees of a fixed depth on binned features, fitted to the logistic loss by Newton steps.

    A tree is stored level by level: node ``i`` has the children ``2i + 1`` and ``2i + 2``.
    """

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32, smoothing: float = 2.0):
        self.trees, self.depth, self.rate, self.bins, self.smoothing = trees, depth, rate, bins, smoothing
        self.nodes: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.start = 0.0

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1])) for column in rows.T]
        binned = np.stack([np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, rows.T)])
        self.start = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margin = np.full(len(labels), self.start)
        inner, leaves = 2**self.depth - 1, 2**self.depth
        for _ in range(self.trees):
            p = sigmoid(margin)
            slope, curve = labels - p, p * (1 - p)
            feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
            node = np.zeros(len(labels), int)
            for level in range(self.depth):
                first, width = 2**level - 1, 2**level
                best = np.zeros(width)
                split = np.full(width, self.bins)
                for f, column in enumerate(binned):
                    if not len(cuts[f]):
                        continue
                    cell = (node - first) * self.bins + column
                    sums = [np.bincount(cell, w, width * self.bins).reshape(width, -1).cumsum(1) for w in (slope, curve)]
                    gain = sum(g**2 / (h + self.smoothing) for g, h in (sums, [s[:, -1:] - s for s in sums]))
                    gain = (gain - sums[0][:, -1:] ** 2 / (sums[1][:, -1:] + self.smoothing))[:, : len(cuts[f])]
                    at = gain.argmax(1)
                    better = gain.max(1) > best + 1e-9
                    best = np.where(better, gain.max(1), best)
                    feature[first : first + width][better] = f
                    split[better] = at[better]
                    threshold[first : first + width][better] = cuts[f][at[better]]
                node = 2 * node + 1 + (binned[feature[node], np.arange(len(node))] > split[node - first])
            leaf = node - inner
            value = self.rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + self.smoothing)
            margin += value[leaf]
            self.nodes.append((feature, threshold, value))
        return self

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of label 1."""
        out, every = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, threshold, value in self.nodes:
            node = np.zeros(len(rows), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            out += value[node - len(feature)]
        return out


def fit_isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve nearest to ``labels``, by pooling neighbours that fall."""
    points, place = np.unique(scores, return_inverse=True)
    blocks: list[list[float]] = []  # sum of labels, rows, first point, last point
    for point, total, rows in zip(points, np.bincount(place, labels), np.bincount(place)):
        blocks.append([total, rows, point, point])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, rows, _, last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + rows, blocks[-1][2], last]
    x = np.array([edge for block in blocks for edge in block[2:]])
    return x, np.repeat([total / rows for total, rows, _, _ in blocks], 2)
