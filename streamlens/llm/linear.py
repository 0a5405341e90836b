"""Logistic regression and probability calibration on bounded training samples."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class SparseRows:
    """Rows of (feature, value) pairs; ``ends`` has each row's end in the flat arrays."""

    def __init__(self, features: list[np.ndarray], values: list[np.ndarray], width: int):
        self.features, self.values = np.concatenate(features), np.concatenate(values)
        self.row = np.repeat(np.arange(len(features)), [len(f) for f in features])
        self.height, self.width = len(features), width

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.values * weights[self.features], self.height)

    def times_from_left(self, rows: np.ndarray) -> np.ndarray:
        return np.bincount(self.features, self.values * rows[self.row], self.width)


def fit_logistic(rows: SparseRows, labels: np.ndarray, penalty: float = 1e-4, steps: int = 60, rate: float = 0.5) -> tuple[np.ndarray, float]:
    """Weights and intercept by full-batch Adam; both classes weigh the same."""
    share = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    at = np.zeros(rows.width + 1)
    mean, square = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        error = share * (sigmoid(rows.times(at[:-1]) + at[-1]) - labels)
        slope = np.append(rows.times_from_left(error) + penalty * at[:-1], error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        at -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return at[:-1], float(at[-1])


def fit_sigmoid(scores: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """``a, b`` so that sigmoid(a * score + b) is the probability of label 1 (Platt scaling).

    The labels are drawn in towards the middle by the class sizes, which keeps the slope
    finite when the scores separate the classes.
    """
    ones = labels.sum()
    goal = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    scale = max(float(np.std(scores)), 1e-9)
    x = np.stack([scores / scale, np.ones(len(scores))])
    at = np.zeros(2)
    for _ in range(steps):
        p = sigmoid(at @ x)
        curve = (x * (p * (1 - p) + 1e-6)) @ x.T + 1e-6 * np.eye(2)
        at -= np.clip(np.linalg.solve(curve, x @ (p - goal) + 1e-6 * at), -2, 2)
    return float(at[0] / scale), float(at[1])
