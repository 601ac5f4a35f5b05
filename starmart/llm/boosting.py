"""Gradient-boosted trees for yes-or-no labels, as flat numpy arrays."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Complete binary trees: node i of a tree has children 2i+1 and 2i+2, leaf values fill the last level.

    A row goes right where its ``feature`` exceeds ``threshold``.
    """
    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of ``x``."""
        score, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            at = np.zeros(len(x), np.int64)
            while inner and at[:1].size and at[0] < inner:
                at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
            score += value[at - inner]
        return 1 / (1 + np.exp(-score))


def fit(x: np.ndarray, y: np.ndarray, monotone: Sequence[int] | None = None, trees: int = 60, depth: int = 4,
        rate: float = 0.15, bins: int = 64, min_rows: int = 5, l2: float = 1.0) -> Trees:
    """Boost ``trees`` trees on the logistic loss of labels ``y`` (0 or 1).

    ``monotone`` gives a sign per feature: with 1 the probability never falls
    as the feature rises, with -1 it never rises, with 0 it is free.  A split
    against the sign is not made, and the leaves on its two sides stay on
    their side of the middle.  Labels of one kind, or no rows, give a constant.
    """
    n, width = x.shape
    inner = 2 ** depth - 1
    mean = (y.sum() + 0.5) / (n + 1)
    base = float(np.log(mean / (1 - mean)))
    if n < 2 * min_rows or y.min() == y.max():
        return Trees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    signs = np.zeros(width, int) if monotone is None else np.asarray(monotone)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    codes = np.column_stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)])
    score, made = np.full(n, base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        grad, hess = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        value, low, high = (np.full(2 * inner + 1, v) for v in (0.0, -np.inf, np.inf))
        value[0] = grad.sum() / (hess.sum() + l2)
        at = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            gain = np.full(count, 1e-6)
            chosen = {}
            for f in range(width):
                cell = (at - first) * bins + codes[:, f]
                g, h, c = (np.bincount(cell, w, count * bins).reshape(count, bins).cumsum(1) for w in (grad, hess, None))
                rest = [s[:, -1:] - s for s in (g, h, c)]
                left, right = g / (h + l2), rest[0] / (rest[1] + l2)
                better = g * left + rest[0] * right - (g[:, -1:] ** 2) / (h[:, -1:] + l2)
                better[(c < min_rows) | (rest[2] < min_rows) | (signs[f] * (right - left) < 0)] = 0
                cut = better.argmax(1)
                for i in np.flatnonzero(better[np.arange(count), cut] > gain):
                    gain[i] = better[i, cut[i]]
                    chosen[i] = f, cut[i], left[i, cut[i]], right[i, cut[i]]
            for i in range(count):
                node = first + i
                for child in (2 * node + 1, 2 * node + 2):
                    value[child], low[child], high[child] = value[node], low[node], high[node]
                if i in chosen:
                    f, cut, left, right = chosen[i]
                    feature[node], threshold[node] = f, edges[f][cut]
                    left, right = np.clip([left, right], low[node], high[node])
                    value[2 * node + 1], value[2 * node + 2] = left, right
                    if signs[f]:
                        a, b = (2 * node + 1, 2 * node + 2)[::signs[f]]
                        high[a] = low[b] = (left + right) / 2
            at = 2 * at + 1 + (x[np.arange(n), feature[at]] > threshold[at])
        leaves = rate * value[inner:]
        score += leaves[at - inner]
        made.append((feature, threshold, leaves))
    return Trees(base, *(np.array(part) for part in zip(*made)))
