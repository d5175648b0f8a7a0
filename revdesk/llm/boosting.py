"""Gradient-boosted trees with monotonic constraints, kept as flat numpy node arrays.

Every tree is a complete binary tree of one depth, so node ``i`` has the
children ``2i + 1`` and ``2i + 2`` and scoring a batch is ``depth`` array
look-ups per tree.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """``feature`` and ``threshold`` are (trees, inner nodes); ``leaf`` is (trees, leaves)."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray


def score_trees(trees: Trees, x: np.ndarray) -> np.ndarray:
    """Probability of the positive class for each row of ``x``."""
    total = np.full(len(x), trees.base)
    row = np.arange(len(x))
    inner = trees.feature.shape[1]
    for feature, threshold, leaf in zip(trees.feature, trees.threshold, trees.leaf):
        node = np.zeros(len(x), np.int64)
        while len(node) and node[0] < inner:
            node = 2 * node + 1 + (x[row, feature[node]] > threshold[node])
        total += leaf[node - inner]
    return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray, y: np.ndarray, signs: np.ndarray, n_trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, shrink: float = 5.0
) -> Trees:
    """Fit log-loss trees; ``signs`` holds +1, -1 or 0 per feature for rising, falling or free effects.

    Split points are feature quantiles.  A split on a constrained feature is
    taken only if its children's values are in the asked order, and their
    midpoint then bounds all values below, so the whole sum is monotonic.
    Labels of one kind, or none, give a constant model.
    """
    mean = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    trees = Trees(float(np.log(mean / (1 - mean))), np.zeros((n_trees, 2**depth - 1), np.int64), np.full((n_trees, 2**depth - 1), np.inf), np.zeros((n_trees, 2**depth)))
    if not len(y) or y.min() == y.max():
        return trees
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(q, c, "left") for q, c in zip(cuts, x.T)], axis=1)
    margin = np.full(len(y), trees.base)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        limits = {0: (-np.inf, np.inf)}
        for i in range(2**depth - 1):
            low, high = limits[i]
            rows = np.flatnonzero(node == i)
            found = _best_split(binned[rows], gradient[rows], weight[rows], cuts, signs, low, high, shrink)
            right = np.zeros(len(rows), bool)
            limits[2 * i + 1] = limits[2 * i + 2] = low, high
            if found:
                f, k, left_value, right_value = found
                trees.feature[t, i], trees.threshold[t, i] = f, cuts[f][k]
                right = binned[rows, f] > k
                middle = (left_value + right_value) / 2
                if signs[f] > 0:
                    limits[2 * i + 1], limits[2 * i + 2] = (low, middle), (middle, high)
                elif signs[f] < 0:
                    limits[2 * i + 1], limits[2 * i + 2] = (middle, high), (low, middle)
            node[rows] = 2 * i + 1 + right
        for leaf in range(2**depth):
            i = leaf + 2**depth - 1
            rows = node == i
            trees.leaf[t, leaf] = rate * np.clip(gradient[rows].sum() / (weight[rows].sum() + shrink), *limits[i])
        margin += trees.leaf[t, node - (2**depth - 1)]
    return trees


def _best_split(binned, gradient, weight, cuts, signs, low, high, shrink):
    """(feature, cut, left value, right value) of the largest gain, or None."""
    best, found = 1e-6, None
    g, h = gradient.sum(), weight.sum()
    for f, cut in enumerate(cuts):
        left_g = np.cumsum(np.bincount(binned[:, f], gradient, len(cut) + 1))[:-1]
        left_h = np.cumsum(np.bincount(binned[:, f], weight, len(cut) + 1))[:-1]
        right_g, right_h = g - left_g, h - left_h
        left, right = np.clip(left_g / (left_h + shrink), low, high), np.clip(right_g / (right_h + shrink), low, high)
        gain = sum(2 * a * v - (b + shrink) * v * v for a, b, v in ((left_g, left_h, left), (right_g, right_h, right)))
        gain = np.where((signs[f] * (right - left) >= 0) & (left_h > 1) & (right_h > 1), gain, -np.inf)
        whole = np.clip(g / (h + shrink), low, high)
        if len(gain) and (k := int(gain.argmax())) >= 0 and gain[k] - (2 * g * whole - (h + shrink) * whole**2) > best:
            best = gain[k] - (2 * g * whole - (h + shrink) * whole**2)
            found = f, k, left[k], right[k]
    return found
