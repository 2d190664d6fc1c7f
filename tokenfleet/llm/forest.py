"""A small random forest over numpy arrays, so that tasks can judge what they find in a text without moving it."""

from __future__ import annotations

import math

import numpy as np

# A tree is five arrays by node: feature (-1 at a leaf), threshold, left and right child, and the share of positives.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _best_split(column: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """``(impurity, threshold)`` of the cut that leaves the least Gini impurity; infinite if all values are equal."""
    order = np.argsort(column, kind="stable")
    value, positive = column[order], np.cumsum(label[order])
    n, cut = len(value), np.flatnonzero(np.diff(value)) + 1
    if not len(cut):
        return math.inf, 0.0
    left = positive[cut - 1]
    right = positive[-1] - left
    impurity = left * (1 - left / cut) + right * (1 - right / (n - cut))
    best = int(np.argmin(impurity))
    return float(impurity[best]), float(value[cut[best] - 1] + value[cut[best]]) / 2


def fit_forest(x: np.ndarray, label: np.ndarray, trees: int = 40, depth: int = 8, seed: int = 11) -> list[Tree]:
    """Trees on bootstrap samples; each split looks at a random choice of about the square root of the features."""
    rng, out, some = np.random.default_rng(seed), [], max(1, round(math.sqrt(x.shape[1])))
    for _ in range(trees):
        nodes: list[list[float]] = []
        waiting = [(rng.integers(0, len(x), len(x)), 0, -1, 0)]
        while waiting:
            rows, level, parent, side = waiting.pop()
            here = len(nodes)
            nodes.append([-1, 0.0, -1, -1, float(label[rows].mean())])
            if parent >= 0:
                nodes[parent][side] = here
            if level == depth or nodes[here][4] in (0.0, 1.0):
                continue
            impurity, threshold, feature = min((*_best_split(x[rows, f], label[rows]), f) for f in rng.choice(x.shape[1], some, replace=False))
            if impurity < math.inf:
                nodes[here][:2] = feature, threshold
                low = x[rows, feature] <= threshold
                waiting += [(rows[low], level + 1, here, 2), (rows[~low], level + 1, here, 3)]
        table = np.array(nodes)
        out.append((table[:, 0].astype(int), table[:, 1], table[:, 2].astype(int), table[:, 3].astype(int), table[:, 4]))
    return out


def forest_scores(forest: list[Tree], x: np.ndarray) -> np.ndarray:
    """Mean share of positives in the leaves that each row of ``x`` falls into."""
    total = np.zeros(len(x))
    for feature, threshold, left, right, share in forest:
        at = np.zeros(len(x), dtype=int)
        while (inner := np.flatnonzero(feature[at] >= 0)).size:
            node = at[inner]
            at[inner] = np.where(x[inner, feature[node]] <= threshold[node], left[node], right[node])
        total += share[at]
    return total / max(1, len(forest))
