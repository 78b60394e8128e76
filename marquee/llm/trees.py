"""Histogram decision trees in flat arrays: grown on binned features, walked by numpy for whole batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Tree:
    """Node i splits on ``feature[i] <= threshold[i]``; its children are ``child[i]`` and ``child[i] + 1``.

    A leaf has ``child[i] == i``, so that a fixed number of steps walks every row to its leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    depth: int

    def predict(self, rows: np.ndarray) -> np.ndarray:
        at, every = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
        for _ in range(self.depth):
            right = rows[every, self.feature[at]] > self.threshold[at]
            child = self.child[at]
            at = np.where(child == at, at, child + right)
        return self.value[at]


def cut_points(rows: np.ndarray, bins: int) -> list[np.ndarray]:
    """For each feature, up to ``bins - 1`` values between which the training rows fall evenly."""
    cuts = []
    for column in rows.T:
        values = np.unique(column)
        if len(values) > bins:
            values = np.unique(np.quantile(column, np.linspace(0, 1, bins), method="lower"))
        cuts.append((values[:-1] + values[1:]) / 2)
    return cuts


def grow(binned: np.ndarray, cuts: list[np.ndarray], gradient: np.ndarray, hessian: np.ndarray, depth: int,
         smallest: int, penalty: float = 1.0) -> Tree:
    """One regression tree: at each node, histograms of gradient and hessian give the split of largest gain."""
    n_bins = max((len(c) for c in cuts), default=0) + 1
    feature, threshold, child, value = [0], [0.0], [0], [0.0]
    nodes = [(0, np.arange(len(binned)), 0)]
    while nodes:
        node, rows, level = nodes.pop()
        g, h = gradient[rows].sum(), hessian[rows].sum()
        value[node] = -g / (h + penalty)
        if level == depth or len(rows) < 2 * smallest:
            continue
        best = (1e-9, 0, 0)
        for f, c in enumerate(cuts):
            if not len(c):
                continue
            left = [np.bincount(binned[rows, f], weights=w, minlength=n_bins)[: len(c)].cumsum()
                    for w in (gradient[rows], hessian[rows], None)]
            gain = (left[0] ** 2 / (left[1] + penalty) + (g - left[0]) ** 2 / (h - left[1] + penalty)
                    - g ** 2 / (h + penalty))
            gain[(left[2] < smallest) | (len(rows) - left[2] < smallest)] = 0
            at = int(gain.argmax())
            best = max(best, (float(gain[at]), f, at))
        gain, f, at = best
        if gain <= 1e-9:
            continue
        feature[node], threshold[node], child[node] = f, float(cuts[f][at]), len(child)
        goes_right = binned[rows, f] > at
        for side in (rows[~goes_right], rows[goes_right]):
            nodes.append((len(child), side, level + 1))
            feature.append(0), threshold.append(0.0), child.append(len(child)), value.append(0.0)
    return Tree(np.array(feature), np.array(threshold), np.array(child), np.array(value), depth)


@dataclass
class Boosted:
    """A sum of trees giving the log-odds of label 1."""

    start: float
    trees: list[Tree]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        odds = np.full(len(rows), self.start)
        for tree in self.trees:
            odds += tree.predict(rows)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def boost(rows: np.ndarray, labels: np.ndarray, rounds: int = 60, depth: int = 4, rate: float = 0.2,
          bins: int = 64, smallest: int = 5) -> Boosted:
    """Gradient boosting of the logistic loss; no rows give a model that always says one half."""
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    model = Boosted(float(np.log(mean / (1 - mean))), [])
    if not len(rows):
        return model
    cuts = cut_points(rows, bins)
    binned = np.column_stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T, strict=True)])
    odds = np.full(len(rows), model.start)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-odds))
        tree = grow(binned, cuts, p - labels, p * (1 - p), depth, smallest)
        tree.value *= rate
        model.trees.append(tree)
        odds += tree.predict(rows)
    return model
