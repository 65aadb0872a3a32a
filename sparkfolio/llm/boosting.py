"""Gradient-boosted trees for two classes, small enough to ship with a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 16


@dataclass
class BoostedTrees:
    """Each tree has a feature and limit per inner node, level by level, and a
    value per leaf.  Rows above the limit go to the right."""

    start: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        total = np.full(len(rows), self.start)
        everything = np.arange(len(rows))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < len(features):
                node = 2 * node + 1 + (rows[everything, features[node]] > limits[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def fit_boosted_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 3,
                      rate: float = 0.3) -> BoostedTrees:
    """Fit by second-order steps on the logistic loss, with splits between
    quantiles of each feature."""
    limits = np.quantile(rows, np.linspace(0, 1, _BINS + 1)[1:-1], axis=0)
    binned = (rows[:, None, :] > limits).sum(axis=1)
    columns = np.arange(rows.shape[1]) * _BINS
    start = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    total, found = np.full(len(rows), start), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node, split_on, split_at = np.zeros(len(rows), np.int64), [], []
        for place in range(2 ** depth - 1):
            here = np.flatnonzero(node == place)
            cells = (binned[here] + columns).ravel()
            sums = [np.bincount(cells, np.repeat(part[here], rows.shape[1]), _BINS * rows.shape[1])
                    .reshape(-1, _BINS).cumsum(axis=1) for part in (slope, bend)]
            (left, left_bend), (whole, whole_bend) = sums, (sums[0][:, -1:], sums[1][:, -1:])
            gain = left ** 2 / (left_bend + 1) + (whole - left) ** 2 / (whole_bend - left_bend + 1)
            feature, cut = np.unravel_index(gain[:, :-1].argmax(), (rows.shape[1], _BINS - 1))
            split_on.append(feature)
            split_at.append(limits[cut, feature])
            node[here] = 2 * place + 1 + (binned[here, feature] > cut)
        leaf = node - len(split_on)
        sums = [np.bincount(leaf, part, 2 ** depth) for part in (slope, bend)]
        values = rate * sums[0] / (sums[1] + 1)
        total += values[leaf]
        found.append((split_on, split_at, values))
    return BoostedTrees(start, *map(np.array, zip(*found, strict=True)))
