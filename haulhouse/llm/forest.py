"""A random forest binary classifier (Breiman, 2001), stored as flat arrays for vectorized inference in a task."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class RandomForest:
    """Node arrays for all trees. A node's children are ``left`` and ``left + 1``; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    share: np.ndarray
    depth: int

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 48,
        depth: int = 12,
        seed: int = 0,
    ) -> Self:
        """Fit each tree on a bootstrap sample, choosing each split by Gini impurity over a random feature subset."""
        rng = np.random.default_rng(seed)
        nodes: list = [None] * trees
        for root in range(trees):
            stack = [(root, rng.choice(len(labels), len(labels)), depth)]
            while stack:
                node, rows, remaining_depth = stack.pop()
                positive_rate = labels[rows].mean()
                split = (
                    _find_best_split(features, labels, rows, rng)
                    if remaining_depth and 0 < positive_rate < 1
                    else None
                )
                if split is None:
                    nodes[node] = (0, np.inf, node, positive_rate)
                    continue
                nodes[node] = (*split, len(nodes), positive_rate)
                right_mask = features[rows, split[0]] > split[1]
                stack += [
                    (len(nodes), rows[~right_mask], remaining_depth - 1),
                    (len(nodes) + 1, rows[right_mask], remaining_depth - 1),
                ]
                nodes += [None, None]
        return cls(np.arange(trees), *map(np.array, zip(*nodes)), depth)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability: the mean positive rate of the leaves it reaches."""
        nodes = np.tile(self.roots, (len(features), 1))
        rows = np.arange(len(features))[:, None]
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                features[rows, self.feature[nodes]] > self.threshold[nodes]
            )
        return self.share[nodes].mean(axis=1)


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, rows: np.ndarray, rng: np.random.Generator
) -> tuple[int, float] | None:
    values = features[rows]
    candidate_features = rng.permutation(np.flatnonzero(np.ptp(values, axis=0)))[
        : math.isqrt(features.shape[1]) + 1
    ]
    if not len(candidate_features):
        return None
    order = np.argsort(values[:, candidate_features], axis=0)
    values = np.take_along_axis(values[:, candidate_features], order, axis=0)
    left_counts = np.arange(1, len(rows))[:, None]
    left_positives = np.cumsum(labels[rows][order], axis=0)[:-1]
    right_positives = labels[rows].sum() - left_positives
    impurity = left_positives * (1 - left_positives / left_counts) + right_positives * (
        1 - right_positives / (len(rows) - left_counts)
    )
    impurity[values[1:] == values[:-1]] = np.inf
    split_idx, feature_idx = np.unravel_index(impurity.argmin(), impurity.shape)
    return int(candidate_features[feature_idx]), float(
        values[split_idx : split_idx + 2, feature_idx].mean()
    )
