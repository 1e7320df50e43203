"""Gradient-boosted symmetric trees with calibrated probabilities, small enough to serialise with a task.

All nodes at a tree level share the same split, so scoring a batch takes only a few array comparisons.
Candidates can therefore be scored within each partition during a corpus scan, without shuffling any text.
"""

from dataclasses import dataclass, replace

import numpy as np

_SPLITS_PER_FEATURE = 47
_L2_REGULARIZATION = 1.0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


@dataclass(frozen=True)
class Tree:
    """A symmetric tree, stored as a split feature and threshold per level and a value per leaf."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def values(self, samples: np.ndarray) -> np.ndarray:
        """Return the tree's contribution to each sample's log-odds."""
        return self.leaves[
            (samples[:, self.features] > self.cuts) @ (1 << np.arange(len(self.cuts)))
        ]


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble with a slope and intercept for calibrating its log-odds."""

    trees: tuple[Tree, ...]
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds."""
        return sum(tree.values(samples) for tree in self.trees)

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each sample."""
        return _sigmoid(self.slope * self.margins(samples) + self.intercept)

    def calibrated(self, samples: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated on held-out data by Platt scaling. Label smoothing keeps the coefficients finite."""
        positives = labels.sum()
        negatives = (~labels).sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design = np.column_stack([self.margins(samples), np.ones(len(samples))])
        coefficients = np.zeros(2)
        for _ in range(30):
            probs = _sigmoid(design @ coefficients)
            hessian = design.T @ (
                design * (probs * (1 - probs))[:, None]
            ) + 1e-3 * np.eye(2)
            coefficients -= np.linalg.solve(hessian, design.T @ (probs - targets))
        return replace(
            self, slope=float(coefficients[0]), intercept=float(coefficients[1])
        )


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    count: int = 80,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit boosted trees with logistic loss, choosing each level's split from gradient histograms."""
    quantiles = np.linspace(0, 1, _SPLITS_PER_FEATURE)
    thresholds = np.array(
        [
            np.quantile(np.unique(values), quantiles, method="lower")
            for values in samples.T
        ]
    )
    bins = np.column_stack(
        [np.searchsorted(edges, values) for edges, values in zip(thresholds, samples.T)]
    )
    n_features = samples.shape[1]
    n_bins = _SPLITS_PER_FEATURE
    flat_bins = bins + np.arange(n_features) * n_bins

    def find_best_split(
        leaf_ids: np.ndarray, n_leaves: int, *derivatives: np.ndarray
    ) -> tuple[int, int]:
        indices = (flat_bins + (leaf_ids * n_features * n_bins)[:, None]).ravel()
        histograms = [
            np.bincount(
                indices, np.repeat(values, n_features), n_leaves * n_features * n_bins
            )
            for values in derivatives
        ]
        cum_grad, cum_hess = (
            hist.reshape(n_leaves, n_features, n_bins).cumsum(axis=2)
            for hist in histograms
        )
        left_gain = cum_grad**2 / (cum_hess + _L2_REGULARIZATION)
        right_gain = (cum_grad[..., -1:] - cum_grad) ** 2 / (
            cum_hess[..., -1:] - cum_hess + _L2_REGULARIZATION
        )
        return divmod(int((left_gain + right_gain).sum(axis=0).argmax()), n_bins)

    trees, margins = [], np.zeros(len(samples))
    for _ in range(count):
        probs = _sigmoid(margins)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        leaf_ids, splits = np.zeros(len(samples), np.int64), []
        for level in range(depth):
            feature, split_bin = find_best_split(
                leaf_ids, 1 << level, residuals, hessians
            )
            leaf_ids += (bins[:, feature] > split_bin) << level
            splits.append((feature, thresholds[feature, split_bin]))
        leaf_values = np.bincount(leaf_ids, residuals, 1 << depth) / (
            np.bincount(leaf_ids, hessians, 1 << depth) + _L2_REGULARIZATION
        )
        margins += learning_rate * leaf_values[leaf_ids]
        trees.append(Tree(*map(np.array, zip(*splits)), learning_rate * leaf_values))
    return BoostedTrees(tuple(trees))
