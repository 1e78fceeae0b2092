"""Gradient-boosted trees for binary classification.

The trees are oblivious: all nodes at a level share the same split. A leaf index is just the split outcomes packed
as bits, so tasks can score millions of DOM nodes with array operations, without returning features to Spark.
"""

from dataclasses import dataclass

import numpy as np

_MAX_BINS = 32
_L2_REGULARIZATION = 6.0
# Rows sampled per tree, weighted towards large residuals, and the fraction of features sampled per level.
_ROWS_PER_TREE = 6000
_FEATURE_FRACTION = 0.4


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble with a ``features > cuts`` split per tree and level, and additive ``values`` per tree and leaf."""

    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each example. ``feature_matrix`` has one row per feature."""
        scores = np.zeros(feature_matrix.shape[1])
        for split_features, thresholds, leaf_values in zip(
            self.features, self.cuts, self.values
        ):
            scores += leaf_values.take(
                _get_leaf_indices(feature_matrix, split_features, thresholds)
            )
        return scores


def fit_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    trees: int = 260,
    depth: int = 6,
    learning_rate: float = 0.18,
    seed: int = 0,
) -> BoostedTrees:
    """Fit the ensemble with Newton steps on the logistic loss, choosing splits from quantile-binned histograms."""
    if not len(labels) or not 1 <= depth <= 8:
        raise ValueError("boosting needs examples, and a depth from 1 to 8")
    rng = np.random.default_rng(seed)
    bin_edges = np.array(
        [_compute_bin_edges(feature_values) for feature_values in feature_matrix]
    )
    bins = np.array(
        [
            np.searchsorted(edges, feature_values).astype(np.uint8)
            for edges, feature_values in zip(bin_edges, feature_matrix)
        ]
    )
    shape = (trees, depth)
    model = BoostedTrees(
        np.zeros(shape, int), np.zeros(shape, np.float32), np.zeros((trees, 1 << depth))
    )
    log_odds = np.zeros(len(labels))
    for split_features, thresholds, leaf_values in zip(
        model.features, model.cuts, model.values
    ):
        predictions = 0.5 + 0.5 * np.tanh(log_odds / 2)
        residuals = labels - predictions
        hessians = predictions * (1 - predictions)
        importance = np.abs(residuals) + 0.2 * np.abs(residuals).mean() + 1e-12
        sample_probs = np.minimum(importance * _ROWS_PER_TREE / importance.sum(), 1)
        rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        sampled_bins = bins[:, rows]
        weights = (
            residuals[rows] / sample_probs[rows],
            hessians[rows] / sample_probs[rows],
        )
        leaf_indices = np.zeros(len(rows), np.int64)
        for level in range(depth):
            sampled_features = rng.permutation(len(feature_matrix))[
                : max(2, round(_FEATURE_FRACTION * len(feature_matrix)))
            ]
            best_feature, best_edge = _find_best_split(
                sampled_bins[sampled_features], leaf_indices, weights, 1 << level
            )
            split_features[level], thresholds[level] = (
                sampled_features[best_feature],
                bin_edges[sampled_features[best_feature], best_edge],
            )
            leaf_indices = 2 * leaf_indices + (
                sampled_bins[sampled_features[best_feature]] > best_edge
            )
        leaf_indices = _get_leaf_indices(
            feature_matrix, split_features, thresholds
        ).astype(np.int64)
        leaf_values[:] = learning_rate * np.bincount(
            leaf_indices, residuals, len(leaf_values)
        )
        leaf_values /= (
            np.bincount(leaf_indices, hessians, len(leaf_values)) + _L2_REGULARIZATION
        )
        log_odds += leaf_values[leaf_indices]
    return model


def _get_leaf_indices(
    feature_matrix: np.ndarray, split_features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_indices = np.zeros(feature_matrix.shape[1], np.uint8)
    for feature, threshold in zip(split_features, thresholds):
        leaf_indices += leaf_indices
        leaf_indices += (feature_matrix[feature] > threshold).view(np.uint8)
    return leaf_indices


def _compute_bin_edges(feature_values: np.ndarray) -> np.ndarray:
    """Return bin edges: the distinct values of a low-cardinality feature, otherwise its quantiles."""
    values = np.unique(feature_values)
    values = values if len(values) < _MAX_BINS else np.sort(feature_values)
    return values[np.arange(_MAX_BINS - 1) * len(values) // (_MAX_BINS - 1)]


def _find_best_split(
    bins: np.ndarray, leaf_indices: np.ndarray, weights: tuple, leaf_count: int
) -> tuple[int, int]:
    """Return the feature and bin edge indices of the split with the highest total gain across all leaves."""
    histogram_indices = leaf_indices * _MAX_BINS + bins
    residual_sums, hessian_sums = (
        np.cumsum(
            [
                np.bincount(indices, weight, leaf_count * _MAX_BINS).reshape(
                    -1, _MAX_BINS
                )
                for indices in histogram_indices
            ],
            axis=2,
        )
        for weight in weights
    )
    gains = residual_sums**2 / (hessian_sums + _L2_REGULARIZATION)
    gains += (residual_sums[..., -1:] - residual_sums) ** 2 / (
        hessian_sums[..., -1:] - hessian_sums + _L2_REGULARIZATION
    )
    return divmod(int(gains.sum(axis=1)[:, :-1].argmax()), _MAX_BINS - 1)
