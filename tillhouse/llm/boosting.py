"""Histogram-based gradient-boosted trees for binary classification on a bounded sample (Friedman, 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.training import logistic

NUM_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row, where node `n` has children `2n` and `2n + 1`.

    A sample goes to the right child if its feature value exceeds the threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log odds of the positive class for `samples` of shape (num_features, num_samples)."""
        num_samples = samples.shape[1]
        num_leaves = self.leaves.shape[1]
        flat_samples = samples.ravel()
        sample_idx = np.arange(num_samples)
        scores = np.zeros(num_samples)
        for feature_offsets, thresholds, leaves in zip(
            self.features * num_samples, self.thresholds, self.leaves
        ):
            nodes = np.ones(num_samples, np.intp)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    flat_samples[feature_offsets[nodes] + sample_idx]
                    > thresholds[nodes]
                )
            scores += leaves[nodes - num_leaves]
        return scores


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 50,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2_penalty: float = 2.0,
) -> BoostedTrees:
    """Fit an ensemble in which each tree takes a Newton step on the logistic loss, using a random half of the features."""
    bin_edges = np.quantile(
        samples, np.arange(1, NUM_BINS) / NUM_BINS, axis=1, method="lower"
    ).T
    bin_edges = np.column_stack([bin_edges, np.full(len(bin_edges), np.inf)]).astype(
        samples.dtype
    )
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples)], np.uint8
    )
    shape = (num_trees, 2**depth)
    model = BoostedTrees(
        np.zeros(shape, np.intp), np.zeros(shape, samples.dtype), np.zeros(shape)
    )
    rng = np.random.default_rng(0)
    sample_idx = np.arange(len(labels))
    log_odds = np.zeros(len(labels))
    for tree in range(num_trees):
        probabilities = logistic(log_odds)
        gradients, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        feature_subset = rng.permutation(len(samples))[: (len(samples) + 1) // 2]
        nodes = np.zeros(len(labels), np.intp)
        for num_nodes in 2 ** np.arange(depth):
            split_features, split_bins = _find_best_splits(
                bins[feature_subset], nodes, num_nodes, gradients, hessians, l2_penalty
            )
            model.features[tree, num_nodes : 2 * num_nodes] = feature_subset[
                split_features
            ]
            model.thresholds[tree, num_nodes : 2 * num_nodes] = bin_edges[
                feature_subset[split_features], split_bins
            ]
            nodes = 2 * nodes + (
                bins[feature_subset[split_features][nodes], sample_idx]
                > split_bins[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, values, 2**depth) for values in (gradients, hessians)
        )
        model.leaves[tree] = learning_rate * grad_sum / (hess_sum + l2_penalty)
        log_odds += model.leaves[tree][nodes]
    return model


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and the left child's last bin for each node in a level. The final bin means no split."""
    histograms, node_offsets = [], nodes * NUM_BINS
    for feature_bins in bins:
        histogram_idx = node_offsets + feature_bins
        histograms.append(
            [
                np.bincount(histogram_idx, values, num_nodes * NUM_BINS)
                for values in (gradients, hessians)
            ]
        )
    cum_grad, cum_hess = (
        np.reshape(histograms, (-1, 2, num_nodes, NUM_BINS))
        .transpose(1, 2, 0, 3)
        .cumsum(axis=3)
    )
    gains = cum_grad**2 / (cum_hess + l2_penalty) + (
        cum_grad[..., -1:] - cum_grad
    ) ** 2 / (cum_hess[..., -1:] - cum_hess + l2_penalty)
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), NUM_BINS)
