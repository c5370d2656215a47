"""Array-backed gradient-boosted trees for binary classification, with monotonic constraints."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    n_bins: int = 64
    l2: float = 1.0
    min_leaf_rows: int = 3


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored in one set of flat node arrays.

    A row moves to `left[node]`, or to `left[node] + 1` if its value of `feature[node]` exceeds
    `threshold[node]`. Leaves point to themselves, so after `depth` steps every row has reached a
    leaf in every tree.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    bias: float
    depth: int

    @classmethod
    def constant(cls, log_odds: float) -> "Forest":
        """Create a bias-only model with no trees."""
        empty_int = np.empty(0, np.int64)
        empty_float = np.empty(0)
        return cls(
            empty_int, empty_int, empty_float, empty_int, empty_float, log_odds, 0
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive class probability for each row of `features`."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (values > self.threshold[nodes])
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


class _TreeBuilder:
    """Builds trees from gradient histograms, appending their nodes to a shared list."""

    def __init__(
        self,
        features: np.ndarray,
        monotone_constraints: Sequence[int],
        config: BoostingConfig,
    ):
        self.nodes: list[tuple[int, float, int, float] | None] = []
        self._features, self._boosting = features, config
        self._directions = np.array(monotone_constraints)[:, None]
        quantiles = np.linspace(0, 1, config.n_bins + 1)[1:-1]
        bins = [
            np.searchsorted(np.quantile(column, quantiles), column)
            for column in features.T
        ]
        self._cells = np.stack(bins, axis=1) + config.n_bins * np.arange(len(bins))

    def add_tree(
        self, gradient: np.ndarray, hessian: np.ndarray
    ) -> tuple[int, np.ndarray]:
        """Fit one tree and return its root index and the log-odds update for each row."""
        root = len(self.nodes)
        updates = np.empty(len(gradient))
        self.nodes.append(None)
        stack = [
            (root, np.arange(len(gradient)), self._boosting.depth, (-np.inf, np.inf))
        ]
        while stack:
            node, rows, remaining_depth, bounds = stack.pop()
            split = (
                self._best_split(rows, gradient, hessian, bounds)
                if remaining_depth
                else None
            )
            if split is None:
                weight = self._weight(gradient[rows].sum(), hessian[rows].sum(), bounds)
                updates[rows] = leaf_value = self._boosting.learning_rate * weight
                self.nodes[node] = (0, np.inf, node, leaf_value)
                continue
            feature, left_mask, midpoint = split
            values = self._features[rows, feature]
            left = len(self.nodes)
            threshold = (values[left_mask].max() + values[~left_mask].min()) / 2
            self.nodes[node] = (feature, threshold, left, 0.0)
            self.nodes += [None, None]
            # Bound the weights of each subtree at the midpoint to enforce monotonicity.
            below = (bounds[0], midpoint)
            above = (midpoint, bounds[1])
            bounds_by_constraint = {
                0: (bounds, bounds),
                1: (below, above),
                -1: (above, below),
            }
            left_bounds, right_bounds = bounds_by_constraint[
                self._directions[feature, 0]
            ]
            stack.append((left, rows[left_mask], remaining_depth - 1, left_bounds))
            stack.append(
                (left + 1, rows[~left_mask], remaining_depth - 1, right_bounds)
            )
        return root, updates

    def _weight(self, gradient, hessian, bounds):
        return np.clip(-gradient / (hessian + self._boosting.l2), *bounds)

    def _weight_and_gain(self, sums: np.ndarray, bounds):
        gradient, hessian, _ = sums
        weight = self._weight(gradient, hessian, bounds)
        return weight, -(2 * gradient + (hessian + self._boosting.l2) * weight) * weight

    def _best_split(
        self, rows, gradient, hessian, bounds
    ) -> tuple[int, np.ndarray, float] | None:
        """Return the best split's feature, left-child row mask and mean child weight, or None."""
        bin_indices = self._cells[rows]
        n_bins = self._boosting.n_bins
        n_features = bin_indices.shape[1]
        histograms = [
            np.bincount(bin_indices.ravel(), weights, n_features * n_bins)
            for weights in (
                *(np.repeat(a[rows], n_features) for a in (gradient, hessian)),
                None,
            )
        ]
        left = np.reshape(histograms, (3, n_features, n_bins)).cumsum(axis=2)
        total = left[:, :, -1:]
        right = total - left
        left_weight, left_gain = self._weight_and_gain(left, bounds)
        right_weight, right_gain = self._weight_and_gain(right, bounds)
        gain = left_gain + right_gain - self._weight_and_gain(total, bounds)[1]
        gain[np.minimum(left[2], right[2]) < self._boosting.min_leaf_rows] = 0
        gain[self._directions * (right_weight - left_weight) < 0] = 0

        best_bin = int(gain.argmax())
        if gain.flat[best_bin] < 1e-6:
            return None
        feature = best_bin // n_bins
        midpoint = (left_weight.flat[best_bin] + right_weight.flat[best_bin]) / 2
        return feature, bin_indices[:, feature] <= best_bin, midpoint


def fit_forest(
    features: np.ndarray,
    targets: np.ndarray,
    monotone_constraints: Sequence[int],
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit an ensemble with logistic loss. Targets must be in [0, 1], and not all 0 or all 1.

    The probability is non-decreasing in features with constraint 1, and non-increasing for -1.
    """
    bias = float(np.log(targets.mean() / (1 - targets.mean())))
    builder = _TreeBuilder(features, monotone_constraints, config)
    log_odds = bias
    roots = []
    for _ in range(config.n_trees):
        predicted = _sigmoid(log_odds + np.zeros(len(targets)))
        root, updates = builder.add_tree(
            predicted - targets, predicted * (1 - predicted)
        )
        roots.append(root)
        log_odds += updates
    return Forest(
        np.array(roots), *map(np.array, zip(*builder.nodes)), bias, config.depth
    )
