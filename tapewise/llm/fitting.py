"""Small binary classifiers, fitted on a bounded sample and then converted to column expressions.

Fitting in NumPy takes about a second, whereas a distributed fit would run hundreds of jobs over a few thousand rows.
It also produces the same model regardless of how the sample was partitioned.
"""

from dataclasses import dataclass

import numpy as np

_LEAF_L2_PENALTY = 1.0
_MAX_NEWTON_STEPS = 25
_MAX_DESCENT_SWEEPS = 50
_TOLERANCE = 1e-4


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, smoothed to be finite for a single class and 0 for empty input."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


@dataclass(frozen=True)
class Split:
    """A decision tree node that routes rows with ``feature <= threshold`` to ``low``. Leaves are plain floats."""

    feature: int
    threshold: float
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble whose leaf values sum to the log odds of label 1. The first tree is a single leaf, the prior."""

    trees: tuple[Tree, ...]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row of a feature matrix."""
        return sum(_predict_tree(tree, features) for tree in self.trees)

    def sql(self, features: str) -> str:
        """Return a SQL expression that computes the log odds from an array of features."""
        return " + ".join(_tree_to_sql(tree, features) for tree in self.trees)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    rate: float,
    min_leaf_rows: int = 1,
    feature_share: float = 1.0,
) -> BoostedTrees:
    """Fit gradient-boosted trees on the logistic loss, using Newton steps for the leaf values.

    Each tree is trained on a random ``feature_share`` fraction of the features, which decorrelates the trees.
    """
    rng = np.random.default_rng(0)
    n_features = features.shape[1]
    sorted_rows = np.argsort(features.T, axis=1, kind="stable")
    trees: list[Tree] = [prior_log_odds(labels)]
    log_odds = _predict_tree(trees[0], features)
    for _ in range(n_trees):
        probs = sigmoid(log_odds)
        feature_indices = np.sort(
            rng.permutation(n_features)[: max(1, round(feature_share * n_features))]
        )
        grower = _TreeGrower(
            features,
            feature_indices,
            labels - probs,
            probs * (1 - probs),
            rate,
            min_leaf_rows,
        )
        trees.append(grower.grow(sorted_rows[feature_indices], depth))
        log_odds = log_odds + _predict_tree(trees[-1], features)
    return BoostedTrees(tuple(trees))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, lasso: float = 0.0
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression and return its intercept and weights.

    Minimises the mean logistic loss plus ``lasso`` times the L1 norm of the weights. Labels are smoothed as in Platt
    scaling, so that the weights stay finite for separable classes. Each Newton step is solved by coordinate descent,
    which leaves unneeded weights at exactly zero.
    """
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    weights = np.append(prior_log_odds(labels), np.zeros(features.shape[1]))
    if n_pos and n_neg:
        targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
        unique_rows, inverse, counts = np.unique(
            features, axis=0, return_inverse=True, return_counts=True
        )
        sample_weights = counts / len(labels)
        mean_targets = np.bincount(inverse.ravel(), targets) / counts
        # Centring the features decouples them from the intercept, which speeds up convergence.
        means = sample_weights @ unique_rows
        design = np.column_stack([np.ones(len(unique_rows)), unique_rows - means])
        weights = _solve_newton(
            design,
            mean_targets,
            sample_weights,
            weights,
            np.append(0, np.full(len(means), lasso)),
        )
        weights[0] -= means @ weights[1:]
    return float(weights[0]), weights[1:]


def _solve_newton(
    design: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    def loss(trial_weights: np.ndarray) -> float:
        log_odds = design @ trial_weights
        return sample_weights @ (
            np.logaddexp(0, log_odds) - targets * log_odds
        ) + penalties @ np.abs(trial_weights)

    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        hessian = (design.T * (sample_weights * probs * (1 - probs))) @ design
        step = (
            _run_coordinate_descent(
                hessian,
                design.T @ (sample_weights * (targets - probs)),
                weights,
                penalties,
            )
            - weights
        )
        while np.abs(step).max() > _TOLERANCE and loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return weights


def _run_coordinate_descent(
    hessian: np.ndarray,
    neg_gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    for _ in range(_MAX_DESCENT_SWEEPS):
        prev_weights = weights.copy()
        for j in np.flatnonzero(
            ((weights != 0) | (np.abs(neg_gradient) > penalties))
            & (hessian.diagonal() > 1e-12)
        ):
            unpenalized = hessian[j, j] * weights[j] + neg_gradient[j]
            new_weight = (
                np.sign(unpenalized)
                * max(abs(unpenalized) - penalties[j], 0)
                / hessian[j, j]
            )
            neg_gradient = neg_gradient - hessian[j] * (new_weight - weights[j])
            weights[j] = new_weight
        if np.abs(weights - prev_weights).max() <= _TOLERANCE:
            break
    return weights


@dataclass(frozen=True)
class _TreeGrower:
    features: np.ndarray
    seen: np.ndarray
    residuals: np.ndarray
    curvatures: np.ndarray
    rate: float
    min_leaf_rows: int

    def grow(self, sorted_rows: np.ndarray, depth: int) -> Tree:
        """Grow a tree greedily. For each sampled feature, ``sorted_rows`` holds the row indices sorted by its value."""
        residual = self.residuals[sorted_rows[0]].sum()
        hessian = self.curvatures[sorted_rows[0]].sum()
        leaf = float(self.rate * residual / (hessian + _LEAF_L2_PENALTY))
        n_rows = sorted_rows.shape[1]
        if depth == 0 or n_rows < 2 * self.min_leaf_rows:
            return leaf

        values = self.features[sorted_rows, self.seen[:, None]]
        low_residual = self.residuals[sorted_rows[:, :-1]].cumsum(axis=1)
        low_hessian = self.curvatures[sorted_rows[:, :-1]].cumsum(axis=1)
        gains = _leaf_gain(low_residual, low_hessian) + _leaf_gain(
            residual - low_residual, hessian - low_hessian
        )
        smaller_child_size = np.minimum(
            np.arange(1, n_rows), np.arange(n_rows - 1, 0, -1)
        )
        gains[
            (values[:, 1:] == values[:, :-1])
            | (smaller_child_size < self.min_leaf_rows)
        ] = 0
        feature_idx, split_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[feature_idx, split_idx] <= _leaf_gain(residual, hessian) + _TOLERANCE:
            return leaf

        feature = int(self.seen[feature_idx])
        threshold = float(values[feature_idx, split_idx : split_idx + 2].mean())
        low_mask = self.features[sorted_rows, feature] <= threshold
        child_rows = (
            sorted_rows[mask].reshape(len(self.seen), -1)
            for mask in (low_mask, ~low_mask)
        )
        return Split(
            feature, threshold, *(self.grow(rows, depth - 1) for rows in child_rows)
        )


def _leaf_gain(residual: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Return twice the loss reduction of the optimal leaf value, given the residual and Hessian sums."""
    return residual**2 / (hessian + _LEAF_L2_PENALTY)


def _predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    low_mask = features[:, tree.feature] <= tree.threshold
    return np.where(
        low_mask, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_to_sql(tree: Tree, features: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    low = _tree_to_sql(tree.low, features)
    high = _tree_to_sql(tree.high, features)
    return f"if({features}[{tree.feature}] <= {tree.threshold!r}D, {low}, {high})"
