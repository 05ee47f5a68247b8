"""Slow, simple reference implementations that check the library's results using different algorithms and no Spark."""

import hashlib
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd


def hash_fraction(keys: Sequence[int], salt: str) -> np.ndarray:
    return np.array(
        [
            int(hashlib.md5(f"{salt}:{key}".encode()).hexdigest()[:8], 16) / 2**32
            for key in keys
        ]
    )


def rank_by_frequency(values: Sequence[str]) -> list[str]:
    counts = Counter(values)
    return sorted(counts, key=lambda value: (-counts[value], value))


def encode(
    df: pd.DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    train_df=None,
) -> pd.DataFrame:
    """One-hot encode categorical columns and append numeric ones, with one named column per feature vector element."""
    train_df = df if train_df is None else train_df
    categories = [
        (name, value)
        for name in categorical_cols
        for value in rank_by_frequency(train_df[name])[:-1]
    ]
    one_hot = {f"{name}={value}": df[name] == value for name, value in categories}
    return pd.DataFrame(
        {**one_hot, **{name: df[name] for name in numeric_cols}}
    ).astype(float)


def add_intercept_column(features) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def least_squares(features, labels) -> np.ndarray | None:
    """Return the OLS intercept and coefficients, or None if the design matrix is rank deficient."""
    design = add_intercept_column(features)
    weights, _, rank, _ = np.linalg.lstsq(design, labels)
    return weights if rank == design.shape[1] else None


def auc(scores, labels) -> float:
    scores, is_positive = np.asarray(scores), np.asarray(labels) == 1
    negative_scores = np.sort(scores[~is_positive])
    num_below, num_at_or_below = (
        np.searchsorted(negative_scores, scores[is_positive], side)
        for side in ("left", "right")
    )
    return (
        (num_below + num_at_or_below).sum()
        / 2
        / is_positive.sum()
        / len(negative_scores)
    )


def sigmoid(margins) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -np.asarray(margins)))


def log_loss(margins, labels) -> float:
    return float(np.mean(np.logaddexp(0, margins) - np.asarray(labels) * margins))


def deviations(features) -> np.ndarray:
    features = np.asarray(features, dtype=float)
    return features.std(axis=0, ddof=1) * (np.ptp(features, axis=0) > 0)


def objective(weights, features, labels, reg_param=0.0, elastic_net=0.0) -> float:
    scaled_weights = np.asarray(weights[1:]) * deviations(features)
    penalty = (
        elastic_net * np.abs(scaled_weights).sum()
        + (1 - elastic_net) * (scaled_weights**2).sum() / 2
    )
    return (
        log_loss(add_intercept_column(features) @ weights, labels) + reg_param * penalty
    )


def logistic(
    features, labels, reg_param=0.0, fit_intercept=True, elastic_net=0.0
) -> np.ndarray:
    """Fit logistic regression by accelerated gradient descent and return the intercept and coefficients."""
    labels = np.asarray(labels, dtype=float)[:, None]
    return _run_gradient_descent(
        features,
        lambda margins: sigmoid(margins) - labels,
        1,
        reg_param,
        fit_intercept,
        elastic_net,
    )[:, 0]


def multinomial(features, one_hot_labels, reg_param: float) -> np.ndarray:
    """Fit multinomial logistic regression and return the intercept and coefficients, one column per class."""

    def compute_residuals(margins: np.ndarray) -> np.ndarray:
        exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
        return exp_margins / exp_margins.sum(axis=1, keepdims=True) - one_hot_labels

    return _run_gradient_descent(
        features, compute_residuals, one_hot_labels.shape[1], reg_param, True, 0.0
    )


def gini_tree(
    features, labels, test_features, max_depth=5, rng: np.random.Generator | None = None
) -> np.ndarray:
    """Fit a decision tree with exact splits and return class probabilities for ``test_features``.

    If ``rng`` is given, each split considers only three randomly sampled features.
    """
    features = np.asarray(features, float)
    labels = np.asarray(labels, int)
    test_features = np.asarray(test_features, float)
    return _grow_tree(
        features, np.eye(labels.max() + 1)[labels], test_features, max_depth, rng
    )


def gini_forest(
    features, labels, test_features, num_trees: int, max_depth: int
) -> np.ndarray:
    rng = np.random.default_rng(0)
    features, labels = np.asarray(features), np.asarray(labels)
    bootstrap_samples = (
        rng.integers(len(labels), size=len(labels)) for _ in range(num_trees)
    )
    return np.mean(
        [
            gini_tree(features[indices], labels[indices], test_features, max_depth, rng)
            for indices in bootstrap_samples
        ],
        axis=0,
    )


def _run_gradient_descent(
    features,
    residual_fn,
    num_outputs: int,
    reg_param: float,
    fit_intercept: bool,
    elastic_net: float,
) -> np.ndarray:
    features, stds = np.asarray(features, dtype=float), deviations(features)
    means = features.mean(axis=0) * fit_intercept
    scale = np.append(
        float(fit_intercept),
        np.divide(1, stds, out=np.zeros_like(stds), where=stds > 0),
    )
    design = add_intercept_column(features - means) * scale
    reg_strength = reg_param * np.append(0, np.ones(len(stds)))[:, None]
    step_size = 1 / (np.linalg.norm(design, 2) ** 2 / len(design) / 2 + reg_param)
    weights = lookahead = np.zeros((design.shape[1], num_outputs))
    momentum_steps = 0
    for _ in range(100_000):
        new_weights = lookahead - step_size * (
            design.T @ residual_fn(design @ lookahead) / len(design)
            + reg_strength * (1 - elastic_net) * lookahead
        )
        new_weights = np.sign(new_weights) * np.maximum(
            np.abs(new_weights) - step_size * reg_strength * elastic_net, 0
        )
        if np.abs(new_weights - lookahead).max() < 1e-12:
            break
        momentum_steps = (
            0
            if ((lookahead - new_weights) * (new_weights - weights)).sum() > 0
            else momentum_steps + 1
        )
        weights, lookahead = new_weights, new_weights + momentum_steps / (
            momentum_steps + 3
        ) * (new_weights - weights)
    weights = new_weights * scale[:, None]
    weights[0] -= means @ weights[1:]
    return weights


def _grow_tree(
    features: np.ndarray,
    one_hot_labels: np.ndarray,
    test_features: np.ndarray,
    max_depth: int,
    rng,
) -> np.ndarray:
    probabilities = np.tile(one_hot_labels.mean(axis=0), (len(test_features), 1))
    if max_depth == 0:
        return probabilities
    splits = []
    for feature in (
        range(features.shape[1])
        if rng is None
        else rng.permutation(features.shape[1])[:3]
    ):
        order = np.argsort(features[:, feature])
        values = features[order, feature]
        split_indices = np.flatnonzero(values[:-1] < values[1:])
        if len(split_indices):
            left_counts = one_hot_labels[order].cumsum(axis=0)[split_indices]
            purity = sum(
                (counts**2).sum(axis=1) / counts.sum(axis=1)
                for counts in (left_counts, one_hot_labels.sum(axis=0) - left_counts)
            )
            best_index = split_indices[purity.argmax()]
            splits.append(
                (
                    purity.max(),
                    feature,
                    (values[best_index] + values[best_index + 1]) / 2,
                )
            )
    if splits:
        _, feature, threshold = max(splits)
        for is_right in (False, True):
            train_mask = (features[:, feature] > threshold) == is_right
            test_mask = (test_features[:, feature] > threshold) == is_right
            probabilities[test_mask] = _grow_tree(
                features[train_mask],
                one_hot_labels[train_mask],
                test_features[test_mask],
                max_depth - 1,
                rng,
            )
    return probabilities
