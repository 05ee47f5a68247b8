"""Batched Newton updates for fitting many logistic models at once.

A Newton step needs only a model's summed loss, gradient and Hessian. Spark computes those sums for all
models in a shared pass, and convergence takes about six passes. MLlib would make dozens of passes for each
model sequentially, which is too slow for a grid search and infeasible for per-group models.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fitloom.operators.hessians import DenseHessians, SparseHessian
from fitloom.operators.moments import Moments

# Raise an error if any search is still active after this many passes.
MAX_PASSES = 200
# A search has converged when the predicted decrease in the objective is below this value.
TOLERANCE = 1e-11
# Add this fraction of the Hessian's diagonal and of the objective to the diagonal to keep the Hessian invertible.
DAMPING = 1e-10


class Penalty(NamedTuple):
    """Elastic net penalty: ``reg_param`` times the sum of ``elastic_net * |b| + (1 - elastic_net) * b * b / 2``.

    As in MLlib, b is a coefficient times its feature's sample standard deviation, and the intercept is not penalised.
    """

    reg_param: float = 0.0
    fit_intercept: bool = True
    elastic_net: float = 0.0


def loss_sums_length(feature_count: int) -> int:
    """Return the length of the array produced by :func:`compute_loss_sums`."""
    weight_count = feature_count + 1
    return 1 + weight_count + weight_count**2


def design_matrix(features: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Build a matrix of centred features with a trailing column of ones for the intercept."""
    design = np.ones((len(features), features.shape[1] + 1), order="F")
    np.subtract(features, centre, out=design[:, :-1])
    return design


def compute_loss_sums(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return one model's summed log loss, gradient and flattened Hessian, concatenated into a single array."""
    loss, residuals, curvature = log_loss_terms(design @ weights, labels)
    weighted_design = design * np.sqrt(curvature)[:, None]
    return np.concatenate(
        [
            [loss.sum()],
            residuals @ design,
            (weighted_design.T @ weighted_design).ravel(),
        ]
    )


def log_loss_terms(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-row log loss and its first two derivatives w.r.t. the margin, preserving precision near zero."""
    exp_term = np.exp(-np.abs(margins))
    sign = 1.0 - 2.0 * labels
    max_prob = 1.0 / (1.0 + exp_term)
    error_margins = sign * margins
    residuals = sign * max_prob * np.where(error_margins > 0, 1.0, exp_term)
    return (
        np.log1p(exp_term) + np.maximum(error_margins, 0.0),
        residuals,
        exp_term * max_prob**2,
    )


def compute_intercept_only_loss_sums(
    moments: Moments, centre: np.ndarray, margin: float
) -> np.ndarray:
    """Return the result of :func:`compute_loss_sums` for an intercept-only model, using only the moments."""
    row_count, means, covariances = moments
    prob = 1.0 / (1.0 + np.exp(-margin))
    positive_rate = means[-1]
    mean_row = np.append(means[:-1] - centre, 1.0)
    loss = np.logaddexp(0.0, margin) - positive_rate * margin
    gradient = (prob - positive_rate) * mean_row - np.append(covariances[-1, :-1], 0.0)
    hessian = (
        prob
        * (1 - prob)
        * (np.outer(mean_row, mean_row) + np.pad(covariances[:-1, :-1], (0, 1)))
    )
    return row_count * np.concatenate([[loss], gradient, hessian.ravel()])


@dataclass
class Searches:
    """Optimiser state for a batch of models. Every field has one row per model.

    ``best`` and ``trial`` are weights for standardised features, with the intercept last. A weight whose ``scale``
    is 0 is excluded from the model. A model whose data is missing a class is ``done`` but not ``solvable``.
    """

    row_count: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    ridge: np.ndarray
    lasso: np.ndarray
    best: np.ndarray
    objective: np.ndarray
    trial: np.ndarray
    solvable: np.ndarray
    done: np.ndarray

    @classmethod
    def start(
        cls,
        row_count: np.ndarray,
        positives: np.ndarray,
        means: np.ndarray,
        deviations: np.ndarray,
        penalties: list[Penalty],
    ) -> "Searches":
        """Initialise from the class priors. ``penalties`` holds one penalty per model, or one shared by all."""
        penalty_params = np.broadcast_to(
            np.array(penalties, dtype=float), (len(row_count), len(Penalty._fields))
        )
        reg_param, fit_intercept, elastic_net = penalty_params.T
        solvable = (positives > 0) & (positives < row_count)
        scale = np.divide(
            1.0, deviations, out=np.zeros_like(deviations), where=deviations > 0
        )
        weights = np.zeros((len(row_count), means.shape[1] + 1))
        weights[:, -1] = fit_intercept * np.log(
            np.maximum(positives, 1) / np.maximum(row_count - positives, 1)
        )
        return cls(
            row_count=row_count,
            centre=means * fit_intercept[:, None],
            scale=np.column_stack([scale, fit_intercept]),
            ridge=reg_param * (1 - elastic_net),
            lasso=reg_param * elastic_net,
            best=weights,
            objective=np.full(len(row_count), np.inf),
            trial=weights.copy(),
            solvable=solvable,
            done=~solvable,
        )

    def open_models(self) -> np.ndarray:
        """Return the indices of the active models, which need another pass."""
        return np.flatnonzero(~self.done)

    def trial_weights(self) -> np.ndarray:
        """Return the weights to evaluate in the next pass, scaled for :func:`design_matrix` columns."""
        return self.trial * self.scale

    def try_next(self, index: int, intercept: float, coefficients: np.ndarray) -> None:
        """Set a model's next trial weights from an intercept and coefficients on the original feature scale."""
        weights = np.append(coefficients, intercept + coefficients @ self.centre[index])
        scale = self.scale[index]
        self.trial[index] = np.divide(
            weights, scale, out=np.zeros_like(weights), where=scale > 0
        )

    def advance(
        self, sums: np.ndarray, hessians: DenseHessians | SparseHessian | None = None
    ) -> np.ndarray:
        """Choose the next trial weights and return the indices of the models that improved.

        ``sums`` has one :func:`compute_loss_sums` row per active model; it may omit Hessians passed in ``hessians``.
        """
        active = self.open_models()
        trial = self.trial[active]
        row_count = self.row_count[active, None]
        weight_count = self.trial.shape[1]
        hessians = hessians or DenseHessians(
            sums[:, weight_count + 1 :].reshape(-1, weight_count, weight_count)
        )
        penalty_mask = np.arange(weight_count) < weight_count - 1
        ridge = self.ridge[active, None] * penalty_mask
        lasso = self.lasso[active, None] * penalty_mask
        objective = sums[:, 0] / row_count[:, 0] + (
            ridge * trial**2 / 2 + lasso * np.abs(trial)
        ).sum(axis=1)
        gradient = (
            sums[:, 1 : weight_count + 1] / row_count * self.scale[active]
            + ridge * trial
        )

        scale = self.scale[active] / np.sqrt(row_count)
        damping = DAMPING * (
            hessians.diagonals() * scale**2
            + np.clip(objective, TOLERANCE, 1.0)[:, None]
        )
        step = hessians.step(scale, ridge + damping, lasso, trial, gradient)
        predicted_decrease = (
            lasso * (np.abs(trial) - np.abs(trial + step)) - gradient * step
        ).sum(axis=1) / 2

        # Reject a trial that increases the objective and backtrack halfway to the best weights.
        improved = objective <= self.objective[active] + 1e-14
        converged = improved & (predicted_decrease < TOLERANCE)
        self.trial[active] = np.where(
            improved[:, None], trial + step, (trial + self.best[active]) / 2
        )
        self.best[active[improved]] = np.where(converged[:, None], trial + step, trial)[
            improved
        ]
        self.objective[active] = np.fmin(objective, self.objective[active])
        self.done[active] = converged
        return active[improved]

    def models(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the best intercepts and coefficients so far, on the original feature scale."""
        weights = self.best * self.scale + 0.0
        return (
            weights[:, -1] - (weights[:, :-1] * self.centre).sum(axis=1),
            weights[:, :-1],
        )


def passes() -> Iterator[int]:
    """Yield up to ``MAX_PASSES`` pass indices, then raise so that an unconverged model is not silently returned."""
    yield from range(MAX_PASSES)
    raise ArithmeticError(f"a logistic fit did not converge in {MAX_PASSES} passes")
