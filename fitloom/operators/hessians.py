"""Dense and sparse Hessians, with solvers for the Newton step that minimises the quadratic approximation.

All arrays have one row per model, with the intercept last.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from fitloom.operators.sparse_sums import SparseMatrix

# Steps may be inexact, since the outer loop continues until a step predicts no further improvement.
TOLERANCE = 1e-11
MAX_SWEEPS = 500
MAX_HESSIAN_PRODUCTS = 5000


@dataclass(frozen=True)
class DenseHessians:
    """A batch of dense Hessian matrices, one per model."""

    matrices: np.ndarray

    def diagonals(self) -> np.ndarray:
        return self.matrices.diagonal(axis1=1, axis2=2)

    def step(
        self,
        scale: np.ndarray,
        ridge: np.ndarray,
        lasso: np.ndarray,
        weights: np.ndarray,
        gradient: np.ndarray,
    ) -> np.ndarray:
        """Compute the Newton step for the scaled Hessian plus ``ridge`` by direct solve, or coordinate descent for L1."""
        hessian = self.matrices * scale[:, :, None] * scale[:, None, :] + ridge[
            :, :, None
        ] * np.eye(scale.shape[1])
        step = -np.linalg.solve(hessian, gradient[:, :, None])[:, :, 0]
        has_l1 = lasso.any(axis=1)
        if not has_l1.any():
            return step
        solution = weights[has_l1]
        quad_gradient = gradient[has_l1]
        hessian = hessian[has_l1]
        lasso = lasso[has_l1]
        for _ in range(MAX_SWEEPS):
            prev_solution = solution.copy()
            for j in range(solution.shape[1]):
                rho = hessian[:, j, j] * solution[:, j] - quad_gradient[:, j]
                new_weight = _soft_threshold(rho, lasso[:, j]) / hessian[:, j, j]
                quad_gradient += hessian[:, j] * (new_weight - solution[:, j])[:, None]
                solution[:, j] = new_weight
            if np.abs(solution - prev_solution).max() < TOLERANCE:
                break
        step[has_l1] = solution - weights[has_l1]
        return step


@dataclass(frozen=True)
class SparseHessian:
    """The Hessian of one high-dimensional model. Features are centred implicitly to keep the matrix sparse."""

    matrix: SparseMatrix
    centre: np.ndarray

    def centred(self, sums: np.ndarray) -> np.ndarray:
        """Convert per-slot sums, such as a gradient, to their equivalents for centred features."""
        return sums - self.centre * sums[-1]

    def uncentred(self, weights: np.ndarray) -> np.ndarray:
        """Return the weights that give the same linear predictor on uncentred features."""
        return np.append(weights[:-1], weights[-1] - self.centre @ weights)

    def diagonals(self) -> np.ndarray:
        intercept_column = self.matrix.dense_columns(np.array([self.matrix.size - 1]))[
            :, 0
        ]
        return np.abs(
            self.matrix.diagonal()
            - self.centre * (intercept_column + self.centred(intercept_column))
        )[None]

    def step(
        self,
        scale: np.ndarray,
        ridge: np.ndarray,
        lasso: np.ndarray,
        weights: np.ndarray,
        gradient: np.ndarray,
    ) -> np.ndarray:
        """Compute the same step as for dense Hessians by conjugate gradient, or accelerated proximal gradient for L1."""

        def matvec(vector: np.ndarray) -> np.ndarray:
            return (
                scale[0] * self.centred(self.matrix @ self.uncentred(scale[0] * vector))
                + ridge[0] * vector
            )

        if lasso.any():
            return _proximal_step(matvec, lasso[0], weights[0], gradient[0])[None]
        return _conjugate_gradient_step(matvec, gradient[0])[None]


def _conjugate_gradient_step(
    matvec: Callable[[np.ndarray], np.ndarray], gradient: np.ndarray
) -> np.ndarray:
    step = np.zeros_like(gradient)
    residual = -gradient
    direction = -gradient
    for _ in range(MAX_HESSIAN_PRODUCTS):
        if (residual_norm_sq := residual @ residual) <= TOLERANCE**2:
            break
        hessian_product = matvec(direction)
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return step


def _proximal_step(
    matvec: Callable[[np.ndarray], np.ndarray],
    lasso: np.ndarray,
    weights: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    solution = weights
    lookahead = weights
    lipschitz = 1.0
    for iteration in range(MAX_HESSIAN_PRODUCTS):
        candidate = _soft_threshold(
            lookahead - (gradient + matvec(lookahead - weights)) / lipschitz,
            lasso / lipschitz,
        )
        delta = candidate - lookahead
        if delta @ matvec(delta) > lipschitz * (delta @ delta):
            lipschitz *= 2
            continue
        solution, lookahead = candidate, candidate + iteration / (iteration + 3) * (
            candidate - solution
        )
        if np.abs(delta).max() < TOLERANCE:
            break
    return solution - weights


def _soft_threshold(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return np.sign(values) * np.maximum(np.abs(values) - thresholds, 0.0)
