"""Single-pass ordinary least squares, for a whole table or per group.

The fit is computed from the data's moments. Unlike MLlib's solver, this one also detects when the solution is
not unique, as with constant or collinear features.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from fitloom.functions.numbers import linear_predictor
from fitloom.operators.blocks import Blocks
from fitloom.operators.encoding import FeatureEncoding
from fitloom.operators.matrices import lists_to_matrix, matrix_to_lists
from fitloom.operators.moments import Moments, aggregate_moments
from fitloom.operators.sparse_sums import SparseRows

# A correlation matrix eigenvalue below this indicates collinearity; rounding error alone gives about 1e-15.
COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. If no solution was found, every value except ``row_count`` is None."""

    row_count: int
    coefficients: Sequence[float | None]
    intercept: float | None = None
    rmse: float | None = None
    std_errors: Sequence[float] | None = None

    @classmethod
    def of(cls, moments: Moments, any_best: bool = False) -> "LinearFit":
        """Fit a model from moments. A non-unique solution is returned only if ``any_best`` is set."""
        row_count, means, covariances = moments
        result = _Solution(
            *(
                field[0]
                for field in _solve_normal_equations(means[None], covariances[None])
            )
        )
        is_unique = result.unique and moments.deviations.all()
        if not is_unique and not (
            any_best and row_count and np.isfinite(covariances[:-1]).all()
        ):
            return cls(row_count, [None] * (len(means) - 1))
        degrees_of_freedom = row_count - len(means)
        std_errors = None
        if is_unique and degrees_of_freedom > 0:
            variance_factors = np.append(
                1 + means[:-1] @ result.inverse @ means[:-1], result.inverse.diagonal()
            )
            std_errors = (
                result.rmse * np.sqrt(variance_factors / degrees_of_freedom)
            ).tolist()
        return cls(
            row_count,
            result.coefficients.tolist(),
            float(result.intercept),
            float(result.rmse),
            std_errors,
        )

    @property
    def found(self) -> bool:
        return self.intercept is not None

    def prediction(self, feature_cols: Sequence[str]) -> Column:
        """Return the prediction expression, which is null if no solution was found."""
        if not self.found:
            return lit(None).cast("double")
        return linear_predictor(feature_cols, self.coefficients, self.intercept)

    def rmse_on(self, moments: Moments) -> float | None:
        """Compute the RMSE on another dataset from its moments, without rescanning it."""
        if not self.found or not moments.row_count:
            return None
        residual_weights = np.append(np.negative(self.coefficients), 1.0)
        bias = residual_weights @ moments.means - self.intercept
        return float(
            np.sqrt(
                max(residual_weights @ moments.covariances @ residual_weights, 0.0)
                + bias**2
            )
        )

    def terms(
        self, feature_names: Sequence[str]
    ) -> list[tuple[str, float | None, float | None]]:
        """Return the name, coefficient and classical standard error of the intercept and each feature."""
        std_errors = self.std_errors or [None] * (len(feature_names) + 1)
        return list(
            zip(
                ["intercept", *feature_names],
                [self.intercept, *self.coefficients],
                std_errors,
                strict=True,
            )
        )


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, any_best: bool = False
) -> LinearFit:
    """Fit OLS with an intercept on a small number of finite numeric columns."""
    return LinearFit.of(
        Moments.from_row(aggregate_moments(df, feature_cols, label_col).first()),
        any_best,
    )


def fit_encoded_least_squares(
    df: DataFrame, encoding: FeatureEncoding, label_col: str
) -> LinearFit:
    """Fit OLS with an intercept on encoded features. Both the dense and sparse solvers reject non-unique solutions."""
    if encoding.is_wide:
        return _fit_sparse(SparseRows.of(df, encoding, label_col))
    partial_moments = Blocks.of(df, encoding, label_col).moments().values()
    return LinearFit.of(Moments.of_parts(partial_moments, encoding.slot_count + 1))


def fit_least_squares_by_group(
    df: DataFrame,
    group_col: str,
    feature_cols: Sequence[str],
    label_col: str,
    min_rows: int,
) -> DataFrame:
    """Fit one model per group, returning ``row_count``, ``intercept``, ``coefficients`` and ``rmse``.

    A feature that is constant within a group gets a coefficient of 0. The model is null for groups with fewer
    than ``min_rows`` rows or with collinear features.
    """

    def solve_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            means = lists_to_matrix(batch["means"])
            result = _solve_normal_equations(
                means, lists_to_matrix(batch["covariances"]).reshape(*means.shape, -1)
            )
            null_mask = ~result.unique | (batch["row_count"].to_numpy() < min_rows)
            yield pa.record_batch(
                {
                    group_col: batch[group_col],
                    "row_count": batch["row_count"],
                    "intercept": pa.array(result.intercept, mask=null_mask),
                    "coefficients": matrix_to_lists(result.coefficients, null_mask),
                    "rmse": pa.array(result.rmse, mask=null_mask),
                }
            )

    key_ddl = df.select(group_col).schema.toDDL()
    schema = f"{key_ddl}, row_count bigint, intercept double, coefficients array<double>, rmse double"
    return aggregate_moments(df, feature_cols, label_col, [group_col]).mapInArrow(
        solve_groups, schema
    )


def _fit_sparse(sparse_rows: SparseRows) -> LinearFit:
    """Fit sparse OLS by eliminating the largest one-hot block, which is diagonal, leaving a small Schur complement."""
    encoding, (row_count, means, stddevs) = sparse_rows.encoding, sparse_rows.summary
    weight_count = encoding.slot_count + 1
    label_mean = means[-1]

    def squared_error_terms(
        _: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        return (labels - label_mean) ** 2, labels - label_mean, np.ones(len(labels))

    total_sum_squares, xty, gram = sparse_rows.sums(
        means[:-1], np.zeros(weight_count), squared_error_terms
    )
    norms = np.sqrt(gram.diagonal())
    if not (norms.all() and stddevs[:-1].all()):
        return LinearFit(row_count, [None] * encoding.slot_count)
    block_idx = np.array(
        max(
            (encoding.spans[name] for name in encoding.categorical), key=len, default=()
        ),
        int,
    )
    other_idx = np.setdiff1d(np.arange(weight_count), block_idx)
    scaled_gram = gram.dense_columns(other_idx) / np.outer(norms, norms[other_idx])
    xty = xty / norms
    schur_complement = (
        scaled_gram[other_idx] - scaled_gram[block_idx].T @ scaled_gram[block_idx]
    )
    if np.linalg.eigvalsh(schur_complement)[0] <= COLLINEARITY_TOLERANCE:
        return LinearFit(row_count, [None] * encoding.slot_count)

    weights = np.zeros(weight_count)
    weights[other_idx] = np.linalg.solve(
        schur_complement, xty[other_idx] - scaled_gram[block_idx].T @ xty[block_idx]
    )
    weights[block_idx] = xty[block_idx] - scaled_gram[block_idx] @ weights[other_idx]
    rmse = np.sqrt(max(total_sum_squares - weights @ xty, 0.0) / row_count)
    weights /= norms
    intercept = (
        weights[-1] + label_mean - weights[weight_count - len(means) : -1] @ means[:-1]
    )
    return LinearFit(row_count, weights[:-1].tolist(), float(intercept), float(rmse))


class _Solution(NamedTuple):
    unique: np.ndarray
    intercept: np.ndarray
    coefficients: np.ndarray
    rmse: np.ndarray
    inverse: np.ndarray


def _solve_normal_equations(means: np.ndarray, covariances: np.ndarray) -> _Solution:
    """Solve a batch of normal equations on the correlation scale, excluding constant features."""
    is_finite = np.isfinite(covariances[:, :-1]).all(axis=(1, 2)) & np.isfinite(
        means
    ).all(axis=1)
    means = np.where(is_finite[:, None], means, 0.0)
    covariances = np.where(is_finite[:, None, None], covariances, 0.0)
    cov_xx = covariances[:, :-1, :-1]
    cov_xy = covariances[:, :-1, -1]

    stddevs = np.sqrt(np.maximum(np.diagonal(cov_xx, axis1=1, axis2=2), 0.0))
    scale = np.divide(1.0, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
    scale_matrix = scale[:, :, None] * scale[:, None, :]
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.where(np.eye(scale.shape[1]), 1.0, cov_xx * scale_matrix)
    )
    above_tolerance = eigenvalues > COLLINEARITY_TOLERANCE
    is_unique = is_finite & above_tolerance.all(axis=1)
    inv_eigenvalues = np.divide(
        1.0, eigenvalues, out=np.zeros_like(eigenvalues), where=above_tolerance
    )
    inverse = (
        (eigenvectors * inv_eigenvalues[:, None, :])
        @ eigenvectors.transpose(0, 2, 1)
        * scale_matrix
    )

    coefficients = np.einsum("gij,gj->gi", inverse, cov_xy)
    intercept = means[:, -1] - (coefficients * means[:, :-1]).sum(axis=1)
    # The label variance can overflow even when the coefficients do not; the RMSE is then infinite.
    label_var = covariances[:, -1, -1]
    explained_var = np.einsum("gi,gi->g", coefficients, cov_xy)
    residual_var = label_var - np.where(np.isfinite(label_var), explained_var, 0.0)
    return _Solution(
        is_unique,
        intercept,
        coefficients,
        np.sqrt(np.maximum(residual_var, 0.0)),
        inverse,
    )
