"""Sufficient statistics for least squares: row counts, means and covariances.

Partial moments merge exactly, so Spark can combine them map-side before a shuffle. They are stored as central
moments rather than raw sums, which would suffer catastrophic cancellation for data far from zero.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fitloom.functions.sql_text import quote_name


class Moments(NamedTuple):
    """The row count, means and population covariances of the features and label, with the label last.

    A constant column has a variance of exactly 0.
    """

    row_count: int
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def of_no_rows(cls, column_count: int) -> "Moments":
        return cls(0, np.zeros(column_count), np.zeros((column_count, column_count)))

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> "Moments":
        """Compute the column moments of a matrix with at least one row."""
        shifted = matrix - matrix[0]
        offsets = shifted.mean(axis=0)
        shifted -= offsets
        return cls(len(matrix), matrix[0] + offsets, shifted.T @ shifted / len(matrix))

    @classmethod
    def of_parts(
        cls, partial_moments: Iterable["Moments"], column_count: int
    ) -> "Moments":
        """Merge partial moments into those of the combined dataset."""
        return reduce(cls.merge, partial_moments, cls.of_no_rows(column_count))

    @classmethod
    def from_row(cls, row: Row) -> "Moments":
        """Build moments from an output row of :func:`aggregate_moments`."""
        column_count = len(row.means)
        if not row.row_count:
            return cls.of_no_rows(column_count)
        return cls(
            row.row_count,
            np.array(row.means),
            np.array(row.covariances).reshape(column_count, column_count),
        )

    @property
    def deviations(self) -> np.ndarray:
        """The sample standard deviations of the features."""
        return np.sqrt(
            self.covariances.diagonal()[:-1]
            * self.row_count
            / max(self.row_count - 1, 1)
        )

    def merge(self, other: "Moments") -> "Moments":
        """Return the combined moments of both datasets."""
        if not self.row_count:
            return other
        row_count = self.row_count + other.row_count
        weight = other.row_count / row_count
        delta = other.means - self.means
        pooled = self.covariances + weight * (other.covariances - self.covariances)
        return Moments(
            row_count,
            self.means + weight * delta,
            pooled + weight * (1 - weight) * np.outer(delta, delta),
        )

    def without(self, feature_idx: int) -> "Moments":
        """Return the moments with the given feature dropped."""
        remaining_idx = np.delete(np.arange(len(self.means)), feature_idx)
        return Moments(
            self.row_count,
            self.means[remaining_idx],
            self.covariances[np.ix_(remaining_idx, remaining_idx)],
        )


def aggregate_moments(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``means`` and flattened ``covariances`` per group for a few finite features and a label.

    This is a standard aggregation, so it works on a whole table, millions of groups of any size, or a stream.
    """
    col_exprs = [f"double({quote_name(name)})" for name in (*feature_cols, label_col)]

    def build_covariance_sql(x: str, y: str) -> str:
        # Merging partial means gives a constant column a tiny nonzero variance; comparing min and max is exact.
        is_constant = f"min({x}) = max({x}) OR min({y}) = max({y})"
        return f"if({is_constant}, 0D, covar_pop({x}, {y}))"

    covariance_exprs = [
        build_covariance_sql(*sorted((x, y))) for x in col_exprs for y in col_exprs
    ]
    return df.groupBy(*by).agg(
        count("*").alias("row_count"),
        F.expr(f"array({', '.join(f'avg({expr})' for expr in col_exprs)})").alias(
            "means"
        ),
        F.expr(f"array({', '.join(covariance_exprs)})").alias("covariances"),
    )


def moments_by_fold(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, fold: Column, k: int
) -> list[Moments]:
    """Compute the moments of each of ``k`` folds in a single pass."""
    fold_rows = aggregate_moments(
        df.withColumn("_fold", fold), feature_cols, label_col, ["_fold"]
    ).collect()
    moments = {row["_fold"]: Moments.from_row(row) for row in fold_rows}
    return [
        moments.get(fold_idx, Moments.of_no_rows(len(feature_cols) + 1))
        for fold_idx in range(k)
    ]
