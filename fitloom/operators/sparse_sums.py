"""Sparse cross-product sums for wide encodings, storing only the slot pairs that co-occur in a row.

The sums match those from dense blocks, so the optimizer takes the same steps at any width. The cost per row is
quadratic in the number of input columns, regardless of how many slots they are encoded into.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit, stddev_samp, when

from fitloom.functions.sql_text import column
from fitloom.operators.encoding import FeatureEncoding
from fitloom.operators.matrices import lists_to_matrix


@dataclass(frozen=True)
class SparseMatrix:
    """A symmetric matrix in coordinate (COO) format, indexed by the feature slots followed by the intercept."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.size)

    def diagonal(self) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * (self.rows == self.columns), self.size
        )

    def dense_columns(self, col_indices: np.ndarray) -> np.ndarray:
        """Return the selected columns as a dense array. ``col_indices`` must be in ascending order."""
        dense = np.zeros((self.size, len(col_indices)))
        mask = np.isin(self.columns, col_indices)
        np.add.at(
            dense,
            (self.rows[mask], np.searchsorted(col_indices, self.columns[mask])),
            self.values[mask],
        )
        return dense


@dataclass(frozen=True)
class SparseRows:
    """Encoded rows in ``compact`` form: ``label``, ``hot_slots`` and finite ``numbers``."""

    compact: DataFrame
    encoding: FeatureEncoding

    @classmethod
    def of(
        cls, df: DataFrame, encoding: FeatureEncoding, label_col: str
    ) -> "SparseRows":
        compact_df = encoding.with_compact_form(df, "_hot_slots", "_numbers")
        selected_df = compact_df.select(
            column(label_col).cast("double"),
            "_hot_slots",
            F.col("_numbers").cast("array<double>"),
        )
        return cls(selected_df.toDF("label", "hot_slots", "numbers"), encoding)

    @cached_property
    def summary(self) -> tuple[int, np.ndarray, np.ndarray]:
        """The row count, means and sample standard deviations of the numeric features followed by the label."""
        cols = [
            *(F.col("numbers")[i] for i in range(len(self.encoding.numeric))),
            F.col("label"),
        ]
        means = (coalesce(avg(col), lit(0.0)) for col in cols)
        stddevs = (
            when(F.min(col) < F.max(col), stddev_samp(col)).otherwise(0.0)
            for col in cols
        )
        row_count, means, stddevs = self.compact.agg(
            count("*"), F.array(*means), F.array(*stddevs)
        ).first()
        return row_count, np.array(means), np.array(stddevs)

    def sums(
        self,
        centre: np.ndarray,
        weights: np.ndarray,
        loss_fn: Callable[[np.ndarray, np.ndarray], tuple],
    ) -> tuple[float, np.ndarray, SparseMatrix]:
        """Compute the loss, gradient and Hessian at ``weights``, subtracting ``centre`` from the numeric features.

        ``loss_fn`` maps linear predictors and labels to the per-row loss and its first and second derivatives.
        """
        slot_count = self.encoding.slot_count
        # Pack all terms into one matrix: an extra row holds the gradient, with the loss in its last entry.
        gradient_row = slot_count + 1

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                hot_slots = lists_to_matrix(batch["hot_slots"])
                numeric_values = lists_to_matrix(batch["numbers"]) - centre
                dense_slots = np.arange(
                    slot_count - numeric_values.shape[1], gradient_row
                )
                slots = np.hstack(
                    [
                        hot_slots,
                        np.broadcast_to(dense_slots, (len(batch), len(dense_slots))),
                    ]
                )
                values = np.hstack(
                    [hot_slots < slot_count, numeric_values, np.ones((len(batch), 1))]
                )
                loss, grad, hess = loss_fn(
                    (weights[slots] * values).sum(axis=1), batch["label"].to_numpy()
                )
                yield _sum_duplicate_entries(
                    gradient_row, np.array([[gradient_row]]), np.array([[loss.sum()]])
                )
                yield _sum_duplicate_entries(
                    gradient_row, slots, grad[:, None] * values
                )
                for i in range(slots.shape[1]):
                    products = (hess * values[:, i])[:, None] * values[:, i:]
                    yield _sum_duplicate_entries(slots[:, [i]], slots[:, i:], products)

        partial_sums_df = self.compact.mapInArrow(
            compute_partial_sums, "first long, second long, value double"
        )
        totals = (
            partial_sums_df.groupBy("first", "second").agg(F.sum("value")).toArrow()
        )
        row_indices, col_indices, values = (
            array.to_numpy() for array in totals.columns
        )
        in_gradient_row = row_indices == gradient_row
        off_diagonal = ~in_gradient_row & (row_indices != col_indices)
        triangles = zip(
            (row_indices, col_indices, values), (col_indices, row_indices, values)
        )
        hessian = SparseMatrix(
            gradient_row,
            *(
                np.append(upper[~in_gradient_row], lower[off_diagonal])
                for upper, lower in triangles
            )
        )
        gradient_and_loss = np.bincount(
            col_indices[in_gradient_row], values[in_gradient_row], gradient_row + 1
        )
        return gradient_and_loss[-1], gradient_and_loss[:-1], hessian


def _sum_duplicate_entries(
    row_indices: np.ndarray | int, col_indices: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    keys, inverse = np.unique((row_indices << 32) + col_indices, return_inverse=True)
    totals = np.bincount(inverse.ravel(), values.ravel())
    return pa.record_batch(
        {"first": keys >> 32, "second": keys & 2**32 - 1, "value": totals}
    )
