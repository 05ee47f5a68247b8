"""Moving between Arrow batches and numpy inside tasks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def columns_to_matrix(
    batch: pa.RecordBatch | pa.Table, names: Sequence[str]
) -> np.ndarray:
    """Number columns side by side, as doubles."""
    return np.array([np.asarray(batch[name]) for name in names], dtype=np.float64).T


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """A non-empty column of equally long lists, one matrix row each. Null elements become NaN."""
    return np.array(lists.flatten().to_numpy(zero_copy_only=False)).reshape(
        len(lists), -1
    )


def matrix_to_lists(matrix: np.ndarray, null: np.ndarray | None = None) -> pa.Array:
    """One list per matrix row, or null where ``null`` is set."""
    offsets = pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1])
    return pa.ListArray.from_arrays(
        offsets, matrix.ravel(), mask=None if null is None else pa.array(null)
    )


def find_group_starts(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    """Where each run of rows that are equal in the columns ``names`` begins. A null equals nothing."""
    changes = np.zeros(len(batch) - 1, dtype=bool)
    for name in names:
        changes |= (
            pc.not_equal(batch[name][1:], batch[name][:-1])
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
    return np.flatnonzero(np.append(True, changes))


def align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches anew so that no run is split between two of them. The runs must be of bounded size."""
    pending = []
    for batch in filter(len, batches):
        last_start = find_group_starts(batch, names)[-1]
        if last_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_start)])
            pending = []
        elif pending and any(pending[-1][name][0] != batch[name][0] for name in names):
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch.slice(last_start))
    if pending:
        yield pa.concat_batches(pending)
