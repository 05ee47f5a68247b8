"""Training data stored as a DataFrame of NumPy blocks, for algorithms that sum matrices over all rows.

Converting Spark rows to Arrow costs far more than the computation in a pass. Rows are therefore serialised
once, a few thousand per binary value. Once cached in that form, they load into NumPy at memory-copy speed.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fitloom.functions.sql_text import column
from fitloom.operators.encoding import FeatureEncoding
from fitloom.operators.matrices import lists_to_matrix
from fitloom.operators.moments import Moments
from fitloom.settings import MERGE_BYTES

# Target number of values per block, so it stays in the CPU cache while several models process it.
BLOCK_CELLS = 2**16
# Minimum target row count for wide blocks, to amortise the square matrix computed for each block.
MIN_BLOCK_ROWS = 1024

_PICKLED_SCHEMA = "pickled binary"


class Block(NamedTuple):
    """A batch of rows from one segment: a feature matrix with one column per slot, and the labels."""

    segment: int
    features: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class Blocks:
    """Encoded rows serialised in ``packed``. One-hot slots are only expanded inside a task, one block at a time."""

    packed: DataFrame
    slot_count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        encoding: FeatureEncoding,
        label_col: str,
        segment_col: str | None = None,
    ) -> "Blocks":
        """Pack rows into blocks. Values must be finite. ``segment_col`` holds low-cardinality integers, such as fold ids."""
        compact_df = encoding.with_compact_form(df, "_hot_slots", "_numbers").select(
            (lit(0) if segment_col is None else column(segment_col)).alias("segment"),
            column(label_col).cast("double").alias("label"),
            col("_hot_slots").alias("hot_slots"),
            col("_numbers").alias("numbers"),
        )
        block_rows = max(BLOCK_CELLS // (encoding.slot_count + 1), MIN_BLOCK_ROWS)
        return cls(
            compact_df.mapInArrow(
                lambda batches: _pack_blocks(batches, block_rows), _PICKLED_SCHEMA
            ),
            encoding.slot_count,
        )

    def map(
        self, func: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each partition's blocks and return its output as a DataFrame."""
        slot_count = self.slot_count
        return self.packed.mapInArrow(
            lambda batches: func(
                _unpack_block(*parts, slot_count)
                for parts in _unpickle_batches(batches)
            ),
            schema,
        )

    def sum(
        self, map_func: Callable[[Block], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum the fixed-shape arrays that ``map_func`` returns for each block."""
        return self._reduce(map_func, np.add, np.zeros(shape), math.prod(shape))

    def moments(self) -> dict[int, Moments]:
        """Compute the moments of each non-empty segment."""

        # Pass plain tuples between tasks, since executors may not have this package installed.
        def compute_moments(block: Block) -> dict[int, tuple]:
            return {
                block.segment: tuple(
                    Moments.of_matrix(np.vstack([block.features.T, block.labels]).T)
                )
            }

        def merge_moments(
            left: dict[int, tuple], right: dict[int, tuple]
        ) -> dict[int, tuple]:
            common_keys = left.keys() & right.keys()
            return (
                left
                | right
                | {
                    key: tuple(Moments(*left[key]).merge(Moments(*right[key])))
                    for key in common_keys
                }
            )

        by_segment = self._reduce(
            compute_moments, merge_moments, {}, (self.slot_count + 2) ** 2
        )
        return {segment: Moments(*parts) for segment, parts in by_segment.items()}

    @cached_property
    def _task_count(self) -> int:
        return self.packed.rdd.getNumPartitions()

    def _reduce[Total](
        self,
        map_func: Callable[[Block], Total],
        merge_func: Callable[[Total, Total], Total],
        zero: Total,
        cell_count: int,
    ) -> Total:
        """Tree-reduce the per-block results, bounding the number of bytes that each node receives."""

        def merge_partials(partials: Iterator[Total]) -> Iterator[pa.RecordBatch]:
            yield _pickle_to_batch(reduce(merge_func, partials, zero))

        partials_df = self.map(
            lambda blocks: merge_partials(map(map_func, blocks)), _PICKLED_SCHEMA
        )
        partition_count = self._task_count
        fan_in = max(MERGE_BYTES.of(partials_df.sparkSession) // (8 * cell_count), 2)
        while partition_count > fan_in:
            partition_count = math.ceil(partition_count / fan_in)
            partials_df = partials_df.repartition(partition_count).mapInArrow(
                lambda batches: merge_partials(_unpickle_batches(batches)),
                _PICKLED_SCHEMA,
            )
        return reduce(
            merge_func, _unpickle_batches(partials_df.toArrow().to_batches()), zero
        )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        segments = batch["segment"].to_numpy()
        labels = batch["label"].to_numpy()
        hot_slots = lists_to_matrix(batch["hot_slots"])
        numeric_values = lists_to_matrix(batch["numbers"])
        for segment in np.unique(segments).tolist():
            segment_indices = np.flatnonzero(segments == segment)
            for indices in np.array_split(
                segment_indices, math.ceil(len(segment_indices) / block_rows)
            ):
                yield _pickle_to_batch(
                    (
                        segment,
                        labels[indices],
                        hot_slots[indices].T.copy(),
                        numeric_values[indices].T.copy(),
                    )
                )


def _unpack_block(
    segment: int,
    labels: np.ndarray,
    hot_slots: np.ndarray,
    numeric_values: np.ndarray,
    slot_count: int,
) -> Block:
    # Categories without a slot are written to an extra last row, which is then dropped.
    by_slot = np.zeros((slot_count + 1, len(labels)))
    by_slot[hot_slots, np.arange(len(labels))] = 1.0
    by_slot[slot_count - len(numeric_values) : slot_count] = numeric_values
    return Block(segment, by_slot[:-1].T, labels)


def _pickle_to_batch(value: object) -> pa.RecordBatch:
    return pa.record_batch({"pickled": [pickle.dumps(value)]})


def _unpickle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator:
    return (
        pickle.loads(value.as_buffer())
        for batch in batches
        for value in batch["pickled"]
    )
