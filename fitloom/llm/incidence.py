"""Build rows of the document-shingle incidence matrix and multiply blocks of those rows."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitloom.llm.arrays import (
    sorted_unique_per_list,
    chunk_ranges,
    find_sorted,
    flatten_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from fitloom.llm.word_hashes import GOLDEN_GAMMA, Words, mix64

# Counting one row pair by scatter-add costs about as much as this many cells of a dense matrix product.
_DENSE_SPEEDUP = 256

# Maximum number of row pairs, or cells of a dense operand, to materialize per batch.
_BATCH_CELLS = 2**20


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with their offsets.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words yields one shingle, and a text
    with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    padding = shingle_words - 1
    word_hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    window_hashes = np.zeros(len(word_hashes) - padding, np.uint64)
    for i in range(shingle_words):
        window_hashes = (
            window_hashes * GOLDEN_GAMMA + word_hashes[i : i + len(window_hashes)]
        )
    shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
    shingle_starts = concat_ranges(
        lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
    )
    return sorted_unique_per_list(
        mix64(window_hashes[shingle_starts]).view(np.int64),
        lengths_to_offsets(shingle_counts),
    )


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes for two lists of sets.

    Frequent shingles use dense matrix multiplication; rare shingles use a scatter-add over their row pairs.
    """
    left_index = _InvertedIndex(left)
    right_index = _InvertedIndex(right)
    matches = find_sorted(right_index.keys, left_index.keys)
    left_cols = np.flatnonzero(matches >= 0)
    right_cols = matches[left_cols]
    pair_counts = left_index.counts[left_cols] * right_index.counts[right_cols]
    overlaps = np.zeros((len(left), len(right)), np.int32)

    is_dense = pair_counts * _DENSE_SPEEDUP > overlaps.size
    dense_indices = np.flatnonzero(is_dense)
    sparse_indices = np.flatnonzero(~is_dense)
    batch_size = max(_BATCH_CELLS // max(overlaps.shape), 1)
    for start in range(0, len(dense_indices), batch_size):
        batch = dense_indices[start : start + batch_size]
        overlaps += (
            left_index.matrix(left_cols[batch]).T
            @ right_index.matrix(right_cols[batch])
        ).astype(np.int32)
    for start, stop in chunk_ranges(
        lengths_to_offsets(pair_counts[sparse_indices]), _BATCH_CELLS
    ):
        batch = sparse_indices[start:stop]
        repeated_right_cols = np.repeat(
            right_cols[batch], left_index.counts[left_cols[batch]]
        )
        left_rows = np.repeat(
            left_index.rows_of(left_cols[batch]),
            right_index.counts[repeated_right_cols],
        )
        np.add.at(
            overlaps.reshape(-1),
            left_rows * len(right) + right_index.rows_of(repeated_right_cols),
            np.int32(1),
        )
    return overlaps


class _InvertedIndex:
    """Maps each distinct shingle in a block of the incidence matrix to the rows that contain it."""

    def __init__(self, sets: pa.ListArray) -> None:
        shingles, offsets = flatten_lists(sets)
        order = np.argsort(shingles)
        self._height = len(sets)
        self._rows = parent_indices(offsets)[order]
        self._starts = np.flatnonzero(run_start_mask(shingles[order]))
        self.keys, self.counts = shingles[order[self._starts]], np.diff(
            self._starts, append=len(shingles)
        )

    def rows_of(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[concat_ranges(self._starts[columns], self.counts[columns])]

    def matrix(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(columns), self._height), np.float32)
        matrix[
            np.repeat(np.arange(len(columns)), self.counts[columns]),
            self.rows_of(columns),
        ] = 1
        return matrix
