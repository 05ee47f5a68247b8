"""Character n-gram MinHash sketches and locality-sensitive hashing (LSH) keys for finding near-duplicate lines.

A sketch has 64 one-byte blocks, each derived from the minimum n-gram hash of one half of the line under a random
permutation. The probability that two lines match in a block is roughly the n-gram Jaccard similarity of that half,
regardless of which words were edited. An LSH key combines four blocks, so lines within a small edit distance are
likely to share a key.

Longer lines share more n-grams by chance, so lines are bucketed by length into levels with increasing n-gram sizes.
Two lines are compared at the level of the longer one, and each line has a sketch for every level at which it could
be compared with a similar line.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitloom.llm.arrays import (
    chunk_ranges,
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
)
from fitloom.llm.word_hashes import GOLDEN_GAMMA, mix64

# The n-gram size for each level, and the line length at which each subsequent level starts.
_NGRAM_SIZES = (2, 3, 4, 5, 6, 8)
_LEVEL_THRESHOLDS = (32, 80, 200, 600, 2000)
# Approximate number of n-grams per batch, sized to stay in the CPU cache across all permutations.
_BATCH_NGRAMS = 2**17
# Cache-friendly batch sizes for n-gram hashing and sketch comparison.
_BATCH_HASHES = 2**15
_BATCH_PAIRS = 2**11

_NUM_BLOCKS = 64
_MIN_EQUAL_BLOCKS = 20
_PERMUTATION_MULTIPLIERS = (
    mix64(np.arange(1, _NUM_BLOCKS // 2 + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
        np.uint32
    )
    | 1
)
# Each permutation multiplies the hashes by a constant. These factors advance from one permutation to the next in place.
_PERMUTATION_STEPS = np.uint32(
    [
        curr * pow(prev, -1, 2**32) % 2**32
        for prev, curr in pairwise([1, *_PERMUTATION_MULTIPLIERS.tolist()])
    ]
)

# Each layout partitions the blocks into LSH bands with two blocks from each half. No two blocks share multiple bands.
_BAND_LAYOUTS = [
    sorted(
        {
            tuple(sorted(block ^ mask for mask in (0, mask_a, mask_b, mask_a ^ mask_b)))
            for block in range(_NUM_BLOCKS)
        }
    )
    for mask_a, mask_b in ((1, 2), (5, 8), (17, 32), (21, 42))
]
_KEY_BLOCKS = np.concatenate(_BAND_LAYOUTS)
NUM_LSH_KEYS = len(_KEY_BLOCKS)
# Lookup table from each byte of a block mask to a bitmask of the keys that contain any of the selected blocks.
_KEY_MASK_BYTES = (
    (1 << _KEY_BLOCKS.astype("<u8")).sum(axis=1, keepdims=True).view(np.uint8)
)
_KEYS_BY_BLOCK_MASK = (
    np.packbits(_KEY_MASK_BYTES.T[:, None] & np.arange(256)[:, None], bitorder="little")
    .view("<u8")
    .reshape(-1, 256)
)


def sketch_fields(min_percent: int) -> list[tuple]:
    """Return the numpy structured dtype fields for the output of ``sketch_lines``."""
    sketches_field = (
        "sketches",
        "u1",
        (_max_sketches_per_line(min_percent), _NUM_BLOCKS),
    )
    return [("length", "<i4"), ("level", "<i2"), ("n_sketches", "<i2"), sketches_field]


def sketch_lines(normalized_lines: pa.Array, min_percent: int) -> dict[str, np.ndarray]:
    """Return each line's character count, base level, sketch count and zero-padded sketches from that level up."""
    lengths = pc.utf8_length(normalized_lines).to_numpy().astype(np.int64)
    base_levels, counts = _levels(lengths, min_percent)
    sketches = np.zeros(
        (len(lengths), _max_sketches_per_line(min_percent), _NUM_BLOCKS), np.uint8
    )
    for level, ngram_size in enumerate(_NGRAM_SIZES):
        if len(
            rows := np.flatnonzero(
                (base_levels <= level) & (level < base_levels + counts)
            )
        ):
            sketches[rows, level - base_levels[rows]] = _sketches(
                normalized_lines.take(rows), lengths[rows], ngram_size
            )
    return {
        "length": lengths,
        "level": base_levels,
        "n_sketches": counts,
        "sketches": sketches,
    }


class Sketches:
    """Row-indexed access to the sketches in a structured array with the ``sketch_fields`` schema.

    Sketches can also be passed as a flat ``unpadded`` array, in which case ``records`` only needs the other fields.
    """

    def __init__(self, records: np.ndarray, unpadded: np.ndarray | None = None) -> None:
        self.counts = records["n_sketches"].copy()
        self._levels = records["level"].copy()
        if unpadded is None:
            blocks = records["sketches"]
            self._starts = np.arange(len(records)) * records["sketches"].shape[1]
        else:
            blocks = unpadded
            self._starts = lengths_to_offsets(self.counts)[:-1]
        self._blocks = np.ascontiguousarray(blocks).reshape(-1, _NUM_BLOCKS)

    def unpadded(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the first ``counts`` sketches of each row as a flat array."""
        return self._blocks.take(
            concat_ranges(self._starts[rows], counts), axis=0
        ).view(f"V{_NUM_BLOCKS}")[:, 0]

    def keys(
        self, rows: np.ndarray, sketch_index: int, key_indices: np.ndarray
    ) -> np.ndarray:
        """Return the requested LSH keys for one sketch per row. Each key packs the level, key index and blocks."""
        sketches = self._blocks.take(self._starts[rows] + sketch_index, axis=0)
        blocks = sketches.take(_KEY_BLOCKS[key_indices].ravel(), axis=1)
        return _pack_lsh_keys(
            self._levels[rows, None] + sketch_index, key_indices, blocks.view("<u4")
        )

    def own_keys(
        self, rows: np.ndarray, sketch_indices: np.ndarray, key_indices: np.ndarray
    ) -> np.ndarray:
        """Like ``keys``, but with a separate sketch index and key index for each row."""
        positions = _KEY_BLOCKS.take(key_indices, axis=0).ravel()
        positions += np.repeat(
            (self._starts[rows] + sketch_indices) * _NUM_BLOCKS, _KEY_BLOCKS.shape[1]
        )
        return _pack_lsh_keys(
            self._levels[rows] + sketch_indices,
            key_indices,
            self._blocks.take(positions).view("<u4"),
        )

    def facing(self, rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
        """Return the index of the sketch used to compare each row with its counterpart in ``other_rows``."""
        return np.maximum(self._levels[other_rows] - self._levels[rows], 0)

    def differing(self, left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        """Return a bitmask of mismatched blocks for each pair of rows. Paired lines must have similar lengths."""
        level_diffs = self._levels[right_rows] - self._levels[left_rows]
        left_idx = self._starts[left_rows] + np.maximum(level_diffs, 0)
        right_idx = self._starts[right_rows] - np.minimum(level_diffs, 0)
        mismatch_masks = np.empty(len(left_rows), np.uint64)
        for start in range(0, len(mismatch_masks), _BATCH_PAIRS):
            batch = slice(start, start + _BATCH_PAIRS)
            mismatches = self._blocks.take(
                left_idx[batch], axis=0
            ) != self._blocks.take(right_idx[batch], axis=0)
            mismatch_masks[batch] = np.packbits(mismatches, bitorder="little").view(
                "<u8"
            )
        return mismatch_masks


def is_candidate_pair(mismatch_masks: np.ndarray) -> np.ndarray:
    """Return whether each pair of sketches matches in more blocks than expected for unrelated lines."""
    return np.bitwise_count(mismatch_masks) <= _NUM_BLOCKS - _MIN_EQUAL_BLOCKS


def first_shared_key(mismatch_masks: np.ndarray) -> np.ndarray:
    """Return the index of the first LSH key shared by each pair of sketches, or -1 if there is none."""
    mismatched_keys = np.zeros(len(mismatch_masks), np.uint64)
    for key_lookup, mask_bytes in zip(
        _KEYS_BY_BLOCK_MASK,
        mismatch_masks.view(np.uint8).reshape(-1, len(_KEYS_BY_BLOCK_MASK)).T,
    ):
        mismatched_keys |= key_lookup.take(mask_bytes)
    first_match = np.bitwise_count(mismatched_keys & ~(mismatched_keys + 1)).astype(
        np.int64
    )
    return np.where(first_match < NUM_LSH_KEYS, first_match, -1)


def _pack_lsh_keys(
    levels: np.ndarray, key_indices: np.ndarray, blocks: np.ndarray
) -> np.ndarray:
    return (levels * NUM_LSH_KEYS + key_indices << 32 | blocks).view(np.uint64)


def _levels(lengths: np.ndarray, min_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each length's base level and the number of levels at which it could be compared with a similar line."""
    base_levels = np.searchsorted(_LEVEL_THRESHOLDS, lengths, "right")
    return (
        base_levels,
        np.searchsorted(
            np.multiply(_LEVEL_THRESHOLDS, min_percent), 100 * lengths, "right"
        )
        - base_levels
        + 1,
    )


def _max_sketches_per_line(min_percent: int) -> int:
    return int(
        _levels(np.subtract(_LEVEL_THRESHOLDS, 1), min_percent)[1].max(initial=1)
    )


def _sketches(texts: pa.Array, lengths: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a MinHash sketch for each text.

    Texts are padded with spaces so that boundary characters get equal weight and no n-gram spans two texts.
    """
    padding = " " * (ngram_size - 1)
    data, byte_offsets = flatten_strings(pc.binary_replace_slice(texts, 0, 0, padding))
    char_offsets = lengths_to_offsets(lengths + len(padding))
    half_starts = np.column_stack(
        [char_offsets[:-1], (char_offsets[:-1] + char_offsets[1:]) // 2]
    ).ravel()
    min_hashes = np.empty((len(_PERMUTATION_MULTIPLIERS), len(half_starts)), np.uint32)
    for start, stop in chunk_ranges(char_offsets, _BATCH_NGRAMS):
        hashes = _hash_ngrams(
            str(data[byte_offsets[start] : byte_offsets[stop]], "utf-8") + padding,
            ngram_size,
        )
        local_starts = half_starts[2 * start : 2 * stop] - char_offsets[start]
        for factor, batch_minima in zip(
            _PERMUTATION_STEPS, min_hashes[:, 2 * start : 2 * stop]
        ):
            np.minimum.reduceat(
                np.multiply(hashes, factor, out=hashes), local_starts, out=batch_minima
            )
    signatures = (
        min_hashes.reshape(len(_PERMUTATION_MULTIPLIERS), -1, 2)
        .transpose(1, 0, 2)
        .reshape(-1, _NUM_BLOCKS)
    )
    return mix64(signatures.astype(np.uint64)).astype(np.uint8)


def _hash_ngrams(text: str, ngram_size: int) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    hashes = np.empty(len(text) - ngram_size + 1, np.uint32)
    for start in range(0, len(hashes), _BATCH_HASHES):
        char_hashes = (
            code_points[start : start + _BATCH_HASHES + ngram_size - 1] * GOLDEN_GAMMA
        )
        hashes[start : start + _BATCH_HASHES] = mix64(
            _polynomial_hashes(char_hashes, ngram_size)
        )
    return hashes


def _polynomial_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute each sliding window's polynomial hash in base ``GOLDEN_GAMMA`` by combining shorter windows."""
    if window_size == 1:
        return values
    suffix_size = 1 if window_size % 2 else window_size // 2
    prefix_hashes = _polynomial_hashes(values, window_size - suffix_size)
    hashes = prefix_hashes[:-suffix_size] * np.uint64(
        pow(int(GOLDEN_GAMMA), suffix_size, 2**64)
    )
    hashes += (values if window_size % 2 else prefix_hashes)[
        window_size - suffix_size :
    ]
    return hashes
