"""Per-line features for near-duplicate detection: length, SimHash signature and n-gram sketches."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from fitloom.llm.gram_sketch import (
    NUM_LSH_KEYS,
    Sketches,
    first_shared_key,
    is_candidate_pair,
    sketch_fields,
    sketch_lines,
)
from fitloom.llm.simhash import simhash
from fitloom.llm.word_hashes import sliding_uint64, mix64


@dataclass(frozen=True)
class LineDedupSettings:
    """LSH settings. More blocks raise recall; wider blocks lower it but reduce false positives in large corpora."""

    min_percent: int = 80
    blocks: int = 8
    block_bytes: int = 4
    max_differing_percent: int = 25

    def __post_init__(self) -> None:
        if self.blocks < 1 or not 1 <= self.block_bytes <= 7:
            raise ValueError("a signature has one or more blocks of 1 to 7 bytes")

    @property
    def signature_bytes(self) -> int:
        return self.blocks * self.block_bytes

    @cached_property
    def layout(self) -> np.dtype:
        """Structured dtype of a line's features, with the signature padded to a multiple of 64 bits."""
        return np.dtype(
            [
                ("signature", "u1", (-(-self.signature_bytes // 8) * 8,)),
                *sketch_fields(self.min_percent),
            ]
        )

    @property
    def slots(self) -> int:
        """Maximum number of LSH keys per line: the signature blocks, followed by the keys of each sketch."""
        return self.blocks + NUM_LSH_KEYS * self.layout["sketches"].shape[0]

    def turns(self, num_passes: int) -> np.ndarray:
        """Assign each slot to a pass. A key gets the same pass in every sketch, so no bucket spans passes."""
        slots = np.arange(self.slots)
        return (
            np.where(
                slots < self.blocks,
                slots,
                self.blocks + (slots - self.blocks) % NUM_LSH_KEYS,
            )
            % num_passes
        )


def extract_line_features(
    normalised_lines: pa.Array, settings: LineDedupSettings
) -> np.ndarray:
    """Return one feature record per normalised line."""
    records = np.zeros(len(normalised_lines), settings.layout)
    records["signature"][:, : settings.signature_bytes] = simhash(
        normalised_lines, settings.signature_bytes
    )
    for name, values in sketch_lines(normalised_lines, settings.min_percent).items():
        records[name] = values
    return records


class LineFeatures:
    """Features for a batch of lines, addressed by row index. See ``Sketches`` for the ``unpadded`` format."""

    def __init__(
        self,
        records: np.ndarray,
        settings: LineDedupSettings,
        unpadded: np.ndarray | None = None,
    ) -> None:
        self._settings = settings
        self._sketches = Sketches(records, unpadded)
        self._signatures = records["signature"].copy()
        self.lengths = records["length"].astype(np.int64)
        self._levels = records["level"].astype(np.int64)

    def buckets(
        self, slots: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For the signature and each sketch, yield the rows that have it, its slots and their bucket hashes."""
        sketch_indices, key_indices = np.divmod(
            slots - self._settings.blocks, NUM_LSH_KEYS
        )
        for sketch_index in np.unique(sketch_indices).tolist():
            rows = np.flatnonzero(self._sketches.counts > sketch_index)
            slot_mask = sketch_indices == sketch_index
            if sketch_index < 0:
                keys = self._signature_keys(rows[:, None], slots[slot_mask])
            else:
                keys = self._sketches.keys(rows, sketch_index, key_indices[slot_mask])
            yield rows, slots[slot_mask], mix64(keys)

    def seat_buckets(self, rows: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the bucket hash of each (row, slot) pair, consistent with ``buckets``."""
        sketch_slots = np.maximum(slots - self._settings.blocks, 0)
        sketch_indices = sketch_slots // NUM_LSH_KEYS
        signature_entries = np.flatnonzero(slots < self._settings.blocks)
        keys = self._sketches.own_keys(
            rows, sketch_indices, sketch_slots - NUM_LSH_KEYS * sketch_indices
        )
        keys[signature_entries] = self._signature_keys(
            rows[signature_entries], slots[signature_entries]
        )
        return mix64(keys)

    def seat_sketches(
        self, rows: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sketch count and sketches for each (row, slot) pair, omitting those above the key's sketch."""
        num_blocks = self._settings.blocks
        counts = np.where(
            slots < num_blocks,
            self._sketches.counts[rows],
            (slots - num_blocks) // NUM_LSH_KEYS + 1,
        )
        return counts, self._sketches.unpadded(rows, counts)

    def likely(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter row pairs to candidates similar enough to justify fetching and comparing their texts."""
        settings = self._settings
        lengths = (self.lengths[left], self.lengths[right])
        length_mask = 100 * np.minimum(*lengths) >= settings.min_percent * np.maximum(
            *lengths
        )
        left = left[length_mask]
        right = right[length_mask]
        signature_words = self._signatures.view("<u8")
        hamming_distances = np.zeros(len(left), np.int32)
        for bit_counts in np.bitwise_count(
            signature_words.take(left, axis=0) ^ signature_words.take(right, axis=0)
        ).T:
            hamming_distances += bit_counts
        is_candidate = (
            100 * hamming_distances
            <= settings.max_differing_percent * 8 * settings.signature_bytes
        )
        is_candidate |= is_candidate_pair(self._sketches.differing(left, right))
        return left[is_candidate], right[is_candidate]

    def meet_first(
        self, left: np.ndarray, right: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        """Flag pairs assigned to the left row's slot. Avoids repeats, as near-duplicates share dozens of buckets."""
        key_index = first_shared_key(self._sketches.differing(left, right))
        return (key_index < 0) | (
            slots
            == self._settings.blocks
            + NUM_LSH_KEYS * self._sketches.facing(left, right)
            + key_index
        )

    def key_table(self, rows: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Build a boolean matrix of the rows' slots, with one column per signature block and per (level, key)."""
        table = np.zeros(
            (
                len(self.lengths),
                self._settings.slots + NUM_LSH_KEYS * self._levels.max(),
            ),
            bool,
        )
        table[
            rows,
            np.where(
                slots < self._settings.blocks,
                slots,
                slots + NUM_LSH_KEYS * self._levels[rows],
            ),
        ] = True
        return table

    def meet_first_among(
        self, left: np.ndarray, right: np.ndarray, key_table: np.ndarray
    ) -> np.ndarray:
        """Flag pairs assigned to any bucket in ``key_table``, which must hold at most one bucket per column."""
        key_index = first_shared_key(self._sketches.differing(left, right))
        level = np.maximum(self._levels[left], self._levels[right])
        no_shared_key = key_index < 0
        is_assigned = key_table[
            left, self._settings.blocks + NUM_LSH_KEYS * level + key_index
        ]
        is_assigned[no_shared_key] = (
            key_table[left[no_shared_key]] & key_table[right[no_shared_key]]
        ).any(axis=1)
        return is_assigned

    def _signature_keys(self, rows: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Encode each signature block and its slot as a key, bit-inverted to avoid collisions with sketch keys."""
        block_bytes = self._settings.block_bytes
        windows = sliding_uint64(self._signatures.ravel())
        keys = (
            windows[rows * self._signatures.shape[1] + slots * block_bytes]
            & 2 ** (8 * block_bytes) - 1
        )
        return ~(keys * self._settings.blocks + slots.astype(np.uint64))
