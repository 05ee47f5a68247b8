"""SimHash text signatures: each bit is a weighted majority vote over that bit of the text's word hashes."""

import numpy as np
import pyarrow as pa

from fitloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from fitloom.llm.word_hashes import GOLDEN_GAMMA, Words, mix64

# Words are weighted by byte length, capped at this value, so that short function words have little influence.
_MAX_WEIGHT = 7
# Votes are summed in parallel in the eight byte lanes of a uint64. This many words cannot overflow a lane.
_MAX_WORDS_PER_SUM = 255 // _MAX_WEIGHT
_BYTE_LANES = np.uint64(0x0101010101010101)


def simhash(texts: pa.Array, signature_bytes: int) -> np.ndarray:
    """Return one row of signature bytes per text. Repeated words count once; a text without words gets all zeros."""
    hashes, weights, offsets = _distinct_word_hashes(texts)
    nonempty = np.flatnonzero(np.diff(offsets))
    chunk_counts = -(-np.diff(offsets)[nonempty] // _MAX_WORDS_PER_SUM)
    chunk_starts = np.repeat(
        offsets[nonempty], chunk_counts
    ) + _MAX_WORDS_PER_SUM * concat_ranges(np.zeros_like(nonempty), chunk_counts)

    votes = np.empty((len(chunk_starts), signature_bytes), np.uint64)
    lanes = np.empty_like(hashes)
    for byte in range(signature_bytes):
        if byte % 8 == 0:
            hashes = mix64(hashes + GOLDEN_GAMMA)
        np.right_shift(hashes, byte % 8, out=lanes)
        lanes &= _BYTE_LANES
        lanes *= weights
        votes[:, byte] = np.add.reduceat(lanes, chunk_starts)

    # Most texts have few chunks, so loop over the chunk index and vectorize the sum across texts.
    first_chunks = lengths_to_offsets(chunk_counts)[:-1]
    chunk_votes = votes.view(np.uint8)
    total_votes = chunk_votes[first_chunks].astype(np.uint32)
    for chunk in range(1, chunk_counts.max(initial=0)):
        remaining = np.flatnonzero(chunk_counts > chunk)
        total_votes[remaining] += chunk_votes[first_chunks[remaining] + chunk]
    thresholds = (np.add.reduceat(weights, offsets[nonempty]) // 2).astype(np.uint32)
    signatures = np.zeros((len(texts), signature_bytes), np.uint8)
    signatures[nonempty] = np.packbits(total_votes > thresholds[:, None], axis=1)
    return signatures


def _distinct_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate each text's words with a single sort of packed (text index, 32-bit hash, weight) integers."""
    words = Words.of(texts)
    features = (words.hashes() >> 32).view(np.int64) << 3 | np.minimum(
        words.lengths, _MAX_WEIGHT
    )
    packed = np.sort(parent_indices(words.offsets) << 35 | features)
    packed = packed[run_start_mask(packed)]
    features = (packed & 2**35 - 1).view(np.uint64)
    return (
        features,
        features & _MAX_WEIGHT,
        np.searchsorted(packed, np.arange(len(texts) + 1) << 35),
    )
