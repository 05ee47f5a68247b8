"""Vectorised text normalisation and word hashing, without a per-word Python loop."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fitloom.llm.arrays import flatten_strings, is_space, to_string_array

# Words up to this length are hashed in vectorised 8-byte chunks. Longer words are rare and hashed individually.
_SHORT_WORD_BYTES = 32

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * byte_count) - 1 for byte_count in range(9)], np.uint64
)


class Words(NamedTuple):
    """Word spans in ``data`` for a batch of texts. ``offsets`` gives the range of words belonging to each text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        data, text_offsets = flatten_strings(texts)
        in_word = ~is_space(data)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:])
        return cls(
            data, starts, ends - starts + 1, np.searchsorted(starts, text_offsets)
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        windows = sliding_uint64(self.data)
        hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
        pending = slice(None)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            chunk = (
                windows[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = np.flatnonzero(lengths > offset + 8)
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.starts[i] + lengths[i]]
            )
        return hashes


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase each text and keep only its alphanumeric runs, separated by single spaces."""
    data, offsets = flatten_strings(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]+", " ")
    )
    in_word = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    cleaned = np.maximum(data * in_word, ord(" "))[keep_mask]
    return pc.ascii_trim(
        to_string_array(
            cleaned, offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
        ),
        " ",
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window starting at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on all input bits."""
    mixed = values >> 30
    mixed ^= values
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash128(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a 128-bit digest of each item's values, wide enough to make collisions negligible at any corpus size."""
    bounds = offsets.tolist()
    return pa.array(
        [
            xxhash.xxh3_128_digest(values[start:stop])
            for start, stop in pairwise(bounds)
        ],
        pa.binary(),
    )
