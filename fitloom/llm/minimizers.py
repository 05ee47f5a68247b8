"""Minimizer sampling: select a small subset of a text's suffixes that is enough to find all long matches.

Each window of ``min_bytes`` bytes selects one suffix based only on content (its minimizer), so identical windows
select suffixes with the same prefix. About one suffix in thirty is selected, each by a *segment* of consecutive
windows. A segment is bit-packed into the ``stretch`` field as its start offset, the suffix's offset from that
start, and its window count.
"""

import numpy as np
import pyarrow as pa

from fitloom.llm.arrays import flatten_strings, concat_ranges, run_start_mask
from fitloom.llm.word_hashes import GOLDEN_GAMMA, sliding_uint64

# Maximum number of leading suffixes considered per window, so that a segment's windows fit in a 64-bit mask.
MAX_SEGMENT_WINDOWS = 62
# Bit width of the window count and suffix offset fields in a packed segment.
FIELD_BITS = 6

# Maximum prefix length used as the suffix sort key. Longer matches are verified against the texts.
MAX_PREFIX_BYTES = 32

SUFFIX_DTYPE = np.dtype(
    [("prefix", f"S{MAX_PREFIX_BYTES}"), ("doc_hash", "<i8"), ("stretch", "<i8")]
)


def prefix_length(min_bytes: int) -> int:
    return min(MAX_PREFIX_BYTES, min_bytes // 2)


def select_minimizer_suffixes(
    texts: pa.Array, doc_hashes: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return one ``SUFFIX_DTYPE`` record per segment of the texts."""
    data, offsets = flatten_strings(texts)
    prefix_bytes = prefix_length(min_bytes)
    num_candidates = min(MAX_SEGMENT_WINDOWS, min_bytes - prefix_bytes + 1)

    # Rank each suffix by a hash of its first eight bytes. The low 32 bits hold its position, which breaks ties.
    min_ranks = ((sliding_uint64(data) * GOLDEN_GAMMA) >> 32 << 32).view(
        np.int64
    ) | np.arange(len(data))
    span = 1
    while span < num_candidates:
        stride = min(span, num_candidates - span)
        min_ranks = np.minimum(min_ranks[:-stride], min_ranks[stride:])
        span = span + stride

    window_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - min_bytes + 1, 0)
    )
    run_starts = np.flatnonzero(run_start_mask(min_ranks[window_starts]))
    starts = window_starts[run_starts]
    suffixes = np.zeros(len(run_starts), SUFFIX_DTYPE)
    if len(suffixes):
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        minimizers = min_ranks[starts] & 2**32 - 1
        suffixes["prefix"] = np.ndarray(
            len(data) - prefix_bytes + 1, f"S{prefix_bytes}", data, strides=(1,)
        )[minimizers]
        suffixes["doc_hash"] = doc_hashes[doc_indices]
        packed_offsets = (starts - offsets[doc_indices]) << FIELD_BITS | (
            minimizers - starts
        )
        suffixes["stretch"] = packed_offsets << FIELD_BITS | np.diff(
            run_starts, append=len(window_starts)
        )
    return suffixes
