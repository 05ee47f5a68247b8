"""Edit distance threshold checks, optimized for nearly identical strings."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fitloom.llm.arrays import chunk_ranges, lengths_to_offsets

# Length of the anchor substrings used to align two strings.
_ANCHOR_CHARS = 12

# Pairs of similar length are batched when there are enough of them to amortize numpy's overhead.
_BATCH_PAIRS = 4096
_MIN_PAIRS = 64
# Approximate character limit per batch, counting the longer string of each pair.
_BATCH_CHARS = 2**20
# Number of columns between early termination checks.
_CHECK_INTERVAL = 16
# Number of columns between band shifts when comparing a single pair.
_BAND_COLUMNS = 256
# Batches with more distinct characters than this use a separate encoding for each pair.
_MAX_SHARED_ALPHABET = 1024


def similar_pairs(
    firsts: Sequence[str], seconds: Sequence[str], min_percent: int
) -> np.ndarray:
    """Vectorized ``are_similar``. Tries a narrow band first, since near-duplicates align close to the diagonal."""
    pairs = [
        pair if len(pair[0]) >= len(pair[1]) else pair[::-1]
        for pair in zip(firsts, seconds)
    ]
    long_lens, short_lens = (
        np.array([len(pair[side]) for pair in pairs], np.int64) for side in (0, 1)
    )
    allowed = long_lens * (100 - min_percent) // 100
    length_diffs = long_lens - short_lens
    is_similar = np.zeros(len(pairs), bool)
    order = np.argsort(-short_lens)
    widths = _band_widths(allowed)
    order = order[(length_diffs <= allowed)[order]]
    narrow_indices = order[((widths > 1) & (length_diffs < 64))[order]]
    if len(narrow_indices) >= _MIN_PAIRS:
        # Exclude unusually long pairs, which would become stragglers in their batch.
        narrow_indices = narrow_indices[
            short_lens[narrow_indices] <= 2 * short_lens[narrow_indices[_MIN_PAIRS - 1]]
        ]
        for batch in _iter_batches(narrow_indices, np.ones_like(widths), long_lens):
            is_similar[batch] = _within(
                [pairs[i] for i in batch.tolist()], allowed[batch], 1
            )
    for batch in _iter_batches(order[~is_similar[order]], widths, long_lens):
        batch_pairs = [pairs[i] for i in batch.tolist()]
        if len(batch) < _MIN_PAIRS:
            is_similar[batch] = [
                are_similar(*pair, min_percent) for pair in batch_pairs
            ]
        else:
            is_similar[batch] = _within(
                batch_pairs, allowed[batch], int(widths[batch[0]])
            )
    return is_similar


def are_similar(first: str, second: str, min_percent: int) -> bool:
    """Return whether 1 - Levenshtein distance / max length is at least ``min_percent`` percent. The check is exact."""
    allowed = max(len(first), len(second)) * (100 - min_percent) // 100
    if abs(len(first) - len(second)) > allowed:
        return False
    return (
        _distance_upper_bound(first, second) <= allowed
        or levenshtein(first, second, allowed) <= allowed
    )


def levenshtein(first: str, second: str, limit: float = math.inf) -> int:
    """Compute the edit distance with Myers' bit-parallel algorithm.

    Each column of the dynamic programming (DP) matrix is stored as bit vectors of positive and negative vertical
    deltas (``vp``, ``vn``). ``hp`` and ``hn`` are the horizontal deltas, and ``d0`` marks zero diagonal deltas.

    Values never decrease along the diagonal through the final cell, so a value there that exceeds ``limit`` is
    returned early. Each column covers only the band of rows reachable by an alignment within the limit.
    """
    second, first = sorted((first, second), key=len)
    length_diff = distance = len(first) - len(second)
    radius = int(max(min(limit, len(first)) - length_diff, 0)) // 2 + 1
    char_masks, vp, vn, top, bottom, score_offset = {}, 0, 0, 0, 0, 0
    for start in range(0, len(second), _CHECK_INTERVAL):
        if start % _BAND_COLUMNS == 0:
            shift, new_chars = (
                max(start - radius, 0) - top,
                first[bottom : start + _BAND_COLUMNS + length_diff + radius],
            )
            score_offset += (vp & (1 << shift) - 1).bit_count() - (
                vn & (1 << shift) - 1
            ).bit_count()
            top += shift
            char_masks = defaultdict(
                int,
                {
                    char: shifted
                    for char, mask in char_masks.items()
                    if (shifted := mask >> shift)
                },
            )
            for position, char in enumerate(new_chars, bottom - top):
                char_masks[char] |= 1 << position
            vp = vp >> shift | (1 << len(new_chars)) - 1 << bottom - top
            vn = vn >> shift
            bottom += len(new_chars)
            band_mask = (1 << bottom - top) - 1
        for char in second[start : start + _CHECK_INTERVAL]:
            matches = char_masks[char] | vn
            d0 = (((matches & vp) + vp) ^ vp) | matches
            hp = (vn | band_mask ^ (d0 | vp)) << 1 | 1
            hn = (d0 & vp) << 1
            vp = (hn | band_mask ^ (d0 | hp)) & band_mask
            vn = hp & d0 & band_mask
        column = min(start + _CHECK_INTERVAL, len(second))
        prefix_mask = (1 << column + length_diff - top) - 1
        if (
            distance := score_offset
            + column
            + (vp & prefix_mask).bit_count()
            - (vn & prefix_mask).bit_count()
        ) > limit:
            break
    return distance


def _band_widths(allowed: np.ndarray) -> np.ndarray:
    """Return each distance's band width in 64-bit words, rounded up to 1, 2, 3, 4, 6, 8, 12, ... to fill batches."""
    min_words = allowed // 64 + 1
    step = 1 << np.maximum(np.frexp(min_words)[1] - 2, 0)
    return -(-min_words // step) * step


def _iter_batches(
    order: np.ndarray, widths: np.ndarray, long_lens: np.ndarray
) -> Iterator[np.ndarray]:
    for width in np.unique(widths[order]):
        indices = order[widths[order] == width]
        offsets = lengths_to_offsets(
            np.maximum(long_lens[indices], _BATCH_CHARS // _BATCH_PAIRS)
        )
        batch_chars = math.ceil(offsets[-1] / math.ceil(offsets[-1] / _BATCH_CHARS))
        yield from (
            indices[start:stop] for start, stop in chunk_ranges(offsets, batch_chars)
        )


def _within(
    pairs: list[tuple[str, str]], allowed: np.ndarray, width: int
) -> np.ndarray:
    """Return whether each pair has a banded alignment within the allowed distance.

    ``pairs`` must be sorted by the length of the shorter string, descending. The band spans ``width`` 64-bit words
    and shifts down one row per column (Hyyrö, 2003). It must be wider than the length difference, and the result
    is exact if it is also wider than the allowed distance. A pair is rejected as soon as the value on the final
    cell's diagonal exceeds that distance, and accepted as soon as it can no longer exceed it.
    """
    longer, shorter = zip(*pairs)
    long_lens, short_lens = (
        np.array(list(map(len, side))) for side in (longer, shorter)
    )
    padding = 64 * width + _CHECK_INTERVAL
    char_ids = np.pad(
        _encode_characters("".join((*longer, *shorter)), long_lens, short_lens), padding
    )
    distances = long_lens - short_lens
    windows = sliding_window_view(char_ids, _CHECK_INTERVAL)

    def get_mask_indices(positions: np.ndarray) -> np.ndarray:
        return (
            np.multiply(
                windows[positions[active]].T, len(pairs), dtype=np.intp, order="C"
            )
            + active
        )

    band_offsets = (64 * width - 1 - distances) // 2
    band_starts, short_starts = np.split(
        padding + lengths_to_offsets(np.concatenate([long_lens, short_lens]))[:-1], 2
    )
    all_vn, final_diagonal = (
        _low_bit_masks(band_offsets, width),
        band_offsets + distances,
    )
    all_vp, diagonal_mask = ~all_vn, _low_bit_masks(
        final_diagonal + 1, width
    ) ^ _low_bit_masks(final_diagonal, width)
    active, column, band_starts = np.arange(len(pairs)), 0, band_starts - band_offsets

    # Bitmask of matching band rows per character and pair, stored as a ring buffer: a new row reuses the oldest bit.
    # Where the band extends past the DP matrix it reads adjacent strings, which does not affect in-bounds cells.
    char_masks = np.zeros((width, (int(char_ids.max()) + 1) * len(pairs)), np.uint64)
    for start in range(0, 64 * width, _CHECK_INTERVAL):
        for row, incoming in enumerate(get_mask_indices(band_starts + start), start):
            char_masks[row // 64][incoming] ^= 1 << row % 64
    while len(active):
        outgoing, incoming, lookups = (
            get_mask_indices(pos + column)
            for pos in (band_starts, band_starts + 64 * width, short_starts)
        )
        zero_deltas = np.zeros((width, len(active)), np.uint8)
        word_order = (np.arange(width + 1) + column // 64) % width
        head_word = char_masks[word_order[0]]
        active_counts = np.searchsorted(
            -short_lens[active], -np.arange(column, column + _CHECK_INTERVAL)
        )
        for step, n_active in enumerate(filter(None, active_counts.tolist())):
            masks = char_masks.take(lookups[step, :n_active], axis=1).take(
                word_order, axis=0
            )
            bit = (column + step) % 64
            head_word[outgoing[step, :n_active]] ^= 1 << bit
            head_word[incoming[step, :n_active]] ^= 1 << bit
            vp = all_vp[:, :n_active]
            vn = all_vn[:, :n_active]
            matches = masks[:-1] >> bit | masks[1:] << 64 - bit | vn
            d0 = (_add_with_carry(matches & vp, vp) ^ vp) | matches
            hp, d0_shifted = vn | ~(d0 | vp), d0 >> 1
            d0_shifted[:-1] |= d0[1:] << 63
            vp[:], vn[:] = d0 & vp | ~(d0_shifted | hp), d0_shifted & hp
            zero_deltas[:, :n_active] += d0 & diagonal_mask[:, :n_active] != 0
        distances[active] += np.minimum(
            short_lens[active] - column, _CHECK_INTERVAL
        ) - zero_deltas.sum(axis=0, dtype=np.int64)
        column += _CHECK_INTERVAL
        remaining_edits = allowed[active] - distances[active]
        undecided = np.flatnonzero(
            (remaining_edits >= 0) & (remaining_edits < short_lens[active] - column)
        )
        active, all_vp, all_vn, diagonal_mask = (
            arr.take(undecided, -1) for arr in (active, all_vp, all_vn, diagonal_mask)
        )
    return distances <= allowed


def _encode_characters(
    text: str, long_lens: np.ndarray, short_lens: np.ndarray
) -> np.ndarray:
    """Dictionary-encode characters as small integer IDs that distinguish them within each pair.

    ``text`` is the concatenation of all longer strings followed by all shorter strings.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
    char_ids = np.cumsum(np.bincount(code_points, minlength=1) > 0)
    if char_ids[-1] <= _MAX_SHARED_ALPHABET:
        return char_ids.astype(np.min_scalar_type(char_ids[-1])).take(code_points)
    pair_ids = np.repeat(
        np.tile(np.arange(len(long_lens)), 2), np.concatenate([long_lens, short_lens])
    )
    unique_keys, char_ids = np.unique(pair_ids << 32 | code_points, return_inverse=True)
    return (
        char_ids
        - np.searchsorted(unique_keys, np.arange(len(long_lens)) << 32)[pair_ids]
    )


def _low_bit_masks(counts: np.ndarray, width: int) -> np.ndarray:
    """Return one column of ``width`` 64-bit words per count, with that many low bits set."""
    return (
        1 << np.clip(counts - 64 * np.arange(width)[:, None], 0, 64).view(np.uint64)
    ) - 1


def _add_with_carry(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Add columns of 64-bit words, propagating the carry from each row to the next."""
    total, carry = first + second, False
    for row in range(len(total) - 1):
        carry = (total[row] < second[row]) | carry & (total[row] == second[row])
        total[row + 1] += carry
    return total


def _distance_upper_bound(first: str, second: str) -> int:
    """Bound the edit distance by splitting at shared anchors and counting differing segments as fully replaced."""
    if first == second:
        return 0
    for quarter in (2, 1, 3) if len(first) >= 2 * _ANCHOR_CHARS else ():
        anchor_pos = (len(first) - _ANCHOR_CHARS) * quarter // 4
        search_start = max(
            anchor_pos - abs(len(first) - len(second)) - len(first) // 16, 0
        )
        if (
            match_pos := second.find(
                first[anchor_pos : anchor_pos + _ANCHOR_CHARS], search_start
            )
        ) >= 0:
            prefix_bound = _distance_upper_bound(first[:anchor_pos], second[:match_pos])
            return prefix_bound + _distance_upper_bound(
                first[anchor_pos + _ANCHOR_CHARS :], second[match_pos + _ANCHOR_CHARS :]
            )
    return max(len(first), len(second))
