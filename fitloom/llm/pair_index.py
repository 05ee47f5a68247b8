"""Batched byte-pair encoding (BPE) merges, using an inverted index from each pair to its positions."""

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from fitloom.llm.arrays import find_sorted, lengths_to_offsets, run_start_mask

# Marks a position that was merged into its left neighbour. Also serves as the end-of-piece sentinel.
_TOMBSTONE = -1


class MergeRules:
    """BPE merge rules indexed by rank. Each replaces a ``left`` and ``right`` id with a ``merged`` id."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]) -> None:
        self.left, self.right, self.merged = np.array(rules, np.int64).reshape(-1, 3).T
        keys = _pair_keys(self.left, self.right)
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._ranks = np.append(order, -1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair, or -1 if no rule matches."""
        return self._ranks[find_sorted(self._keys, _pair_keys(left, right))]


def apply_merges(
    merges: MergeRules, symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges within each piece and return the token ids and new offsets. Pieces must be non-empty."""
    index = _PairIndex(merges, symbols, offsets)
    while index.active_ranks:
        index.merge_lowest_rank()
    symbols = index.symbols[:-1]
    is_live = symbols != _TOMBSTONE
    return symbols[is_live].astype(np.int32), lengths_to_offsets(is_live)[offsets]


class _PairIndex:
    """One doubly linked list of symbols per piece, plus an index from each rank to its pair's start positions.

    Entries invalidated by a merge are removed lazily, when their rank is popped from the heap.
    """

    def __init__(
        self, merges: MergeRules, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        end = len(symbols)
        self.merges = merges
        self.symbols = np.append(symbols.astype(np.int64), _TOMBSTONE)
        self.next = np.arange(1, end + 2)
        self.previous = np.arange(-1, end)
        self.next[offsets - 1] = self.previous[offsets] = end
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._enter(np.arange(end))

    def merge_lowest_rank(self) -> None:
        rank = heapq.heappop(self.active_ranks)
        left = self.merges.left[rank]
        right = self.merges.right[rank]
        positions = np.concatenate(self.positions.pop(rank))
        positions = positions[
            (self.symbols[positions] == left)
            & (self.symbols[self.next[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = self.next[positions]
        successors = self.next[right_positions]
        self.symbols[right_positions] = _TOMBSTONE
        predecessors = self.previous[positions]
        # Skip predecessors that were just merged away: their merged symbols are already in ``positions``.
        predecessors = predecessors[self.symbols[predecessors] != _TOMBSTONE]
        self.symbols[positions] = self.merges.merged[rank]
        self.next[positions], self.previous[successors] = successors, positions
        self._enter(np.concatenate([predecessors, positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated symbol, keeping every other pair from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self.next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _enter(self, positions: np.ndarray) -> None:
        ranks = self.merges.ranks(
            self.symbols[positions], self.symbols[self.next[positions]]
        )
        order = np.argsort(ranks)[np.count_nonzero(ranks < 0) :]
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(run_start_mask(ranks))
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(ranks)])
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.positions[rank].append(positions[start:stop])


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left << 32) | right
