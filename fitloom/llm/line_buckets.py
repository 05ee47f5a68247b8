"""Candidate pair generation for lines that share a key and have similar features.

Lines that share a key form a bucket. Most keys belong to a single line, so keys are first shuffled without features. A
line's features are then sent only to buckets that contain another line of compatible length. Pairs are generated within
tasks, and only likely matches are emitted as rows. Every step runs in passes, which bounds the shuffle bytes per line
on disk at any time.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, percentile_approx

from fitloom.frames import union_all
from fitloom.llm.arrays import (
    chunk_ranges,
    flatten_strings,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from fitloom.llm.line_traits import LineDedupSettings, LineFeatures
from fitloom.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    records_to_binary,
    binary_to_records,
    argsort_by_partition,
    gathered,
    coalesce_for_cores,
    pack_by_partition,
)
from fitloom.llm.scratch import Store, temporary_tables

# Keys are shuffled in up to _KEY_PASSES passes, with one pass per _PASS_LINES lines for smaller inputs.
_KEY_PASSES = 4
_PASS_LINES = 100_000
# Maximum number of passes for joining lines to their positions.
_POSITION_PASSES = 3
# Approximate copies of each line's features shuffled per pass, and the fraction used while joined lines are on disk.
_PASS_COPIES = 2
_POSITION_FRACTION = 0.75

# Number of keys, lines with features, and pairs that a task holds in memory at a time.
_KEYS_PER_PARTITION = 2**19
_LINES_PER_PARTITION = 2**15
_BATCH_PAIRS = 2**15
# Approximate maximum number of lines whose keys or features one map task emits, batch by batch.
_LINES_PER_TASK = 2**19

# A position identifies one slot of one line: node * slots + slot.
_POSITION_DTYPE = np.dtype("<i8")
_SLOT_DTYPE = np.dtype("<u2")
_HOT_MEMBER_DTYPE = np.dtype([("seat", _POSITION_DTYPE), ("leader", "<i8")])
PAIRS_SCHEMA = "a long, b long"

# A shuffle key packs three fields into 64 bits: part of the bucket hash, the line's length bin, and the position within
# the line's partition. Bucket or length collisions can only retain extra positions, never drop any.
_LENGTH_BIN_MIN = np.unique(np.geomspace(0.5, 2**16, 1600).astype(np.int64))
_LENGTH_BIN_MAX = np.append(_LENGTH_BIN_MIN[1:] - 1, 2**31)
_LENGTH_BITS = len(_LENGTH_BIN_MIN).bit_length()


class LineBuckets:
    """Multi-line buckets of a materialised table of ``node`` and ``traits``. In every pair, ``a`` is the larger node.

    A bucket with more than ``hot_threshold`` lines is hot, and its smallest node is its leader. ``pass_copies`` is the
    number of feature records that one pass may shuffle. The input table is not read again after construction.
    """

    def __init__(
        self,
        lines: DataFrame,
        settings: LineDedupSettings,
        hot_threshold: int,
        store: Store,
    ) -> None:
        self._lines = lines.select("node", "traits")
        self._settings = settings
        self._store = store
        self._count = lines.count()
        num_passes = min(_num_partitions(self._count, _PASS_LINES), _KEY_PASSES)
        pass_dfs = (
            self._shared_seats(pass_id, num_passes, hot_threshold)
            for pass_id in range(num_passes)
        )
        positions = union_all(store(pass_df, "shared-seats") for pass_df in pass_dfs)
        quantiles = percentile_approx(
            "part",
            np.linspace(
                0, 1, min(num_passes, _POSITION_PASSES), endpoint=False
            ).tolist(),
        )
        stats = (
            positions.groupBy("crowded")
            .agg(F.sum(length("parcel")), quantiles)
            .collect()
        )
        stats = {
            is_hot: (num_bytes, range_starts)
            for is_hot, num_bytes, range_starts in stats
        }
        num_bytes, range_starts = stats.get(False, (0, [0]))
        self._small = positions.filter("NOT crowded")
        self._small_count = num_bytes // _POSITION_DTYPE.itemsize
        self._crowded = positions.filter("crowded")
        self.any_crowded = True in stats
        self.pass_copies = _PASS_COPIES * max(self._count, _PASS_LINES)
        partition_ranges = pairwise(
            sorted(
                {*range_starts, np.iinfo(_POSITION_DTYPE).max // _LINES_PER_PARTITION}
            )
        )
        self._seated = union_all(
            store(self._seated_lines(*bounds), "seated-lines")
            for bounds in partition_ranges
        )

    def small_pairs(self) -> DataFrame:
        """Return all candidate pairs from small buckets, excluding pairs assigned to a hot bucket."""
        num_passes = _num_partitions(
            self._small_count, math.ceil(_POSITION_FRACTION * self.pass_copies)
        )
        return union_all(
            self._store(self._small_pairs(pass_id, num_passes), "likely-pairs")
            for pass_id in range(num_passes)
        )

    def crowd_members(self) -> DataFrame:
        """Return one row per ``node`` and hot bucket ``leader``, with the node's ``slots`` in that leader's buckets."""
        settings = self._settings

        def group_by_leader(partition: pa.Table) -> pa.Table:
            members = binary_to_records(partition["parcel"], _HOT_MEMBER_DTYPE)
            members = members.take(np.lexsort((members["seat"], members["leader"])))
            (nodes, slots), leaders = (
                np.divmod(members["seat"], settings.slots),
                members["leader"],
            )
            starts = np.flatnonzero(run_start_mask(nodes) | run_start_mask(leaders))
            return pa.table(
                {
                    "node": nodes[starts],
                    "leader": leaders[starts],
                    "slots": _pack_slot_lists(slots, starts),
                }
            )

        return self._crowded.groupBy("part").applyInArrow(
            group_by_leader, "node long, leader long, slots binary"
        )

    def _shared_seats(
        self, pass_id: int, num_passes: int, hot_threshold: int
    ) -> DataFrame:
        """Return the positions in multi-line buckets, packed by the partition of their source line."""
        settings = self._settings
        slots = np.flatnonzero(self._settings.turns(num_passes) == pass_id)
        num_partitions = _num_partitions(self._count * len(slots), _KEYS_PER_PARTITION)
        positions_per_partition = _LINES_PER_PARTITION * settings.slots
        position_bits = positions_per_partition.bit_length()

        def emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                records = binary_to_records(batch["traits"], settings.layout)
                source_partitions, local_indices = np.divmod(
                    batch["node"].to_numpy(), _LINES_PER_PARTITION
                )
                order, source_partitions, offsets = argsort_by_partition(
                    source_partitions
                )
                for source_partition, rows in zip(
                    source_partitions, np.split(order, offsets[1:-1])
                ):
                    features = LineFeatures(records.take(rows), settings)
                    base_positions = local_indices[rows] * settings.slots
                    packed = pack_by_partition(
                        *_pack_shuffle_keys(
                            features,
                            slots,
                            base_positions,
                            position_bits,
                            num_partitions,
                        )
                    )
                    yield from packed.append_column(
                        "home", [np.full(len(packed), source_partition)]
                    ).to_batches()

        def filter_shared_positions(partition: pa.Table) -> pa.Table:
            data, offsets = flatten_strings(partition["parcel"].combine_chunks())
            keys = data.view("<u8")
            indices, buckets = _filter_keys_by_length(
                keys >> position_bits, settings.min_percent
            )
            source_partitions = np.repeat(
                partition["home"].to_numpy(), np.diff(offsets) // keys.itemsize
            )[indices]
            positions = source_partitions * positions_per_partition + (
                keys[indices] & 2**position_bits - 1
            ).view(_POSITION_DTYPE)
            starts = np.flatnonzero(run_start_mask(buckets))
            sizes = np.diff(starts, append=len(positions))
            is_hot = np.repeat(sizes > hot_threshold, sizes)
            leaders = np.repeat(
                np.minimum.reduceat(positions, starts) // settings.slots, sizes
            )
            small = np.sort(positions[~is_hot])
            hot = np.rec.fromarrays([positions, leaders], _HOT_MEMBER_DTYPE)[is_hot]
            subsets = (small, small), (hot, hot.seat)
            tables = [
                pack_by_partition(
                    members, member_positions // settings.slots // _LINES_PER_PARTITION
                )
                for members, member_positions in subsets
            ]
            return pa.concat_tables(tables).append_column(
                "crowded", [np.repeat([False, True], list(map(len, tables)))]
            )

        packed_df = self._senders(self._lines).mapInArrow(
            emit_keys, f"{PACKED_RECORDS_SCHEMA}, home long"
        )
        return gathered(packed_df, num_partitions).applyInArrow(
            filter_shared_positions, f"{PACKED_RECORDS_SCHEMA}, crowded boolean"
        )

    def _seated_lines(self, start: int, stop: int) -> DataFrame:
        """Join the lines in small buckets to their ``slots`` once, so that later passes do not repeat the join.

        Only partitions in ``[start, stop)`` are joined, which lets the scan skip the other partitions' files.
        """
        settings = self._settings

        def attach_slots(lines: pa.Table, positions: pa.Table) -> pa.Table:
            nodes, slots = np.divmod(
                np.sort(binary_to_records(positions["parcel"], _POSITION_DTYPE)),
                settings.slots,
            )
            starts = np.flatnonzero(run_start_mask(nodes))
            row_lookup = np.zeros(_LINES_PER_PARTITION, np.intp)
            row_lookup[lines["node"].to_numpy() % _LINES_PER_PARTITION] = np.arange(
                len(lines)
            )
            matched = lines.select(["node", "traits"]).take(
                row_lookup[nodes[starts] % _LINES_PER_PARTITION]
            )
            return matched.append_column("slots", _pack_slot_lists(slots, starts))

        lines = self._lines.filter(
            col("node").between(
                start * _LINES_PER_PARTITION, stop * _LINES_PER_PARTITION - 1
            )
        )
        lines = lines.withColumn(
            "part", expr(f"node DIV {_LINES_PER_PARTITION}")
        ).groupBy("part")
        positions = self._small.filter(col("part").between(start, stop - 1)).groupBy(
            "part"
        )
        return lines.cogroup(positions).applyInArrow(
            attach_slots, "node long, traits binary, slots binary"
        )

    def _small_pairs(self, pass_id: int, num_passes: int) -> DataFrame:
        settings = self._settings
        num_partitions = _num_partitions(
            self._small_count, num_passes * _LINES_PER_PARTITION
        )
        fields = [name for name in settings.layout.names if name != "sketches"]
        member_dtype = np.dtype(
            [
                ("seat", _POSITION_DTYPE),
                *((name, settings.layout[name]) for name in fields),
            ]
        )

        def emit_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                records, (rows, slots) = binary_to_records(
                    batch["traits"], settings.layout
                ), explode_slots(batch["slots"])
                features = LineFeatures(records, settings)
                selected = np.flatnonzero(
                    (settings.turns(num_passes) == pass_id)[slots]
                )
                rows, slots = rows[selected], slots[selected]
                order, partition_ids, offsets = argsort_by_partition(
                    _bucket_partition_ids(
                        features.seat_buckets(rows, slots), num_partitions
                    )
                )
                rows = rows[order]
                slots = slots[order]
                lines = np.empty(len(records), member_dtype)
                lines["seat"] = batch["node"].to_numpy() * settings.slots
                for name in fields:
                    lines[name] = records[name]
                members, (counts, sketches) = lines.take(rows), features.seat_sketches(
                    rows, slots
                )
                members["seat"] += slots
                members["n_sketches"] = counts
                packed = records_to_binary(members, offsets), records_to_binary(
                    sketches, lengths_to_offsets(counts)[offsets]
                )
                yield pa.record_batch(
                    [partition_ids, *packed], names=["part", "parcel", "sketches"]
                )

        def find_candidate_pairs(partition: pa.Table) -> pa.Table:
            members = binary_to_records(partition["parcel"], member_dtype)
            features = LineFeatures(
                members,
                settings,
                binary_to_records(partition["sketches"], np.dtype("u1")),
            )
            nodes, slots = np.divmod(members["seat"], settings.slots)
            buckets = features.seat_buckets(np.arange(len(members)), slots)
            sort_keys = (
                np.unique(buckets, return_inverse=True)[1] << 32 | features.lengths
            )
            order = np.argsort(sort_keys)
            sort_keys = sort_keys[order]
            lengths = features.lengths[order]
            # Buckets are sorted by length, so pair each line with the preceding ones that are long enough to match.
            starts = np.searchsorted(
                sort_keys, sort_keys - lengths + lengths * settings.min_percent // 100
            )
            pair_batches = []
            for left_idx, right_idx in iter_pair_batches(
                starts, np.maximum(np.arange(len(starts)) - starts, 0)
            ):
                left, right = features.likely(order[left_idx], order[right_idx])
                is_first_match = features.meet_first(left, right, slots[left])
                pair_batches.append((left[is_first_match], right[is_first_match]))
            return _build_pair_table(nodes, pair_batches)

        packed_df = self._senders(self._seated).mapInArrow(
            emit_features, f"{PACKED_RECORDS_SCHEMA}, sketches binary"
        )
        return gathered(packed_df, num_partitions).applyInArrow(
            find_candidate_pairs, PAIRS_SCHEMA
        )

    def _senders(self, lines: DataFrame) -> DataFrame:
        return coalesce_for_cores(lines, self._count / _LINES_PER_TASK)


def explode_slots(slot_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and slot of each entry in a packed ``slots`` column."""
    data, offsets = flatten_strings(slot_lists)
    return parent_indices(offsets // _SLOT_DTYPE.itemsize), data.view(
        _SLOT_DTYPE
    ).astype(np.int64)


def iter_pair_batches(
    starts: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches that pair each item's index with every index in its range."""
    for start, stop in chunk_ranges(lengths_to_offsets(counts), _BATCH_PAIRS):
        yield np.repeat(np.arange(start, stop), counts[start:stop]), concat_ranges(
            starts[start:stop], counts[start:stop]
        )


def _num_partitions(total: int, size: int) -> int:
    return max(math.ceil(total / size), 1)


def _pack_slot_lists(slots: np.ndarray, starts: np.ndarray) -> pa.Array:
    return records_to_binary(slots.astype(_SLOT_DTYPE), np.append(starts, len(slots)))


def _bucket_partition_ids(buckets: np.ndarray, num_partitions: int) -> np.ndarray:
    """Partition buckets by their low 32 bits, leaving the high bits to distinguish them within a partition."""
    return (buckets & 2**32 - 1) * num_partitions >> 32


def _pack_shuffle_keys(
    traits: LineFeatures,
    slots: np.ndarray,
    base_positions: np.ndarray,
    position_bits: int,
    num_partitions: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lines' packed shuffle keys for the given slots, and each key's target partition."""
    line_fields = (
        np.searchsorted(_LENGTH_BIN_MAX, traits.lengths) << position_bits
        | base_positions
    )
    keys, partition_ids = [], []
    for rows, bucket_slots, buckets in traits.buckets(slots):
        partition_ids.append(
            _bucket_partition_ids(buckets, num_partitions).astype(
                np.min_scalar_type(num_partitions)
            )
        )
        buckets &= 2**64 - 2 ** (_LENGTH_BITS + position_bits)
        buckets |= (line_fields[rows, None] + bucket_slots).view(np.uint64)
        keys.append(buckets)
    return np.concatenate(keys, axis=None), np.concatenate(partition_ids, axis=None)


def _filter_keys_by_length(
    keys: np.ndarray, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and buckets of keys that share a bucket with a line of compatible length, sorted by bucket.

    ``keys`` must have its position bits removed, and is modified in place.
    """
    # Sorting plain integers is fastest, so store each key's original index in its low bits.
    index_bits = len(keys).bit_length()
    keys <<= index_bits
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    keys = keys.compress(
        _non_singleton_mask(run_start_mask(keys >> index_bits + _LENGTH_BITS))
    ).view(np.int64)
    buckets = keys >> index_bits + _LENGTH_BITS
    length_bins = keys >> index_bits & 2**_LENGTH_BITS - 1
    starts = run_start_mask(buckets)
    starts[1:] |= (
        100 * _LENGTH_BIN_MAX[length_bins[:-1]]
        < min_percent * _LENGTH_BIN_MIN[length_bins[1:]]
    )
    matched = np.flatnonzero(_non_singleton_mask(starts))
    return keys[matched] & 2**index_bits - 1, buckets[matched]


def _non_singleton_mask(starts: np.ndarray) -> np.ndarray:
    return ~(starts & np.append(starts[1:], True))


def _build_pair_table(
    nodes: np.ndarray, pair_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    endpoints = nodes[np.hstack([np.zeros((2, 0), np.intp), *pair_batches])]
    return pa.table({"a": endpoints.max(axis=0), "b": endpoints.min(axis=0)})
