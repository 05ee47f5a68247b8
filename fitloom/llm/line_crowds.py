"""Similarity edges for lines in hot buckets, computed without materialising their pairs.

Near-duplicates fill dozens of buckets, but those buckets have few leaders. Buckets with the same leader form a cluster,
to which each line is sent once with its text. A cluster is split into tiles, and a task holds two tiles at a time. It
compares texts only while they are in different components, and returns one edge per component merged into another.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fitloom.frames import union_all
from fitloom.llm.components import find_local_roots
from fitloom.llm.edit_distance import similar_pairs
from fitloom.llm.line_buckets import PAIRS_SCHEMA, iter_pair_batches, explode_slots
from fitloom.llm.line_traits import LineDedupSettings, LineFeatures
from fitloom.llm.parcels import binary_to_records
from fitloom.llm.scratch import Store
from fitloom.operators.lookup import fits_broadcast

# Approximate size of a line with its text, relative to its features alone.
_TEXT_WEIGHT = 3
# A pivot tile may hold this many lines, however few probe lines there are.
_MAX_PIVOT_LINES = 256
# Buffer this many candidate pairs, since text comparison is faster in batches.
_MAX_PENDING_PAIRS = 2**15
# When most comparisons fail, multiply the number of pairs checked per component by this factor.
_PROBE_GROWTH_FACTOR = 16


class HotBuckets:
    """Materialised ``LineBuckets.crowd_members`` and each member's ``node``, ``traits`` and normalised ``line``.

    A cluster's pivot lines (``hosts``) are not compared with each other. Its probe lines (``visitors``) are compared
    with the pivots and with each other.
    """

    def __init__(
        self,
        members: DataFrame,
        lines: DataFrame,
        settings: LineDedupSettings,
        tile_lines: int,
        pass_copies: int,
        store: Store,
    ) -> None:
        self._members = members
        self._lines = lines
        self._settings = settings
        self._tile_lines = tile_lines
        self._pass_copies = pass_copies
        self._store = store

    def leader_links(self) -> DataFrame:
        """Return edges ``a`` - ``b`` that connect members of large clusters to the leaders they are similar to.

        This leaves few probe lines to replicate across tiles. Clusters much smaller than a tile do not need this step.
        """
        sizes = self._members.groupBy("leader").agg(
            lit(1).alias("visitors"), (count("*") - 1).alias("hosts")
        )
        members = self._members.withColumn("group", col("node"))
        is_large = col("hosts") >= self._tile_lines // 4
        return self._links(
            members, sizes.filter(is_large), col("node") == col("leader"), once=False
        )

    def remaining_links(self, roots: DataFrame) -> DataFrame:
        """Return the edges that complete the components found so far, given as ``node`` and ``root``.

        The largest component in each cluster provides the pivot lines.
        """
        members = self._members.join(roots, "node", "left").withColumn(
            "group", coalesce("root", "node")
        )
        members = self._store(members.drop("root"), "grouped-members")
        component_sizes = members.groupBy("leader", "group").count()
        largest = F.max(struct("count", "group"))
        sizes = component_sizes.groupBy("leader").agg(
            largest["group"].alias("largest"),
            largest["count"].alias("hosts"),
            (F.sum("count") - largest["count"]).alias("visitors"),
        )
        return self._links(
            members,
            sizes.filter("visitors > 0"),
            col("group") != col("largest"),
            once=True,
        )

    def _links(
        self, members: DataFrame, sizes: DataFrame, is_probe: Column, once: bool
    ) -> DataFrame:
        """Split each cluster into tiles and find edges for each tile pair.

        Probe tiles are numbered first. Pivot tile size follows the probe count, so that clusters with few probe lines
        still spread across tasks.
        """
        settings = self._settings
        num_probes = col("visitors")
        num_pivots = col("hosts")
        num_probe_tiles = col("visiting")
        num_tiles = col("tiles")
        pivot_tile_size = least(
            greatest(num_probes, lit(_MAX_PIVOT_LINES)), lit(self._tile_lines)
        )
        sizes = sizes.withColumn("visiting", ceil(num_probes / self._tile_lines))
        sizes = self._store(
            sizes.withColumn(
                "tiles", num_probe_tiles + ceil(num_pivots / pivot_tile_size)
            ),
            "crowd-sizes",
        )
        num_copies = (
            sizes.agg(
                F.sum(num_probes * num_tiles + num_pivots * num_probe_tiles)
            ).first()[0]
            or 1
        )
        num_passes = math.ceil(_TEXT_WEIGHT * num_copies / self._pass_copies)

        node_hash = xxhash64("node")
        tile = when(is_probe, pmod(node_hash, num_probe_tiles)).otherwise(
            num_probe_tiles + pmod(node_hash, num_tiles - num_probe_tiles)
        )
        other_tile = explode(
            sequence(lit(0), when(is_probe, num_tiles).otherwise(num_probe_tiles) - 1)
        )
        sized_members = members.join(sizes, "leader")
        rows = self._lines.join(
            (
                broadcast(sized_members)
                if fits_broadcast(sized_members)
                else sized_members
            ),
            "node",
        )
        rows = rows.select(
            "leader",
            "group",
            "slots",
            "traits",
            "line",
            tile.alias("tile"),
            other_tile.alias("met"),
        )
        rows = rows.withColumns(
            {"low": least("tile", "met"), "high": greatest("tile", "met")}
        )

        def find_pass_edges(pass_id: int) -> DataFrame:
            pass_df = rows.filter(
                pmod(xxhash64("leader", "low", "high"), num_passes) == pass_id
            )
            tile_pairs = pass_df.groupBy("leader", "low", "high")
            return tile_pairs.applyInArrow(
                lambda tile_pair: find_tile_edges(tile_pair, settings, once),
                PAIRS_SCHEMA,
            )

        return union_all(
            self._store(find_pass_edges(pass_id), "links")
            for pass_id in range(num_passes)
        )


def find_tile_edges(
    tile_pair: pa.Table, settings: LineDedupSettings, once: bool
) -> pa.Table:
    """Return edges between the components in a pair of tiles, ``tile`` and ``met``, which may be the same tile.

    If ``once`` is set, a pair of lines is compared only in the bucket it is assigned to.
    """
    features = LineFeatures(
        binary_to_records(tile_pair["traits"], settings.layout), settings
    )
    texts = tile_pair["line"].to_numpy()
    key_table = features.key_table(*explode_slots(tile_pair["slots"].combine_chunks()))
    component_ids, first_rows, roots = np.unique(
        tile_pair["group"].to_numpy(), return_index=True, return_inverse=True
    )
    tiles = tile_pair["tile"].to_numpy()
    other_tiles = tile_pair["met"].to_numpy()
    order = np.argsort(features.lengths, kind="stable")
    low_rows = order[(tiles <= other_tiles)[order]]
    high_rows = order[(tiles >= other_tiles)[order]]
    # Lines are sorted by length, so each line's length-compatible candidates form a contiguous range.
    min_lengths = -(-features.lengths * settings.min_percent // 100)
    starts = np.searchsorted(features.lengths[low_rows], min_lengths[high_rows])
    stops = np.searchsorted(min_lengths[low_rows], features.lengths[high_rows], "right")
    pending = np.zeros((2, 0), np.intp)
    for left_idx, right_idx in iter_pair_batches(
        starts,
        (np.arange(len(high_rows)) if tiles[0] == other_tiles[0] else stops) - starts,
    ):
        left = high_rows[left_idx]
        right = low_rows[right_idx]
        is_disconnected = roots[left] != roots[right]
        pairs = np.array(features.likely(left[is_disconnected], right[is_disconnected]))
        pending = np.hstack(
            [
                pending,
                (
                    pairs[:, features.meet_first_among(*pairs, key_table)]
                    if once
                    else pairs
                ),
            ]
        )
        if pending.shape[1] >= _MAX_PENDING_PAIRS:
            roots = _union_similar_pairs(roots, pending, texts, settings.min_percent)
            pending = pending[:, :0]
    merged_ids = component_ids[
        _union_similar_pairs(roots, pending, texts, settings.min_percent)[first_rows]
    ]
    return pa.table(
        {
            "a": component_ids[merged_ids != component_ids],
            "b": merged_ids[merged_ids != component_ids],
        }
    )


def _union_similar_pairs(
    roots: np.ndarray, pairs: np.ndarray, texts: np.ndarray, min_percent: int
) -> np.ndarray:
    """Merge the components of similar pairs and return each row's root.

    Pairs are grouped by their smaller component, and only a few per component are checked at first.
    """
    pair_limit = 1
    while pairs.size:
        sizes, (left_roots, right_roots) = np.bincount(roots), roots[pairs]
        smaller_roots = np.where(
            sizes[left_roots] <= sizes[right_roots], left_roots, right_roots
        )
        order = np.argsort(smaller_roots, kind="stable")
        pairs = pairs[:, order]
        smaller_roots = smaller_roots[order]
        selected = (
            np.arange(len(smaller_roots))
            - np.searchsorted(smaller_roots, smaller_roots)
            < pair_limit
        )
        matches = pairs[:, selected][
            :, similar_pairs(*texts[pairs[:, selected]], min_percent)
        ]
        roots = find_local_roots(len(sizes), *roots[matches])[roots]
        pairs = pairs[:, ~selected & (roots[pairs[0]] != roots[pairs[1]])]
        if 2 * matches.shape[1] < selected.sum():
            pair_limit *= _PROBE_GROWTH_FACTOR
    return roots
