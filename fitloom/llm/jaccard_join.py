"""An exact Jaccard self-join on word shingles, as a blocked sparse product of the incidence matrix with itself.

The matrix has one row per distinct shingle set, so exact duplicates add no work. A set of size n needs an overlap of
t * n to reach similarity t, so at most n - ceil(t * n) of its shingles can be unmatched. This enables three filters:

1. Candidate pruning: drop rows with more exclusive shingles (found in no other set) than that bound. This removes
   most of a corpus.
2. Prefix filtering: partition the remaining rows into blocks, co-locating similar rows. Matching rows must share one
   of their rarest shingles, so a row is multiplied only with blocks that contain such a candidate.
3. Verification: within each tile of the product, drop pairs whose overlap is below the minimum for their set sizes.

Sets of equal size that differ only in exclusive shingles, such as documents generated from one template, have the
same overlap with every other row. Only one representative of these *siblings* is multiplied. Tiles have a bounded
size and emit one record per row rather than per pair, so any other large cluster of similar texts is distributed
across many parallel tiles. Shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fitloom.llm.arrays import map_text_column, to_list_array
from fitloom.llm.components import connected_components, find_local_roots
from fitloom.llm.documents import document_key, select_keyed_texts, document_struct
from fitloom.llm.incidence import intersection_sizes, shingle_sets
from fitloom.llm.ordering import with_prefix_sums
from fitloom.llm.scratch import join_skewed_aggregate, stored
from fitloom.llm.word_hashes import hash128
from fitloom.operators.lookup import join_lookup


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for near-duplicate matching. Block sizes affect only speed and memory usage."""

    shingle_words: int = 5
    min_percent: int = 80
    block_rows: int = 1024
    block_shingles: int = 2**19

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.block_rows, self.block_shingles) < 1
        ):
            raise ValueError(
                "the similarity must be from 1 to 100 percent, and all sizes at least 1"
            )

    def spare(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that can be missing from a matching set."""
        return floor(size * (100 - self.min_percent) / 100)


def jaccard_groups(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Match documents that meet the Jaccard similarity threshold and group them into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest ID) and ``n_links`` (the number of
    other matching rows) for every input row. Null, empty and blank texts have no shingles and no matches. Repeated
    rows match each other like any other duplicates. ``component_id`` is null only if all IDs in the component are.
    """
    return _assign_duplicate_groups(docs, settings).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the first row of each group, with all its columns. Rows with the same ID and text are deduplicated."""
    is_canonical = col("stays")
    doc_counts = (
        _assign_duplicate_groups(docs, settings)
        .groupBy("doc", (col("doc") == col("first_doc")).alias("stays"))
        .count()
    )
    duplicates = stored(
        doc_counts.filter(~is_canonical | (col("count") > 1)).drop("count"),
        "duplicate-rows",
    )
    flagged_docs = join_lookup(
        docs.select(document_key().alias("doc"), document_struct()), duplicates, "doc"
    )
    deduplicated = flagged_docs.filter(is_canonical.isNull())
    if not duplicates.filter(is_canonical).isEmpty():
        deduplicated = deduplicated.union(
            flagged_docs.filter(is_canonical).dropDuplicates(["doc"])
        )
    return deduplicated.select("document.*")


def _assign_duplicate_groups(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    texts = select_keyed_texts(docs)
    keyed_docs = stored(_with_set_keys(texts, settings), "shingle-set-keys")
    sets = keyed_docs.groupBy("set_key", "n_shingles").agg(
        F.min(struct("doc", "doc_id")).alias("first"), count("*").alias("copies")
    )
    sets = sets.filter(col("n_shingles") > 0).withColumn(
        "node", monotonically_increasing_id()
    )
    sets = stored(sets, "shingle-sets")

    matrix = stored(_filter_candidate_sets(texts, sets, settings), "incidence-rows")
    match_counts, edges = _links(matrix, settings)

    sets = sets.join(connected_components(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    canonical_docs = sets.groupBy("root").agg(F.min("first").alias("head"))
    sets = join_skewed_aggregate(
        sets.join(match_counts, "node", "left"), canonical_docs, "root"
    ).select("set_key", "head", "copies", "links")
    return keyed_docs.join(sets, "set_key", "left").select(
        "doc_id",
        "doc",
        "n_shingles",
        coalesce("head.doc", "doc").alias("first_doc"),
        coalesce("head.doc_id", "doc_id").alias("component_id"),
        (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
    )


def _with_set_keys(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    def compute_keys_and_sizes(batch: pa.Array) -> list:
        shingles, offsets = shingle_sets(batch, settings.shingle_words)
        return [hash128(shingles, offsets), np.diff(offsets)]

    return map_text_column(
        texts, compute_keys_and_sizes, "set_key binary, n_shingles long"
    )


def _count_exclusive_shingles(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return a lower bound on each set's exclusive shingle count, keyed by the hash of its set key.

    Sampling any range of shingle hashes gives a valid bound. A fraction somewhat above the allowed mismatch rate
    prunes nearly as many rows as the full range would, and any rows it misses are verified by the matrix product.
    """
    sample_fraction = min(1.6 * (100 - settings.min_percent) / 100, 1.0)
    max_hash = round(sample_fraction * (2**32 - 1)) * 2**32 - 2**63

    def sample_shingles(batch: pa.Array) -> list:
        shingles, offsets = shingle_sets(batch, settings.shingle_words)
        indices = np.flatnonzero(shingles <= max_hash)
        return [
            hash128(shingles, offsets),
            to_list_array(shingles[indices], np.searchsorted(indices, offsets)),
        ]

    samples = map_text_column(
        texts.select("text"), sample_shingles, "set_key binary, shingles array<long>"
    )
    postings = samples.withColumn("owner", xxhash64("set_key")).select(
        "owner", explode("shingles").alias("shingle")
    )
    shingle_owners = postings.groupBy("shingle").agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last_owner")
    )
    return (
        shingle_owners.filter(col("owner") == col("last_owner"))
        .groupBy("owner")
        .agg(count("*").alias("private"))
    )


def _filter_candidate_sets(
    texts: DataFrame, sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return ``node``, ``copies`` and ``shingles`` for sets with few enough exclusive shingles to allow a match."""
    sets_with_counts = sets.withColumn("owner", xxhash64("set_key")).join(
        _count_exclusive_shingles(texts, settings), "owner", "left"
    )
    candidates = sets_with_counts.filter(
        zeroifnull("private") <= settings.spare(col("n_shingles"))
    )
    candidates = stored(
        candidates.select("first.doc", "node", "copies"), "linkable-sets"
    )
    candidate_texts = join_lookup(texts, candidates, "doc").filter(
        col("node").isNotNull()
    )
    candidate_texts = candidate_texts.select("node", "copies", "text").dropDuplicates(
        ["node"]
    )
    return map_text_column(
        candidate_texts,
        lambda batch: [to_list_array(*shingle_sets(batch, settings.shingle_words))],
        "shingles array<long>",
    )


def _links(matrix: DataFrame, settings: JaccardSettings) -> tuple[DataFrame, DataFrame]:
    """Return each node's count of matching documents in other sets, and enough edges to connect all matching nodes."""
    prefixes = stored(_select_prefix_shingles(matrix, settings), "rarest-shingles")
    nodes = prefixes.select("node", "copies", "kin").distinct()
    sibling_groups = nodes.groupBy("kin").agg(
        F.min("node").alias("proxy"), F.sum("copies").alias("all_copies")
    )
    sibling_groups = stored(sibling_groups, "sibling-sets")
    tile_matches = stored(
        _multiply(
            matrix, _assign_block_pairs(prefixes, sibling_groups, settings), settings
        ),
        "tile-products",
    )

    cross_group_counts = tile_matches.groupBy(col("node").alias("proxy")).agg(
        F.sum("links").alias("links")
    )
    siblings_match = col("kin.shared") * (
        100 + settings.min_percent
    ) >= 2 * settings.min_percent * col("kin.size")
    within_group_count = when(
        siblings_match, col("all_copies") - col("copies")
    ).otherwise(0)
    matched_nodes = nodes.join(
        sibling_groups.join(cross_group_counts, "proxy", "left"), "kin"
    )
    matched_nodes = matched_nodes.withColumn(
        "links", zeroifnull("links") + within_group_count
    )
    matched_nodes = stored(
        matched_nodes.filter(col("links") > 0).select("node", "proxy", "links"),
        "linked-sets",
    )
    edges = (
        tile_matches.select("node", "local_root")
        .union(matched_nodes.select("node", "proxy"))
        .toDF("a", "b")
    )
    return matched_nodes.drop("proxy"), edges


def _select_prefix_shingles(matrix: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return the shared shingles in each set's rarest-first prefix, with its ``node``, ``copies`` and ``kin``.

    ``kin`` is the grouping key for siblings. It also serves as a sort key that co-locates similar sets, since they
    usually have the same most frequent shingle and the same minimum shared shingle hash.
    """
    size = col("size")
    frequency = col("count")
    shingle = col("shingle")
    sets_with_size = matrix.withColumn("size", F.size("shingles").cast("long"))
    postings = sets_with_size.select(
        "node", "copies", size, explode("shingles").alias("shingle")
    )
    shared_postings = join_skewed_aggregate(
        postings, postings.groupBy(shingle).count().filter(frequency > 1), "shingle"
    )

    # Rank by descending frequency so that exclusive shingles, which would rank last, can be omitted.
    frequency_window = Window.partitionBy("node").orderBy(frequency.desc(), shingle)
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    key_fields = {
        "common": first(shingle),
        "least": F.min(shingle),
        "shared": count("*"),
        "digest": bit_xor(shingle),
    }
    sibling_key = struct(
        *(agg.over(full_window).alias(name) for name, agg in key_fields.items()), size
    )
    ranked = shared_postings.withColumns(
        {"rank": row_number().over(frequency_window), "kin": sibling_key}
    )
    return ranked.filter(col("rank") >= size - settings.spare(size)).select(
        "node", "copies", "kin", shingle
    )


def _assign_block_pairs(
    prefixes: DataFrame, sibling_groups: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return each sibling group's ``node``, ``copies`` and ``block``, with one row per candidate ``partner_block``."""
    row_weight = greatest(
        "kin.size", lit(-(-settings.block_shingles // settings.block_rows))
    )
    blocks = with_prefix_sums(sibling_groups, [col("kin")], ahead=row_weight).select(
        col("proxy").alias("node"),
        col("all_copies").alias("copies"),
        floor(col("ahead") / settings.block_shingles).alias("block"),
    )
    block_prefixes = prefixes.select("node", "shingle").join(blocks, "node")
    shingle_counts = block_prefixes.groupBy(
        "shingle", col("block").alias("partner_block")
    ).count()
    has_candidate = (col("partner_block") != col("block")) | (col("count") > 1)
    return (
        join_skewed_aggregate(block_prefixes, shingle_counts, "shingle")
        .filter(has_candidate)
        .drop("shingle", "count")
        .distinct()
    )


def _multiply(
    matrix: DataFrame, tiles: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the matching document count (``links``) and ``local_root`` of each matched ``node`` in each tile."""
    min_percent = settings.min_percent

    def multiply_tile(tile_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        sets = rows["shingles"].combine_chunks()
        sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
        left, right = (
            np.flatnonzero(rows["block"].to_numpy() == block.as_py())
            for block in tile_key
        )
        min_overlap = -(
            -min_percent * (sizes[left, None] + sizes[right]) // (100 + min_percent)
        )
        is_match = intersection_sizes(sets.take(left), sets.take(right)) >= min_overlap
        src, dst = np.nonzero(
            np.triu(is_match, 1) if tile_key[0] == tile_key[1] else is_match
        )
        src, dst = left[src], right[dst]
        match_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
            dst, copies[src], len(nodes)
        )
        roots = nodes[find_local_roots(len(nodes), src, dst)]
        return pa.table(
            {"node": nodes, "links": match_counts.astype(np.int64), "local_root": roots}
        ).filter(match_counts > 0)

    tile_key_cols = {
        "low": least("block", "partner_block"),
        "high": greatest("block", "partner_block"),
    }
    tile_rows = matrix.drop("copies").join(tiles, "node").withColumns(tile_key_cols)
    return tile_rows.groupBy(*tile_key_cols).applyInArrow(
        multiply_tile, "node long, links long, local_root long"
    )
