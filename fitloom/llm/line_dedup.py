"""Corpus-wide removal of near-duplicate lines.

Lines are normalised to their lower-cased words, and exact duplicates are collapsed. Each distinct line gets a SimHash
that is split into blocks. By the pigeonhole principle, two signatures that differ in fewer bits than there are
blocks match on a whole block. That covers only the closest lines, so each line also gets 64 keys that combine narrow
blocks of its character n-gram sketch. Lines that share a key and have close signatures or sketches are joined by an
edge if their exact edit similarity meets the threshold. The first occurrence in each connected component is kept.

Lines in the same component need no comparison. The first round therefore compares each line only with its first
candidate and with the leaders of its large hot bucket clusters. The second round checks only pairs from different
components. The resulting components are unchanged, and a million variants of one line cost about a million comparisons.
Only pairs from small buckets are materialised as rows; pairs from hot buckets are resolved within tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    replace,
    sequence,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from fitloom.functions.evaluation import bind
from fitloom.llm.arrays import (
    CHUNK_BYTES,
    map_text_column,
    chunk_ranges,
    flatten_strings,
    parent_indices,
)
from fitloom.llm.components import connected_components, contract_edges
from fitloom.llm.documents import (
    document_key,
    select_keyed_texts,
    lines,
    document_struct,
)
from fitloom.llm.edit_distance import similar_pairs
from fitloom.llm.line_buckets import LineBuckets
from fitloom.llm.line_crowds import HotBuckets
from fitloom.llm.line_traits import LineDedupSettings, extract_line_features
from fitloom.llm.parcels import records_to_binary, coalesce_for_cores
from fitloom.llm.scratch import (
    Store,
    join_skewed_aggregate,
    fast_compression,
    stored,
    temporary_tables,
)
from fitloom.llm.word_hashes import hash128, normalise_texts
from fitloom.operators.lookup import fits_broadcast, join_lookup

# Buckets with more lines than this are hot: their pairs are never materialised.
CROWD_LINES = 256
# Larger hot bucket clusters are split into tiles of about this many lines, which are compared in separate tasks.
TILE_LINES = 4096
# Approximate maximum number of text pairs per task, high enough to fill the batches for each text length.
_PAIRS_PER_TASK = 2**17


def deduplicate_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove near-duplicate lines, keeping the first occurrence in the document with the smallest id.

    Returns ``document`` (the input row), the remaining ``text``, ``n_lines`` and ``n_removed`` for every row. Lines
    without a letter or digit are always kept. Null text stays null and has no lines; empty text is one blank line.
    Rows with the same id and text are treated as one document and get the same result.
    """
    texts = select_keyed_texts(docs).drop("doc_id")
    with temporary_tables(docs.sparkSession) as store:
        # Keep only the earliest distinct line in each component, and drop the exact duplicates of every line.
        with fast_compression(docs.sparkSession):
            distinct, duplicates, small_pairs, candidates, hot_buckets = (
                _find_candidates(texts, settings, store)
            )
        location = struct("doc", "line_no")
        roots = _find_component_roots(
            small_pairs, hot_buckets, candidates, settings, store
        )
        members = _join_subset(
            distinct,
            roots.union(roots.select("root", "root").distinct()),
            "node",
            store,
        )
        with_first = join_skewed_aggregate(
            members,
            members.groupBy("root").agg(F.min(location).alias("first")),
            "root",
            store,
        )
        removed = (
            with_first.filter(location != col("first"))
            .select("doc", "line_no")
            .union(duplicates)
        )
        removed = stored(
            removed.groupBy("doc").agg(collect_set("line_no").alias("removed")),
            "removed-lines",
        )

    joined = join_lookup(
        docs.select(document_struct(), document_key().alias("doc")), removed, "doc"
    )
    text = col("document.text")
    removed_indices = col("removed")
    num_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    return joined.select(
        "document",
        when(removed_indices.isNull(), text)
        .otherwise(_remove_lines(text, removed_indices))
        .alias("text"),
        zeroifnull(num_newlines + 1).cast("long").alias("n_lines"),
        zeroifnull(array_size(removed_indices)).cast("long").alias("n_removed"),
    )


def _extract_line_occurrences(
    texts: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    def extract_lines(chunk: pa.RecordBatch) -> pa.RecordBatch:
        split = pc.split_pattern(chunk["text"], "\n")
        normalised = normalise_texts(split.flatten())
        offsets = split.offsets.to_numpy()
        non_empty_indices = np.flatnonzero(pc.binary_length(normalised))
        normalised = normalised.take(non_empty_indices)
        doc_indices = parent_indices(offsets)[non_empty_indices]
        return pa.record_batch(
            {
                "doc": chunk["doc"].take(doc_indices),
                "line_no": (non_empty_indices - offsets[doc_indices]).astype(np.int32),
                "line_key": hash128(*flatten_strings(normalised)),
                "traits": records_to_binary(
                    extract_line_features(normalised, settings),
                    np.arange(len(normalised) + 1),
                ),
            }
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for start, stop in chunk_ranges(
                flatten_strings(batch["text"])[1], CHUNK_BYTES
            ):
                yield extract_lines(batch.slice(start, stop - start))

    valid_df = texts.withColumn("text", make_valid_utf8("text"))
    return valid_df.mapInArrow(
        process_batches,
        "doc struct<id: long, hash: long>, line_no int, line_key binary, traits binary",
    )


def _deduplicate_exact_lines(
    texts: DataFrame, settings: LineDedupSettings, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct line's first location, ``traits`` and ``node`` id, and the locations of exact duplicates."""
    location = struct("doc", "line_no")
    with temporary_tables(texts.sparkSession) as temp_store:
        occurrences = temp_store(
            _extract_line_occurrences(texts, settings), "line-occurrences"
        )
        first_seen = occurrences.groupBy("line_key").agg(
            F.min(location).alias("first"), count("*").alias("count")
        )
        first_seen = temp_store(
            first_seen.filter(col("count") > 1).drop("count"), "repeated-lines"
        )
        joined = occurrences.join(
            broadcast(first_seen) if fits_broadcast(first_seen) else first_seen,
            "line_key",
            "left",
        )
        is_first = col("first").isNull() | (location == col("first"))
        node = monotonically_increasing_id().alias("node")
        distinct = store(
            joined.filter(is_first).select("doc", "line_no", "traits", node),
            "distinct-lines",
        )
        return distinct, store(
            joined.filter(~is_first).select("doc", "line_no"), "repeats"
        )


def _find_candidates(
    texts: DataFrame, settings: LineDedupSettings, store: Store
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, HotBuckets | None]:
    """Return distinct line locations, exact duplicates, small bucket pairs, candidate texts, and any hot buckets.

    A feature table is about half the size of the corpus, so each is dropped as soon as its last consumer finishes.
    """
    with temporary_tables(texts.sparkSession) as bucket_store:
        with temporary_tables(texts.sparkSession) as feature_store:
            features, duplicates = _deduplicate_exact_lines(
                texts, settings, feature_store
            )
            buckets = LineBuckets(
                features, settings, min(CROWD_LINES, TILE_LINES), bucket_store
            )
            if buckets.any_crowded:
                members = store(buckets.crowd_members(), "crowd-members")
                hot_lines = _join_subset(
                    features, members.select("node").distinct(), "node", feature_store
                )
                hot_lines = store(hot_lines, "crowded-traits")
            distinct, duplicates = store(features.drop("traits"), "line-places"), store(
                duplicates, "repeats"
            )
        small_pairs = store(buckets.small_pairs(), "small-pairs")
    nodes = small_pairs.select(explode(array("a", "b")).alias("node"))
    with temporary_tables(texts.sparkSession) as temp_store:
        nodes = (
            nodes.union(hot_lines.select("node")) if buckets.any_crowded else nodes
        ).distinct()
        locations = _join_subset(distinct, nodes, "node", temp_store)
        candidates, hot_buckets = (
            store(_with_plain_text(texts, locations, temp_store), "candidate-lines"),
            None,
        )
        if buckets.any_crowded:
            hot_lines = store(
                _join_subset(
                    candidates, hot_lines.select("node", "traits"), "node", temp_store
                ),
                "crowded-lines",
            )
            hot_buckets = HotBuckets(
                members, hot_lines, settings, TILE_LINES, buckets.pass_copies, store
            )
    return distinct, duplicates, small_pairs, candidates, hot_buckets


def _find_component_roots(
    small_pairs: DataFrame,
    hot_buckets: HotBuckets | None,
    candidates: DataFrame,
    settings: LineDedupSettings,
    store: Store,
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component."""
    first_pairs = store(
        small_pairs.groupBy("a").agg(F.min("b").alias("b")), "first-pairs"
    )
    edges = _verified(first_pairs, candidates, settings, store)
    edges = edges.union(hot_buckets.leader_links()) if hot_buckets else edges
    roots = store(connected_components(contract_edges(edges)), "first-roots")

    remaining = _with_group_id(
        _with_group_id(small_pairs, roots, "a", "of_a"), roots, "b", "of_b"
    ).filter("of_a != of_b")
    remaining = store(
        remaining.select("a", "b").subtract(first_pairs), "remaining-pairs"
    )
    edges = (
        remaining
        if remaining.isEmpty()
        else _verified(remaining, candidates, settings, store)
    )
    if hot_buckets:
        edges = edges.union(hot_buckets.remaining_links(roots))
    return (
        roots
        if edges.isEmpty()
        else connected_components(contract_edges(edges.union(roots)))
    )


def _with_group_id(df: DataFrame, roots: DataFrame, node: str, name: str) -> DataFrame:
    components = roots.toDF(node, name)
    joined = df.join(
        broadcast(components) if fits_broadcast(components) else components,
        node,
        "left",
    )
    return joined.withColumn(name, coalesce(name, node))


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Add ``of_a`` and ``of_b`` to pairs ``a`` - ``b`` from a lookup table with one value per node."""
    for side in "ab":
        pairs = pairs.join(values.toDF(side, f"of_{side}"), side)
    return pairs


def _with_plain_text(texts: DataFrame, wanted: DataFrame, store: Store) -> DataFrame:
    """Return ``node`` and the normalised ``line`` for each line in ``wanted``, read from its source document."""
    by_document = wanted.groupBy("doc").agg(
        collect_list(struct("line_no", "node")).alias("wanted")
    )

    def attach_text(doc_lines: Column) -> Column:
        return transform(
            "wanted", lambda line: line.withField("text", doc_lines[line["line_no"]])
        )

    matched_docs = _join_subset(texts, by_document, "doc", store)
    line_texts = matched_docs.select(
        inline(bind(lines(col("text")), attach_text))
    ).drop("line_no")
    return map_text_column(
        line_texts.dropDuplicates(["node"]),
        lambda chunk: [normalise_texts(chunk)],
        "line string",
    )


def _verified(
    pairs: DataFrame, candidates: DataFrame, settings: LineDedupSettings, store: Store
) -> DataFrame:
    """Filter distinct pairs ``a`` - ``b`` to those whose texts meet the edit similarity threshold."""

    def filter_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_similar = similar_pairs(
                batch["of_a"].to_pylist(),
                batch["of_b"].to_pylist(),
                settings.min_percent,
            )
            yield batch.select(["a", "b"]).filter(pa.array(is_similar))

    text_pairs = coalesce_for_cores(
        _join_pair_values(pairs, candidates), pairs.count() / _PAIRS_PER_TASK
    )
    by_length = text_pairs.sortWithinPartitions(
        octet_length("of_a") + octet_length("of_b")
    )
    return store(by_length.mapInArrow(filter_similar, "a long, b long"), "links")


def _join_subset(
    df: DataFrame, subset_df: DataFrame, key: str, store: Store
) -> DataFrame:
    """Inner join ``df`` with a small subset, broadcasting the subset to avoid a shuffle if its measured size allows."""
    subset_df = store(subset_df, f"chosen-by-{key}")
    return df.join(
        broadcast(subset_df) if fits_broadcast(subset_df) else subset_df, key
    )


def _remove_lines(text: Column, removed_indices: Column) -> Column:
    def join_remaining_lines(doc_lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(doc_lines) - 1), removed_indices
        )
        return array_join(
            transform(remaining_indices, lambda line_no: doc_lines[line_no]), "\n"
        )

    return bind(lines(text), join_remaining_lines)
