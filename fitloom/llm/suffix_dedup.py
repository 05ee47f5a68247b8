"""Substring deduplication: remove every byte covered by a long substring that also starts earlier in the corpus.

The suffix index returns candidate segments (the ``stretch`` column): runs of consecutive windows that may have
duplicates. Among identical segments, all but the earliest are removed entirely. Where different segments share a
suffix, such as at the boundaries of a copied passage, their windows are deduplicated individually. Segments and
windows are identified by two 64-bit hashes. Every step aggregates map-side before shuffling, so frequently repeated
passages do not cause skew.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    inline,
    length,
    lit,
    min_by,
    octet_length,
    percentile_approx,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from fitloom.folders import new_output_path
from fitloom.functions.evaluation import bind
from fitloom.llm.arrays import find_sorted, flatten_lists, to_list_array, parent_indices
from fitloom.llm.documents import (
    document_key,
    select_keyed_texts,
    document_struct,
    text_or_empty,
)
from fitloom.llm.minimizers import FIELD_BITS, prefix_length
from fitloom.llm.ordering import with_prefix_sums
from fitloom.llm.scratch import stored
from fitloom.llm.suffix_index import SuffixIndex
from fitloom.session import get_fixed_partition_count

# The index gets at least one shard per this many bytes of text.
SHARD_TEXT_BYTES = 2**25

# Up to this many distinct segments of a suffix are co-located in one task, so their windows need no shuffle.
LOCAL_VARIANTS = 128

_FIELD_VALUES = 2**FIELD_BITS


def build_index_in_batches(
    docs: DataFrame, batches: int = 4, min_bytes: int = 100
) -> SuffixIndex:
    """Build a new suffix index, adding documents by id range so that only one batch is shuffled at a time."""
    spark = docs.sparkSession
    quantiles = [i / batches for i in range(batches)]
    bounds, text_bytes = docs.agg(
        percentile_approx("doc_id", quantiles), F.sum(octet_length("text"))
    ).first()
    num_shards = max(
        get_fixed_partition_count(spark), (text_bytes or 0) // SHARD_TEXT_BYTES
    )
    index = SuffixIndex(
        spark, new_output_path(spark, "suffix-index"), min_bytes, num_shards
    )
    for batch in _split_by_id_range(docs, sorted(set(bounds or []))[1:]):
        index.add(batch)
    return index


def remove_duplicate_substrings(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Remove duplicate substrings from documents that have all been indexed, in any order and with any batching.

    Occurrences are ordered by document id, then by offset within the document. Substrings may overlap, never cross
    document boundaries, and are matched against the original texts.

    Returns for every row ``document`` (the input row), ``n_bytes``, the maximal removed ``spans`` (``start`` and
    ``end`` in UTF-8 bytes) and the ``kept`` bytes, which may be cut in the middle of a character. Nothing is removed
    from null, empty or short texts. Rows with the same id and text count as one document and get the same result.
    """
    spans = stored(
        _find_duplicate_spans(select_keyed_texts(docs).drop("doc_id"), index),
        "repeated-spans",
    )
    joined = docs.select(document_struct(), document_key().alias("doc")).join(
        spans, "doc", "left"
    )
    text_bytes = text_or_empty("document.text").cast("binary")
    doc_spans = coalesce("spans", array())
    return joined.select(
        "document",
        octet_length(text_or_empty("document.text")).cast("long").alias("n_bytes"),
        doc_spans.alias("spans"),
        bind(text_bytes, lambda data: _remove_spans(data, doc_spans)).alias("kept"),
    )


def _split_by_id_range(docs: DataFrame, bounds: list[int]) -> Iterator[DataFrame]:
    doc_id = col("doc_id")
    for low, high in pairwise([None, *bounds, None]):
        lower_filter = lit(True) if low is None else doc_id >= low
        yield docs.filter(
            lower_filter | doc_id.isNull()
            if high is None
            else lower_filter & (doc_id < high)
        )


def _find_duplicate_spans(texts: DataFrame, index: SuffixIndex) -> DataFrame:
    """Return the duplicate ``spans`` of each ``doc`` that has a match in the index."""
    # Adding the document's corpus offset makes positions global, so occurrences can be ordered by a single integer.
    sizes = texts.select("doc", octet_length("text").alias("size")).distinct()
    doc_offsets = with_prefix_sums(
        sizes, [col("doc.id"), col("doc.hash")], offset=col("size")
    )
    matches = _collect_by_document(index.matches(), stretches=collect_set("stretch"))
    candidates = doc_offsets.select(
        "doc", col("doc.hash").alias("doc_hash"), "offset"
    ).join(matches, "doc_hash")
    candidates = stored(
        candidates.withColumn("stretches", sort_array("stretches")), "matched-documents"
    )

    min_bytes = index.min_bytes
    first_masks = _first_occurrence_masks(texts, candidates, min_bytes)
    first_masks = _collect_by_document(
        first_masks, fresh=flatten(collect_list(array("stretch", "mask")))
    )

    @arrow_udf("array<struct<start: int, end: int>>")
    def merge_spans_udf(segments: pa.Array, masks: pa.Array) -> pa.Array:
        return _merge_spans(segments, masks, min_bytes)

    with_masks = candidates.join(first_masks, "doc_hash", "left")
    return with_masks.select(
        "doc", merge_spans_udf("stretches", coalesce("fresh", array())).alias("spans")
    )


def _first_occurrence_masks(
    texts: DataFrame, candidates: DataFrame, min_bytes: int
) -> DataFrame:
    """Return ``doc_hash``, ``stretch`` and a ``mask`` with a bit set for each window that is a first occurrence."""
    segment = col("stretch")
    position = col("position")
    count = col("count")

    def hash_segment(data: Column, packed: Column) -> Column:
        minimizer_start = (
            _segment_start(packed) + shiftright(packed, FIELD_BITS) % _FIELD_VALUES
        )
        prefix = substr(
            data, minimizer_start.cast("int") + 1, lit(prefix_length(min_bytes))
        )
        content_hash = xxhash64(_segment_bytes(data, packed, min_bytes))
        return struct(
            packed.alias("stretch"),
            xxhash64(prefix).alias("suffix"),
            content_hash.alias("content"),
        )

    hashed = _read_segments(texts, candidates, hash_segment).withColumn(
        "position", col("offset") + _segment_start(segment)
    )
    earliest = (
        min_by(name, position).alias(name)
        for name in ("position", "doc_hash", "stretch")
    )
    variants = stored(
        hashed.groupBy("suffix", "content").agg(*earliest).drop("content"),
        "distinct-stretches",
    )
    shared_suffixes = stored(
        variants.groupBy("suffix").count().filter(count > 1), "contested-suffixes"
    )
    variants = variants.join(shared_suffixes, "suffix", "left")

    def with_bytes(data: Column, variant: Column) -> Column:
        return variant.withField(
            "bytes", _segment_bytes(data, variant["stretch"], min_bytes)
        )

    variant_list = collect_list(struct("suffix", segment, position, count))
    doc_variants = _collect_by_document(
        variants.filter(count > 1), stretches=variant_list
    )
    variant_bytes = _read_segments(
        texts,
        candidates.select("doc", "doc_hash").join(doc_variants, "doc_hash"),
        with_bytes,
    )
    variant_bytes = stored(variant_bytes.drop("doc_hash"), "rival-stretches")
    local_masks = _find_earliest_windows(
        variant_bytes.filter(count <= LOCAL_VARIANTS).repartition("suffix"), min_bytes
    )
    masks = local_masks.union(
        _find_earliest_windows(variant_bytes.filter(count > LOCAL_VARIANTS), min_bytes)
    )
    masks = masks.groupBy(position).agg(bit_or("mask").alias("mask"))

    mask = when(count.isNull(), _bit_mask(segment % _FIELD_VALUES) - 1).otherwise(
        zeroifnull("mask")
    )
    return variants.join(masks, "position", "left").select(
        "doc_hash", segment, mask.alias("mask")
    )


def _find_earliest_windows(segments: DataFrame, min_bytes: int) -> DataFrame:
    """For each distinct window, return its earliest segment's ``position`` and its bit in that segment as ``mask``."""
    offset, first = col("place"), col("first")
    windows = segments.withColumn(
        "place", explode(sequence(lit(0), length("bytes") - min_bytes))
    )
    by_window = windows.groupBy(
        "suffix", xxhash64(substr("bytes", offset + 1, lit(min_bytes)))
    )
    earliest = by_window.agg(
        F.min(shiftleft("position", FIELD_BITS) + offset).alias("first")
    )
    return earliest.select(
        shiftright(first, FIELD_BITS).alias("position"),
        _bit_mask(first % _FIELD_VALUES).alias("mask"),
    )


def _merge_spans(
    segments: pa.ListArray, first_masks: pa.ListArray, min_bytes: int
) -> pa.ListArray:
    """Build each document's spans from its sorted candidate segments and (segment, first-occurrence mask) pairs."""
    (packed, offsets), (pairs, pair_offsets) = flatten_lists(segments), flatten_lists(
        first_masks
    )
    starts = parent_indices(offsets) << 32 | packed >> 2 * FIELD_BITS
    dup_masks = (1 << packed % _FIELD_VALUES) - 1
    dup_masks[
        find_sorted(
            starts,
            parent_indices(pair_offsets // 2) << 32 | pairs[::2] >> 2 * FIELD_BITS,
        )
    ] -= pairs[1::2]
    starts = starts[dup_masks > 0]
    dup_masks = dup_masks[dup_masks > 0]

    # A segment has fewer than min_bytes windows, so its duplicate windows all overlap and form a single span.
    span_starts = starts + np.bitwise_count(dup_masks ^ (dup_masks - 1)) - 1
    span_ends = (
        starts + np.searchsorted(1 << np.arange(63), dup_masks, "right") - 1 + min_bytes
    )
    is_new_span = span_starts > np.append(-1, span_ends[:-1])
    bounds = {
        "start": span_starts[is_new_span].astype(np.int32),
        "end": span_ends[np.roll(is_new_span, -1)].astype(np.int32),
    }
    span_offsets = np.searchsorted(
        span_starts[is_new_span], np.arange(len(offsets)) << 32
    )
    return to_list_array(pa.record_batch(bounds).to_struct_array(), span_offsets)


def _collect_by_document(df: DataFrame, **aggs: Column) -> DataFrame:
    # Repartition first: a task holds only a few rows per document, so map-side aggregation would gain nothing.
    return (
        df.repartition("doc_hash")
        .groupBy("doc_hash")
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
    )


def _read_segments(
    texts: DataFrame, candidates: DataFrame, extract: Callable[[Column, Column], Column]
) -> DataFrame:
    """Explode each candidate's ``stretches`` into rows with the fields that ``extract`` builds from the text bytes."""
    structs = bind(
        col("text").cast("binary"),
        lambda data: transform("stretches", lambda segment: extract(data, segment)),
    )
    return texts.join(candidates, "doc").select(
        *candidates.drop("doc", "stretches").columns, inline(structs)
    )


def _segment_start(segment: Column) -> Column:
    return shiftright(segment, 2 * FIELD_BITS).cast("int")


def _segment_bytes(data: Column, segment: Column, min_bytes: int) -> Column:
    return substr(
        data,
        _segment_start(segment) + 1,
        (segment % _FIELD_VALUES).cast("int") + min_bytes - 1,
    )


def _bit_mask(bit_index: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))


def _remove_spans(data: Column, spans: Column) -> Column:
    # array_join only accepts strings. Casting between binary and string neither validates nor changes the bytes.
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data))
    pieces = zip_with(
        starts,
        ends,
        lambda start, end: substr(data, start + 1, end - start).cast("string"),
    )
    return array_join(pieces, "").cast("binary")
