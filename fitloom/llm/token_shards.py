"""Write a corpus as binary shards of token ids, in ``doc_id`` order, and read them back.

    <folder>/shards/*.planes   written by the tasks, in the format of ``fitloom.llm.plane_file``
    <folder>/manifest          Parquet, one row per shard

Each task attempt writes to unique file names, and a shard only becomes part of the corpus once it is listed in the
manifest, which Spark commits. Orphaned files from a lost executor are therefore never read.
"""

import string
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from fitloom.folders import qualify_path
from fitloom.llm.arrays import (
    chunk_ranges,
    flatten_strings,
    flatten_lists,
    to_list_array,
)
from fitloom.llm.documents import select_keyed_texts
from fitloom.llm.ordering import with_prefix_sums
from fitloom.llm.plane_file import PlaneReader, PlaneWriter
from fitloom.llm.scratch import eager_shuffle_cleanup
from fitloom.llm.word_cache import LOOKUP_BYTES, WordCache, broadcast_encoder
from fitloom.session import get_fixed_partition_count
from fitloom.sources.tables import Location, require_target_absent

MANIFEST_SCHEMA = "part int, shard long, file string, n_documents long, n_tokens long"

# Each tokenizer call receives about this many bytes of words, joined by the separator.
_ENCODE_CALL_BYTES = 2**14
_SEPARATOR = " \x01 "


@dataclass(frozen=True)
class ShardLayout:
    """``plane_bits`` is 8 for byte planes or 1 for bit planes. A shard is closed once it has ``shard_ids`` ids."""

    chunk_ids: int = 2**16
    plane_bits: int = 8
    shard_ids: int = 2**27

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or min(self.chunk_ids, self.shard_ids) < 1:
            raise ValueError(
                "planes have 1 or 8 bits, and chunks and shards hold at least one id"
            )


class TextEncoder:
    """Encode text with any Hugging Face tokenizer, without added special tokens, truncation or padding.

    Set ``by_word`` if the tokenizer drops all whitespace and splits punctuation from letters. Each distinct word is
    then encoded once and cached, which is many times faster.
    """

    def __init__(self, tokenizer_json: str, by_word: bool = False) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        normalizer = self._tokenizer.normalizer
        is_uncased = (
            normalizer is not None
            and normalizer.normalize_str(string.ascii_uppercase)
            == string.ascii_lowercase
        )
        self._cache = (
            WordCache(self._encode_words, added_tokens, folds=is_uncased)
            if by_word
            else None
        )
        self._separator_ids = self._ids(_SEPARATOR)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._cache:
            return self._cache.encode(texts)
        return self._encode_each(texts)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._ids(text.as_py()) for text in texts], pa.list_(pa.int32())
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ranges = chunk_ranges(flatten_strings(words)[1], _ENCODE_CALL_BYTES)
        return pa.concat_arrays(
            [self._encode_together(words[start:stop]) for start, stop in ranges]
        )

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        """Encode all words in one call and split on the separator id, or word by word if a word also yields that id."""
        ids = np.array(
            self._ids(_SEPARATOR.join([*words.to_numpy(zero_copy_only=False), ""])),
            np.int32,
        )
        ends = np.flatnonzero(np.isin(ids, self._separator_ids))
        if len(ends) != len(words):
            return self._encode_each(words)
        return to_list_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    layout: ShardLayout = ShardLayout(),
) -> None:
    """Tokenize every row, append ``end_id``, and write all ids to a new folder in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``, null document ids sort last, and duplicate rows are all written.
    A document never spans two shards, regardless of its length. An empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    require_target_absent(spark, Location(folder))
    shard_folder = qualify_path(spark, f"{folder}/shards")
    encoder_bc = broadcast_encoder(spark, encoder)

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        for batch in filter(len, batches):
            for start, stop in chunk_ranges(
                flatten_strings(batch["text"])[1], min(LOOKUP_BYTES, layout.shard_ids)
            ):
                chunk = batch.slice(start, stop - start)
                ids, offsets = flatten_lists(encoder_bc.value.encode(chunk["text"]))
                yield chunk, to_list_array(
                    np.insert(ids, offsets[1:], end_id),
                    offsets + np.arange(len(offsets)),
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = encode_batches(batches)
        for shard, first_chunk in enumerate(chunks):
            partition_id = first_chunk[0]["part"][:1]
            file = (
                f"{partition_id[0].as_py():06d}-{shard:04d}-{uuid.uuid4().hex}.planes"
            )
            writer = PlaneWriter(
                f"{shard_folder}/{file}", layout.chunk_ids, layout.plane_bits
            )
            for chunk, ids in chain([first_chunk], chunks):
                writer.append(chunk["doc_id"], ids)
                if writer.n_tokens >= layout.shard_ids:
                    break
            writer.close()
            row = {
                "shard": [shard],
                "file": [file],
                "n_documents": [writer.n_documents],
                "n_tokens": [writer.n_tokens],
            }
            yield pa.record_batch({"part": partition_id, **row})

    ordered = select_keyed_texts(docs).orderBy("doc.id", "doc.hash")
    partitioned = ordered.select(
        spark_partition_id().alias("part"), col("doc_id").cast("long"), "text"
    )
    with eager_shuffle_cleanup(spark):
        partitioned.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
            f"{folder}/manifest"
        )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, with its ``start`` offset: the total token count of all preceding shards."""
    shards = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return with_prefix_sums(shards, [col("part"), col("shard")], start=col("n_tokens"))


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, global token offset ``start``, and ``ids``, including the end id."""
    return _scan_shards(spark, folder, lambda ids: [ids], "ids array<int>")


def audit_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every shard and return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    The checksum is computed over the document's token ids as little-endian 32-bit integers.
    """

    def compute_audit_columns(encoded: pa.ListArray) -> list[np.ndarray]:
        ids, offsets = flatten_lists(encoded)
        ids = ids.astype("<u4")
        return [
            np.diff(offsets),
            np.array(
                [
                    zlib.crc32(ids[start:stop])
                    for start, stop in pairwise(offsets.tolist())
                ]
            ),
        ]

    return _scan_shards(
        spark, folder, compute_audit_columns, "n_tokens long, ids_crc32 long"
    )


def _scan_shards(
    spark: SparkSession,
    folder: str,
    compute_columns: Callable[[pa.ListArray], Sequence],
    columns_ddl: str,
) -> DataFrame:
    shard_folder = qualify_path(spark, f"{folder}/shards")
    schema = StructType.fromDDL(f"doc_id long, start long, {columns_ddl}")
    names = schema.names

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with PlaneReader(f"{shard_folder}/{shard['file']}") as reader:
                for doc_ids, starts, ids in reader.read_documents():
                    yield pa.record_batch(
                        [doc_ids, starts + shard["start"], *compute_columns(ids)],
                        names=names,
                    )

    shards = (
        read_manifest(spark, folder)
        .select("file", "start")
        .repartition(get_fixed_partition_count(spark))
    )
    return shards.mapInArrow(read_partition, schema)
