"""An incremental suffix index of a corpus, stored as LSM-style levels of sparse suffix arrays.

Each new batch gets its own suffix array, which is merge-scanned against every existing level. After n batches
there is one level per set bit of n: two levels with the same batch count are merged into one.

Each level is hash-partitioned into shards by suffix prefix. A shard is one lexicographically sorted Parquet file,
and one task scans or merges the same shard across all levels, so only new suffixes are ever shuffled. Suffixes
with the same prefix are indexed once, and each task deduplicates them before the shuffle. A passage that makes up
a third of the corpus therefore takes no more index space than any other.

    <folder>/batch-<n>/<attempt>/      the batch's suffix array and the matches found when it was added
    <folder>/level-<n>-<m>/<attempt>/  the merged array of m batches, starting at batch n

An attempt becomes visible once Spark commits its ``record``, which lists its files. An interrupted run is safe to
retry, and orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.folders import list_folder, path_exists, qualify_path
from fitloom.frames import union_all
from fitloom.llm.arrays import chunk_ranges, flatten_strings, run_start_mask
from fitloom.llm.documents import select_keyed_texts
from fitloom.llm.minimizers import (
    MAX_PREFIX_BYTES,
    SUFFIX_DTYPE,
    select_minimizer_suffixes,
)
from fitloom.llm.scratch import create_file, open_file, eager_shuffle_cleanup
from fitloom.llm.word_hashes import mix64
from fitloom.session import get_fixed_partition_count

# Each row holds either a shard's ``file`` or a candidate duplicate segment (``stretch``).
_SHARD_RESULT_SCHEMA = "shard long, file string, doc_hash long, stretch long"

# Bytes of text per minimizer selection pass, and the number of buffered suffixes that triggers a flush to the shards.
_MINIMIZER_CHUNK_BYTES = 2**17
_BATCH_SUFFIXES = 2**19


class SuffixIndex:
    """A suffix index on shared storage. To resume indexing, reopen it with the same ``min_bytes`` and ``shards``.

    Each task loads one shard into memory, which takes roughly the total text size divided by the shard count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_bytes: int = 100,
        shards: int | None = None,
    ) -> None:
        if min_bytes < 16:
            raise ValueError("matches must be at least 16 bytes long")
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.min_bytes = min_bytes
        self.shards = shards or get_fixed_partition_count(spark)
        self._layout = f"{min_bytes}-bytes-{self.shards}-shards-"
        if any(
            not name.startswith(self._layout)
            for name in list_folder(spark, f"{self.folder}/batch-0")
        ):
            raise ValueError(
                f"the index in {folder} was built with other values of min_bytes or shards"
            )
        self.batch_count = next(
            batch for batch in count() if not self._committed(f"batch-{batch}")
        )

    def add(self, docs: DataFrame) -> None:
        """Index a batch of documents and record the segments that may match within the batch or in any level."""
        folder = self.folder
        min_bytes = self.min_bytes
        shards = self.shards
        attempt = self._new_attempt(f"batch-{self.batch_count}")

        def index_shard(
            shard: tuple[pa.Scalar], packed: pa.Table, levels: pa.Table
        ) -> pa.Table:
            incoming, matches = _deduplicate_by_prefix(
                _sort_suffixes(_unpack_suffixes(packed["suffixes"]))
            )
            matches = [matches, _unpack_suffixes(packed["matches"])]
            for file in levels["file"].to_pylist():
                existing = _read_suffix_array(f"{folder}/{file}")
                existing_indices, incoming_indices = _find_matching_prefixes(
                    existing, incoming
                )
                matches += [existing[existing_indices], incoming[incoming_indices]]
                incoming = np.delete(incoming, incoming_indices)
            return _build_shard_result(
                shard[0],
                _write_suffix_array(incoming, folder, attempt),
                np.concatenate(matches),
            )

        texts = select_keyed_texts(docs).select(
            col("doc.hash").alias("doc_hash"), "text"
        )
        packed_suffixes = texts.mapInArrow(
            lambda batches: _iter_suffix_batches(batches, min_bytes, shards),
            "shard long, suffixes binary, matches binary",
        )
        files = union_all([self._files(), *self.levels()])
        by_shard = packed_suffixes.groupBy("shard").cogroup(files.groupBy("shard"))
        self._commit(by_shard.applyInArrow(index_shard, _SHARD_RESULT_SCHEMA), attempt)
        self.batch_count += 1

    def matches(self) -> DataFrame:
        """Return ``doc_hash`` and ``stretch``, at least once, for each suffix that shares its prefix with another.

        These candidate segments cover all duplicate substrings.
        """
        records = self._records(
            *(self._committed(f"batch-{batch}") for batch in range(self.batch_count))
        )
        return records.filter(col("stretch").isNotNull()).select("doc_hash", "stretch")

    def levels(self) -> list[DataFrame]:
        """Return a DataFrame of ``shard`` and relative ``file`` path for each level, oldest and largest first."""
        return [self._files(self._level(*span)) for span in self.level_spans()]

    def level_spans(self) -> list[tuple[int, int]]:
        """Return the first batch and the batch count of each level."""
        sizes = [
            2**bit
            for bit in reversed(range(self.batch_count.bit_length()))
            if self.batch_count >> bit & 1
        ]
        return [
            (self.batch_count - self.batch_count % (2 * size), size) for size in sizes
        ]

    def _level(self, first_batch: int, size: int) -> str:
        """Return a level's committed attempt, merging its two child levels on first access."""
        name = f"batch-{first_batch}" if size == 1 else f"level-{first_batch}-{size}"
        if attempt := self._committed(name):
            return attempt
        folder, attempt = self.folder, self._new_attempt(name)

        def merge_shard(shard: tuple[pa.Scalar], files: pa.Table) -> pa.Table:
            merged = _sort_suffixes(
                np.concatenate(
                    [
                        _read_suffix_array(f"{folder}/{file}")
                        for file in files["file"].to_pylist()
                    ]
                )
            )
            return _build_shard_result(
                shard[0], _write_suffix_array(merged, folder, attempt), merged[:0]
            )

        child_files = self._files(
            self._level(first_batch, size // 2),
            self._level(first_batch + size // 2, size // 2),
        )
        # An explicit partition count stops AQE from coalescing these partitions, which are tiny but costly to process.
        by_shard = child_files.repartition(
            get_fixed_partition_count(self.spark), "shard"
        ).groupBy("shard")
        self._commit(by_shard.applyInArrow(merge_shard, _SHARD_RESULT_SCHEMA), attempt)
        return attempt

    def _new_attempt(self, name: str) -> str:
        return f"{name}/{self._layout}{uuid.uuid4().hex}"

    def _commit(self, record: DataFrame, attempt: str) -> None:
        writer = record.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with eager_shuffle_cleanup(self.spark):
            writer.parquet(f"{self.folder}/{attempt}/record", compression="zstd")

    def _committed(self, name: str) -> str | None:
        attempts = (
            f"{name}/{attempt}"
            for attempt in list_folder(self.spark, f"{self.folder}/{name}")
        )
        return next(
            (
                path
                for path in attempts
                if path_exists(self.spark, f"{self.folder}/{path}/record/_SUCCESS")
            ),
            None,
        )

    def _records(self, *attempts: str) -> DataFrame:
        return self.spark.read.schema(_SHARD_RESULT_SCHEMA).parquet(
            *(f"{self.folder}/{path}/record" for path in attempts)
        )

    def _files(self, *attempts: str) -> DataFrame:
        return (
            self._records(*attempts)
            .filter(col("file").isNotNull())
            .select("shard", "file")
        )


def _iter_suffix_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int, shards: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in filter(len, batches):
        texts = batch["text"]
        doc_hashes = batch["doc_hash"].to_numpy()
        for start, stop in chunk_ranges(
            flatten_strings(texts)[1], _MINIMIZER_CHUNK_BYTES
        ):
            buffer.append(
                select_minimizer_suffixes(
                    texts[start:stop], doc_hashes[start:stop], min_bytes
                )
            )
            if sum(map(len, buffer)) >= _BATCH_SUFFIXES or stop == len(batch):
                yield _pack_by_shard(np.concatenate(buffer), shards)
                buffer = []


def _pack_by_shard(suffixes: np.ndarray, shards: int) -> pa.RecordBatch:
    """Pack suffixes into one row per non-empty shard. Duplicates are already known matches and are spread evenly."""
    hashes = np.zeros(len(suffixes), np.uint64)
    for prefix_block in (
        suffixes["prefix"].copy().view("<u8").reshape(-1, MAX_PREFIX_BYTES // 8).T
    ):
        hashes = mix64(hashes ^ prefix_block)
    order = np.argsort(hashes)
    suffixes = suffixes[order]
    distinct, matches = _deduplicate_by_prefix(suffixes)
    shard_ids = (
        (hashes[order][run_start_mask(suffixes["prefix"])] >> 32) * shards >> 32
    ).view(np.int64)
    starts = np.flatnonzero(run_start_mask(shard_ids))
    columns = np.split(distinct, starts)[1:], [
        matches[i :: len(starts)] for i in range(len(starts))
    ]
    packed = (
        pa.array([part.tobytes() for part in column], pa.binary()) for column in columns
    )
    return pa.record_batch(
        [shard_ids[starts], *packed], names=["shard", "suffixes", "matches"]
    )


def _unpack_suffixes(packed: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), SUFFIX_DTYPE)


def _sort_suffixes(suffixes: np.ndarray) -> np.ndarray:
    """Sort suffixes lexicographically. The stable sort detects runs, so it merges sorted arrays in linear time."""
    return suffixes[np.argsort(suffixes["prefix"], kind="stable")]


def _deduplicate_by_prefix(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one suffix per prefix, and all suffixes with a duplicated prefix. Equal prefixes must be adjacent."""
    is_run_start = run_start_mask(suffixes["prefix"])
    return suffixes[is_run_start], suffixes[~(is_run_start & np.roll(is_run_start, -1))]


def _find_matching_prefixes(
    existing: np.ndarray, incoming: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of equal prefixes in two suffix arrays by comparing adjacent entries in merged order."""
    prefixes = np.concatenate([existing["prefix"], incoming["prefix"]])
    order = np.argsort(prefixes, kind="stable")
    duplicate_indices = np.flatnonzero(~run_start_mask(prefixes[order]))
    return order[duplicate_indices - 1], order[duplicate_indices] - len(existing)


def _write_suffix_array(suffixes: np.ndarray, folder: str, attempt: str) -> str:
    buffers = [None, pa.py_buffer(suffixes["prefix"].tobytes())]
    prefixes = pa.Array.from_buffers(
        pa.binary(MAX_PREFIX_BYTES), len(suffixes), buffers
    ).cast(pa.binary())
    table = pa.table(
        {
            "prefix": prefixes,
            "doc_hash": suffixes["doc_hash"],
            "stretch": suffixes["stretch"],
        }
    )
    # Delta-encode each prefix against the previous one.
    encodings = {"prefix": "DELTA_BYTE_ARRAY", "stretch": "BYTE_STREAM_SPLIT"}
    file = f"{attempt}/suffixes/{uuid.uuid4().hex}.parquet"
    with create_file(f"{folder}/{file}") as sink:
        pq.write_table(
            table,
            sink,
            compression="zstd",
            use_dictionary=["doc_hash"],
            column_encoding=encodings,
        )
    return file


def _read_suffix_array(uri: str) -> np.ndarray:
    with open_file(uri) as source:
        table = pq.ParquetFile(source).read(use_threads=False)
    suffixes = np.empty(len(table), SUFFIX_DTYPE)
    suffixes["prefix"] = flatten_strings(table["prefix"].combine_chunks())[0].view(
        SUFFIX_DTYPE["prefix"]
    )
    suffixes["doc_hash"], suffixes["stretch"] = table["doc_hash"], table["stretch"]
    return suffixes


def _build_shard_result(shard: pa.Scalar, file: str, matches: np.ndarray) -> pa.Table:
    # Sorting by document makes the hash column compress much better.
    matches = matches[np.argsort(matches["doc_hash"])]
    parts = [
        {"shard": [shard.as_py()], "file": [file]},
        {name: matches[name] for name in ("doc_hash", "stretch")},
    ]
    return pa.concat_tables(map(pa.table, parts), promote_options="default")
