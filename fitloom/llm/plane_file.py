"""File format that stores token ids as compressed bit or byte planes, with an index for random access.

Token ids are split into fixed-size chunks. Each chunk is transposed so that the same bit or byte of every id is
contiguous, and each resulting plane is one zstandard frame. High-order planes are nearly constant and compress
very well.

    planes of chunk 0 | planes of chunk 1 | ... | chunk index | document index | trailer

Both indexes are Arrow IPC streams. The chunk index has ``n_ids`` and ``plane_bytes`` (compressed sizes, least
significant plane first), and the document index has ``doc_id`` and ``n_tokens``. Planes beyond the bit length of a
chunk's largest id are omitted.
"""

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from fitloom.llm.arrays import (
    chunk_ranges,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
)
from fitloom.llm.scratch import create_file, open_file

MAGIC = b"IDPLANE1"

# Trailer fields: chunk index size, document index size, bits per plane and magic bytes.
_TRAILER = "<QQQ8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER)


def to_planes(ids: np.ndarray, plane_bits: int) -> list[np.ndarray]:
    """Split token ids into as many 1-bit or 8-bit planes as needed, least significant first."""
    shifts = range(0, int(ids.max(initial=0)).bit_length(), plane_bits)
    planes = ((ids >> shift).astype(np.uint8) for shift in shifts)
    return [np.packbits(plane & 1) if plane_bits == 1 else plane for plane in planes]


def from_planes(planes: list[np.ndarray], plane_bits: int, count: int) -> np.ndarray:
    """Reconstruct ``count`` token ids from their planes. Inverse of ``to_planes``."""
    ids = np.zeros(count, np.int32)
    for index, plane in enumerate(planes):
        ids |= (np.unpackbits(plane, count=count) if plane_bits == 1 else plane).astype(
            np.int32
        ) << index * plane_bits
    return ids


class PlaneWriter:
    """Appends documents to a new file, buffering less than one chunk of token ids between calls."""

    def __init__(self, uri: str, chunk_size: int, plane_bits: int) -> None:
        self._file = create_file(uri)
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._chunk_ids = chunk_size
        self._plane_bits = plane_bits
        self._pending = np.zeros(0, np.int32)
        self._chunks: list[dict] = []
        self._documents: list[pa.Table] = []
        self.n_documents = self.n_tokens = 0

    def append(self, doc_ids: pa.Array, encoded_docs: pa.ListArray) -> None:
        ids, offsets = flatten_lists(encoded_docs)
        if ids.dtype != np.int32 or ids.min(initial=0) < 0:
            raise ValueError(
                "token ids must be 32-bit integers, and neither null nor negative"
            )
        # Copy the document ids so that the source batch, including its texts, can be freed.
        self._documents.append(
            pa.table(
                {"doc_id": pa.concat_arrays([doc_ids]), "n_tokens": np.diff(offsets)}
            )
        )
        self.n_documents += len(doc_ids)
        self.n_tokens += len(ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._chunk_ids:
            self._write_chunk()

    def close(self) -> None:
        if len(self._pending):
            self._write_chunk()
        chunk_schema = pa.schema(
            {"n_ids": pa.int64(), "plane_bytes": pa.list_(pa.int64())}
        )
        indexes = [
            pa.Table.from_pylist(self._chunks, chunk_schema),
            pa.concat_tables(self._documents).combine_chunks(),
        ]
        sizes = [self._file.write(_serialize_table(index)) for index in indexes]
        self._file.write(struct.pack(_TRAILER, *sizes, self._plane_bits, MAGIC))
        self._file.close()

    def _write_chunk(self) -> None:
        ids, self._pending = np.split(self._pending, [self._chunk_ids])
        sizes = [
            self._file.write(self._compressor.compress(plane))
            for plane in to_planes(ids, self._plane_bits)
        ]
        self._chunks.append({"n_ids": len(ids), "plane_bytes": sizes})


class PlaneReader:
    """Reads arbitrary ranges of token ids, decompressing only the required chunks. Use as a context manager."""

    def __init__(self, uri: str) -> None:
        self._file = open_file(uri)
        end = self._file.size() - _TRAILER_BYTES
        trailer = self._file.read_at(_TRAILER_BYTES, max(end, 0))
        if end < 0 or not trailer.endswith(MAGIC):
            raise ValueError(f"{uri} is not a complete file of token planes")
        chunk_index_size, doc_index_size, self._plane_bits, _ = struct.unpack(
            _TRAILER, trailer
        )
        self.documents = pa.ipc.open_stream(
            self._file.read_at(doc_index_size, end - doc_index_size)
        ).read_all()
        chunks = pa.ipc.open_stream(
            self._file.read_at(
                chunk_index_size, end - doc_index_size - chunk_index_size
            )
        ).read_all()
        self._first_ids = lengths_to_offsets(chunks["n_ids"].to_numpy())
        self._plane_bytes = chunks["plane_bytes"].to_pylist()
        self._first_bytes = lengths_to_offsets(
            [sum(sizes) for sizes in self._plane_bytes]
        )

    def __enter__(self) -> "PlaneReader":
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, indexed from the start of the file."""
        if start >= stop:
            return np.zeros(0, np.int32)
        first_chunk, last_chunk = (
            np.searchsorted(self._first_ids, [start, stop - 1], "right") - 1
        )
        ids = np.concatenate(
            [self._read_chunk(chunk) for chunk in range(first_chunk, last_chunk + 1)]
        )
        return ids[
            start - self._first_ids[first_chunk] : stop - self._first_ids[first_chunk]
        ]

    def read_documents(
        self, tokens_per_batch: int = 2**20
    ) -> Iterator[tuple[pa.Array, np.ndarray, pa.ListArray]]:
        """Yield batches of documents in file order as (document ids, start offsets in tokens, token ids)."""
        doc_ids = self.documents["doc_id"].combine_chunks()
        offsets = lengths_to_offsets(self.documents["n_tokens"].to_numpy())
        for start, stop in chunk_ranges(offsets, tokens_per_batch):
            bounds = offsets[start : stop + 1]
            yield doc_ids[start:stop], bounds[:-1], to_list_array(
                self.read(bounds[0], bounds[-1]), bounds - bounds[0]
            )

    def _read_chunk(self, chunk: int) -> np.ndarray:
        bounds = lengths_to_offsets(self._plane_bytes[chunk]).tolist()
        data = self._file.read_at(bounds[-1], self._first_bytes[chunk])
        planes = [
            np.frombuffer(zstandard.decompress(data[start:stop]), np.uint8)
            for start, stop in pairwise(bounds)
        ]
        return from_planes(
            planes,
            self._plane_bits,
            self._first_ids[chunk + 1] - self._first_ids[chunk],
        )


def _serialize_table(table: pa.Table) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(table)
    return sink.getvalue()
