"""Helpers for processing Arrow strings and lists as flat NumPy arrays, and a ``mapInArrow`` wrapper for text."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fitloom.llm.documents import text_or_empty

# Approximate bytes of text per chunk, to keep temporary arrays small. A single longer text is never split.
CHUNK_BYTES = 2**19


def map_text_column(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns in ``output_ddl``.

    ``func`` receives chunks of text, with nulls replaced by empty strings, and returns one array per new column.
    """
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(output_ddl)])
    names = schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for start, stop in chunk_ranges(
                flatten_strings(batch["text"])[1], piece_bytes
            ):
                chunk = batch.slice(start, stop - start)
                yield pa.record_batch(
                    [*chunk.drop_columns("text").columns, *func(chunk["text"])],
                    names=names,
                )

    return df.withColumn("text", text_or_empty()).mapInArrow(map_batches, schema)


def chunk_ranges(offsets: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` item ranges of about ``chunk_size`` values each, given the item offsets."""
    boundaries = np.searchsorted(
        offsets, np.arange(chunk_size, offsets[-1], chunk_size)
    )
    return pairwise(sorted({0, *boundaries.tolist(), len(offsets) - 1}))


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' bytes and their offsets, including the final end offset."""
    is_large_type = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large_type else np.int32,
        texts.offset + len(texts) + 1,
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build an Arrow string array from bytes and offsets. Inverse of ``flatten_strings``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the list offsets, including the final end offset."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_unique_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the new values and offsets. The input lists are sorted in place."""
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    unique_mask = run_start_mask(values)
    unique_mask[offsets[offsets < len(values)]] = True
    indices = np.flatnonzero(unique_mask)
    return values[indices], np.searchsorted(indices, offsets)


def find_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted ``keys``, or -1 if it is not found."""
    if not len(keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[indices] == values, indices, -1)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
