"""Pack fixed-width NumPy records into binary values. Small records shuffle much faster when batched into one row."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from fitloom.llm.arrays import flatten_strings, run_start_mask, to_string_array

PACKED_RECORDS_SCHEMA = "part long, parcel binary"

# Amortises Python task startup, which costs about as much as processing a partition of a few megabytes.
_PARTITIONS_PER_TASK = 6


def records_to_binary(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each range of records delimited by ``offsets`` into one binary value."""
    return to_string_array(records.view(np.uint8), offsets * records.itemsize).view(
        pa.binary()
    )


def binary_to_records(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> np.ndarray:
    """Deserialize binary values into a single concatenated record array."""
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return flatten_strings(values)[0].view(dtype) if len(values) else np.zeros(0, dtype)


def pack_by_partition(records: np.ndarray, parts: np.ndarray) -> pa.Table:
    """Pack records into one ``PACKED_RECORDS_SCHEMA`` row per partition, given their partition ids in ``parts``."""
    order, partition_ids, offsets = argsort_by_partition(parts)
    return pa.table(
        {
            "part": partition_ids,
            "parcel": records_to_binary(records.take(order), offsets),
        }
    )


def gathered(sent: DataFrame, parts: int) -> GroupedData:
    """Group packed records by partition id. If the partition count ``parts`` is small, Spark picks the task count."""
    num_tasks = math.ceil(parts / _PARTITIONS_PER_TASK)
    return (sent.repartition(num_tasks, "part") if num_tasks > 1 else sent).groupBy(
        "part"
    )


def coalesce_for_cores(df: DataFrame, num_tasks: float) -> DataFrame:
    """Coalesce to about ``num_tasks`` partitions without a shuffle, rounding up to a multiple of the core count."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(num_cores * max(math.ceil(num_tasks / num_cores), 1))


def argsort_by_partition(
    parts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort records by partition id, the distinct ids, and their offsets in sorted order."""
    parts = parts.astype(np.min_scalar_type(parts.max(initial=0)))
    order = np.argsort(parts, kind="stable")
    starts = np.flatnonzero(run_start_mask(parts.take(order)))
    return order, parts[order[starts]].astype(np.int64), np.append(starts, len(order))
