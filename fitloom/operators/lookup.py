"""Skew-aware joins against lookup tables of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    size,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from fitloom.frames import materialize
from fitloom.functions.sql_text import column
from fitloom.settings import BROADCAST_BYTES

# A key is hot if it accounts for more than 1 / HOT_KEYS of the rows, so this also bounds the number of hot keys.
HOT_KEYS = 10_000
STREAM_SALT_BUCKETS = 16


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, key_counts: DataFrame | None = None
) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` on ``key``, handling skewed keys.

    The lookup must have one row per key. It is read more than once, so it should be stored or materialized.
    It is broadcast if small enough. Otherwise only its hot keys are broadcast, and the rest use a shuffle
    join without skew. Passing ``key_counts`` (key, ``count``) avoids the scan that finds the hot keys.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, "left")
    if df.isStreaming and key_counts is None:
        # A stream cannot be counted up front, so salt every key and replicate the lookup to each salt bucket.
        replicated_df = lookup_df.withColumn(
            "_lane", explode(lit(list(range(STREAM_SALT_BUCKETS))))
        )
        salted_df = df.withColumn("_lane", spark_partition_id() % STREAM_SALT_BUCKETS)
        return salted_df.join(replicated_df, [key, "_lane"], "left").drop("_lane")

    counts_df = materialize(
        df.groupBy(key).count() if key_counts is None else key_counts
    )
    total_rows = counts_df.agg(F.sum("count")).first()[0] or 0
    hot_keys_df = counts_df.filter(col("count") > total_rows / HOT_KEYS).select(key)
    value_cols = [name for name in lookup_df.columns if name != key]
    hot_df = materialize(
        hot_keys_df.join(lookup_df, key, "left").select(
            key, struct(*value_cols).alias("_hot")
        )
    )
    marked_df = df.join(
        broadcast(hot_df) if fits_broadcast(hot_df) else hot_df, key, "left"
    )

    # Rows with a hot or null key are already resolved; salt them by source partition to avoid shuffle skew.
    is_resolved = col("_hot").isNotNull() | col(key).isNull()
    salt = when(is_resolved, spark_partition_id()).otherwise(F.hash(key))
    joined_df = marked_df.withColumn("_lane", salt).join(
        lookup_df.withColumn("_lane", F.hash(key)), [key, "_lane"], "left"
    )
    return joined_df.withColumns(
        {c: coalesce(col("_hot")[c], c) for c in value_cols}
    ).drop("_hot", "_lane")


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size, including strings and arrays, is within the broadcast threshold."""
    row_bytes = sum(
        (
            _estimate_value_bytes(column(field.name), field.dataType)
            for field in df.schema
        ),
        lit(32),
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES.of(
        df.sparkSession
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(16),
        )
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, (ArrayType, MapType)):
        payload_bytes = size(value) * 16 + octet_length(value.cast("string"))
    else:
        return lit(8)
    return coalesce(payload_bytes.cast("long"), lit(0)) + 8
