"""Global prefix sums that avoid moving the whole table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct

from fitloom.frames import materialize


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column], **value_cols: Column
) -> DataFrame:
    """Add one exclusive prefix sum column per keyword argument. ``order_by`` must have no ties.

    Rows are range-partitioned, and each partition's running sum is offset by the totals of earlier partitions.
    """
    # Range boundaries are sampled, so checkpoint to ensure both consumers below see the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = partitioned_df.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in value_cols.items())
    )
    offset_cols = [
        (F.sum(name).over(Window.orderBy("_range")) - col(name)).alias(name)
        for name in value_cols
    ]
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    offsets = broadcast(totals.select("_range", struct(*offset_cols).alias("_before")))
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        name: col("_before")[name] + F.sum(value).over(window) - value
        for name, value in value_cols.items()
    }
    return (
        partitioned_df.join(offsets, "_range")
        .withColumns(sums)
        .drop("_range", "_before")
    )
