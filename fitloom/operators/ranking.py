"""Ranking and deduplication operators that stay parallel when group sizes are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from fitloom.frames import materialize
from fitloom.settings import ROWS_PER_TASK


def get_latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
    flag_cols: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version. Null versions sort lowest.

    Each column in ``flag_cols`` is true if it is true in any row for the key. Partial aggregation shuffles
    one row per key from each task, so a key with many versions does not cause skew.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, *flag_cols)]
    latest = max_by(struct(*value_cols), struct(*version_cols)).alias("_latest")
    deduplicated_df = df.groupBy(*key_cols).agg(
        latest, *(bool_or(name).alias(name) for name in flag_cols)
    )
    return deduplicated_df.select(
        [f"_latest.{name}" if name in value_cols else name for name in df.columns]
    )


def get_top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with their 1-based rank in ``place``.

    Spark also applies the ``row_number`` limit before the shuffle, so each task emits at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def get_top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows overall, with their 1-based rank in ``place``. Avoids a full sort."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def with_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 0-based row number within each group. Requires few groups and an ordering without ties.

    The input is read more than once, so it should be materialized. If it is too large for one task, it is
    range-partitioned, and each partition's row numbers are offset by the row counts of preceding partitions.
    """
    if df.count() <= ROWS_PER_TASK.of(df.sparkSession):
        return df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by)) - 1,
        )

    # Range boundaries are sampled, so checkpoint to give both reads below the same partitioning.
    sorted_df = materialize(
        df.repartitionByRange(col(group_col), *order_by)
        .sortWithinPartitions(group_col, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    sizes_df = sorted_df.groupBy(group_col, "_range").agg(
        count("*").alias("size"), F.min("_position").alias("first")
    )
    preceding_rows = F.sum("size").over(
        Window.partitionBy(group_col).orderBy("_range")
    ) - col("size")
    # Safe to broadcast: one row per partition and group, regardless of how many rows they contain.
    offsets_df = broadcast(
        sizes_df.select(
            group_col, "_range", (preceding_rows - col("first")).alias("_offset")
        )
    )
    row_number = (col("_position") + col("_offset")).cast("int")
    return sorted_df.join(offsets_df, [group_col, "_range"]).select(
        *df.columns, row_number.alias(output_col)
    )
