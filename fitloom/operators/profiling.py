"""Column profiling statistics, each computed in a single pass with fixed-size partial aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    when,
)

from fitloom.functions.numbers import all_finite
from fitloom.functions.sql_text import column, quote_name, text_literal
from fitloom.operators.columns import ColumnRoles

# 2^14 HyperLogLog registers give a standard error of 0.8%, and exact counts for the first few hundred values.
SKETCH_BITS = 14
# Pre-aggregate sketches into this many groups so that no task receives a sketch from every other task.
SKETCH_GROUPS = 256
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_500
# One task merges all of a group's quantile summaries, so coalesce the input to at most this many partitions.
MAX_SUMMARIES = 20_000


def profile_columns(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return one row per column with its 1-based position, data type, role, total row count and null count."""
    struct_exprs = [
        f"struct({text_literal(name)} AS column_name, {position} AS column_no,"
        f" {text_literal(data_type)} AS data_type, {text_literal(roles.by_column[name])} AS role,"
        f" count(*) AS row_count, count(*) - count({quote_name(name)}) AS null_count)"
        for position, (name, data_type) in enumerate(df.dtypes, 1)
    ]
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS entries").select(
        inline("entries")
    )


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact non-null count and approximate distinct count."""
    partial_aggs, struct_exprs = [], []
    for i, name in enumerate(df.columns):
        quoted = quote_name(name)
        partial_aggs.append(f"count({quoted}) AS filled_{i}")
        partial_aggs.append(
            f"hll_sketch_agg(nvl2({quoted}, xxhash64({quoted}), NULL), {SKETCH_BITS}) AS sketch_{i}"
        )
        merged_sketch = f"hll_union_agg(sketch_{i})"
        # An unmerged sketch's estimate depends on insertion order; a self-union removes that dependence.
        estimate = f"hll_sketch_estimate(hll_union({merged_sketch}, {merged_sketch}))"
        struct_exprs.append(
            f"struct({text_literal(name)} AS column_name, coalesce(sum(filled_{i}), 0) AS filled_rows,"
            f" {estimate} AS distinct_estimate)"
        )
    grouped = df.withColumn("_group", spark_partition_id() % SKETCH_GROUPS).groupBy(
        "_group"
    )
    sketches_df = grouped.agg(*map(expr, partial_aggs))
    return sketches_df.selectExpr(
        f"array({', '.join(struct_exprs)}) AS entries"
    ).select(inline("entries"))


def count_null_patterns(
    df: DataFrame, columns: Sequence[str], **conditions: Column
) -> DataFrame:
    """Return the row count and fraction of all rows for each observed combination of null columns.

    Each keyword argument adds a column that counts the rows matching its condition.
    """
    null_flags = [
        column(name).isNull().alias(f"_null_{i}") for i, name in enumerate(columns)
    ]
    conditional_counts = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    patterns_df = df.groupBy(*null_flags).agg(
        count("*").alias("row_count"), *conditional_counts
    )
    null_col_names = concat_ws(
        ",", *(when(F.col(f"_null_{i}"), name) for i, name in enumerate(columns))
    )
    # The unpartitioned window processes at most 2^len(columns) rows.
    row_share = F.col("row_count") / F.sum("row_count").over(Window.partitionBy())
    return patterns_df.select(
        when(null_col_names == "", "none")
        .otherwise(null_col_names)
        .alias("null_columns"),
        "row_count",
        *conditions,
        row_share.alias("row_share"),
    )


def unpivot_finite_values(
    df: DataFrame, value_cols: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot columns into ``feature`` and ``value``, dropping null, NaN and infinite values."""
    return df.unpivot(
        list(keep), list(map(column, value_cols)), "feature", "value"
    ).filter(all_finite(["value"]))


def estimate_percentiles(
    df: DataFrame, col: str, percentiles: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``value_count`` and an ``estimate`` (an observed value) per percentile and group with non-null values."""
    estimates = percentile_approx(
        col, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    grouped = df.coalesce(MAX_SUMMARIES).groupBy(*by)
    summary_df = grouped.agg(
        count(col).alias("value_count"), estimates.alias("estimates")
    )
    exploded_df = summary_df.select(
        *by, "value_count", posexplode("estimates").alias("place", "estimate")
    )
    percentile = lit(list(percentiles))[F.col("place")]
    return exploded_df.select(
        *by, percentile.alias("percentile"), "value_count", "estimate"
    )
