"""Per-group logistic regression for a large number of groups with highly skewed sizes.

A counting pass finds the groups that are too large for one task. All other rows are shuffled once, and each
task fits its groups in batches. Rows of large groups are not repartitioned: every Newton step is a join
with the current weights followed by an aggregation, which Spark partially computes before the shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    stddev_samp,
    when,
    zip_with,
)

from fitloom.frames import cached, materialize
from fitloom.functions.sql_text import quote_name
from fitloom.operators.lookup import join_lookup
from fitloom.operators.matrices import (
    columns_to_matrix,
    lists_to_matrix,
    matrix_to_lists,
    find_group_starts,
    align_batches_to_groups,
)
from fitloom.operators.newton import (
    Penalty,
    Searches,
    design_matrix,
    compute_loss_sums,
    passes,
)
from fitloom.session import get_fixed_partition_count
from fitloom.settings import ROWS_PER_TASK

_MODEL_SCHEMA = (
    "row_count bigint, intercept double, coefficients array<double>, objective double"
)
_SEARCH_SCHEMA = (
    "row_count bigint, centre array<double>, scale array<double>, ridge double, lasso double,"
    " best array<double>, objective double, trial array<double>, solvable boolean, done boolean"
)


def fit_logistic_by_group(
    df: DataFrame, group_col: str, feature_cols: Sequence[str], penalty: Penalty
) -> DataFrame:
    """Fit one model per non-null group, returning ``row_count``, ``intercept``, ``coefficients`` and best ``objective``.

    Features must be finite and ``label`` must be 0 or 1. The model is null if a group has only one class.
    """
    df = df.select(group_col, *feature_cols, "label").filter(col(group_col).isNotNull())
    sizes_df = df.groupBy(group_col).count()
    large_groups_df = materialize(
        sizes_df.filter(col("count") > ROWS_PER_TASK.of(df.sparkSession))
    )
    if large_groups_df.isEmpty():
        return _fit_local_groups(df, group_col, feature_cols, penalty)
    joined_df = join_lookup(df, large_groups_df, group_col, large_groups_df)
    small_df = joined_df.filter(col("count").isNull()).drop("count")
    large_df = joined_df.filter(col("count").isNotNull()).drop("count")
    return _fit_local_groups(small_df, group_col, feature_cols, penalty).unionByName(
        _fit_distributed_groups(
            large_df, large_groups_df, group_col, feature_cols, penalty
        )
    )


def _fit_local_groups(
    df: DataFrame, group_col: str, feature_cols: Sequence[str], penalty: Penalty
) -> DataFrame:
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, [group_col]):
            starts = find_group_starts(batch, [group_col])
            states = _optimise_groups(
                columns_to_matrix(batch, feature_cols),
                batch["label"].to_numpy(),
                starts,
                penalty,
            )
            yield _models_to_batch(batch.select([group_col]).take(starts), states)

    # An explicit partition count stops Spark from coalescing partitions that are small but expensive to fit.
    sorted_df = df.repartition(
        get_fixed_partition_count(df.sparkSession), group_col
    ).sortWithinPartitions(group_col)
    return sorted_df.mapInArrow(
        fit_partition, _keyed_schema(df, group_col, _MODEL_SCHEMA)
    )


def _optimise_groups(
    features: np.ndarray, labels: np.ndarray, starts: np.ndarray, penalty: Penalty
) -> Searches:
    """Fit one model per contiguous group of rows. ``starts`` holds the offset of each group's first row."""
    counts = np.diff(starts, append=len(features))
    means = np.add.reduceat(features, starts) / counts[:, None]
    sum_squares = np.add.reduceat(
        (features - means.repeat(counts, axis=0)) ** 2, starts
    )
    has_variance = np.minimum.reduceat(features, starts) < np.maximum.reduceat(
        features, starts
    )
    stddevs = np.sqrt(sum_squares / np.maximum(counts - 1, 1)[:, None]) * has_variance
    states = Searches.start(
        counts, np.add.reduceat(labels, starts, dtype=float), means, stddevs, [penalty]
    )

    design = design_matrix(features, states.centre.repeat(counts, axis=0))
    groups = list(zip(np.split(design, starts[1:]), np.split(labels, starts[1:])))
    for _ in passes():
        if states.done.all():
            break
        weights = states.trial_weights()
        states.advance(
            np.array(
                [
                    compute_loss_sums(*groups[i], weights[i])
                    for i in states.open_models()
                ]
            )
        )
    return states


def _fit_distributed_groups(
    df: DataFrame,
    sizes_df: DataFrame,
    group_col: str,
    feature_cols: Sequence[str],
    penalty: Penalty,
) -> DataFrame:
    def init_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            stats = (
                _to_numpy(batch[name])
                for name in ("row_count", "positives", "means", "deviations")
            )
            yield _states_to_batch(
                batch.select([group_col]), Searches.start(*stats, [penalty])
            )

    def update_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            states = _states_from_batch(batch)
            if not states.done.all():
                states.advance(
                    lists_to_matrix(batch["sums"].take(states.open_models()))
                )
            yield _states_to_batch(batch.select([group_col]), states)

    def extract_models(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield _models_to_batch(batch.select([group_col]), _states_from_batch(batch))

    schema = _keyed_schema(df, group_col, _SEARCH_SCHEMA)
    with cached(df) as df:
        states_df = materialize(
            _aggregate_group_stats(df, group_col, feature_cols).mapInArrow(
                init_states, schema
            )
        )
        for _ in passes():
            weights = zip_with("trial", "scale", lambda trial, scale: trial * scale)
            trials_df = states_df.filter(~col("done")).select(
                group_col, "centre", weights.alias("weights")
            )
            if trials_df.isEmpty():
                break
            sums_df = _aggregate_loss_sums(
                join_lookup(df, trials_df, group_col, sizes_df), group_col, feature_cols
            )
            states_df = materialize(
                states_df.join(sums_df, group_col, "left").mapInArrow(
                    update_states, schema
                )
            )
    return states_df.mapInArrow(
        extract_models, _keyed_schema(df, group_col, _MODEL_SCHEMA)
    )


def _aggregate_group_stats(
    df: DataFrame, group_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    stddevs = [
        when(F.min(name) < F.max(name), stddev_samp(name)).otherwise(0.0)
        for name in feature_cols
    ]
    return df.groupBy(group_col).agg(
        count("*").alias("row_count"),
        F.sum("label").alias("positives"),
        array(*map(avg, feature_cols)).alias("means"),
        array(*stddevs).alias("deviations"),
    )


def _aggregate_loss_sums(
    df: DataFrame, group_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Aggregate the same sums as :func:`compute_loss_sums` over rows joined with their group's trial weights."""
    design = [
        f"({quote_name(name)} - centre[{i}])" for i, name in enumerate(feature_cols)
    ] + ["1D"]
    margin = " + ".join(f"{value} * weights[{i}]" for i, value in enumerate(design))
    indices = range(len(design))
    scored_df = (
        df.filter("weights IS NOT NULL")
        .selectExpr(
            quote_name(group_col),
            "label",
            f"{margin} AS margin",
            *(f"{design[i]} AS x{i}" for i in indices),
        )
        .selectExpr("*", "1 / (1 + exp(-margin)) AS chance")
    )
    loss = "sum(log1p(exp(-abs(margin))) + greatest(margin, 0D) - label * margin)"
    gradient = [f"sum((chance - label) * x{i})" for i in indices]
    hessian = [
        f"sum(chance * (1 - chance) * x{min(i, j)} * x{max(i, j)})"
        for i in indices
        for j in indices
    ]
    return scored_df.groupBy(group_col).agg(
        expr(f"array({', '.join([loss, *gradient, *hessian])})").alias("sums")
    )


def _keyed_schema(df: DataFrame, group_col: str, schema: str) -> str:
    return f"{df.select(group_col).schema.toDDL()}, {schema}"


def _to_numpy(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return lists_to_matrix(values)
    return values.to_numpy(zero_copy_only=False, writable=True)


def _states_from_batch(batch: pa.RecordBatch) -> Searches:
    return Searches(*(_to_numpy(batch[field.name]) for field in fields(Searches)))


def _states_to_batch(keys: pa.RecordBatch, states: Searches) -> pa.RecordBatch:
    for name, values in vars(states).items():
        keys = keys.append_column(
            name, matrix_to_lists(values) if values.ndim == 2 else pa.array(values)
        )
    return keys


def _models_to_batch(keys: pa.RecordBatch, states: Searches) -> pa.RecordBatch:
    intercepts, coefficients = states.models()
    null_mask = ~states.solvable
    return (
        keys.append_column("row_count", pa.array(states.row_count))
        .append_column("intercept", pa.array(intercepts, mask=null_mask))
        .append_column("coefficients", matrix_to_lists(coefficients, null_mask))
        .append_column("objective", pa.array(states.objective, mask=null_mask))
    )
