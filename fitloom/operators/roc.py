"""Distributed ROC AUC and ROC curves, computed without collecting a model's or group's scores in a single task."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, lit, posexplode

from fitloom.operators.matrices import find_group_starts, align_batches_to_groups


class RocCurve(NamedTuple):
    """ROC points from (0, 0) to (1, 1) and their AUC. The rates and area are None if a class is missing."""

    row_count: int
    false_rates: list[float] | None = None
    true_rates: list[float] | None = None
    area: float | None = None


def compute_auc(
    df: DataFrame,
    score: Column,
    positive: Column,
    group_cols: Sequence[str] = (),
    **mean_exprs: Column,
) -> DataFrame:
    """Compute ``positives``, ``negatives``, ``row_count`` and the exact ``auc`` for each non-null group.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counted as half.
    It is null if a class is missing. Each extra keyword argument adds the mean of an expression, computed in the
    same pass. Groups with null scores (e.g. from a model that could not be trained) get counts but null metrics.
    """
    counts_df = df.groupBy(*group_cols, score.alias("score")).agg(
        count_if(positive).alias("positives"),
        count_if(~positive).alias("negatives"),
        *(
            coalesce(F.sum(expr.cast("double")), lit(0.0)).alias(name)
            for name, expr in mean_exprs.items()
        ),
    )
    return compute_auc_from_counts(counts_df, group_cols)


def compute_auc_from_counts(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the result of :func:`compute_auc` from ``positives`` and ``negatives`` counts per ``score``.

    Any other non-grouping columns are treated as sums and returned as means.

    A score may appear once per upstream task, so ties of any size are pre-aggregated before the shuffle.
    The counts are range-partitioned and sorted, each task counts the pairs within its partition, and cross-partition
    pairs are derived from the partition totals. Pair counts use doubles because they can overflow 64-bit integers.
    """
    sum_cols = [
        name for name in counts_df.columns if name not in (*group_cols, "score")
    ]
    sorted_df = counts_df.repartitionByRange(*group_cols, "score").sortWithinPartitions(
        *group_cols, "score"
    )
    schema = f"{counts_df.schema.toDDL()}, pairs double"
    partition_totals_df = sorted_df.mapInArrow(
        lambda batches: _merge_sorted_partition(batches, group_cols, sum_cols), schema
    )

    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_df = partition_totals_df.withColumn(
        "negatives_below", F.sum("negatives").over(preceding_window)
    )
    group_totals_df = cumulative_df.groupBy(*group_cols).agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_cols),
        F.expr(
            "sum(pairs + positives * coalesce(double(negatives_below), 0)) AS pairs"
        ),
        F.expr("every(score IS NOT NULL) AS scored"),
    )
    mean_cols = [name for name in sum_cols if name not in ("positives", "negatives")]
    return group_totals_df.selectExpr(
        *group_cols,
        "positives",
        "negatives",
        "positives + negatives AS row_count",
        "if(scored, try_divide(pairs, double(positives) * negatives), NULL) AS auc",
        *(
            f"if(scored, try_divide({name}, positives + negatives), NULL) AS {name}"
            for name in mean_cols
        ),
    )


def count_labels_by_score(
    scores: np.ndarray, positive: np.ndarray
) -> dict[str, np.ndarray]:
    """Count labels per score within a task, returning the input columns for :func:`compute_auc_from_counts`."""
    (pos_scores, positives), (neg_scores, negatives) = (
        np.unique(scores[mask], return_counts=True) for mask in (positive, ~positive)
    )
    return {
        "score": np.concatenate([pos_scores, neg_scores]),
        "positives": np.pad(positives, (0, len(neg_scores))),
        "negatives": np.pad(negatives, (len(pos_scores), 0)),
    }


def compute_roc_curves(
    df: DataFrame, score_cols: Sequence[str], positive: Column, num_bins: int = 1000
) -> list[RocCurve]:
    """Compute a ROC curve with at most ``num_bins`` steps per score column, in two passes and without a sort.

    The first pass picks bin edges at quantiles of the positive-class scores, and the second counts both classes
    in each bin, so every point is exact. A bin holds either less than 2.4 / ``num_bins`` of the positives or a
    single score, which keeps the AUC within 1.2 / ``num_bins`` of the exact value.
    """
    if not score_cols:
        return []
    # Adding 0 normalizes -0.0 to 0.0; Bucketizer would otherwise put them in different bins.
    df = df.select(
        *((col(name) + 0.0).alias(name) for name in score_cols),
        positive.alias("_positive"),
    )
    probabilities = [i / num_bins for i in range(1, num_bins)]
    quantiles = df.filter("_positive").approxQuantile(
        list(score_cols), probabilities, 0.1 / num_bins
    )
    bin_cols = [f"_band_{i}" for i in range(len(score_cols))]
    bucketizer = Bucketizer(
        splitsArray=list(map(_cuts, quantiles)),
        inputCols=list(score_cols),
        outputCols=bin_cols,
    )
    counts_df = (
        bucketizer.transform(df)
        .select("_positive", posexplode(array(*bin_cols)).alias("curve", "band"))
        .groupBy("curve", "band")
        .agg(count_if(~col("_positive")), count_if("_positive"))
    )
    histograms = [{} for _ in score_cols]
    for curve_index, bin_index, negatives, positives in counts_df.collect():
        histograms[curve_index][bin_index] = (negatives, positives)
    return [_build_roc_curve(histogram) for histogram in histograms]


def _merge_sorted_partition(
    batches: Iterator[pa.RecordBatch],
    group_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Reduce a sorted partition to one row per group, handling groups that span batch boundaries."""
    carryover = []
    for batch in align_batches_to_groups(batches, [*group_cols, "score"]):
        score_totals = _sum_groups(
            batch, find_group_starts(batch, [*group_cols, "score"]), sum_cols
        )
        score_totals = score_totals.append_column(
            "pairs",
            pa.array(
                score_totals["positives"].to_numpy()
                / 2
                * score_totals["negatives"].to_numpy()
            ),
        )
        merged = _merge_groups(
            pa.concat_batches([*carryover, score_totals]), group_cols, sum_cols
        )
        yield merged.slice(0, len(merged) - 1)
        carryover = [merged.slice(len(merged) - 1)]
    yield from carryover


def _merge_groups(
    batch: pa.RecordBatch, group_cols: Sequence[str], sum_cols: Sequence[str]
) -> pa.RecordBatch:
    """Merge each group's rows, sorted by ascending score, into one row that keeps the lowest score."""
    group_starts = find_group_starts(batch, group_cols)
    positives, negatives, pairs = (
        batch[name].to_numpy() for name in ("positives", "negatives", "pairs")
    )
    negatives_below = np.cumsum(negatives) - negatives
    negatives_below -= negatives_below[group_starts].repeat(
        np.diff(group_starts, append=len(batch))
    )
    pairs = np.add.reduceat(
        pairs + positives * negatives_below.astype(float), group_starts
    )
    return _sum_groups(
        batch.drop_columns("pairs"), group_starts, sum_cols
    ).append_column("pairs", pa.array(pairs))


def _sum_groups(
    batch: pa.RecordBatch, group_starts: np.ndarray, sum_cols: Sequence[str]
) -> pa.RecordBatch:
    """Aggregate each contiguous group, summing ``sum_cols`` and taking the first value of the other columns."""
    columns = [
        (
            np.add.reduceat(batch[name].to_numpy(), group_starts)
            if name in sum_cols
            else batch[name].take(group_starts)
        )
        for name in batch.schema.names
    ]
    return pa.record_batch(columns, schema=batch.schema)


def _cuts(quantiles: list[float]) -> list[float]:
    """Return the bin edges for Bucketizer. A score that spans several quantiles gets its own bin."""
    tie_edges = [
        math.nextafter(score, math.inf)
        for score, count in Counter(quantiles).items()
        if count > 1
    ]
    return [
        -math.inf,
        *(sorted(filter(math.isfinite, {*quantiles, *tie_edges})) or [0.0]),
        math.inf,
    ]


def _build_roc_curve(histogram: dict[float, tuple[int, int]]) -> RocCurve:
    cumulative_counts = np.cumsum(
        [
            (0, 0),
            *(histogram[bin_index] for bin_index in sorted(histogram, reverse=True)),
        ],
        axis=0,
    )
    row_count = int(cumulative_counts[-1].sum())
    if not cumulative_counts[-1].all():
        return RocCurve(row_count)
    fpr, tpr = (cumulative_counts / cumulative_counts[-1]).T
    auc = (np.diff(fpr) * (tpr[1:] + tpr[:-1])).sum() / 2
    return RocCurve(row_count, fpr.tolist(), tpr.tolist(), float(auc))
