"""Hyperparameter grid search and cross-validation.

MLlib's ``CrossValidator`` trains and scores each parameter combination on each fold as a separate job. Here the
work is shared: logistic fits share passes over the data, and smaller forests are pruned from the largest one.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode

from fitloom.frames import cached, union_all
from fitloom.functions.numbers import log_loss
from fitloom.operators.blocks import Block, Blocks
from fitloom.operators.encoding import FeatureEncoder
from fitloom.operators.forests import Forest
from fitloom.operators.logistic import (
    Candidate,
    LogisticFit,
    LogisticTrainer,
    fit_logistic,
)
from fitloom.operators.newton import Penalty
from fitloom.operators.roc import (
    count_labels_by_score,
    compute_auc,
    compute_auc_from_counts,
)
from fitloom.threads import run_in_parallel

# Number of scored blocks that a task aggregates at a time.
BLOCKS_PER_COUNT = 256


class Trial(NamedTuple):
    """A penalty to evaluate on ``fold`` after fitting on all other folds."""

    penalty: Penalty
    fold: int


class FoldScore(NamedTuple):
    """A fold's row count and validation metrics. Undefined metrics are None."""

    row_count: int = 0
    auc: float | None = None
    accuracy: float | None = None
    log_loss: float | None = None


class GridSearch(NamedTuple):
    """Grid search results: the mean AUC per penalty, the best index, and the candidate to refit on all folds."""

    mean_areas: list[float | None]
    best: int
    refit: Candidate


def build_penalty_grid(
    reg_params: Iterable[float],
    fit_intercepts: Iterable[bool],
    elastic_nets: Iterable[float],
) -> list[Penalty]:
    """Return all parameter combinations, with the last argument varying fastest."""
    return [
        Penalty(*values) for values in product(reg_params, fit_intercepts, elastic_nets)
    ]


def run_trials(trainer: LogisticTrainer, trials: Sequence[Trial]) -> list[FoldScore]:
    """Fit each trial to convergence and compute its exact AUC, using the trainer's segments as folds."""
    return _evaluate_trials(trainer, trials, _fit_trials(trainer, trials))


def search_penalties(
    trainer: LogisticTrainer,
    grid: Sequence[Penalty],
    num_folds: int,
    max_iterations: int | None = None,
) -> GridSearch:
    """Cross-validate the penalties and select the best by mean exact AUC, using the trainer's segments as folds."""
    trials = [Trial(penalty, fold) for penalty in grid for fold in range(num_folds)]
    fits = _fit_trials(trainer, trials, max_iterations)
    scores = _evaluate_trials(trainer, trials, fits)
    mean_aucs = [
        mean_across_folds([score.auc for score in fold_scores])
        for fold_scores in batched(scores, num_folds)
    ]
    best_index = find_best_index(mean_aucs)
    return GridSearch(
        mean_aucs,
        best_index,
        Candidate(grid[best_index], start=fits[best_index * num_folds]),
    )


def compute_training_auc(
    trainer: LogisticTrainer, fit: LogisticFit | None
) -> float | None:
    """Compute a model's exact AUC on all of the trainer's rows without rescanning the source."""
    [auc] = _compute_aucs(trainer.blocks, [(None, fit)])
    return auc


def cross_validate_forests(
    df: DataFrame,
    feature_cols: Sequence[str],
    tree_counts: Sequence[int],
    depths: Sequence[int],
    num_folds: int,
) -> dict[tuple[int, int], list[FoldScore]]:
    """Return per-fold metrics for each tree count and depth. ``df`` needs a 0/1 ``label`` and a ``fold`` column.

    Trees are independent and grown top-down, so the first trees of a forest, pruned to a smaller depth,
    form a valid forest with those parameters. One forest per fold therefore covers the whole grid.
    """

    def score_fold(fold: int) -> DataFrame:
        forest = Forest.train(
            df.filter(col("fold") != fold), feature_cols, max(tree_counts), max(depths)
        )
        validation_df = df.filter(col("fold") == fold)
        return union_all(
            forest.cut_to_depth(depth)
            .score_by_size(validation_df, tree_counts)
            .withColumn("depth", lit(depth))
            for depth in depths
        )

    with cached(df):
        scored_df = union_all(
            run_in_parallel(df.sparkSession, score_fold, range(num_folds))
        )
        is_positive = col("label") == 1
        is_correct = col("prediction") == col("label")
        metric_rows = compute_auc(
            scored_df,
            col("votes"),
            is_positive,
            ["num_trees", "depth", "fold"],
            accuracy=is_correct,
        ).collect()
    scores = {
        params: [FoldScore()] * num_folds for params in product(tree_counts, depths)
    }
    for row in metric_rows:
        scores[row.num_trees, row.depth][row.fold] = FoldScore(
            row.row_count, row.auc, accuracy=row.accuracy
        )
    return scores


def cross_validate_encoded_logistic(
    df: DataFrame, encoder: FeatureEncoder, penalties: Sequence[Penalty], num_folds: int
) -> dict[Penalty, list[FoldScore]]:
    """Return per-fold metrics for each penalty. ``df`` needs a 0/1 ``label`` and a ``fold`` column.

    The encoder is refitted on each fold's training rows, so it is validated along with the model.
    """
    margin_cols = [f"_margin_{i}" for i in range(len(penalties))]

    def score_fold(fold: int) -> DataFrame:
        train_df = df.filter(col("fold") != fold)
        validation_df = df.filter(col("fold") == fold)
        encoding = encoder.fit(train_df)
        fits = fit_logistic(train_df, encoding, penalties)
        if all(fits):
            scored_df = encoding.with_linear_values(
                validation_df,
                {name: fit.weights for name, fit in zip(margin_cols, fits)},
            )
        else:
            scored_df = validation_df.withColumns(
                dict.fromkeys(margin_cols, lit(None).cast("double"))
            )
        return scored_df.select(
            "fold", "label", posexplode(array(*margin_cols)).alias("setting", "margin")
        )

    with cached(df):
        scored_df = union_all(
            run_in_parallel(df.sparkSession, score_fold, range(num_folds))
        )
        margin = col("margin")
        is_positive = col("label") == 1
        metric_rows = compute_auc(
            scored_df,
            margin,
            is_positive,
            ["setting", "fold"],
            loss=log_loss(margin, is_positive),
        ).collect()
    scores = {penalty: [FoldScore()] * num_folds for penalty in penalties}
    for row in metric_rows:
        loss = None if row.auc is None else row.loss
        scores[penalties[row.setting]][row.fold] = FoldScore(
            row.row_count, row.auc, log_loss=loss
        )
    return scores


def mean_across_folds(values: Sequence[float | None]) -> float | None:
    """Return the unweighted mean, or None if any fold's value is missing."""
    return None if None in values else sum(values) / len(values)


def find_best_index(means: Sequence[float | None]) -> int:
    """Return the index of the highest mean, choosing the first on ties or if all are None."""
    return max(
        range(len(means)), key=lambda i: -np.inf if means[i] is None else means[i]
    )


def _fit_trials(
    trainer: LogisticTrainer, trials: Sequence[Trial], max_iterations: int | None = None
) -> list[LogisticFit | None]:
    candidates = [
        Candidate(trial.penalty, trainer.segments.keys() - {trial.fold})
        for trial in trials
    ]
    return trainer.fit(candidates, max_iterations)


def _evaluate_trials(
    trainer: LogisticTrainer,
    trials: Sequence[Trial],
    fits: Sequence[LogisticFit | None],
) -> list[FoldScore]:
    aucs = _compute_aucs(
        trainer.blocks, [(trial.fold, fit) for trial, fit in zip(trials, fits)]
    )
    fold_sizes = {fold: moments.row_count for fold, moments in trainer.segments.items()}
    return [
        FoldScore(fold_sizes.get(trial.fold, 0), auc)
        for trial, auc in zip(trials, aucs)
    ]


def _compute_aucs(
    blocks: Blocks, fits: Sequence[tuple[int | None, LogisticFit | None]]
) -> list[float | None]:
    """Compute each fit's AUC on its fold, or on all rows if the fold is None. Intercepts do not affect AUC."""
    models = {
        trial: (fold, np.array(fit.coefficients))
        for trial, (fold, fit) in enumerate(fits)
        if fit
    }

    def score_block(block: Block) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        # Unlike a matrix product, this gives identical rows identical scores regardless of their position in a block.
        return {
            trial: ((block.features * coefficients).sum(axis=1), block.labels == 1)
            for trial, (fold, coefficients) in models.items()
            if fold in (None, block.segment)
        }

    def count_partition_labels(
        partition_blocks: Iterator[Block],
    ) -> Iterator[pa.RecordBatch]:
        for scored_blocks in batched(
            map(score_block, partition_blocks), BLOCKS_PER_COUNT
        ):
            chunks_by_trial = defaultdict(list)
            for scored_block in scored_blocks:
                for trial, chunk in scored_block.items():
                    chunks_by_trial[trial].append(chunk)
            for trial, chunks in chunks_by_trial.items():
                counts = count_labels_by_score(*map(np.concatenate, zip(*chunks)))
                yield pa.record_batch(
                    {"trial": np.full(len(counts["score"]), trial, np.int32), **counts}
                )

    # Range partitioning reads its input twice, so cache the counts to avoid scoring every model twice.
    with cached(
        blocks.map(
            count_partition_labels,
            "trial int, score double, positives bigint, negatives bigint",
        )
    ) as counts_df:
        auc_by_trial = dict(
            compute_auc_from_counts(counts_df, ["trial"])
            .select("trial", "auc")
            .collect()
        )
    return [auc_by_trial.get(trial) for trial in range(len(fits))]
