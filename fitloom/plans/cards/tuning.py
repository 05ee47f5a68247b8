"""Cross-validated grid search over twelve regularisation settings for the logistic fraud model."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitloom.folders import new_output_path
from fitloom.frames import create_local_dataframe
from fitloom.functions.numbers import indicator, sigmoid
from fitloom.operators.columns import get_feature_columns
from fitloom.operators.encoding import FeatureEncoding
from fitloom.operators.logistic import (
    QUICK_ITERATIONS,
    Candidate,
    LogisticTrainer,
    fit_logistic,
    logistic_trainer,
)
from fitloom.operators.newton import Penalty
from fitloom.operators.splits import is_training, assign_fold, with_random_fold
from fitloom.operators.tuning import (
    Trial,
    build_penalty_grid,
    run_trials,
    search_penalties,
    compute_training_auc,
)
from fitloom.plans.cards.fraud import TRAIN_SHARE
from fitloom.plans.cards.payments import FEATURES, PAYMENTS, select_valid_payments
from fitloom.plans.results import JobResult, reported
from fitloom.sources.keyed_table import KeyedTable
from fitloom.sources.tables import (
    Location,
    new_location,
    read_table,
    require_target_absent,
    write_table,
)

# Hyperparameter grid: regularisation strength, whether to fit an intercept, and the elastic net L1 ratio.
GRID = build_penalty_grid(
    reg_params=(0.1, 0.01), fit_intercepts=(False, True), elastic_nets=(0.0, 0.5, 1.0)
)
FOLDS = 2
SEED = 1

_SETTING_SCHEMA = "reg_param double, fit_intercept boolean, elastic_net double"


def run_fraud_tuning(spark: SparkSession, source: Location) -> JobResult:
    """Cross-validate the grid with ten-iteration fits, then refit the best setting on all payments.

    The result has one row per setting. Each includes the unregularised model's training ROC AUC as a baseline.
    """
    payments = select_valid_payments(read_table(spark, source))
    key_column = payments.columns[0]
    features = get_feature_columns(payments)
    with _create_fold_trainer(
        with_random_fold(payments, FOLDS, SEED, key_column), features
    ) as trainer:
        mean_aucs, best_index, best_candidate = search_penalties(
            trainer, GRID, FOLDS, QUICK_ITERATIONS
        )
        baseline_fit, best_fit = trainer.fit(
            [Candidate(Penalty(), start=best_candidate.start), best_candidate],
            QUICK_ITERATIONS,
        )
        train_auc = compute_training_auc(trainer, baseline_fit)
    cv_results = create_local_dataframe(
        spark,
        [
            (index, *penalty, mean_aucs[index], index == best_index, train_auc)
            for index, penalty in enumerate(GRID)
        ],
        f"grid_no int, {_SETTING_SCHEMA}, mean_auc double, best boolean, train_auc double",
    )
    best_model = (
        {term: coefficient for term, coefficient, _ in best_fit.terms(features)}
        if best_fit
        else None
    )
    return reported(
        "fraud tuning",
        cv_results,
        train_auc=train_auc,
        best=GRID[best_index]._asdict(),
        best_model=best_model,
    )


def fraud_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate twelve regularisation settings of the fraud model on the card payments and flag the best."""
    return run_fraud_tuning(spark, PAYMENTS.location(data_dir)).rows


def run_fraud_holdout(
    spark: SparkSession, source: Location, target: Location
) -> JobResult:
    """Tune and refit on the training set only, then write the test set scores to a new table."""
    require_target_absent(spark, target)
    payments = select_valid_payments(read_table(spark, source))
    key_column = payments.columns[0]
    features = get_feature_columns(payments)
    is_train = is_training(key_column, TRAIN_SHARE)
    with _create_fold_trainer(
        with_random_fold(payments.filter(is_train), FOLDS, SEED, key_column), features
    ) as trainer:
        mean_aucs, _, best_candidate = search_penalties(trainer, GRID, FOLDS)
        [best_fit] = trainer.fit([best_candidate])
    best_penalty = best_candidate.penalty
    probability = (
        sigmoid(best_fit.margin(features)) if best_fit else lit(None).cast("double")
    )
    param_columns = (
        lit(value).alias(name) for name, value in best_penalty._asdict().items()
    )
    scores = payments.filter(~is_train).select(
        key_column,
        col("label").cast("double"),
        *param_columns,
        probability.alias("probability"),
        indicator(probability > 0.5).alias("prediction"),
    )
    output = write_table(scores, target)
    cv_results = [
        {**penalty._asdict(), "mean_auc": mean_auc}
        for penalty, mean_auc in zip(GRID, mean_aucs)
    ]
    return reported(
        "fraud holdout", output, best=best_penalty._asdict(), settings=cv_results
    )


def fraud_tuned_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout payments with a fraud model tuned and refitted on the training set only."""
    return run_fraud_holdout(
        spark, PAYMENTS.location(data_dir), new_location(spark, "fraud-scores")
    ).rows


def fraud_grid_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the converged coefficients for each grid setting to show how regularisation shrinks or zeroes them."""
    payments = select_valid_payments(PAYMENTS.load(spark, data_dir))
    fits = fit_logistic(payments, FeatureEncoding.of_numbers(spark, FEATURES), GRID)
    rows = [
        (*penalty, *term, fit.objective)
        for penalty, fit in zip(GRID, fits)
        if fit
        for term in fit.terms(FEATURES)
    ]
    schema = f"{_SETTING_SCHEMA}, term string, coefficient double, odds_ratio double, objective double"
    return create_local_dataframe(spark, rows, schema)


def fraud_resumable_grid_search(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    grid: Sequence[Penalty] = GRID,
) -> DataFrame:
    """Compute the exact ROC AUC for each setting and key-based fold, checkpointing results to ``state_dir``.

    Settings with the same regularisation strength share passes over the data, so they are upserted as one batch.
    A rerun computes only the missing trials; use a new ``state_dir`` when the input data changes.
    """
    key_columns = [*Penalty._fields, "fold"]
    schema = f"{_SETTING_SCHEMA}, fold int, row_count bigint, auc double"
    results = KeyedTable(
        spark,
        state_dir or new_output_path(spark, "fraud-search"),
        schema,
        key_columns,
        ["row_count"],
    )
    completed_trials = {
        Trial(Penalty(*params), fold)
        for *params, fold in results.read().select(*key_columns).collect()
    }
    pending_trials = [
        Trial(penalty, fold)
        for penalty in grid
        for fold in range(FOLDS)
        if (penalty, fold) not in completed_trials
    ]
    if not pending_trials:
        return results.read()

    payments = select_valid_payments(PAYMENTS.load(spark, data_dir))
    with _create_fold_trainer(
        payments.withColumn("fold", assign_fold("payment_id", FOLDS)), FEATURES
    ) as trainer:
        for _, trial_group in groupby(
            pending_trials, key=lambda trial: trial.penalty.reg_param
        ):
            trials = list(trial_group)
            scores = zip(trials, run_trials(trainer, trials))
            rows = [
                (*trial.penalty, trial.fold, score.row_count, score.auc)
                for trial, score in scores
            ]
            results.upsert(create_local_dataframe(spark, rows, schema).coalesce(1))
    return results.read()


def _create_fold_trainer(
    payments: DataFrame, features: Sequence[str]
) -> AbstractContextManager[LogisticTrainer]:
    return logistic_trainer(
        payments, FeatureEncoding.of_numbers(payments.sparkSession, features), "fold"
    )
