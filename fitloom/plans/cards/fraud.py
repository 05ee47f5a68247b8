"""Individual fraud models: iteration-limited and converged logistic regression, and a random forest."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit, size, when

from fitloom.frames import cached, create_local_dataframe, materialize, rebalance_scan
from fitloom.operators.columns import get_feature_columns
from fitloom.operators.encoding import FeatureEncoding
from fitloom.operators.forests import Forest
from fitloom.operators.logistic import QUICK_ITERATIONS, LogisticFit, fit_logistic
from fitloom.operators.newton import Penalty
from fitloom.operators.roc import compute_auc
from fitloom.operators.splits import is_training
from fitloom.plans.cards.payments import (
    CSV_LINES,
    FEATURES,
    FRAUD,
    PAYMENTS,
    select_valid_payments,
)
from fitloom.plans.results import JobResult, reported
from fitloom.sources.csv_exports import parse_by_position
from fitloom.sources.tables import Location, read_table

TRAIN_SHARE = 0.7


def fraud_training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients, loss history, training accuracy and ROC AUC of a ten-iteration fit on all valid payments."""
    schema = (
        "row_count bigint, intercept double, coefficients array<double>, loss_history array<double>,"
        " accuracy double, auc double"
    )
    with cached(
        select_valid_payments(rebalance_scan(PAYMENTS.load(spark, data_dir))).drop(
            "payment_id"
        )
    ) as payments:
        [fit] = fit_logistic(
            payments,
            FeatureEncoding.of_numbers(spark, FEATURES),
            [Penalty()],
            QUICK_ITERATIONS,
        )
        if not (fit := fit or _fit_single_class(payments)):
            return create_local_dataframe(
                spark, [(0, None, None, None, None, None)], schema
            )
        margin = fit.margin(FEATURES)
        is_fraud = col("label") == FRAUD
        metrics = compute_auc(
            payments, margin, is_fraud, accuracy=(margin > 0) == is_fraud
        ).first()
    fit_summary = (fit.intercept, fit.coefficients, fit.history)
    return create_local_dataframe(
        spark,
        [(metrics.row_count, *fit_summary, metrics.accuracy, metrics.auc)],
        schema,
    )


def fraud_logistic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients, odds ratios and log loss of the converged, unregularised model."""
    if fit := _fit_to_convergence(spark, data_dir):
        rows = [(*term, fit.objective) for term in fit.terms(FEATURES)]
    else:
        rows = [(term, None, None, None) for term in ("intercept", *FEATURES)]
    return create_local_dataframe(
        spark,
        rows,
        "term string, coefficient double, odds_ratio double, log_loss double",
    )


def fraud_export_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model to convergence on the stored payments and evaluate it on each raw export to detect drift.

    A line is evaluated if every feature is numeric and it is labelled legitimate or fraudulent. Every file gets a
    row, with its other non-header lines counted in ``skipped_lines``, so a file with a different schema stands out.
    """
    fit = _fit_to_convergence(spark, data_dir)
    raw_lines = CSV_LINES.load(spark, data_dir)
    parsed_lines = parse_by_position(raw_lines, "float")
    feature_exprs = (
        f"get(features, {index}) AS {name}" for index, name in enumerate(FEATURES)
    )
    complete_lines = parsed_lines.filter(size("features") == len(FEATURES))
    payments = select_valid_payments(
        complete_lines.selectExpr("file_id", *feature_exprs, "label")
    )
    scored = payments.withColumn(
        "margin", fit.margin(FEATURES) if fit else lit(None).cast("double")
    )
    margin = col("margin")
    is_fraud = col("label") == FRAUD
    metrics = compute_auc(
        scored, margin, is_fraud, ["file_id"], accuracy=(margin > 0) == is_fraud
    )
    data_line_count = count_distinct(when(col("line_no") > 1, col("line_no"))).alias(
        "data_lines"
    )
    file_metrics = (
        raw_lines.groupBy("file_id")
        .agg(data_line_count)
        .join(metrics, "file_id", "left")
    )
    file_metrics = file_metrics.fillna(0, ["row_count", "positives"])
    skipped_line_count = (col("data_lines") - col("row_count")).alias("skipped_lines")
    return file_metrics.select(
        "file_id",
        "row_count",
        col("positives").alias("fraud_rows"),
        "accuracy",
        "auc",
        skipped_line_count,
    )


def run_fraud_forest(spark: SparkSession, source: Location) -> JobResult:
    """Train a random forest on the training set of a key-based split, then score and evaluate the test set."""
    payments = select_valid_payments(rebalance_scan(read_table(spark, source)))
    key_column = payments.columns[0]
    is_train = is_training(key_column, TRAIN_SHARE)
    label = col("label")
    prediction = col("prediction")
    with cached(payments):
        scored = Forest.train(
            payments.filter(is_train), get_feature_columns(payments)
        ).score(payments.filter(~is_train))
        scores = materialize(
            scored.select(key_column, label.cast("double"), "probability", prediction)
        )
    metrics = compute_auc(
        scores, col("probability"), label == FRAUD, accuracy=prediction == label
    ).first()
    return reported(
        "fraud forest",
        scores,
        test_rows=metrics.row_count,
        test_accuracy=metrics.accuracy,
        test_auc=metrics.auc,
    )


def fraud_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test payments with a random forest fitted on the training set."""
    return run_fraud_forest(spark, PAYMENTS.location(data_dir)).rows


def _fit_single_class(payments: DataFrame) -> LogisticFit | None:
    """Return a constant model for payments that all share one class, or None if there are no payments."""
    first_row = payments.select("label").first()
    zeros = [0.0] * len(FEATURES)
    return first_row and LogisticFit(
        0, math.inf if first_row.label == FRAUD else -math.inf, zeros, zeros, [0.0]
    )


def _fit_to_convergence(spark: SparkSession, data_dir: str) -> LogisticFit | None:
    payments = select_valid_payments(PAYMENTS.load(spark, data_dir))
    [fit] = fit_logistic(
        payments, FeatureEncoding.of_numbers(spark, FEATURES), [Penalty()]
    )
    return fit
