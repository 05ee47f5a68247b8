"""Linear regression on yearly spend: training, validation and prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, lit

from fitloom.frames import create_local_dataframe
from fitloom.functions.numbers import all_finite
from fitloom.functions.vectors import to_numeric_array
from fitloom.operators.least_squares import (
    LinearFit,
    fit_least_squares,
    fit_least_squares_by_group,
)
from fitloom.operators.metrics import regression_metrics
from fitloom.operators.moments import moments_by_fold
from fitloom.operators.profiling import estimate_percentiles
from fitloom.operators.ranking import get_top_n
from fitloom.operators.splits import (
    is_training,
    assign_fold,
    assign_split,
    with_holdout_flag,
)
from fitloom.operators.tuning import mean_across_folds
from fitloom.plans.results import JobResult, reported
from fitloom.plans.shop.members import (
    CSV_FILES,
    FEATURES,
    LABEL,
    MEMBERS,
    filter_valid_members,
)
from fitloom.sources.csv_exports import parse_files
from fitloom.sources.tables import (
    Location,
    new_location,
    require_target_absent,
    write_table,
)

TRAIN_SHARE = 0.75
SEED = 1
WORST_PREDICTION_COUNT = 40
ERROR_PERCENTILES = (50, 75, 90, 95, 99)
MIN_STORE_MEMBERS = 10


def run_spend_regression(spark: SparkSession, source: Location) -> JobResult:
    """Train on a random 75% of valid members, score all of them, and evaluate on the holdout set."""
    members = with_holdout_flag(
        filter_valid_members(MEMBERS.read(spark, source)),
        1 - TRAIN_SHARE,
        SEED,
        "member_id",
    )
    fit = fit_least_squares(members.filter(~col("held_out")), FEATURES, LABEL)
    predictions = members.select(
        "member_id",
        to_numeric_array(FEATURES).alias("features"),
        col(LABEL).alias("label"),
        "held_out",
        fit.prediction(FEATURES).alias("prediction"),
    )
    metrics = (
        regression_metrics(
            predictions.filter("held_out"), col("prediction"), col("label")
        )
        .first()
        .asDict()
    )
    coefficients = dict(zip(FEATURES, fit.coefficients))
    return reported(
        "spend regression",
        predictions,
        intercept=fit.intercept,
        coefficients=coefficients,
        held_out=metrics,
    )


def spend_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted yearly spend for each valid member, using a model trained on a random 75%."""
    return run_spend_regression(spark, MEMBERS.location(data_dir)).rows


def spend_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all valid members and return the coefficients with their standard errors.

    Both are null if there are too few members to estimate the standard errors.
    """
    fit = fit_least_squares(_load_valid_members(spark, data_dir), FEATURES, LABEL)
    rows = [
        (term, None if std_error is None else coefficient, std_error, fit.row_count)
        for term, coefficient, std_error in fit.terms(FEATURES)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "term string, coefficient double, std_error double, member_count bigint",
    )


def spend_fit_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw CSV files and fit the model in a single pass."""
    records = filter_valid_members(
        parse_files(CSV_FILES.load(spark, data_dir), MEMBERS.columns)
    )
    fit = fit_least_squares(records, FEATURES, LABEL)
    rows = [
        (term, coefficient, fit.row_count)
        for term, coefficient, _ in fit.terms(FEATURES)
    ]
    return create_local_dataframe(
        spark, rows, "term string, coefficient double, record_count bigint"
    )


def spend_models_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate model for each store with at least ten valid members."""
    members = _load_valid_members(spark, data_dir).filter(col("store_id").isNotNull())
    fits = fit_least_squares_by_group(
        members, "store_id", FEATURES, LABEL, MIN_STORE_MEMBERS
    )
    return fits.withColumnRenamed("row_count", "member_count")


def spend_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test regression metrics for the key-based 75/25 split."""
    members = _load_valid_members(spark, data_dir).withColumn(
        "side", assign_split("member_id", TRAIN_SHARE)
    )
    fit = fit_least_squares(members.filter(col("side") == "train"), FEATURES, LABEL)
    metrics = regression_metrics(
        members, fit.prediction(FEATURES), col(LABEL), ["side"]
    )
    return metrics.withColumnRenamed("row_count", "member_count")


def spend_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature importance by cross-validating with all features and with each one dropped in turn.

    All ten fits and their RMSEs are derived from the moments of two key-based folds, so the data is scanned once.
    """
    first, second = moments_by_fold(
        _load_valid_members(spark, data_dir),
        FEATURES,
        LABEL,
        assign_fold("member_id", 2),
        2,
    )
    variants = {"none": (first, second)}
    variants |= {
        name: (first.without(index), second.without(index))
        for index, name in enumerate(FEATURES)
    }
    rows = []
    for dropped_feature, (fold_a, fold_b) in variants.items():
        fold_rmse = [
            LinearFit.of(fold_b).rmse_on(fold_a),
            LinearFit.of(fold_a).rmse_on(fold_b),
        ]
        mean_rmse = mean_across_folds(fold_rmse)
        rows.append(
            (dropped_feature, None if mean_rmse is None else fold_rmse, mean_rmse)
        )
    return create_local_dataframe(
        spark, rows, "left_out string, fold_rmse array<double>, mean_rmse double"
    )


def spend_worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 40 members with the largest absolute residuals in the key-based test split."""
    members = _load_valid_members(spark, data_dir)
    is_train = is_training("member_id", TRAIN_SHARE)
    fit = fit_least_squares(members.filter(is_train), FEATURES, LABEL)
    predictions = members.filter(~is_train & lit(fit.found)).select(
        "member_id",
        col(LABEL).alias("label"),
        fit.prediction(FEATURES).alias("prediction"),
    )
    residuals = predictions.withColumn("residual", col("label") - col("prediction"))
    worst = get_top_n(
        residuals, [F.abs("residual").desc(), asc("member_id")], WORST_PREDICTION_COUNT
    )
    return worst.select("member_id", "place", "label", "prediction", "residual")


def spend_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the model's absolute error over all valid members."""
    members = _load_valid_members(spark, data_dir)
    # All least-squares solutions have the same residuals, so the solution does not need to be unique.
    fit = fit_least_squares(members, FEATURES, LABEL, any_best=True)
    errors = members.select(F.abs(col(LABEL) - fit.prediction(FEATURES)).alias("error"))
    return estimate_percentiles(errors, "error", ERROR_PERCENTILES).toDF(
        "percentile", "member_count", "abs_error"
    )


def spend_unlabelled_predictions(
    spark: SparkSession, data_dir: str, target: Location | None = None
) -> DataFrame:
    """Predict spend for unlabelled members and write the predictions to a new table."""
    target = target or new_location(spark, "spend-predictions")
    require_target_absent(spark, target)
    members = MEMBERS.load(spark, data_dir)
    fit = fit_least_squares(filter_valid_members(members), FEATURES, LABEL)
    unlabelled = members.filter(all_finite(FEATURES) & ~all_finite([LABEL]))
    return write_table(
        unlabelled.select(
            "member_id", "store_id", fit.prediction(FEATURES).alias("prediction")
        ),
        target,
    )


def _load_valid_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_members(MEMBERS.load(spark, data_dir))
