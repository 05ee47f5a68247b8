"""Evaluation of the deployed models on labelled records. All models share each pass over the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fitloom.frames import create_local_dataframe
from fitloom.functions.numbers import all_not_null
from fitloom.operators.metrics import (
    accuracy_metrics,
    confusion_counts,
    for_every_model,
    threshold_sweep,
)
from fitloom.operators.roc import compute_auc, compute_roc_curves
from fitloom.plans.bank.scoring import (
    load_deposit_models,
    load_latest_deposit_model,
    load_default_forest,
)
from fitloom.plans.bank.tables import (
    CONTACTS,
    NUMERIC_COLUMNS,
    is_yes,
    filter_complete_deposit_records,
)


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy and error rate of each stored deposit model."""
    models = load_deposit_models(spark, data_dir)
    scored = models.score(
        filter_complete_deposit_records(CONTACTS.load(spark, data_dir))
    )
    counts = confusion_counts(
        scored, col("margin") > 0, is_yes("deposit"), ["model_id"]
    )
    return for_every_model(counts, models.model_ids(spark))


def model_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each stored deposit model from unbinned margins."""
    models = load_deposit_models(spark, data_dir)
    scored = models.score(
        filter_complete_deposit_records(CONTACTS.load(spark, data_dir))
    )
    auc_by_model = compute_auc(scored, col("margin"), is_yes("deposit"), ["model_id"])
    return for_every_model(auc_by_model, models.model_ids(spark)).select(
        "model_id",
        col("positives").alias("yes_rows"),
        col("negatives").alias("no_rows"),
        "auc",
    )


def model_roc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each stored deposit model's ROC curve and AUC using at most 1,000 steps."""
    models = load_deposit_models(spark, data_dir)
    scored = models.with_margin_columns(
        filter_complete_deposit_records(CONTACTS.load(spark, data_dir))
    )
    curves = compute_roc_curves(scored, models.margin_columns, is_yes("deposit"))
    return create_local_dataframe(
        spark,
        [(model_id, *curve) for model_id, curve in zip(models.margins, curves)],
        "model_id bigint, row_count bigint, false_rates array<double>, true_rates array<double>, auc double",
    )


def model_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored deposit model's true positives, false positives and accuracy across decision thresholds."""
    models = load_deposit_models(spark, data_dir)
    scored = models.score(
        filter_complete_deposit_records(CONTACTS.load(spark, data_dir))
    )
    return threshold_sweep(
        scored, col("probability"), is_yes("deposit"), models.model_ids(spark)
    )


def branch_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest deposit model's accuracy and exact ROC AUC per branch to find where it underperforms."""
    records = filter_complete_deposit_records(CONTACTS.load(spark, data_dir)).filter(
        col("branch_id").isNotNull()
    )
    scored = load_latest_deposit_model(spark, data_dir).score(records)
    margin = col("margin")
    is_positive = is_yes("deposit")
    metrics = compute_auc(
        scored, margin, is_positive, ["branch_id"], accuracy=(margin > 0) == is_positive
    )
    return metrics.select(
        "branch_id", "row_count", col("positives").alias("yes_rows"), "accuracy", "auc"
    )


def forest_accuracy_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored forest's accuracy at each ensemble size. Each tree is traversed once per record."""
    forest = load_default_forest(spark, data_dir)
    records = CONTACTS.load(spark, data_dir).filter(
        all_not_null(["in_default", *NUMERIC_COLUMNS])
    )
    sizes = range(1, len(forest.trees) + 1)
    is_correct = when(col("prediction") == 1, "yes").otherwise("no") == col(
        "in_default"
    )
    accuracy = accuracy_metrics(
        forest.score_by_size(records, sizes), is_correct, ["num_trees"]
    )
    return for_every_model(
        accuracy,
        create_local_dataframe(spark, [(size,) for size in sizes], "num_trees int"),
    )
