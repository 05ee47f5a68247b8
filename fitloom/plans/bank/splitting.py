"""Deterministic 70/30 train/test split of the bank records, independent of engine and partitioning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, when

from fitloom.operators.splits import is_training, assign_fold, assign_split
from fitloom.operators.vocabulary import unpivot_categories
from fitloom.plans.bank.tables import CATEGORICAL_COLUMNS, CONTACTS, FOLDS, TRAIN_SHARE
from fitloom.sources.tables import Location, new_location, write_table


def keyed_split_folds(
    spark: SparkSession, data_dir: str, target: Location | None = None
) -> DataFrame:
    """Assign each record to the training or test set, and each training record to a cross-validation fold.

    Records are written with all their columns to the ``side=train`` and ``side=test`` partitions in a single pass.
    """
    records_with_split = CONTACTS.load(spark, data_dir).withColumn(
        "side", assign_split("id", TRAIN_SHARE)
    )
    records_with_folds = records_with_split.withColumn(
        "fold", when(col("side") == "train", assign_fold("id", FOLDS))
    )
    output = write_table(
        records_with_folds,
        target or new_location(spark, "bank-split"),
        partition_by=["side"],
    )
    return output.select("id", "side", "fold")


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training and test rows per category to reveal label imbalance and categories unseen in training."""
    records = CONTACTS.load(spark, data_dir).withColumn(
        "trains", is_training("id", TRAIN_SHARE)
    )
    counts = (
        unpivot_categories(records, CATEGORICAL_COLUMNS, keep=["trains"])
        .groupBy("column_name", "category")
        .agg(
            count_if("trains").alias("train_rows"),
            count_if(~col("trains")).alias("test_rows"),
        )
    )
    return counts.withColumn("test_share", expr("test_rows / (train_rows + test_rows)"))
