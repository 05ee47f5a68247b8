"""Frequency indexes for the bank's categorical features and labels, and category drift in the incoming feed."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.vocabulary import Vocabulary, compare_indexes, index_categories
from fitloom.plans.bank.tables import ARRIVALS, CATEGORICAL_COLUMNS, CONTACTS


def category_index_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every category with its frequency and index."""
    return index_categories(CONTACTS.load(spark, data_dir), CATEGORICAL_COLUMNS)


def category_indexed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's ID and category indexes, preserving nulls."""
    contacts_df = CONTACTS.load(spark, data_dir)
    output_cols = {name: f"{name}_index" for name in CATEGORICAL_COLUMNS}
    return (
        Vocabulary.learn(contacts_df, CATEGORICAL_COLUMNS)
        .with_indexes(contacts_df, output_cols)
        .select("id", *output_cols.values())
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which categories and branches are new or missing in the feed, and which would change index."""
    cols = ("branch_id", *CATEGORICAL_COLUMNS)
    messages_df = ARRIVALS.load(spark, data_dir).select("message_id", *cols).distinct()
    return compare_indexes(
        index_categories(CONTACTS.load(spark, data_dir), cols),
        index_categories(messages_df, cols),
    )
