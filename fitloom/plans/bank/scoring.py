"""Batch scoring with the deployed deposit models and default risk forest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc

from fitloom.functions.numbers import all_not_null
from fitloom.operators.forests import Forest
from fitloom.operators.ranking import get_latest_per_key, get_top_n_per_group
from fitloom.operators.stored_logistic import StoredModels
from fitloom.plans.bank.tables import (
    ARRIVALS,
    CONTACTS,
    FOREST_NODES,
    LOGISTIC_TERMS,
    MESSAGE_ORDER,
    NUMERIC_COLUMNS,
    STRING_COLUMNS,
)
from fitloom.sources.tables import Location, new_location, write_table

PROSPECTS_PER_BRANCH = 3


def load_deposit_models(spark: SparkSession, data_dir: str) -> StoredModels:
    """Load all stored deposit models."""
    return StoredModels.load(
        LOGISTIC_TERMS.load(spark, data_dir), NUMERIC_COLUMNS, STRING_COLUMNS
    )


def load_latest_deposit_model(spark: SparkSession, data_dir: str) -> StoredModels:
    """Load the stored deposit model with the highest id."""
    return StoredModels.load_newest(
        LOGISTIC_TERMS.load(spark, data_dir), NUMERIC_COLUMNS, STRING_COLUMNS
    )


def load_default_forest(spark: SparkSession, data_dir: str) -> Forest:
    """Load the stored forest, which only scores records with no null numeric features."""
    return Forest.from_nodes(FOREST_NODES.load(spark, data_dir), NUMERIC_COLUMNS)


def stored_logistic_scores(
    spark: SparkSession, data_dir: str, target: Location | None = None
) -> DataFrame:
    """Write the latest deposit model's scores to a new table, skipping records with null numeric features."""
    scored = load_latest_deposit_model(spark, data_dir).score(
        CONTACTS.load(spark, data_dir).filter(all_not_null(NUMERIC_COLUMNS))
    )
    scores = scored.select("id", "margin", "probability", "prediction")
    return write_table(scores, target or new_location(spark, "deposit-scores"))


def stored_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored forest's votes and scores for records with no null numeric features, without a shuffle."""
    scored = load_default_forest(spark, data_dir).score(
        CONTACTS.load(spark, data_dir).filter(all_not_null(NUMERIC_COLUMNS))
    )
    return scored.select("id", "votes", "probability", "prediction")


def branch_top_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three open records (no deposit outcome yet) per branch by deposit probability.

    Only the latest message per record is used. Scoring runs before deduplication so that fewer columns are shuffled.
    """
    scored = load_latest_deposit_model(spark, data_dir).score(
        ARRIVALS.load(spark, data_dir)
    )
    is_open = col("deposit").isNull() & all_not_null(["branch_id", *NUMERIC_COLUMNS])
    messages = scored.select(
        "id",
        *MESSAGE_ORDER,
        "branch_id",
        "margin",
        "probability",
        is_open.alias("is_open")
    )
    candidates = get_latest_per_key(messages, ["id"], MESSAGE_ORDER).filter("is_open")
    top_prospects = get_top_n_per_group(
        candidates, "branch_id", [desc("margin"), asc("id")], PROSPECTS_PER_BRANCH
    )
    return top_prospects.select("branch_id", "place", "id", "probability")
