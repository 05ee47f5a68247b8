"""Table definitions, feature columns and row filters for the bank models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fitloom.functions.numbers import all_not_null, indicator
from fitloom.sources.tables import Table

CONTACTS = Table(
    "bank_contacts",
    {
        "id": "bigint",
        "branch_id": "bigint",
        "age": "int",
        "job": "string",
        "marital": "string",
        "education": "string",
        "in_default": "string",
        "balance": "int",
        "housing": "string",
        "loan": "string",
        "contact": "string",
        "contact_day": "int",
        "contact_month": "string",
        "duration": "int",
        "campaign": "int",
        "pdays": "int",
        "previous": "int",
        "poutcome": "string",
        "deposit": "string",
    },
    aliases={"default": "in_default", "day": "contact_day", "month": "contact_month"},
    optional=("id", "branch_id", "contact_month"),
)
# Change feed of inserts and updates. Each message holds a record's full new state and may be redelivered.
ARRIVALS = Table(
    "bank_arrivals",
    {
        "message_id": "bigint",
        "changed_at": "timestamp",
        "received_at": "timestamp",
        **CONTACTS.columns,
    },
)
CSV_LINES = Table(
    "bank_csv_lines", {"file_id": "bigint", "line_no": "int", "line_text": "string"}
)
# The deployed deposit models and default risk forest.
LOGISTIC_TERMS = Table(
    "logistic_terms",
    {
        "term_id": "bigint",
        "model_id": "bigint",
        "feature": "string",
        "category": "string",
        "weight": "double",
    },
)
FOREST_NODES = Table(
    "forest_nodes",
    {
        "node_id": "bigint",
        "tree_no": "int",
        "node_no": "int",
        "feature": "string",
        "threshold": "double",
        "category": "string",
        "yes_share": "double",
    },
)

NUMERIC_COLUMNS = CONTACTS.columns_of_type("int")
STRING_COLUMNS = CONTACTS.columns_of_type("string")
# Columns excluded from all training jobs and from the deposit model, respectively.
UNUSED_COLUMNS = ("id", "branch_id", "contact_month")
DEPOSIT_EXCLUDED_COLUMNS = (*UNUSED_COLUMNS, "contact", "contact_day", "in_default")
CATEGORICAL_COLUMNS = tuple(
    name for name in STRING_COLUMNS if name not in UNUSED_COLUMNS
)

# Features of the deposit model and the numeric-only default risk model.
DEPOSIT_CATEGORICAL_FEATURES = (
    "job",
    "marital",
    "education",
    "housing",
    "loan",
    "poutcome",
)
DEPOSIT_NUMERIC_FEATURES = (
    "age",
    "balance",
    "duration",
    "campaign",
    "pdays",
    "previous",
)
DEPOSIT_FEATURES = (*DEPOSIT_CATEGORICAL_FEATURES, *DEPOSIT_NUMERIC_FEATURES)
DEFAULT_RISK_FEATURES = (
    "age",
    "duration",
    "pdays",
    "previous",
    "campaign",
    "balance",
    "contact_day",
)

# Sort key for messages about the same record; the highest value is the latest.
MESSAGE_ORDER = ("changed_at", "message_id")

TRAIN_SHARE = 0.7
TEST_SHARE = 0.3
FOLDS = 2
SEED = 1


def is_yes(column_name: str) -> Column:
    """Check whether the column is exactly ``yes``; other spellings do not match."""
    return col(column_name) == "yes"


def filter_complete_deposit_records(
    records: DataFrame, features: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Keep records where ``deposit`` is exactly ``yes`` or ``no`` and all features are non-null."""
    return records.filter(col("deposit").isin("yes", "no") & all_not_null(features))


def build_deposit_examples(
    records: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the features and a binary ``label`` from records with a known deposit outcome and no null features."""
    return filter_complete_deposit_records(records, features).select(
        *keep, *features, indicator(is_yes("deposit")).alias("label")
    )


def build_default_risk_examples(
    records: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the seven numeric features and a ``label`` (1 if ``in_default`` is yes), dropping rows where any is null."""
    complete_records = records.filter(
        all_not_null(["in_default", *DEFAULT_RISK_FEATURES])
    )
    return complete_records.select(
        *keep, *DEFAULT_RISK_FEATURES, indicator(is_yes("in_default")).alias("label")
    )
