"""Data profiling for the bank records: column roles, null counts and cardinality."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.columns import ColumnRoles, drop_nulls_via_view
from fitloom.operators.profiling import (
    estimate_distinct,
    count_null_patterns,
    profile_columns,
)
from fitloom.plans.bank.tables import (
    CONTACTS,
    DEFAULT_RISK_FEATURES,
    DEPOSIT_EXCLUDED_COLUMNS,
    is_yes,
)
from fitloom.sources.tables import read_table

# Columns that must be non-null for the numeric-only default risk model.
REQUIRED_COLUMNS = ("in_default", *DEFAULT_RISK_FEATURES)


def bank_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's position, data type, role in the deposit model and null count."""
    records = read_table(spark, CONTACTS.location(data_dir))
    return profile_columns(
        records, ColumnRoles.of(records.schema, "deposit", DEPOSIT_EXCLUDED_COLUMNS)
    )


def bank_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to identify those that would produce very wide vectors when encoded."""
    return estimate_distinct(read_table(spark, CONTACTS.location(data_dir)))


def bank_complete_rows(
    spark: SparkSession, data_dir: str, view: str = "bank_records"
) -> DataFrame:
    """Register the records as the SQL view ``view`` and return those with no nulls in the required columns."""
    return drop_nulls_via_view(
        CONTACTS.load(spark, data_dir), view, REQUIRED_COLUMNS
    ).drop("branch_id", "contact_month")


def null_filter_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records dropped for each null pattern, and how many of them are in default."""
    return count_null_patterns(
        CONTACTS.load(spark, data_dir), REQUIRED_COLUMNS, yes_rows=is_yes("in_default")
    )
