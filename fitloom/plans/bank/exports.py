"""Validation, loading, schema inference and model training for raw CSV exports of bank records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fitloom.frames import cached
from fitloom.plans.bank.deposit import fit_deposit_terms
from fitloom.plans.bank.tables import CONTACTS, CSV_LINES, DEPOSIT_FEATURES
from fitloom.sources.csv_exports import (
    ACCEPTED,
    REJECTION_REASONS,
    count_outcomes,
    infer_column_types,
    parse_by_header,
)
from fitloom.sources.tables import (
    Location,
    new_location,
    require_target_absent,
    write_table,
)

EXPORTED_COLUMNS = {
    name: data_type
    for name, data_type in CONTACTS.columns.items()
    if name != "branch_id"
}


def bank_csv_load(
    spark: SparkSession,
    data_dir: str,
    target: Location | None = None,
    quarantine: Location | None = None,
) -> DataFrame:
    """Load accepted lines into a typed table and quarantine rejected lines with their rejection reason."""
    target = target or new_location(spark, "bank-records")
    quarantine = quarantine or new_location(spark, "bank-rejected-lines")
    require_target_absent(spark, target)
    require_target_absent(spark, quarantine)
    outcome = col("outcome")
    is_rejected = outcome.isin(*REJECTION_REASONS)
    lines = _parse_exports(spark, data_dir).withColumn(
        "line_text", when(is_rejected, col("line_text"))
    )
    with cached(lines) as lines:
        rejected_lines = lines.filter(is_rejected).select(
            "file_id", "line_no", outcome.alias("reason"), "line_text"
        )
        write_table(rejected_lines, quarantine)
        return write_table(
            lines.filter(outcome == ACCEPTED).drop("outcome", "line_text"), target
        )


def bank_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty, invalid and valid lines per file to detect bad exports before training."""
    return count_outcomes(_parse_exports(spark, data_dir))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to reveal where a malformed value makes a numeric column look categorical."""
    return infer_column_types(CSV_LINES.load(spark, data_dir))


def deposit_fit_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the deposit model directly on valid CSV lines, without an intermediate table, and return its terms."""
    accepted_lines = _parse_exports(spark, data_dir).filter(col("outcome") == ACCEPTED)
    with cached(accepted_lines.select(*DEPOSIT_FEATURES, "deposit")) as records:
        return fit_deposit_terms(records).select("term", "coefficient", "odds_ratio")


def _parse_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_by_header(
        CSV_LINES.load(spark, data_dir), EXPORTED_COLUMNS, CONTACTS.aliases, key="id"
    )
