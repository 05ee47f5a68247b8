"""Synthetic bank contact records for tests."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.plans.bank.tables import CONTACTS


def make_synthetic_contacts(spark: SparkSession, row_count: int) -> DataFrame:
    """Generate a single partition of records with unique IDs and no nulls. All string values are "yes" or "no"."""
    column_exprs = [
        (
            f"if(hash(id, '{name}') > 0, 'yes', 'no') AS {name}"
            if dtype == "string"
            else f"{dtype}(id % 23) AS {name}"
        )
        for name, dtype in CONTACTS.columns.items()
        if name != "id"
    ]
    return spark.range(row_count, numPartitions=1).selectExpr("id", *column_exprs)
