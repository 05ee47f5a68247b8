"""Shop table definitions and raw CSV ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.functions.numbers import all_finite, all_not_null
from fitloom.sources.csv_exports import parse_files
from fitloom.sources.tables import Location, Table, new_location, write_table

# The four usage features and the regression target, yearly spend.
FEATURES = (
    "avg_session_length",
    "time_on_app",
    "time_on_website",
    "length_of_membership",
)
LABEL = "yearly_amount_spent"

MEMBERS = Table(
    "shop_members",
    {
        "member_id": "bigint",
        "store_id": "bigint",
        "email": "string",
        "address": "string",
        **dict.fromkeys([*FEATURES, LABEL], "double"),
    },
    optional=("member_id", "store_id", "email", "address"),
    multi_line=True,
)
CSV_FILES = Table(
    "shop_csv_files",
    {"file_id": "bigint", "file_name": "string", "file_text": "string"},
)


def filter_valid_members(members: DataFrame) -> DataFrame:
    """Keep members whose features and label are all non-null and finite."""
    numeric_columns = [*FEATURES, LABEL]
    return members.filter(all_not_null(numeric_columns) & all_finite(numeric_columns))


def parse_member_exports(files: DataFrame) -> DataFrame:
    """Parse the raw CSV files, keeping records with all nine fields and a non-null member id."""
    return parse_files(files, MEMBERS.columns).filter(col("member_id").isNotNull())


def shop_csv_load(
    spark: SparkSession, data_dir: str, target: Location | None = None
) -> DataFrame:
    """Load the raw CSV files, which contain quoted multiline addresses, into a typed table."""
    return write_table(
        parse_member_exports(CSV_FILES.load(spark, data_dir)),
        target or new_location(spark, "shop-members"),
    )
