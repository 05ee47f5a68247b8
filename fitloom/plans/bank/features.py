"""Feature vectors for the bank records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fitloom.folders import new_output_path
from fitloom.functions.numbers import all_not_null
from fitloom.operators.columns import ColumnRoles
from fitloom.operators.encoding import FeatureEncoder, FeatureEncoding
from fitloom.operators.splits import assign_split
from fitloom.plans.bank.tables import (
    ARRIVALS,
    CATEGORICAL_COLUMNS,
    CONTACTS,
    DEPOSIT_CATEGORICAL_FEATURES,
    DEPOSIT_FEATURES,
    DEPOSIT_NUMERIC_FEATURES,
    NUMERIC_COLUMNS,
    TRAIN_SHARE,
    UNUSED_COLUMNS,
)
from fitloom.plans.results import JobResult, reported
from fitloom.sources.tables import Location


def run_bank_features(spark: SparkSession, source: Location) -> JobResult:
    """Assemble each complete record's categorical and numeric features into a vector, keeping the raw columns."""
    records, malformed_line_count = CONTACTS.read_counting(spark, source)
    roles = ColumnRoles.of(records.schema, drop=UNUSED_COLUMNS)
    complete_records = records.filter(all_not_null(roles.features))
    encoding = FeatureEncoder(roles.categorical, roles.numeric).fit(complete_records)
    encoded = encoding.with_arrays(complete_records).select(
        "id", "features", *roles.features
    )
    columns_by_role = {"categorical": roles.categorical, "numeric": roles.numeric}
    return reported(
        "bank features",
        encoded,
        **columns_by_role,
        slot_count=encoding.slot_count,
        wrong_width_lines=malformed_line_count
    )


def bank_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete bank record with a vector of its one-hot encoded categories and numeric features."""
    return run_bank_features(spark, CONTACTS.location(data_dir)).rows


def feature_slot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source column, category and non-zero record count for each slot of the bank feature vector."""
    complete_records = CONTACTS.load(spark, data_dir).filter(
        all_not_null([*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS])
    )
    return (
        FeatureEncoder(CATEGORICAL_COLUMNS, NUMERIC_COLUMNS)
        .fit(complete_records)
        .slot_usage(complete_records)
    )


def branch_sparse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse feature vectors with a one-hot slot per branch, regardless of cardinality."""
    categorical_columns = ["branch_id", "job"]
    complete_records = CONTACTS.load(spark, data_dir).filter(
        all_not_null([*categorical_columns, *DEPOSIT_NUMERIC_FEATURES])
    )
    encoding = FeatureEncoder(categorical_columns, DEPOSIT_NUMERIC_FEATURES).fit(
        complete_records
    )
    slot_count = lit(encoding.slot_count).cast("int").alias("slot_count")
    return encoding.with_sparse_entries(complete_records).select(
        "id", slot_count, "slots", "slot_values"
    )


def train_fitted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode both splits with an encoder fitted only on the training set to avoid data leakage."""
    complete_records = CONTACTS.load(spark, data_dir).filter(
        all_not_null(DEPOSIT_FEATURES)
    )
    records_with_split = complete_records.withColumn(
        "side", assign_split("id", TRAIN_SHARE)
    )
    encoding = FeatureEncoder(
        DEPOSIT_CATEGORICAL_FEATURES, DEPOSIT_NUMERIC_FEATURES
    ).fit(records_with_split.filter(col("side") == "train"))
    return encoding.with_arrays(records_with_split, unseen="unseen").select(
        "id", "side", "features", "unseen"
    )


def save_deposit_encoding(records: DataFrame, path: str) -> None:
    """Fit the deposit model's feature encoding on the complete records and save it to a new path."""
    FeatureEncoder(DEPOSIT_CATEGORICAL_FEATURES, DEPOSIT_NUMERIC_FEATURES).fit(
        records.filter(all_not_null(DEPOSIT_FEATURES))
    ).save(path)


def encode_messages(messages: DataFrame, encoding_path: str) -> DataFrame:
    """Deduplicate messages and apply a saved encoding. ``status`` gives the reason for any null feature vector."""
    encoding = FeatureEncoding.load(encoding_path)
    input_columns = [*encoding.categorical, *encoding.numeric]
    encoded = encoding.with_arrays(
        messages.select("message_id", *input_columns).distinct(), unseen="unseen"
    )
    status = (
        when(~all_not_null(input_columns), "null_input")
        .when(col("unseen") > 0, "unseen_category")
        .otherwise("ok")
    )
    features = when(col("status") == "ok", col("features"))
    return encoded.withColumn("status", status).select(
        "message_id", "status", features.alias("features")
    )


def arrival_features(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit an encoding on the bank records, save it to ``model_path``, then reload it and apply it to the arrivals feed."""
    path = model_path or new_output_path(spark, "deposit-encoding")
    save_deposit_encoding(CONTACTS.load(spark, data_dir), path)
    return encode_messages(ARRIVALS.load(spark, data_dir), path)
