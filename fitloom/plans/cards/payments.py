"""Card payment tables: loading, previewing, profiling and preparing training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.frames import create_local_dataframe, rebalance_scan
from fitloom.functions.numbers import all_finite
from fitloom.functions.vectors import to_numeric_array
from fitloom.operators.columns import cast_columns, get_feature_columns, preview
from fitloom.operators.metrics import for_every_model
from fitloom.operators.profiling import estimate_percentiles, unpivot_finite_values
from fitloom.operators.roc import compute_auc
from fitloom.sources.csv_exports import parse_by_position
from fitloom.sources.tables import Location, Table, new_location, write_table

SIGNALS = tuple(f"v{number}" for number in range(1, 29))
FEATURES = (*SIGNALS, "amount")
PAYMENTS = Table(
    "card_payments",
    {"payment_id": "bigint", **dict.fromkeys(FEATURES, "double"), "fraud_class": "int"},
)
CSV_LINES = Table(
    "card_csv_lines", {"file_id": "bigint", "line_no": "int", "line_text": "string"}
)

HONEST, FRAUD = 0, 1
PERCENTILES = (1, 25, 50, 75, 99)


def select_valid_payments(payments: DataFrame) -> DataFrame:
    """Select payments labelled legitimate or fraudulent whose features are all finite as 32-bit floats.

    Columns are resolved by position: the first is the payment key, the last becomes ``label``, the rest are features.
    """
    typed_payments = cast_columns(payments, payments.columns[1:], "float").toDF(
        *payments.columns[:-1], "label"
    )
    return typed_payments.filter(
        col("label").isin(HONEST, FRAUD) & all_finite(get_feature_columns(payments))
    )


def card_csv_load(
    spark: SparkSession, data_dir: str, target: Location | None = None
) -> DataFrame:
    """Load the raw exports into a table of float ``features`` and ``label``; malformed fields become null."""
    parsed_lines = parse_by_position(CSV_LINES.load(spark, data_dir), "float")
    return write_table(parsed_lines, target or new_location(spark, "card-records"))


def card_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first four anonymised features of the five payments with the lowest ids."""
    return preview(PAYMENTS.load(spark, data_dir), "payment_id", SIGNALS[:4])


def card_training_table(
    spark: SparkSession, data_dir: str, target: Location | None = None
) -> DataFrame:
    """Write valid payments as labelled float feature vectors for reuse across training runs."""
    payments = select_valid_payments(PAYMENTS.load(spark, data_dir))
    examples = payments.select(
        "payment_id",
        to_numeric_array(get_feature_columns(payments), "float").alias("features"),
        "label",
    )
    return write_table(examples, target or new_location(spark, "card-training"))


def card_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each feature, separately for legitimate and fraudulent payments."""
    return estimate_percentiles(
        _load_feature_values(spark, data_dir),
        "value",
        PERCENTILES,
        ["feature", "fraud_class"],
    )


def card_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact univariate ROC AUC. An AUC below 0.5 means fraud tends to have lower values."""
    auc_by_feature = compute_auc(
        _load_feature_values(spark, data_dir),
        col("value"),
        col("fraud_class") == FRAUD,
        ["feature"],
    )
    features = create_local_dataframe(
        spark, [(name,) for name in FEATURES], "feature string"
    )
    return for_every_model(auc_by_feature, features).select(
        "feature",
        col("positives").alias("fraud_rows"),
        col("negatives").alias("honest_rows"),
        "auc",
    )


def _load_feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_payments = rebalance_scan(PAYMENTS.load(spark, data_dir)).filter(
        col("fraud_class").isin(HONEST, FRAUD)
    )
    return unpivot_finite_values(labelled_payments, FEATURES, keep=["fraud_class"])
