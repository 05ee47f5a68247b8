"""Linear regression of account balance on one-hot encoded and numeric features."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.frames import create_local_dataframe
from fitloom.functions.numbers import all_not_null
from fitloom.operators.encoding import FeatureEncoder
from fitloom.operators.least_squares import fit_encoded_least_squares
from fitloom.plans.bank.tables import CONTACTS

BALANCE_CATEGORICAL_FEATURES = ("job", "marital", "education", "housing", "loan")


def balance_regression_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balance coefficients for age and each category, relative to each column's least frequent category."""
    complete_df = CONTACTS.load(spark, data_dir).filter(
        all_not_null([*BALANCE_CATEGORICAL_FEATURES, "age", "balance"])
    )
    encoding = FeatureEncoder(BALANCE_CATEGORICAL_FEATURES, ["age"]).fit(complete_df)
    fit = fit_encoded_least_squares(complete_df, encoding, "balance")
    terms_df = create_local_dataframe(
        spark,
        [(None, fit.intercept), *enumerate(fit.coefficients)],
        "slot int, coefficient double",
    )
    return encoding.name_slots(terms_df).select("term", "coefficient")
