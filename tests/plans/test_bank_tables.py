"""Test side effects and other behaviour of the bank load, split and merge jobs beyond their returned rows."""

import numpy as np
import pandas as pd
import pytest

from fitloom.plans.bank.balance import balance_regression_terms
from fitloom.plans.bank.exports import bank_csv_load
from fitloom.plans.bank.profiling import bank_complete_rows, bank_distinct_estimates
from fitloom.plans.bank.quality import model_roc_approx
from fitloom.plans.bank.scoring import stored_logistic_scores
from fitloom.plans.bank.splitting import keyed_split_folds
from fitloom.plans.bank.tables import CONTACTS
from fitloom.sources.tables import Location
from tests.support import brute_force
from tests.support.compare import load


def test_registers_view_with_all_records(spark, odd_dir):
    bank_complete_rows(spark, odd_dir, view="calls")
    assert spark.sql("SELECT count(*) FROM calls").first()[0] == len(
        load(odd_dir, "bank_contacts")
    )


def test_writes_train_and_test_splits_to_separate_partitions(spark, odd_dir, tmp_path):
    keyed_split_folds(spark, odd_dir, Location(str(tmp_path / "split")))
    train, test = (
        pd.read_parquet(tmp_path / "split" / f"side={split}")
        for split in ("train", "test")
    )
    assert list(train) == list(test) == [*CONTACTS.columns, "fold"]
    assert len(train) + len(test) == len(load(odd_dir, "bank_contacts"))
    assert not set(train.id) & set(test.id)


def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, sample_dir, tmp_path
):
    records = load(sample_dir, "bank_contacts")
    estimates = (
        bank_distinct_estimates(spark, sample_dir).toPandas().set_index("column_name")
    )
    assert estimates.filled_rows.to_dict() == records.count().to_dict()
    assert estimates.distinct_estimate.to_dict() == pytest.approx(
        records.nunique().to_dict(), rel=0.03
    )

    contacts_df = CONTACTS.load(spark, sample_dir)
    contacts_df.union(contacts_df).repartition(5).write.parquet(
        f"{tmp_path}/bank_contacts.parquet"
    )
    estimates_with_duplicates = (
        bank_distinct_estimates(spark, str(tmp_path))
        .toPandas()
        .set_index("column_name")
    )
    assert (
        estimates_with_duplicates.distinct_estimate.to_dict()
        == estimates.distinct_estimate.to_dict()
    )


def test_balance_regression_matches_reference_implementation(spark, odd_dir, any_size):
    categorical_cols = ["job", "marital", "education", "housing", "loan"]
    records = load(odd_dir, "bank_contacts").dropna(
        subset=[*categorical_cols, "age", "balance"]
    )
    features = brute_force.encode(records, categorical_cols, ["age"])
    weights = brute_force.least_squares(features, records.balance)
    terms = dict(balance_regression_terms(spark, odd_dir).collect())
    assert terms == pytest.approx(
        dict(zip(["intercept", *features], weights)), abs=1e-5 * np.std(records.balance)
    )
