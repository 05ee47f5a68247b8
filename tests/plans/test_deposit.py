import numpy as np
import pandas as pd
import pytest
from fitloom.plans.bank.challenger import deposit_challenger_report
from fitloom.plans.bank.exports import deposit_fit_from_csv
from fitloom.sources.tables import Location
from tests.support import brute_force
from tests.support.compare import load, run_reference_sql

CATEGORICAL_FEATURES = ["job", "marital", "education", "housing", "loan", "poutcome"]
NUMERIC_FEATURES = ["age", "balance", "duration", "campaign", "pdays", "previous"]


def label_records(records: pd.DataFrame, feature_cols: list[str]) -> pd.DataFrame:
    valid_records = records[records.deposit.isin(["yes", "no"])].dropna(
        subset=feature_cols
    )
    return valid_records.assign(label=(valid_records.deposit == "yes").astype(int))


def assert_ridge_terms(
    terms: pd.DataFrame, features: pd.DataFrame, labels: pd.Series
) -> None:
    weights = brute_force.logistic(features, labels, 0.01)
    scale = np.append(1, brute_force.deviations(features))
    assert sorted(terms.term) == sorted(["intercept", *features])
    terms = terms.set_index("term").loc[["intercept", *features]]
    assert terms.coefficient.to_numpy() * scale == pytest.approx(
        weights * scale, abs=1e-5
    )
    assert terms.odds_ratio.to_numpy() == pytest.approx(
        np.exp(weights * scale), rel=1e-5
    )


def test_fit_from_csv_matches_reference_coefficients(spark, sample_dir):
    records = label_records(
        run_reference_sql(sample_dir, "bank_csv_load").to_pandas(),
        CATEGORICAL_FEATURES + NUMERIC_FEATURES,
    )
    terms = deposit_fit_from_csv(spark, sample_dir).toPandas()
    assert_ridge_terms(
        terms,
        brute_force.encode(records, CATEGORICAL_FEATURES, NUMERIC_FEATURES),
        records.label,
    )


def test_challenger_is_saved_and_evaluated_on_holdout_set(spark, odd_dir, tmp_path):
    records = label_records(load(odd_dir, "bank_contacts"), NUMERIC_FEATURES)
    train_mask = brute_force.hash_fraction(records.id, "split") < 0.7
    train = records[train_mask].dropna(subset=CATEGORICAL_FEATURES)
    test = records[~train_mask].dropna(subset="contact_day")
    weights = brute_force.logistic(
        brute_force.encode(train, CATEGORICAL_FEATURES, NUMERIC_FEATURES),
        train.label,
        0.01,
    )
    margins = (
        brute_force.add_intercept_column(
            brute_force.encode(test, CATEGORICAL_FEATURES, NUMERIC_FEATURES, train)
        )
        * weights
    ).sum(axis=1)

    *existing_models, challenger = sorted(
        deposit_challenger_report(
            spark, odd_dir, Location(str(tmp_path / "terms"))
        ).collect()
    )
    existing_ids = sorted(set(load(odd_dir, "logistic_terms").model_id))
    assert [row[:3] for row in existing_models] == [
        (model_id, False, len(test)) for model_id in existing_ids
    ]
    assert challenger[:3] == (existing_ids[-1] + 1, True, len(test))
    assert challenger.accuracy == pytest.approx(((margins > 0) == test.label).mean())
    assert challenger.log_loss == pytest.approx(
        brute_force.log_loss(margins, test.label)
    )
    assert challenger.auc == pytest.approx(brute_force.auc(margins, test.label))
    assert sorted(pd.read_parquet(tmp_path / "terms").weight) == pytest.approx(
        sorted(weights), abs=1e-6
    )
