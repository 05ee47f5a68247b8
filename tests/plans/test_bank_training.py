import numpy as np
import pandas as pd
import pytest
from fitloom.plans.bank.features import run_bank_features
from fitloom.plans.bank.tables import CONTACTS
from fitloom.settings import DENSE_SLOTS
from fitloom.sources.tables import Location
from tests.support import brute_force
from tests.support.compare import assert_same_rows, load, run_reference_sql


def assert_examples(
    predictions: pd.DataFrame,
    records: pd.DataFrame,
    labels: pd.Series,
    features: pd.DataFrame,
) -> None:
    expected = sorted(zip(records.id, labels, features.to_numpy().tolist()))
    assert (
        sorted(zip(predictions.id, predictions.label, map(list, predictions.features)))
        == expected
    )
    assert predictions.held_out.mean() == pytest.approx(0.3, abs=0.02)
    assert (predictions.groupby("id").held_out.nunique() == 1).all()
    probabilities = np.stack(predictions.probability)
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert list(predictions.prediction) == list(probabilities.argmax(axis=1))


def assert_published(
    predictions: pd.DataFrame, report: dict, target: Location
) -> pd.DataFrame:
    written = pd.read_parquet(target.path)
    held_out = predictions[predictions.held_out]
    assert sorted(zip(written.id, written.prediction)) == sorted(
        zip(held_out.id, held_out.prediction)
    )
    assert report["test_error"] == pytest.approx(
        (held_out.prediction != held_out.label).mean()
    )
    return written


def assert_forest_quality(
    predictions: pd.DataFrame, written: pd.DataFrame, auc_tolerance: float = 0.05
) -> None:
    train = predictions[~predictions.held_out]
    test = predictions[predictions.held_out]
    tree_probs = brute_force.gini_tree(
        np.stack(train.features), train.label, np.stack(test.features)
    )
    forest_probs = np.stack(test.probability)
    assert (
        brute_force.auc(forest_probs[:, 1], test.label)
        > brute_force.auc(tree_probs[:, 1], test.label) - auc_tolerance
    )
    assert np.stack(written.votes) == pytest.approx(10 * np.stack(written.probability))


@pytest.fixture
def target(tmp_path) -> Location:
    return Location(str(tmp_path / "scores"))


def test_csv_export_features_match_table_features(spark, sample_dir, tmp_path):
    records = (
        load(sample_dir, "bank_contacts").drop(columns="branch_id").convert_dtypes()
    )
    header_names = {name: alias for alias, name in CONTACTS.aliases.items()}
    exported = records.rename(columns=header_names).rename(columns=str.upper)
    exported[sorted(exported)].to_csv(tmp_path / "bank.csv", index=False)
    result = run_bank_features(spark, Location(str(tmp_path / "bank.csv"), "csv"))
    assert_same_rows(result.rows, run_reference_sql(sample_dir, "bank_features_job"))
    assert (len(result.report["categorical"]), len(result.report["numeric"])) == (9, 7)
