import csv
import io
import re

import numpy as np
import pandas as pd
import pytest

from fitloom.plans.shop import spend
from fitloom.plans.shop.members import FEATURES, LABEL, MEMBERS
from fitloom.sources.tables import Location
from tests.support import brute_force
from tests.support.compare import load
from tests.support.odd_tables import SHOP_HEADER

FEATURE_COLUMNS = list(FEATURES)


def load_valid_members(data_dir: str) -> pd.DataFrame:
    members = load(data_dir, "shop_members")
    return members[np.isfinite(members[[*FEATURE_COLUMNS, LABEL]]).all(axis=1)]


def fit(members: pd.DataFrame, feature_cols=FEATURE_COLUMNS) -> np.ndarray | None:
    return brute_force.least_squares(members[feature_cols], members[LABEL])


def residuals(
    members: pd.DataFrame, weights: np.ndarray, feature_cols=FEATURE_COLUMNS
) -> pd.Series:
    return (
        members[LABEL]
        - brute_force.add_intercept_column(members[feature_cols]) @ weights
    )


def rmse(errors: pd.Series) -> float:
    return np.sqrt((errors**2).mean())


def sides(members: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    train_mask = brute_force.hash_fraction(members.member_id, "split") < 0.75
    return members[train_mask], members[~train_mask]


@pytest.fixture
def dependent_dir(odd_dir, tmp_path) -> str:
    members = load(odd_dir, "shop_members").astype({"store_id": "Int64"})
    members.assign(time_on_app=members.time_on_website / 3 + 1).to_parquet(
        tmp_path / "shop_members.parquet"
    )
    return str(tmp_path)


def test_job_fits_on_training_split_only(spark, sample_dir):
    result = spend.run_spend_regression(spark, MEMBERS.location(sample_dir))
    predictions = result.rows.toPandas().merge(
        load_valid_members(sample_dir), how="outer", validate="1:1"
    )
    weights = fit(predictions[~predictions.held_out])
    assert abs(predictions.held_out.sum() - len(predictions) / 4) < 5 * np.sqrt(
        len(predictions) * 3 / 16
    )
    assert np.array_equal(np.stack(predictions.features), predictions[FEATURE_COLUMNS])
    assert (predictions.label - predictions.prediction).to_numpy() == pytest.approx(
        residuals(predictions, weights).to_numpy(), abs=1e-7
    )
    assert [
        result.report["intercept"],
        *result.report["coefficients"].values(),
    ] == pytest.approx(weights)
    assert result.report["held_out"]["rmse"] == pytest.approx(
        rmse(residuals(predictions[predictions.held_out], weights))
    )


def test_job_reads_multiline_csv_with_spaces_in_headers_and_no_ids(
    spark, odd_dir, tmp_path
):
    exported = load(odd_dir, "shop_members").set_axis(SHOP_HEADER.split(","), axis=1)
    exported.drop(columns=["Member Id", "Store Id"]).to_csv(
        tmp_path / "members.csv", index=False
    )
    predictions = spend.run_spend_regression(
        spark, Location(str(tmp_path / "members.csv"), "csv")
    ).rows.toPandas()
    assert sorted(predictions.label) == sorted(load_valid_members(odd_dir)[LABEL])
    assert 0.1 < predictions.held_out.mean() < 0.4


def test_coefficients_and_standard_errors(spark, odd_dir):
    members = load_valid_members(odd_dir)
    terms = spend.spend_coefficients(spark, odd_dir).toPandas()
    design = brute_force.add_intercept_column(members[FEATURE_COLUMNS])
    variance = (residuals(members, fit(members)) ** 2).sum() / (len(members) - 5)
    assert list(terms.term) == ["intercept", *FEATURE_COLUMNS]
    assert terms.coefficient.to_numpy() == pytest.approx(fit(members), rel=1e-9)
    assert terms.std_error.to_numpy() == pytest.approx(
        np.sqrt(variance * np.linalg.inv(design.T @ design).diagonal())
    )
    assert set(terms.member_count) == {len(members)}


def test_estimates_are_null_without_residual_degrees_of_freedom(
    spark, sample_dir, tmp_path
):
    load_valid_members(sample_dir).head(5).astype({"store_id": "Int64"}).to_parquet(
        tmp_path / "shop_members.parquet"
    )
    terms = spend.spend_coefficients(spark, str(tmp_path)).drop("term").collect()
    assert list(map(tuple, terms)) == [(None, None, 5)] * 5


def test_holdout_metrics(spark, odd_dir):
    train, test = sides(load_valid_members(odd_dir))
    metrics = {
        split: values
        for split, *values in spend.spend_holdout_metrics(spark, odd_dir).collect()
    }
    for split, members in {"train": train, "test": test}.items():
        errors = residuals(members, fit(train))
        r2 = 1 - (errors**2).mean() / members[LABEL].var(ddof=0)
        assert metrics[split] == pytest.approx(
            [len(members), rmse(errors), errors.abs().mean(), r2]
        )


def test_worst_predictions(spark, sample_dir):
    train, test = sides(load_valid_members(sample_dir))
    expected = test.assign(residual=residuals(test, fit(train))).sort_values(
        "residual", key=abs, ascending=False
    )[:40]
    actual = (
        spend.spend_worst_predictions(spark, sample_dir).toPandas().sort_values("place")
    )
    assert list(actual.place) == list(range(1, 41))
    assert list(actual.member_id) == list(expected.member_id)
    assert actual.residual.to_numpy() == pytest.approx(expected.residual.to_numpy())


def test_unlabelled_predictions_are_written_once(spark, odd_dir, tmp_path):
    members = load(odd_dir, "shop_members").sort_values("member_id")
    target = Location(str(tmp_path / "predictions"))
    unlabelled = members[
        np.isfinite(members[FEATURE_COLUMNS]).all(axis=1) & ~np.isfinite(members[LABEL])
    ]
    spend.spend_unlabelled_predictions(spark, odd_dir, target)
    with pytest.raises(FileExistsError):
        spend.spend_unlabelled_predictions(spark, odd_dir, target)
    written = pd.read_parquet(target.path).sort_values("member_id")
    assert list(written.member_id) == list(unlabelled.member_id)
    expected = brute_force.add_intercept_column(unlabelled[FEATURE_COLUMNS]) @ fit(
        load_valid_members(odd_dir)
    )
    assert written.prediction.to_numpy() == pytest.approx(expected)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_models_by_store(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    models = {
        row.store_id: row
        for row in spend.spend_models_by_store(spark, data_dir).collect()
    }
    members_by_store = load_valid_members(data_dir).groupby("store_id")
    assert {
        store_id: row.member_count for store_id, row in models.items()
    } == members_by_store.size().to_dict()
    for store_id, members in members_by_store:
        non_constant_cols = [
            name for name in FEATURE_COLUMNS if members[name].nunique() > 1
        ]
        model = models[store_id]
        weights = fit(members, non_constant_cols)
        if len(members) < 10 or weights is None:
            assert model.intercept is model.coefficients is model.rmse is None
        else:
            coefficients = dict(zip(non_constant_cols, weights[1:]))
            assert model.coefficients == [
                pytest.approx(coefficients[name]) if name in coefficients else 0
                for name in FEATURE_COLUMNS
            ]
            expected_rmse = rmse(residuals(members, weights, non_constant_cols))
            assert [model.intercept, model.rmse] == pytest.approx(
                [weights[0], expected_rmse]
            )


def test_cross_validation(spark, odd_dir):
    members = load_valid_members(odd_dir)
    in_first_fold = brute_force.hash_fraction(members.member_id, "fold") < 0.5
    rows = spend.spend_cross_validation(spark, odd_dir).collect()
    assert [row.left_out for row in rows] == ["none", *FEATURE_COLUMNS]
    for row in rows:
        feature_cols = [name for name in FEATURE_COLUMNS if name != row.left_out]
        fold_rmse = [
            rmse(
                residuals(
                    members[fold], fit(members[~fold], feature_cols), feature_cols
                )
            )
            for fold in (in_first_fold, ~in_first_fold)
        ]
        assert [*row.fold_rmse, row.mean_rmse] == pytest.approx(
            [*fold_rmse, np.mean(fold_rmse)], rel=1e-9
        )


@pytest.mark.parametrize(
    ("tables", "measures"),
    [
        ("sample_dir", FEATURE_COLUMNS),
        ("dependent_dir", [FEATURE_COLUMNS[0], *FEATURE_COLUMNS[2:]]),
    ],
)
def test_error_quantiles(spark, request, tables, measures):
    data_dir = request.getfixturevalue(tables)
    members = load_valid_members(data_dir)
    errors = np.sort(residuals(members, fit(members, measures), measures).abs())
    rows = spend.spend_error_quantiles(spark, data_dir).collect()
    assert [row.percentile for row in rows] == [50, 75, 90, 95, 99]
    for row in rows:
        ranks = np.flatnonzero(np.isclose(errors, row.abs_error, rtol=1e-8)) + 1
        assert row.member_count == len(errors)
        assert (
            np.abs(ranks - len(errors) * row.percentile / 100).min()
            <= 0.001 * len(errors) + 1
        )


def test_fit_from_csv(spark, odd_dir):
    decimal_pattern = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
    files = (
        list(csv.reader(io.StringIO(text, newline="")))[1:]
        for text in load(odd_dir, "shop_csv_files").file_text
    )
    records = [record[4:] for file in files for record in file if len(record) == 9]
    values = np.array(
        [record for record in records if all(map(decimal_pattern.fullmatch, record))],
        dtype=float,
    )
    values = values[np.isfinite(values).all(axis=1)]
    terms = spend.spend_fit_from_csv(spark, odd_dir).toPandas()
    assert terms.coefficient.to_numpy() == pytest.approx(
        brute_force.least_squares(values[:, :4], values[:, 4])
    )
    assert set(terms.record_count) == {len(values)}


@pytest.mark.parametrize("tables", ["dependent_dir", "empty_dir"])
def test_rank_deficient_fit_returns_nulls(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert [
        row.coefficient for row in spend.spend_coefficients(spark, data_dir).collect()
    ] == [None] * 5
    assert tuple(spend.spend_cross_validation(spark, data_dir).first()) == (
        "none",
        None,
        None,
    )
    assert (
        spend.spend_holdout_metrics(spark, data_dir)
        .dropna(how="all", subset=["rmse", "mae", "r2"])
        .isEmpty()
    )
    assert (
        spend.spend_unlabelled_predictions(spark, data_dir)
        .dropna(subset="prediction")
        .isEmpty()
    )
    assert spend.spend_worst_predictions(spark, data_dir).isEmpty()
