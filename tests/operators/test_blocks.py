import numpy as np
import pandas as pd
import pytest

from fitloom.operators.blocks import Blocks
from fitloom.operators.encoding import FeatureEncoder
from fitloom.operators.logistic import Candidate, logistic_trainer
from fitloom.operators.moments import Moments
from fitloom.operators.newton import (
    Penalty,
    compute_intercept_only_loss_sums,
    design_matrix,
    compute_loss_sums,
)
from tests.support import brute_force
from tests.support.compare import from_pandas

CATEGORIES = ["town", "same"]
NUMBERS = ["size", "tenth"]


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    size = rng.normal(size=5000)
    town = rng.choice(["a", "b", "", "d"], 5000, p=[0.5, 0.3, 0.15, 0.05])
    label = (
        rng.random(5000) < brute_force.sigmoid(2 * size + (town == "b") - 2)
    ).astype(float)
    columns = {"town": town, "same": "x", "size": size, "tenth": 0.1, "label": label}
    return pd.DataFrame({**columns, "fold": rng.choice([0, 1, 7], 5000)})


@pytest.fixture
def rows(spark, table):
    return from_pandas(spark, table).repartition(7)


def test_block_moments_match_pandas_per_segment(rows, table, any_size):
    moments_by_fold = Blocks.of(
        rows, FeatureEncoder(CATEGORIES, NUMBERS).fit(rows), "label", "fold"
    ).moments()
    values = brute_force.encode(table, CATEGORIES, NUMBERS).assign(label=table.label)
    assert sorted(moments_by_fold) == [0, 1, 7]
    for fold, fold_values in values.groupby(table.fold):
        assert moments_by_fold[fold].row_count == len(fold_values)
        assert moments_by_fold[fold].means == pytest.approx(
            fold_values.mean().to_numpy()
        )
        assert moments_by_fold[fold].covariances == pytest.approx(
            fold_values.cov(ddof=0).to_numpy()
        )
    assert (
        Moments.of_parts(moments_by_fold.values(), values.shape[1]).deviations[-1] == 0
    )


def test_intercept_only_loss_sums_from_moments_match_row_level_sums(table):
    values = table[["size", "fold", "label"]].to_numpy()
    centre = np.array([0.5, -1.0])
    expected = compute_loss_sums(
        design_matrix(values[:, :2], centre), values[:, 2], np.array([0, 0, -0.7])
    )
    assert compute_intercept_only_loss_sums(
        Moments.of_matrix(values), centre, -0.7
    ) == pytest.approx(expected)


def test_grid_fit_takes_few_passes_and_warm_start_takes_one(rows, monkeypatch):
    passes, original_sum = [], Blocks.sum
    monkeypatch.setattr(
        Blocks, "sum", lambda *args: passes.append(1) or original_sum(*args)
    )
    grid = [
        Candidate(Penalty(reg_param, True, l1_ratio), {0, 1})
        for reg_param in (0.001, 0.1)
        for l1_ratio in (0, 0.5, 1)
    ]
    with logistic_trainer(
        rows, FeatureEncoder(CATEGORIES, NUMBERS).fit(rows), "fold"
    ) as trainer:
        initial_fit, *_ = trainer.fit(grid)
        assert len(passes) <= 7
        passes.clear()
        [warm_start_fit] = trainer.fit([grid[0]._replace(start=initial_fit)])
    assert len(passes) == 1
    assert warm_start_fit.weights == pytest.approx(initial_fit.weights)
