import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from fitloom.operators.roc import (
    count_labels_by_score,
    compute_auc,
    compute_auc_from_counts,
    compute_roc_curves,
)
from tests.support import brute_force
from tests.support.compare import from_pandas

SCORE_DISTRIBUTIONS = [
    "smooth",
    "one_large_tie",
    "few_values",
    "narrow",
    "signed_zeros",
]


@pytest.fixture(scope="module")
def scores() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    positive = rng.random(20_000) < 0.3
    smooth = rng.normal(size=len(positive)) + positive
    one_large_tie = np.where(np.abs(smooth - 1) < 0.6, 1.0, smooth)
    distributions = [
        smooth,
        one_large_tie,
        np.floor(smooth),
        1e9 + smooth / 1e3,
        smooth * 0.0,
    ]
    return pd.DataFrame(
        {"positive": positive, **dict(zip(SCORE_DISTRIBUTIONS, distributions))}
    )


def test_auc_is_exact_for_all_score_distributions(spark, scores, any_size):
    df = from_pandas(spark, scores).unpivot(
        "positive", SCORE_DISTRIBUTIONS, "shape", "value"
    )
    auc_rows = compute_auc(
        df, col("value"), col("positive"), ["shape"], share=col("positive")
    ).collect()
    assert sorted(row.shape for row in auc_rows) == sorted(SCORE_DISTRIBUTIONS)
    for row in auc_rows:
        assert row.auc == pytest.approx(
            brute_force.auc(scores[row.shape], scores.positive), rel=1e-14
        )
        assert (row.row_count, row.share) == (len(scores), scores.positive.mean())


def test_auc_from_partial_counts_is_exact(spark, scores, any_size):
    partial_counts = [
        pd.DataFrame(
            count_labels_by_score(
                partition[distribution].to_numpy(), partition.positive.to_numpy()
            )
        ).assign(shape=distribution)
        for distribution in SCORE_DISTRIBUTIONS
        for partition in (scores[:1], scores[1:7000], scores[7000:])
    ]
    auc_df = compute_auc_from_counts(
        from_pandas(spark, pd.concat(partial_counts)), ["shape"]
    ).select("shape", "auc")
    expected = {
        distribution: brute_force.auc(scores[distribution], scores.positive)
        for distribution in SCORE_DISTRIBUTIONS
    }
    assert dict(auc_df.collect()) == pytest.approx(expected, abs=1e-14)


@pytest.mark.parametrize("steps", [20, 1000])
def test_roc_points_are_exact_and_auc_is_within_tolerance(spark, scores, steps):
    for distribution, curve in zip(
        SCORE_DISTRIBUTIONS,
        compute_roc_curves(
            from_pandas(spark, scores), SCORE_DISTRIBUTIONS, col("positive"), steps
        ),
    ):
        cumulative_counts = pd.crosstab(scores[distribution], scores.positive)[
            ::-1
        ].cumsum()
        exact_points = {
            (0.0, 0.0),
            *(cumulative_counts / cumulative_counts.iloc[-1]).itertuples(
                index=False, name=None
            ),
        }
        points = list(zip(curve.false_rates, curve.true_rates))
        assert points == sorted(points)
        assert (points[0], points[-1]) == ((0, 0), (1, 1))
        assert len(points) <= steps + 1
        assert set(points) <= exact_points
        assert curve.area == pytest.approx(
            brute_force.auc(scores[distribution], scores.positive), abs=1.2 / steps
        )
