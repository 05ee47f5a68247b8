import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from fitloom.plans.any_table import run_table_scoring, run_table_training
from fitloom.sources.tables import Location, read_table
from tests.support import brute_force

LABEL_COLUMNS = ["Paid", "Total Due", "grade"]


@pytest.fixture(scope="module")
def invoices() -> pd.DataFrame:
    """Generate synthetic invoices with column names that need quoting or collide with MLlib's defaults."""
    rng = np.random.default_rng(0)
    size = rng.normal(size=1500)
    category = rng.choice(["a", "b", 'c, "d"'], 1500)
    total = 3 * size + 2 * (category == "b") + rng.normal(size=1500) / 10
    columns = {
        "Paid": np.where(total > 1, "late", "early"),
        "no": np.arange(1500) + 2**40,
        "Avg. Size": np.where(np.arange(1500) % 50, size, np.nan),
        "label": category,
        "features": rng.normal(size=1500),
        "held_out": rng.choice(["x", "y"], 1500),
        "sent": "2025-03-01",
        "Total Due": total,
        "grade": np.digitize(total, [-1, 2]),
    }
    return pd.DataFrame(columns)


@pytest.fixture
def train(spark, invoices, tmp_path):
    invoices.to_csv(tmp_path / "invoices.csv", index=False)

    def run_training(label, learner, **options):
        source = Location(str(tmp_path / "invoices.csv"), "csv")
        target = Location(str(tmp_path / "scores"))
        return run_table_training(
            spark,
            source,
            target,
            label=label,
            learner=learner,
            **{"drop": LABEL_COLUMNS, **options}
        )

    return run_training


def test_linear_regression_matches_reference_implementation(train, invoices):
    result = train("Total Due", "linear", key="no")
    scores = result.rows.toPandas().sort_values("row_key")
    complete_rows = invoices.dropna()
    test_mask = complete_rows.no.isin(scores.row_key)
    features = brute_force.encode(
        complete_rows,
        ["label", "held_out"],
        ["Avg. Size", "features"],
        complete_rows[~test_mask],
    )
    weights = brute_force.least_squares(
        features[~test_mask], complete_rows["Total Due"][~test_mask]
    )
    assert [
        dict(zip(*entries)) for entries in zip(scores.slots, scores.slot_values)
    ] == [
        {slot: value for slot, value in enumerate(row) if value}
        for row in features[test_mask].to_numpy()
    ]
    assert list(result.report["coefficients"].values()) == pytest.approx(weights)
    assert result.report["coefficients"]["Avg. Size"] == pytest.approx(3, abs=0.02)
    assert scores.prediction.to_numpy() == pytest.approx(
        brute_force.add_intercept_column(features[test_mask]) @ weights
    )
    assert result.report["train_rows"] + result.report["test_rows"] == len(
        complete_rows
    )
    assert result.report["ignored"] == ["sent"]
    assert min(result.report["r2"], result.report["training"]["r2"]) > 0.99


def test_saved_logistic_model_reproduces_predictions(spark, train, tmp_path):
    result = train("paid", "logistic", key="no", model_path=str(tmp_path / "model"))
    assert result.report["classes"] == ["early", "late"]
    assert min(result.report["accuracy"], result.report["auc"]) > 0.95
    raw_df = read_table(
        spark, Location(str(tmp_path / "invoices.csv"), "csv"), inferSchema=True
    )
    rescored_df = PipelineModel.load(str(tmp_path / "model")).transform(
        raw_df.where("`Avg. Size` IS NOT NULL")
    )
    assert set(result.rows.select("row_key", "prediction").collect()) < set(
        rescored_df.select("no", "prediction").collect()
    )


@pytest.mark.parametrize(
    ("label", "learner"),
    [("Total Due", "linear"), ("grade", "logistic"), ("Paid", "forest")],
)
def test_saved_pipeline_scores_every_complete_row(
    spark, train, invoices, tmp_path, label, learner
):
    model_path = str(tmp_path / "model")
    source = Location(str(tmp_path / "invoices.csv"), "csv")
    holdout_scores = (
        train(label, learner, key="no", model_path=model_path)
        .rows.toPandas()
        .set_index("row_key")
    )
    result = run_table_scoring(
        spark,
        source,
        Location(str(tmp_path / "again")),
        model_path=model_path,
        key="no",
    )
    scores = (
        result.rows.toPandas()
        .astype({"row_key": int})
        .set_index("row_key")
        .loc[invoices.no]
    )
    assert result.report == {
        "row_count": len(invoices),
        "scored_rows": len(invoices.dropna()),
    }
    assert (
        list(scores.scored)
        == list(scores.prediction.notna())
        == list(invoices["Avg. Size"].notna())
    )
    assert scores.prediction[holdout_scores.index].to_numpy() == pytest.approx(
        holdout_scores.prediction.to_numpy()
    )
    if learner != "linear":
        assert (
            scores.predicted_class.to_numpy() == invoices[label].astype(str)
        ).mean() > 0.85


def test_flags_invalid_features_and_scores_unseen_categories(spark, train, tmp_path):
    train("grade", "logistic", key="no", model_path=str(tmp_path / "model"))
    # The invalid values are synthetic test data.
    lines = [
        "1,nan,a,1,x",
        "2,inf,a,-inf,x",
        "3,n/a,a,1,x",
        "4,1,,1,x",
        "5,1,never seen,1,x",
    ]
    (tmp_path / "new.csv").write_text(
        "\n".join(["no,Avg. Size,label,features,held_out", *lines])
    )
    source = Location(str(tmp_path / "new.csv"), "csv")
    target = Location(str(tmp_path / "new-scores"))
    scores_df = run_table_scoring(
        spark, source, target, model_path=str(tmp_path / "model"), key="no"
    ).rows
    outcomes = [
        (row.scored, row.probability is None)
        for row in scores_df.orderBy("row_key").collect()
    ]
    assert outcomes == [(False, True)] * 4 + [(True, False)]


def test_multiclass_forest_trains_without_key(train):
    result = train("grade", "forest", drop=[*LABEL_COLUMNS, "no"])
    scores = result.rows.toPandas()
    assert sorted(result.report["classes"]) == ["0", "1", "2"]
    assert result.report["accuracy"] == pytest.approx(
        (scores.prediction == scores.label).mean()
    )
    assert result.report["accuracy"] > 0.85


@pytest.mark.parametrize(
    ("label", "learner", "message"),
    [
        ("Paid", "boosting", "unknown learner"),
        ("Total Due", "forest", "at most 100"),
        ("Paid", "linear", "nothing to learn"),
    ],
)
def test_invalid_request_fails_before_writing_output(
    train, tmp_path, label, learner, message
):
    with pytest.raises(ValueError, match=message):
        train(label, learner)
    assert not (tmp_path / "scores").exists()


def test_warns_when_numeric_column_is_inferred_as_string(
    spark, invoices, tmp_path, caplog
):
    invoices.round(1).to_csv(tmp_path / "invoices.csv", index=False, na_rep="n/a")
    source = Location(str(tmp_path / "invoices.csv"), "csv")
    target = Location(str(tmp_path / "scores"))
    run_table_training(
        spark,
        source,
        target,
        label="Total Due",
        learner="linear",
        drop=LABEL_COLUMNS,
        key="no",
    )
    assert [
        message.partition(" is encoded as text")[0] for message in caplog.messages
    ] == ["Avg. Size"]


def test_output_schema_is_independent_of_feature_width_and_report_describes_model(
    train, any_size
):
    result = train("Paid", "logistic", key="no", settings={"iterations": 3})
    assert result.rows.columns == [
        "row_key",
        "label",
        "slots",
        "slot_values",
        "votes",
        "probability",
        "prediction",
    ]
    intercept, *weights = result.report["coefficients"].values()
    for row in result.rows.take(20):
        assert row.votes[1] == pytest.approx(
            intercept + np.take(weights, row.slots) @ row.slot_values
        )
    assert (
        result.report["settings"]["iterations"] == 3
        and result.report["training"]["auc"] > 0.95
    )


def test_cross_validates_custom_grid_and_fits_best_params(train):
    result = train(
        "Paid", "forest", key="no", settings={"trees": 4, "depth": [0, 4]}, folds=3
    )
    assert [
        (trial["depth"], trial["mean_auc"] > 0.9) for trial in result.report["tried"]
    ] == [(0, False), (4, True)]
    assert result.report["settings"] == {"trees": 4, "depth": 4}
    assert sum(result.rows.first().votes) == pytest.approx(4)


def test_rejects_unsupported_setting_and_enforces_custom_max_classes(train):
    with pytest.raises(ValueError, match="no setting 'trees'"):
        train("Paid", "logistic", settings={"trees": 5})
    with pytest.raises(ValueError, match="at most 2"):
        train("grade", "forest", max_classes=2)
