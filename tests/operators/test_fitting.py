import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator

from fitloom.functions.vectors import to_dense_vector
from fitloom.operators import newton
from fitloom.operators.encoding import FeatureEncoder, FeatureEncoding
from fitloom.operators.least_squares import fit_encoded_least_squares, fit_least_squares
from fitloom.operators.logistic import QUICK_ITERATIONS, fit_logistic, logistic_trainer
from fitloom.operators.newton import Penalty
from fitloom.operators.tuning import search_penalties
from fitloom.settings import DENSE_SLOTS
from tests.support import brute_force
from tests.support.compare import from_pandas

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    values = rng.normal(size=(600, 3))
    label = (
        rng.random(600) < brute_force.sigmoid(values @ [1.5, -0.7, 0.05] - 1)
    ).astype(float)
    features = pd.DataFrame(values * [1, 20, 0.1] + [0, 5, 0.2], columns=FEATURES)
    return features.assign(label=label, fold=np.arange(600) % 3)


def test_cross_validation_matches_mllib(spark, table):
    df = from_pandas(spark, table.astype({"fold": "int32"}))
    grid = [Penalty(0.1, False, 0.5), Penalty(0.01, True, 0.0)]
    estimator = LogisticRegression(tol=1e-10)
    params = [estimator.regParam, estimator.fitIntercept, estimator.elasticNetParam]
    param_maps = [dict(zip(params, penalty)) for penalty in grid]
    validator = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=param_maps,
        evaluator=BinaryClassificationEvaluator(numBins=0),
        numFolds=3,
        foldCol="fold",
    )
    expected = validator.fit(
        df.coalesce(1).withColumn("features", to_dense_vector(FEATURES))
    ).avgMetrics
    with logistic_trainer(
        df, FeatureEncoding.of_numbers(spark, FEATURES), "fold"
    ) as trainer:
        assert search_penalties(trainer, grid, 3).mean_areas == pytest.approx(expected)


def test_large_feature_offset_preserves_precision(spark, table):
    shifted_df = from_pandas(spark, table.assign(b=table.b + 1e9))
    [logistic_fit] = fit_logistic(
        shifted_df, FeatureEncoding.of_numbers(spark, FEATURES), [Penalty()]
    )
    assert logistic_fit.coefficients == pytest.approx(
        brute_force.logistic(table[FEATURES], table.label)[1:]
    )
    linear_fit = fit_least_squares(shifted_df, FEATURES, "label")
    assert linear_fit.coefficients == pytest.approx(
        brute_force.least_squares(table[FEATURES], table.label)[1:]
    )


def test_least_squares_handles_labels_that_overflow_when_squared(spark, table):
    fit = fit_least_squares(
        from_pandas(spark, table.assign(label=table.label * 1e200)), FEATURES, "label"
    )
    assert fit.coefficients == pytest.approx(
        brute_force.least_squares(table[FEATURES], table.label)[1:] * 1e200
    )


def test_logistic_handles_separable_classes_and_duplicate_features(spark, table):
    separable = table.assign(label=(table.a > 1.5).astype(float), c=table.a)
    [fit] = fit_logistic(
        from_pandas(spark, separable),
        FeatureEncoding.of_numbers(spark, FEATURES),
        [Penalty()],
    )
    assert fit.objective < 1e-6
    assert list(separable[FEATURES] @ fit.coefficients + fit.intercept > 0) == list(
        separable.label
    )


def test_collinear_columns_have_no_unique_least_squares_solution(spark):
    df = spark.range(50).selectExpr(
        "string(id % 3) AS code",
        "concat('name ', id % 3) AS name",
        "hash(id) AS amount",
    )
    encoding = FeatureEncoder(["code", "name"], []).fit(df)
    assert fit_encoded_least_squares(df, encoding, "amount").coefficients == [None] * 4


def make_high_cardinality_df(spark, town_count: int):
    return spark.range(4 * town_count, numPartitions=3).selectExpr(
        f"string(id % {town_count}) AS town",
        "string(pmod(hash(id), 3)) AS kind",
        "pmod(hash(id, 1), 50) + 1e6D AS age",
        "pmod(hash(id, 2), 1000) AS amount",
        "double(pmod(hash(id, 3), 9) < 2 + id % 3) AS label",
    )


def test_wide_least_squares_returns_solution_only_if_unique(spark):
    df = make_high_cardinality_df(spark, 1100).selectExpr(
        "*", "kind AS same_kind", "string(length(town)) AS region"
    )
    encoding = FeatureEncoder(["kind", "town"], ["age"]).fit(df)
    pdf = df.toPandas()
    fit = fit_encoded_least_squares(df, encoding, "amount")
    features = brute_force.encode(
        pdf.assign(age=pdf.age - 1e6), ["kind", "town"], ["age"]
    )
    assert encoding.is_wide
    assert [
        fit.intercept + 1e6 * fit.coefficients[-1],
        *fit.coefficients,
    ] == pytest.approx(brute_force.least_squares(features, pdf.amount))
    for collinear_col in ("same_kind", "region"):
        encoding = FeatureEncoder(["kind", "town", collinear_col], []).fit(df)
        assert not fit_encoded_least_squares(df, encoding, "amount").found


@pytest.mark.parametrize(
    ("penalty", "iterations"),
    [(Penalty(), 2), (Penalty(0.01), None), (Penalty(0.01, True, 0.5), None)],
)
def test_dense_and_sparse_aggregation_produce_same_solver_steps(
    spark, configure, penalty, iterations
):
    df = make_high_cardinality_df(spark, 60)
    encoding = FeatureEncoder(["kind", "town"], ["age"]).fit(df)
    [dense_fit] = fit_logistic(df, encoding, [penalty], iterations)
    configure(DENSE_SLOTS.name, 1)
    [sparse_fit] = fit_logistic(df, encoding, [penalty], iterations)
    assert sparse_fit.history == pytest.approx(dense_fit.history)
    assert sparse_fit.coefficients == pytest.approx(dense_fit.coefficients, abs=1e-6)
    assert sparse_fit.deviations == pytest.approx(dense_fit.deviations)


@pytest.mark.parametrize("iterations", [QUICK_ITERATIONS, None])
@pytest.mark.parametrize(
    "outliers", [[(1e12, 0, 0)], [(1e6, 0, 0), (0, -1e9, 0)], [(3e38, -3e38, 3e38)]]
)
def test_correctly_classified_extreme_outliers_do_not_change_fit(
    spark, table, outliers, iterations
):
    pdf = pd.concat([table, pd.DataFrame(outliers, columns=FEATURES).assign(label=1.0)])
    [fit] = fit_logistic(
        from_pandas(spark, pdf),
        FeatureEncoding.of_numbers(spark, FEATURES),
        [Penalty()],
        iterations,
    )
    weights = brute_force.logistic(table[FEATURES], table.label)
    assert [fit.intercept, *fit.coefficients] == pytest.approx(weights)
    min_objective = brute_force.objective(weights, table[FEATURES], table.label)
    assert fit.objective == pytest.approx(min_objective * len(table) / len(pdf))
    assert (
        fit.history == sorted(fit.history, reverse=True)
        and len(fit.history) <= QUICK_ITERATIONS + 1
    )


def test_misclassified_extreme_outlier_changes_fit(spark, table):
    pdf = pd.concat(
        [
            table,
            pd.DataFrame(
                [(-1e7, 5, 0.2, 1.0), (0, -1e12, 0.2, 1.0)],
                columns=[*FEATURES, "label"],
            ),
        ]
    )
    [fit] = fit_logistic(
        from_pandas(spark, pdf),
        FeatureEncoding.of_numbers(spark, FEATURES),
        [Penalty()],
    )
    assert fit.coefficients == pytest.approx(
        [0, *brute_force.logistic(table[["b", "c"]], table.label)[1:]], abs=1e-4
    )


def test_raises_when_solver_does_not_converge(spark, table, monkeypatch):
    monkeypatch.setattr(newton, "MAX_PASSES", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_logistic(
            from_pandas(spark, table),
            FeatureEncoding.of_numbers(spark, FEATURES),
            [Penalty()],
        )
