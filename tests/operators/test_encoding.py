import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

from fitloom.operators.encoding import FeatureEncoder


@pytest.fixture
def rows(spark):
    return spark.range(200).selectExpr(
        "id",
        "string(int(sqrt(id))) AS town",
        "string(id % 4) AS tied",
        "'same' AS constant",
        "id % 3 AS size",
    )


def matrix(encoded_df) -> np.ndarray:
    return np.array([list(row.features) for row in encoded_df.orderBy("id").collect()])


def test_all_output_formats_match_mllib_pipeline(rows, any_size):
    stages = [
        StringIndexer(inputCols=["town", "tied"], outputCols=["town_no", "tied_no"]),
        OneHotEncoder(
            inputCols=["town_no", "tied_no"], outputCols=["town_slots", "tied_slots"]
        ),
        VectorAssembler(
            inputCols=["town_slots", "tied_slots", "size"], outputCol="features"
        ),
    ]
    expected = matrix(Pipeline(stages=stages).fit(rows).transform(rows))
    encoding = FeatureEncoder(["town", "constant", "tied"], ["size"]).fit(rows)
    assert np.array_equal(matrix(encoding.transform(rows)), expected)
    assert np.array_equal(matrix(encoding.with_arrays(rows)), expected)
    for row in encoding.with_sparse_entries(rows).collect():
        assert row.slots == list(np.flatnonzero(expected[row.id]))
        assert row.slot_values == list(expected[row.id][row.slots])


def test_linear_values_equal_dot_product_plus_intercept(rows, any_size):
    encoding = FeatureEncoder(["town", "constant", "tied"], ["size"]).fit(
        rows.where("id >= 10")
    )
    weights = np.random.default_rng(0).normal(size=encoding.slot_count + 1)
    values = (
        encoding.with_linear_values(rows, {"value": weights.tolist()})
        .orderBy("id")
        .toPandas()
        .value
    )
    assert values.to_numpy() == pytest.approx(
        matrix(encoding.with_arrays(rows)) @ weights[:-1] + weights[-1]
    )


def test_unseen_categories_and_nulls_encode_as_zeros(spark, rows, any_size):
    encoding = FeatureEncoder(["town", "tied"], ["size"]).fit(rows)
    unseen_df = spark.sql(
        "SELECT 0 AS id, 'elsewhere' AS town, string(NULL) AS tied, 2 AS size"
    )
    assert matrix(encoding.transform(unseen_df)).tolist() == [
        [0] * (encoding.slot_count - 1) + [2]
    ]
    assert encoding.with_arrays(unseen_df, unseen="unseen").first().unseen == 2


def test_encoding_is_saved_and_loaded_with_pipeline(rows, tmp_path):
    labelled_df = rows.selectExpr("*", "double(hash(id) > 0) AS label")
    model = Pipeline(
        stages=[FeatureEncoder(["town"], ["size"]), LogisticRegression(maxIter=2)]
    ).fit(labelled_df)
    model.save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert (
        loaded_model.transform(labelled_df).collect()
        == model.transform(labelled_df).collect()
    )
