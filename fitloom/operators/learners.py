"""Learners that can be fitted on any encoded DataFrame, and their hyperparameters."""

from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from fitloom.operators.classifiers import Classifier
from fitloom.operators.encoding import FeatureEncoding
from fitloom.operators.forests import DEPTH, TREES, class_forest
from fitloom.operators.leaf_votes import RiskForest
from fitloom.operators.logistic import (
    QUICK_ITERATIONS,
    to_mllib_penalty_params,
    build_multinomial_estimator,
)
from fitloom.operators.newton import Penalty

LEARNERS = {
    "linear": Penalty._fields,
    "logistic": ("iterations", *Penalty._fields),
    "forest": ("trees", "depth"),
}


class LearnerSettings(NamedTuple):
    """All hyperparameters and their defaults. :data:`LEARNERS` lists the ones that each learner accepts."""

    iterations: int = QUICK_ITERATIONS
    reg_param: float = 0.0
    fit_intercept: bool = True
    elastic_net: float = 0.0
    trees: int = TREES
    depth: int = DEPTH

    def of(self, learner: str) -> dict[str, object]:
        """Return the hyperparameters that apply to the given learner."""
        return {name: getattr(self, name) for name in LEARNERS[learner]}


def build_param_grid(
    learner: str, settings: Mapping[str, object]
) -> list[LearnerSettings]:
    """Return every hyperparameter combination. Each setting is a single value or a list of candidate values."""
    if learner not in LEARNERS:
        raise ValueError(
            f"unknown learner {learner!r}; choose from {', '.join(LEARNERS)}"
        )
    if unknown_keys := settings.keys() - set(LEARNERS[learner]):
        raise ValueError(
            f"{learner} has no setting {min(unknown_keys)!r}; choose from {', '.join(LEARNERS[learner])}"
        )
    choices = [
        values if isinstance(values, Sequence) else [values]
        for values in settings.values()
    ]
    if not all(choices):
        raise ValueError("every setting needs a value")
    return [
        LearnerSettings(**dict(zip(settings, values))) for values in product(*choices)
    ]


def fit_model(
    learner: str,
    settings: LearnerSettings,
    df: DataFrame,
    encoding: FeatureEncoding,
    label_col: str,
    class_count: int,
) -> Model:
    """Fit an MLlib model on the encoded feature vectors. Classifier labels must be indices below ``class_count``."""
    penalty = Penalty(settings.reg_param, settings.fit_intercept, settings.elastic_net)
    if learner == "linear":
        train_df = encoding.transform(df).select("features", label_col)
        return LinearRegression(
            labelCol=label_col, **to_mllib_penalty_params(penalty)
        ).fit(train_df)
    if learner == "logistic" and class_count <= 2:
        return Classifier.train_logistic(
            df, encoding, label_col, class_count, penalty, settings.iterations
        ).model
    if learner == "logistic":
        estimator = build_multinomial_estimator(penalty, settings.iterations)
    elif class_count <= 2:
        estimator = RiskForest(class_count, settings.trees, settings.depth)
    else:
        estimator = class_forest(settings.trees, settings.depth)
    return Classifier.train(estimator, df, encoding, label_col, class_count).model
