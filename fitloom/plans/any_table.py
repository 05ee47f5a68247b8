"""Generic jobs to train on any table, given a label, learner and excluded columns, and score with the model."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from fitloom.frames import cached, create_local_dataframe
from fitloom.functions.numbers import all_finite, all_not_null
from fitloom.functions.sql_text import column
from fitloom.operators.columns import ColumnRoles, cast_columns
from fitloom.operators.encoding import FeatureEncoder, FeatureEncoding
from fitloom.operators.learners import LearnerSettings, fit_model, build_param_grid
from fitloom.operators.metrics import accuracy_metrics, regression_metrics
from fitloom.operators.roc import compute_auc
from fitloom.operators.splits import with_holdout_flag, with_random_fold
from fitloom.operators.tuning import find_best_index, mean_across_folds
from fitloom.operators.vocabulary import Vocabulary
from fitloom.plans.results import JobResult, reported
from fitloom.sources.tables import (
    Location,
    read_schemaless_table,
    require_target_absent,
    vectors_to_arrays,
    write_table,
)
from fitloom.threads import run_in_parallel

log = logging.getLogger(__name__)

# Internal column names, used until the scores are written and prefixed to make collisions with features unlikely.
_KEY = "_row_key"
_LABEL = "_label"
_HELD_OUT = "_held_out"
_FOLD = "_fold"
_SCORED = "_scored"


@dataclass(frozen=True)
class _Task:
    """A classification or regression task. ``classes`` is empty for linear regression."""

    learner: str
    encoder: FeatureEncoder
    classes: Sequence[str]

    @property
    def metric(self) -> str:
        """The metric used for model selection; higher is better."""
        return {0: "r2", 2: "auc"}.get(len(self.classes), "accuracy")

    def fit(
        self, settings: LearnerSettings, df: DataFrame, encoding: FeatureEncoding
    ) -> Model:
        return fit_model(
            self.learner, settings, df, encoding, _LABEL, len(self.classes)
        )

    def measure(self, scores_df: DataFrame) -> dict[str, object]:
        label = col("label")
        prediction = col("prediction")
        if not self.classes:
            return regression_metrics(scores_df, prediction, label).first().asDict()
        if len(self.classes) == 2:
            metrics_df = compute_auc(
                scores_df,
                col("probability")[1],
                label == 1,
                accuracy=prediction == label,
            )
            return metrics_df.select("row_count", "accuracy", "auc").first().asDict()
        return (
            accuracy_metrics(scores_df, prediction == label)
            .select("row_count", "accuracy")
            .first()
            .asDict()
        )

    def cross_validate(
        self, grid: Sequence[LearnerSettings], df: DataFrame, folds: int
    ) -> list[float | None]:
        """Return the mean metric per parameter combination, refitting the encoder on each fold's training rows."""

        def evaluate_fold(fold: int) -> list[float | None]:
            train_df = df.filter(col(_FOLD) != fold)
            validation_df = df.filter(col(_FOLD) == fold)
            encoding = self.encoder.fit(train_df)
            models = (self.fit(params, train_df, encoding) for params in grid)
            return [
                self.measure(_score_rows(validation_df, encoding, model))[self.metric]
                for model in models
            ]

        return [
            mean_across_folds(fold_metrics)
            for fold_metrics in zip(
                *run_in_parallel(df.sparkSession, evaluate_fold, range(folds))
            )
        ]


def run_table_training(
    spark: SparkSession,
    source: Location,
    target: Location,
    *,
    label: str,
    learner: str,
    drop: Collection[str] = (),
    key: str | None = None,
    settings: Mapping[str, object] | None = None,
    folds: int = 2,
    test_share: float = 0.3,
    seed: int = 1,
    max_classes: int = 100,
    model_path: str | None = None,
) -> JobResult:
    """Encode and split the data, train and evaluate a model, and write the test set scores to a new table.

    CSV schemas are inferred. String columns are one-hot encoded with categories from the training rows, numeric
    columns are used as is, and columns of other types are reported as ignored. Rows with a missing label or
    feature are dropped. ``key`` names a non-feature column that is written as ``row_key``; rows with the same key
    stay in the same split. Features are written in sparse form as their non-zero ``slots`` and ``slot_values``.

    ``settings`` maps each hyperparameter to a value or a list of values. Multiple combinations are compared by
    cross-validation on ``folds`` folds of the training rows, and the best is refitted. A class label with more than
    ``max_classes`` values raises ``ValueError``. The report contains training and test metrics, plus coefficients
    for linear and logistic models. If ``model_path`` is set, the encoding and model are saved there as an MLlib
    ``PipelineModel``.
    """
    grid = build_param_grid(learner, settings or {})
    if not 0 < test_share < 1 or folds < 2:
        raise ValueError(
            "test_share must lie between 0 and 1, and there must be at least 2 folds"
        )
    require_target_absent(spark, target)
    require_target_absent(spark, Location(model_path))

    source_df = read_schemaless_table(spark, source)
    roles = ColumnRoles.of(source_df.schema, label, [*drop, key] if key else drop)
    report = {role: roles.named(role) for role in ("categorical", "numeric", "ignored")}
    examples_df = _select_complete_examples(
        source_df, roles, key, number_label=learner == "linear"
    )
    split_key = key and _KEY
    examples_df = with_holdout_flag(examples_df, test_share, seed, split_key, _HELD_OUT)
    examples_df = with_random_fold(examples_df, folds, seed + 1, split_key, _FOLD)
    with cached(examples_df) as df:
        df, classes = (
            (df, []) if learner == "linear" else _index_labels(df, max_classes)
        )
        task = _Task(learner, FeatureEncoder(roles.categorical, roles.numeric), classes)
        train_df = df.filter(~col(_HELD_OUT))
        encoding = task.encoder.fit(train_df)
        for name in encoding.vocabulary.mostly_numbers():
            log.warning(
                "%s is encoded as text but holds mostly numbers; is the nullValue option missing?",
                name,
            )
        if train_df.isEmpty() or not encoding.slot_count:
            raise ValueError(
                "nothing to learn from: there are no complete training rows or no features"
            )

        mean_metrics = (
            task.cross_validate(grid, train_df, folds) if len(grid) > 1 else []
        )
        report["tried"] = [
            {**params.of(learner), f"mean_{task.metric}": mean}
            for params, mean in zip(grid, mean_metrics)
        ]
        best_params = grid[find_best_index(mean_metrics or [None])]
        model = task.fit(best_params, train_df, encoding)
        report["training"] = task.measure(_score_rows(train_df, encoding, model))
        scores_df = write_table(
            _score_rows(df.filter(_HELD_OUT), encoding, model), target
        )
    if model_path:
        label_stages = (
            [
                IndexToString(
                    inputCol="prediction", outputCol="predicted_class", labels=classes
                )
            ]
            if classes
            else []
        )
        PipelineModel([encoding, model, *label_stages]).save(model_path)

    test_metrics = task.measure(scores_df)
    report |= {
        "train_rows": report["training"].pop("row_count"),
        "test_rows": test_metrics.pop("row_count"),
        **test_metrics,
    }
    if classes:
        report |= {
            "classes": classes,
            "test_error": 1 - test_metrics["accuracy"] if report["test_rows"] else None,
        }
    if learner != "forest":
        report["coefficients"] = _get_coefficients(spark, model, encoding, classes)
    report |= {"slot_count": encoding.slot_count, "settings": best_params.of(learner)}
    return reported(f"{learner} training", scores_df, **report)


def run_table_scoring(
    spark: SparkSession,
    source: Location,
    target: Location,
    *,
    model_path: str,
    key: str,
) -> JobResult:
    """Score a table with a pipeline saved by the training job, and write the scores to a new table.

    Every row gets a ``row_key`` and a ``prediction``; classifiers add ``probability`` and ``predicted_class``.
    If a feature is missing, the model outputs are null and ``scored`` is false. Unseen categories encode as zeros.
    The pipeline records which features are numeric, so CSV schema inference is skipped and a CSV key stays a string.
    """
    require_target_absent(spark, target)
    encoding, *stages = PipelineModel.load(model_path).stages
    source_df = cast_columns(
        read_schemaless_table(spark, source, infer_types=False),
        encoding.numeric,
        "double",
    )
    is_complete = all_not_null(encoding.categorical) & all_finite(encoding.numeric)
    flagged_df = source_df.withColumns({_KEY: column(key), _SCORED: is_complete})
    # Zero-fill incomplete rows and mask their scores afterwards, so the source is scanned only once.
    fill_exprs = {
        name: when(col(_SCORED), column(name)).otherwise(0.0)
        for name in encoding.numeric
    }
    filled_df = flagged_df.withColumns(fill_exprs)
    predictions_df = PipelineModel(stages).transform(
        encoding.transform(filled_df).select(_KEY, _SCORED, "features")
    )
    output_cols = [
        name
        for name in ("probability", "prediction", "predicted_class")
        if name in predictions_df.columns
    ]
    masked_cols = (when(col(_SCORED), col(name)).alias(name) for name in output_cols)
    scores_df = write_table(
        predictions_df.select(
            col(_KEY).alias("row_key"), col(_SCORED).alias("scored"), *masked_cols
        ),
        target,
    )
    counts_df = scores_df.agg(
        count("*").alias("row_count"), count_if("scored").alias("scored_rows")
    )
    return reported("scoring", scores_df, **counts_df.first().asDict())


def _select_complete_examples(
    df: DataFrame, roles: ColumnRoles, key: str | None, number_label: bool
) -> DataFrame:
    [label] = roles.named("label")
    if number_label:
        df = cast_columns(df, [label], "double")
    numeric_cols = (
        [*roles.numeric, label]
        if dict(df.dtypes)[label] in ("float", "double")
        else roles.numeric
    )
    complete_df = df.filter(
        all_not_null([label, *roles.categorical]) & all_finite(numeric_cols)
    )
    row_key = column(key) if key else lit(None).cast("bigint")
    return complete_df.select(
        *map(column, roles.features), column(label).alias(_LABEL), row_key.alias(_KEY)
    )


def _index_labels(df: DataFrame, max_classes: int) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame with labels replaced by their indexes, and the class names by descending frequency."""
    vocabulary = Vocabulary.learn(df, [_LABEL])
    if vocabulary.sizes[_LABEL] > max_classes:
        raise ValueError(
            f"the label has {vocabulary.sizes[_LABEL]} values, and max_classes allows at most {max_classes}"
        )
    class_names = [
        entry.category
        for entry in vocabulary.entries.orderBy("category_index").collect()
    ]
    return vocabulary.with_indexes(df, {_LABEL: _LABEL}), class_names


def _score_rows(df: DataFrame, encoding: FeatureEncoding, model: Model) -> DataFrame:
    """Score ``df`` for output. ``votes`` holds a classifier's margins or its summed per-tree class probabilities."""
    encoded_df = encoding.transform(
        encoding.with_sparse_entries(df, "_slots", "_slot_values")
    )
    examples_df = encoded_df.select(
        _KEY, col(_LABEL).cast("double"), "_slots", "_slot_values", "features"
    )
    scored_df = model.transform(
        examples_df.toDF("row_key", "label", "slots", "slot_values", "features")
    )
    return vectors_to_arrays(
        scored_df.drop("features").withColumnRenamed("rawPrediction", "votes")
    )


def _get_coefficients(
    spark: SparkSession, model: Model, encoding: FeatureEncoding, classes: Sequence[str]
) -> dict:
    """Return the coefficients by term: for the second class if binary, and nested by class if multiclass."""
    slots_df = create_local_dataframe(
        spark, [(None,), *zip(range(encoding.slot_count))], "slot int"
    )
    terms = [
        row.term for row in encoding.name_slots(slots_df).orderBy("slot").collect()
    ]
    if len(classes) <= 2:
        return dict(
            zip(terms, [model.intercept, *model.coefficients.toArray().tolist()])
        )
    by_class = zip(
        classes,
        model.interceptVector.toArray().tolist(),
        model.coefficientMatrix.toArray().tolist(),
    )
    return {
        name: dict(zip(terms, [intercept, *coefficients]))
        for name, intercept, coefficients in by_class
    }
