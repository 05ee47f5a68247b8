"""Credit default models: random forest export, explanation, tuning and scoring, and multinomial logistic regression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fitloom.frames import cached, create_local_dataframe, rebalance_scan
from fitloom.functions.numbers import all_not_null, indicator
from fitloom.functions.vectors import to_dense_vector
from fitloom.operators.classifiers import Classifier, class_label
from fitloom.operators.columns import ColumnRoles
from fitloom.operators.encoding import FeatureEncoder, FeatureEncoding
from fitloom.operators.forests import (
    NODES_SCHEMA,
    Forest,
    class_forest,
    in_training_tasks,
    yes_share_forest,
)
from fitloom.operators.logistic import fit_multinomial
from fitloom.operators.metrics import class_metrics
from fitloom.operators.newton import Penalty
from fitloom.operators.splits import is_training, assign_fold
from fitloom.operators.tuning import (
    find_best_index,
    cross_validate_forests,
    mean_across_folds,
)
from fitloom.operators.vocabulary import Vocabulary
from fitloom.plans.bank.tables import (
    ARRIVALS,
    CONTACTS,
    DEFAULT_RISK_FEATURES,
    FOLDS,
    TRAIN_SHARE,
    UNUSED_COLUMNS,
    build_default_risk_examples,
    is_yes,
)
from fitloom.sources.tables import (
    Location,
    new_location,
    read_table,
    require_target_absent,
    write_table,
)

TREE_COUNTS = (10, 20)
DEPTHS = (3, 5)
MULTINOMIAL_RIDGE = Penalty(0.01)


def train_default_forest(records: DataFrame) -> Forest:
    """Train a ten-tree random forest on the seven numeric features to predict credit default."""
    return Forest.train(build_default_risk_examples(records), DEFAULT_RISK_FEATURES)


def save_default_forest(records: DataFrame, target: Location) -> None:
    """Train the forest and write its nodes to a new table."""
    require_target_absent(records.sparkSession, target)
    write_table(
        train_default_forest(records).nodes(records.sparkSession).coalesce(1), target
    )


def score_messages(messages: DataFrame, model_location: Location) -> DataFrame:
    """Deduplicate messages and score them with a saved forest. Messages with a null feature are left unscored."""
    forest = Forest.from_nodes(
        read_table(messages.sparkSession, model_location, NODES_SCHEMA),
        DEFAULT_RISK_FEATURES,
    )
    scored = forest.score(
        messages.select("message_id", "id", *DEFAULT_RISK_FEATURES).distinct()
    )
    return scored.select(
        "message_id",
        "id",
        all_not_null(DEFAULT_RISK_FEATURES).alias("scored"),
        "probability",
        "prediction",
    )


def arrival_forest_predictions(
    spark: SparkSession,
    data_dir: str,
    target: Location | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Train the forest, save it to ``model_path``, then reload it and write scores for the arrivals feed to a new table."""
    target = target or new_location(spark, "arrival-default-scores")
    require_target_absent(spark, target)
    model_location = (
        Location(model_path) if model_path else new_location(spark, "default-forest")
    )
    save_default_forest(CONTACTS.load(spark, data_dir), model_location)
    return write_table(
        score_messages(ARRIVALS.load(spark, data_dir), model_location), target
    )


def default_forest_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per split or leaf node, with the number of records and defaults that reach it."""
    records = CONTACTS.load(spark, data_dir)
    nodes = train_default_forest(records).node_counts(
        build_default_risk_examples(records), col("label") == 1
    )
    leaf_probability = when(col("feature").isNull(), col("yes_share")).alias(
        "yes_share"
    )
    return nodes.select(
        "tree_no",
        "node_no",
        "feature",
        "threshold",
        leaf_probability,
        "row_count",
        "yes_rows",
    )


def default_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the input columns by impurity-based feature importance.

    A categorical column's importance is the sum over its one-hot slots. Importances sum to 1 unless no tree has a split.
    """
    records = rebalance_scan(CONTACTS.load(spark, data_dir))
    roles = ColumnRoles.of(records.schema, "in_default", UNUSED_COLUMNS)
    complete_records = records.filter(all_not_null([*roles.features, "in_default"]))
    with cached(
        complete_records.select(
            *roles.features, indicator(is_yes("in_default")).alias("label")
        )
    ) as examples:
        encoding = FeatureEncoder(roles.categorical, roles.numeric).fit(examples)
        importances = dict.fromkeys(roles.features, 0.0)
        if not examples.isEmpty():
            encoded = encoding.transform(
                in_training_tasks(examples, encoding.slot_count)
            )
            slot_importances = (
                yes_share_forest().fit(encoded).featureImportances.toArray()
            )
            importances = {
                name: float(slot_importances[span].sum())
                for name, span in encoding.spans.items()
            }
    ranked_columns = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (
            rank,
            name,
            roles.by_column[name],
            len(encoding.spans[name]),
            importances[name],
        )
        for rank, name in enumerate(ranked_columns, 1)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "place int, column_name string, role string, slot_count int, importance double",
    )


def default_forest_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test precision and recall per ``in_default`` class for a forest trained on the seven numeric features.

    Most records are not in default, so accuracy alone looks good even if the minority classes are never predicted.
    """
    with cached(_load_complete_default_records(spark, data_dir, "id")) as records:
        classes = Vocabulary.learn(records, ["in_default"])
        labelled = classes.with_indexes(records, {"in_default": "label"})
        is_train = is_training("id", TRAIN_SHARE)
        encoding = FeatureEncoding.of_numbers(spark, DEFAULT_RISK_FEATURES)
        class_count = classes.sizes["in_default"]
        forest = Classifier.train(
            class_forest(), labelled.filter(is_train), encoding, "label", class_count
        )
    metrics = class_metrics(forest.score(labelled.filter(~is_train), keep=["label"]))
    class_names = classes.entries.selectExpr(
        "category_index AS label", "category AS in_default"
    )
    report = class_names.join(metrics, "label", "left").fillna(
        0, ["row_count", "predicted_rows"]
    )
    return report.drop("label").withColumnRenamed("row_count", "test_rows")


def default_forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean ROC AUC and accuracy for each tree count and depth over two key-based folds, and flag the best."""
    examples = build_default_risk_examples(
        rebalance_scan(CONTACTS.load(spark, data_dir)), keep=["id"]
    )
    examples_with_folds = examples.withColumn("fold", assign_fold("id", FOLDS)).drop(
        "id"
    )
    scores = cross_validate_forests(
        examples_with_folds, DEFAULT_RISK_FEATURES, TREE_COUNTS, DEPTHS, FOLDS
    )
    mean_aucs = [
        mean_across_folds([score.auc for score in fold_scores])
        for fold_scores in scores.values()
    ]
    rows = [
        (
            *params,
            sum(score.row_count for score in fold_scores),
            mean_aucs[index],
            mean_across_folds([score.accuracy for score in fold_scores]),
            index == find_best_index(mean_aucs),
        )
        for index, (params, fold_scores) in enumerate(scores.items())
    ]
    schema = "num_trees int, max_depth int, row_count bigint, mean_auc double, mean_accuracy double, best boolean"
    return create_local_dataframe(spark, rows, schema)


def default_multinomial_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multinomial ridge model to convergence and return an intercept and seven coefficients per ``in_default`` class."""
    with cached(_load_complete_default_records(spark, data_dir)) as records:
        classes = Vocabulary.learn(records, ["in_default"])
        examples = classes.with_indexes(records, {"in_default": "label"}).select(
            to_dense_vector(DEFAULT_RISK_FEATURES).alias("features"),
            class_label(col("label"), classes.sizes["in_default"]),
        )
        fits = fit_multinomial(examples, MULTINOMIAL_RIDGE)
    terms = create_local_dataframe(
        spark,
        [
            (index, *term)
            for index, fit in enumerate(fits)
            for term in fit.terms(DEFAULT_RISK_FEATURES)
        ],
        "category_index int, term string, coefficient double, odds_factor double",
    )
    class_terms = terms.join(classes.entries, "category_index")
    return class_terms.select(
        col("category").alias("in_default"), "term", "coefficient", "odds_factor"
    )


def _load_complete_default_records(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    required_columns = [*DEFAULT_RISK_FEATURES, "in_default"]
    return (
        rebalance_scan(CONTACTS.load(spark, data_dir))
        .select(*extra_columns, *required_columns)
        .filter(all_not_null(required_columns))
    )
