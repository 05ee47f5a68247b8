import numpy as np
import pandas as pd
import pytest

from fitloom.plans.bank import default_risk
from tests.support import brute_force
from tests.support.compare import load

NUMERIC_FEATURES = [
    "age",
    "duration",
    "pdays",
    "previous",
    "campaign",
    "balance",
    "contact_day",
]


def label_records(records: pd.DataFrame) -> pd.DataFrame:
    valid_records = records.dropna(subset=["in_default", *NUMERIC_FEATURES])
    return valid_records.assign(label=(valid_records.in_default == "yes").astype(int))


def single_tree_auc(train: pd.DataFrame, test: pd.DataFrame) -> float:
    return brute_force.auc(
        brute_force.gini_tree(
            train[NUMERIC_FEATURES], train.label, test[NUMERIC_FEATURES]
        )[:, 1],
        test.label,
    )


def test_exported_node_counts_match_records_reaching_each_node(spark, sample_dir):
    records = label_records(load(sample_dir, "bank_contacts"))
    nodes = sorted(default_risk.default_forest_trees(spark, sample_dir).collect())
    node_masks = {
        (tree_no, 1): np.ones(len(records), dtype=bool) for tree_no in range(10)
    }
    votes = np.zeros(len(records))
    for node in nodes:
        mask = node_masks.pop((node.tree_no, node.node_no))
        assert node.node_no < 2**6
        assert (node.row_count, node.yes_rows) == (
            mask.sum(),
            records.label[mask].sum(),
        )
        if node.feature is None:
            assert node.threshold is None
            votes += mask * node.yes_share
        else:
            assert node.yes_share is None
            above_threshold = records[node.feature].to_numpy() > node.threshold
            node_masks[node.tree_no, 2 * node.node_no] = mask & ~above_threshold
            node_masks[node.tree_no, 2 * node.node_no + 1] = mask & above_threshold
    assert not node_masks
    assert len({node.feature for node in nodes if node.node_no == 1}) > 1
    assert (
        brute_force.auc(votes, records.label) > single_tree_auc(records, records) - 0.05
    )


def test_saved_forest_scores_each_message_once(spark, sample_dir):
    messages = load(sample_dir, "bank_arrivals").drop_duplicates("message_id")
    scores = default_risk.arrival_forest_predictions(spark, sample_dir).toPandas()
    scores = scores.merge(messages, how="outer", validate="1:1")
    assert len(scores) == len(messages)
    assert (
        list(scores.scored)
        == list(scores[NUMERIC_FEATURES].notna().all(axis=1))
        == list(scores.probability.notna())
    )
    assert scores.prediction.equals(
        (scores.probability > 0.5).astype(float).where(scores.scored)
    )
    test = label_records(scores)
    train = label_records(load(sample_dir, "bank_contacts"))
    assert (
        brute_force.auc(test.probability, test.label)
        > single_tree_auc(train, test) - 0.05
    )


def test_grid_search_metrics_match_reference_forests(spark, sample_dir):
    records = label_records(load(sample_dir, "bank_contacts"))
    in_first_fold = brute_force.hash_fraction(records.id, "fold") < 0.5
    rows = default_risk.default_forest_grid_search(spark, sample_dir).collect()
    assert [row[:3] for row in rows] == [
        (num_trees, max_depth, len(records))
        for num_trees in (10, 20)
        for max_depth in (3, 5)
    ]
    assert [row for row in rows if row.best] == [
        max(rows, key=lambda row: row.mean_auc)
    ]
    for row in rows:
        fold_metrics = []
        for train, test in [
            (records[in_first_fold], records[~in_first_fold]),
            (records[~in_first_fold], records[in_first_fold]),
        ]:
            probabilities = brute_force.gini_forest(
                train[NUMERIC_FEATURES],
                train.label,
                test[NUMERIC_FEATURES],
                row.num_trees,
                row.max_depth,
            )
            fold_metrics.append(
                [
                    brute_force.auc(probabilities[:, 1], test.label),
                    (probabilities.argmax(axis=1) == test.label).mean(),
                ]
            )
        assert [row.mean_auc, row.mean_accuracy] == pytest.approx(
            np.mean(fold_metrics, axis=0), abs=0.02
        )


def test_feature_importances_rank_predictive_column_first(spark, odd_dir, tmp_path):
    contacts_df = spark.read.parquet(f"{odd_dir}/bank_contacts.parquet").drop(
        "in_default"
    )
    relabelled_df = contacts_df.selectExpr(
        "*", "if(job IN ('builder', 'carer', 'mechanic'), 'yes', 'no') AS in_default"
    )
    relabelled_df.write.parquet(f"{tmp_path}/bank_contacts.parquet")
    ranking = default_risk.default_forest_importances(spark, str(tmp_path)).toPandas()
    assert list(ranking.place) == list(range(1, 16))
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.sum() == pytest.approx(1)
    assert ranking.column_name[0] == "job"
    assert ranking.importance[0] > 0.8


def test_class_report_counts_records_by_actual_and_predicted_class(spark, sample_dir):
    records = label_records(load(sample_dir, "bank_contacts"))
    test = records[brute_force.hash_fraction(records.id, "split") >= 0.7]
    report = (
        default_risk.default_forest_class_report(spark, sample_dir)
        .toPandas()
        .set_index("in_default")
    )
    true_positives = report.recall * report.test_rows
    assert report.test_rows.to_dict() == test.in_default.value_counts().to_dict()
    assert report.predicted_rows.sum() == len(test)
    assert true_positives.to_numpy() == pytest.approx(
        (report.precision.fillna(0) * report.predicted_rows).to_numpy()
    )
    assert true_positives.sum() > report.test_rows.max()


def test_multinomial_terms(spark, odd_dir):
    records = label_records(load(odd_dir, "bank_contacts"))
    one_hot_labels = pd.get_dummies(records.in_default).astype(float)
    scale = np.append(1, brute_force.deviations(records[NUMERIC_FEATURES]))[:, None]
    expected = (
        brute_force.multinomial(
            records[NUMERIC_FEATURES], one_hot_labels.to_numpy(), 0.01
        )
        * scale
    )
    terms = default_risk.default_multinomial_terms(spark, odd_dir).toPandas()
    terms_by_class = terms.pivot(index="term", columns="in_default").loc[
        ["intercept", *NUMERIC_FEATURES]
    ]
    assert list(terms_by_class.coefficient) == list(one_hot_labels)
    assert terms_by_class.coefficient.to_numpy() * scale == pytest.approx(
        expected, abs=1e-5
    )
    assert terms_by_class.odds_factor.to_numpy() == pytest.approx(
        np.exp(expected), rel=1e-5
    )
