"""Models cannot be trained on empty or single-class data, so jobs return nulls or no rows instead of failing."""

import pytest

from fitloom.plans.bank import balance, challenger
from fitloom.plans.cards import fraud


def test_export_metrics_are_null_without_model(spark, one_class_dir):
    file_metrics = fraud.fraud_export_evaluation(spark, one_class_dir).toPandas()
    assert file_metrics[["accuracy", "auc"]].isna().all(axis=None)


@pytest.mark.parametrize("tables", ["empty_dir", "one_class_dir"])
def test_report_lists_existing_models_without_challenger(spark, request, tables):
    rows = challenger.deposit_challenger_report(
        spark, request.getfixturevalue(tables)
    ).collect()
    assert [(row.challenger, row.auc) for row in rows] == [(False, None)] * 3
