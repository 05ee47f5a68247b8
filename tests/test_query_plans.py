"""Scoring and profiling plans prune columns, push down filters, stay in the JVM and avoid shuffles."""

import re

import pytest

from fitloom.plans.bank import categories, features, profiling, scoring
from fitloom.plans.cards import payments
from fitloom.plans.shop import spend
from tests.support.compare import physical_plan


@pytest.fixture
def plan_of(spark, odd_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    return lambda query: physical_plan(query(spark, odd_dir))


@pytest.mark.parametrize(
    "query",
    [
        categories.category_indexed_rows,
        features.bank_features_job,
        features.train_fitted_features,
        profiling.bank_complete_rows,
        scoring.stored_forest_scores,
        payments.card_preview,
        spend.spend_regression_job,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_shuffle_or_python_operators(plan_of, query):
    assert not re.search("Exchange|Python|MapInArrow", plan_of(query))


@pytest.mark.parametrize(
    ("query", "columns_read"),
    [
        (payments.card_preview, 5),
        (profiling.null_filter_losses, 8),
        (spend.spend_models_by_store, 6),
    ],
)
def test_scan_prunes_unused_columns(plan_of, query, columns_read):
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", plan_of(query))
    assert len(schema.split(",")) == columns_read


def test_null_filter_is_pushed_down_to_scan(plan_of):
    [pushed_filters] = re.findall(
        r"PushedFilters: \[(.*?)\]", plan_of(profiling.bank_complete_rows)
    )
    assert set(pushed_filters.split(", ")) == {
        f"IsNotNull({name})" for name in profiling.REQUIRED_COLUMNS
    }
