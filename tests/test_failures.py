"""Model fitting gives the same results after task retries and loss of cached blocks."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fitloom.operators.encoding import FeatureEncoding
from fitloom.operators.group_logistic import fit_logistic_by_group
from fitloom.operators.logistic import Candidate, logistic_trainer
from fitloom.operators.newton import Penalty
from fitloom.operators.roc import compute_auc
from fitloom.operators.splits import with_random_fold
from fitloom.plans.bank.tables import (
    CONTACTS,
    DEPOSIT_NUMERIC_FEATURES,
    build_deposit_examples,
)


def inject_first_attempt_failure(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it yields half a batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                raise OSError("a failure made up for the test")
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)


def branch_objectives(records: DataFrame) -> DataFrame:
    examples_df = build_deposit_examples(
        records, DEPOSIT_NUMERIC_FEATURES, keep=["branch_id"]
    )
    return fit_logistic_by_group(
        examples_df, "branch_id", DEPOSIT_NUMERIC_FEATURES, Penalty(0.1)
    ).select("branch_id", "objective")


def fold_areas(records: DataFrame) -> DataFrame:
    examples_df = with_random_fold(
        build_deposit_examples(records, ["duration"], keep=["id"]), 3, seed=1, key="id"
    )
    return compute_auc(
        examples_df, col("duration"), col("label") == 1, ["fold"]
    ).select("fold", "auc")


@pytest.mark.parametrize("job", [branch_objectives, fold_areas])
def test_task_retries_do_not_change_results(spark, odd_dir, job):
    contacts_df = CONTACTS.load(spark, odd_dir).repartition(3)
    assert dict(
        job(inject_first_attempt_failure(contacts_df)).collect()
    ) == pytest.approx(dict(job(contacts_df).collect()), abs=1e-9)


def test_blocks_are_recomputed_after_cache_loss(spark, odd_dir):
    examples_df = build_deposit_examples(
        CONTACTS.load(spark, odd_dir).repartition(3), DEPOSIT_NUMERIC_FEATURES
    )
    with logistic_trainer(
        examples_df, FeatureEncoding.of_numbers(spark, DEPOSIT_NUMERIC_FEATURES)
    ) as trainer:
        [fit_before] = trainer.fit([Candidate(Penalty())])
        spark.catalog.clearCache()
        [fit_after] = trainer.fit([Candidate(Penalty())])
    assert fit_after.weights == pytest.approx(fit_before.weights)
