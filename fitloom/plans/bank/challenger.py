"""Champion/challenger evaluation of a newly trained deposit model against the production models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fitloom.functions.numbers import log_loss
from fitloom.operators.metrics import for_every_model
from fitloom.operators.roc import compute_auc
from fitloom.operators.splits import is_training
from fitloom.operators.stored_logistic import StoredModels, as_stored_terms
from fitloom.plans.bank.deposit import fit_deposit_terms
from fitloom.plans.bank.tables import (
    CONTACTS,
    LOGISTIC_TERMS,
    NUMERIC_COLUMNS,
    STRING_COLUMNS,
    TRAIN_SHARE,
    is_yes,
    filter_complete_deposit_records,
)
from fitloom.sources.tables import (
    Location,
    new_location,
    require_target_absent,
    write_table,
)


def deposit_challenger_report(
    spark: SparkSession, data_dir: str, target: Location | None = None
) -> DataFrame:
    """Train a challenger deposit model and compare it with every stored model on its held-out test set.

    The challenger's terms are written to ``target`` under the next ``model_id``, then read back for evaluation.
    Appending them to the stored terms promotes the model to production.
    """
    target = target or new_location(spark, "deposit-challenger")
    require_target_absent(spark, target)
    contacts_df = CONTACTS.load(spark, data_dir)
    production_terms_df = LOGISTIC_TERMS.load(spark, data_dir)
    is_train = is_training("id", TRAIN_SHARE)
    challenger_id, first_term_id = (
        (max_id or 0) + 1
        for max_id in production_terms_df.agg(
            F.max("model_id"), F.max("term_id")
        ).first()
    )
    challenger_terms_df = write_table(
        as_stored_terms(
            fit_deposit_terms(contacts_df.filter(is_train)),
            challenger_id,
            first_term_id,
        ),
        target,
    )

    models = StoredModels.load(
        production_terms_df.unionByName(challenger_terms_df),
        NUMERIC_COLUMNS,
        STRING_COLUMNS,
    )
    margin = col("margin")
    opened_deposit = is_yes("deposit")
    scored_df = models.score(
        filter_complete_deposit_records(contacts_df).filter(~is_train)
    )
    metric_exprs = {
        "accuracy": (margin > 0) == opened_deposit,
        "log_loss": log_loss(margin, opened_deposit),
    }
    metrics_df = for_every_model(
        compute_auc(scored_df, margin, opened_deposit, ["model_id"], **metric_exprs),
        models.model_ids(spark),
    )
    is_challenger = (col("model_id") == challenger_id).alias("challenger")
    return metrics_df.select(
        "model_id",
        is_challenger,
        col("row_count").alias("test_rows"),
        *metric_exprs,
        "auc"
    )
