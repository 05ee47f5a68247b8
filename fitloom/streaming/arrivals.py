"""Streaming jobs for the bank's feed of new and corrected records.

Messages can arrive arbitrarily late, so these jobs do not set a watermark that would drop late data.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from fitloom.folders import new_output_path
from fitloom.frames import materialize
from fitloom.functions.numbers import all_not_null
from fitloom.operators.forests import Forest
from fitloom.operators.metrics import accuracy_metrics
from fitloom.operators.stored_logistic import StoredModels
from fitloom.operators.vocabulary import unpivot_categories, rank_categories
from fitloom.plans.bank.scoring import (
    load_deposit_models,
    load_latest_deposit_model,
    load_default_forest,
)
from fitloom.plans.bank.tables import (
    ARRIVALS,
    CATEGORICAL_COLUMNS,
    MESSAGE_ORDER,
    NUMERIC_COLUMNS,
    is_yes,
    filter_complete_deposit_records,
)
from fitloom.streaming.deliveries import first_deliveries
from fitloom.streaming.jobs import StreamJob, append_job, upsert_job


def arrival_scores_job(
    messages: DataFrame, model: StoredModels, state_dir: str
) -> StreamJob:
    """Append each message's deposit score exactly once. Scoring before deduplication keeps shuffled rows narrow."""
    scored = model.score(messages.filter(all_not_null(NUMERIC_COLUMNS)))
    scores = scored.select(
        "message_id", "id", "changed_at", "probability", "prediction"
    )
    return append_job(first_deliveries(scores, "message_id"), state_dir)


def latest_default_risk_job(
    messages: DataFrame, forest: Forest, state_dir: str
) -> StreamJob:
    """Upsert the default risk score from each record's latest message.

    The sink table resolves the latest version, so the query is stateless.
    """
    scores = forest.score(messages).select(
        "id", "message_id", "changed_at", "probability", "prediction"
    )
    return upsert_job(scores, state_dir, ["id"], MESSAGE_ORDER)


def daily_accuracy_job(
    messages: DataFrame, models: StoredModels, state_dir: str
) -> StreamJob:
    """Maintain each model's accuracy by UTC event date. Late-arriving outcomes update their original date."""
    outcomes = models.with_margin_columns(
        filter_complete_deposit_records(messages)
    ).select(
        "message_id",
        expr("date_from_unix_date(int(floor(unix_seconds(changed_at) / 86400)))").alias(
            "changed_on"
        ),
        is_yes("deposit").alias("opened"),
        *models.margin_columns,
    )
    scored = models.by_model(first_deliveries(outcomes, "message_id"))
    daily = accuracy_metrics(
        scored, (col("margin") > 0) == col("opened"), ["model_id", "changed_on"]
    )
    renamed = daily.drop("error_rate").withColumnsRenamed(
        {"row_count": "message_count", "right_rows": "right_count"}
    )
    return upsert_job(renamed, state_dir, ["model_id", "changed_on"], ["message_count"])


def category_index_job(messages: DataFrame, state_dir: str) -> StreamJob:
    """Maintain each category's frequency and first-seen timestamp.

    One message can shift many indexes, so they are computed on read rather than stored.
    """
    deduplicated = first_deliveries(
        messages.select("message_id", "changed_at", *CATEGORICAL_COLUMNS), "message_id"
    )
    categories = unpivot_categories(
        deduplicated, CATEGORICAL_COLUMNS, keep=["changed_at"]
    )
    key_cols = ["column_name", "category"]
    counts = categories.groupBy(*key_cols).agg(
        count("*").alias("frequency"), F.min("changed_at").alias("first_seen")
    )
    job = upsert_job(counts, state_dir, key_cols, ["frequency"])
    return replace(job, results=lambda: rank_categories(materialize(job.results())))


def stream_arrival_scores(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Score the feed's messages with the latest stored deposit model and append each to a table exactly once."""
    messages = ARRIVALS.stream(spark, data_dir)
    model = load_latest_deposit_model(spark, data_dir)
    return arrival_scores_job(
        messages, model, state_dir or new_output_path(spark, "arrival-scores")
    ).catch_up()


def stream_latest_default_risk(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the stored forest's default risk score for each record's latest message."""
    messages = ARRIVALS.stream(spark, data_dir)
    forest = load_default_forest(spark, data_dir)
    return latest_default_risk_job(
        messages, forest, state_dir or new_output_path(spark, "default-risk")
    ).catch_up()


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Maintain a table of daily accuracy for each stored deposit model to monitor model drift."""
    messages = ARRIVALS.stream(spark, data_dir)
    models = load_deposit_models(spark, data_dir)
    return daily_accuracy_job(
        messages, models, state_dir or new_output_path(spark, "daily-accuracy")
    ).catch_up()


def stream_category_index(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Update the feed's category counts and frequency indexes without reprocessing earlier messages."""
    messages = ARRIVALS.stream(spark, data_dir)
    return category_index_job(
        messages, state_dir or new_output_path(spark, "category-index")
    ).catch_up()
