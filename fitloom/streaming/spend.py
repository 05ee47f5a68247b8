"""Streaming jobs for the spend model: incremental training and scoring of incoming CSV files."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.folders import new_output_path
from fitloom.frames import create_local_dataframe
from fitloom.functions.numbers import all_finite
from fitloom.operators.least_squares import LinearFit, fit_least_squares
from fitloom.operators.moments import Moments, aggregate_moments
from fitloom.plans.shop.members import (
    CSV_FILES,
    FEATURES,
    LABEL,
    MEMBERS,
    parse_member_exports,
    filter_valid_members,
)
from fitloom.sources.keyed_table import KeyedTable
from fitloom.streaming.jobs import StreamJob, append_job, table_path

_MODEL_SCHEMA = "term string, coefficient double, member_count bigint, rmse double"


def spend_coefficients_job(members: DataFrame, state_dir: str) -> StreamJob:
    """Refit and publish the model after each micro-batch. The only state is one row of cumulative moments."""
    spark = members.sparkSession
    model_table = KeyedTable(
        spark, table_path(state_dir), _MODEL_SCHEMA, ["term"], ["member_count"]
    )

    def publish(moments: DataFrame, _batch_id: int) -> None:
        [row] = moments.collect()
        fit = LinearFit.of(Moments.from_row(row))
        rows = [
            (term, coefficient, fit.row_count, fit.rmse)
            for term, coefficient, _ in fit.terms(FEATURES)
        ]
        model_table.upsert(
            create_local_dataframe(spark, rows, _MODEL_SCHEMA).coalesce(1)
        )

    totals = aggregate_moments(filter_valid_members(members), FEATURES, LABEL)
    return StreamJob(
        spark,
        state_dir,
        totals.writeStream.outputMode("complete").foreachBatch(publish),
        model_table.read,
    )


def csv_predictions_job(files: DataFrame, fit: LinearFit, state_dir: str) -> StreamJob:
    """Append a prediction for every record with a member ID and finite features, processing each file exactly once."""
    members = parse_member_exports(files).filter(all_finite(FEATURES))
    return append_job(
        members.select(
            "file_id", "member_id", fit.prediction(FEATURES).alias("prediction")
        ),
        state_dir,
    )


def stream_spend_coefficients(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Incrementally update the spend model from the member stream without reprocessing earlier records."""
    job_dir = state_dir or new_output_path(spark, "spend-model")
    return spend_coefficients_job(MEMBERS.stream(spark, data_dir), job_dir).catch_up()


def stream_csv_spend_predictions(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Train on the existing members table, then predict spend for the members in incoming CSV files."""
    job_dir = state_dir or new_output_path(spark, "spend-predictions")
    fit = fit_least_squares(
        filter_valid_members(MEMBERS.load(spark, data_dir)), FEATURES, LABEL
    )
    return csv_predictions_job(
        CSV_FILES.stream(spark, data_dir), fit, job_dir
    ).catch_up()
