"""Tests for streaming jobs with out-of-order input, restarts and mid-batch failures."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from fitloom.plans.shop.members import FEATURES, LABEL
from fitloom.streaming.spend import (
    stream_csv_spend_predictions,
    stream_spend_coefficients,
)
from tests.support import brute_force
from tests.support.compare import load, run_reference_sql


class Feed:
    """Simulate a streaming source by mirroring a data directory and delivering one table in two batches."""

    def __init__(self, source_dir: str, table_name: str, tmp_path: Path):
        self.data_dir = str(tmp_path / "data")
        self.folder = str(tmp_path / "job")
        self.landing = tmp_path / "data" / f"{table_name}.parquet"
        self.landing.mkdir(parents=True)
        for path in Path(source_dir).iterdir():
            if path.stem != table_name:
                (tmp_path / "data" / path.name).symlink_to(path)
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        self.halves = [table[: len(table) // 2], table[len(table) // 2 :]]

    def deliver(self, batch_index: int) -> None:
        path = self.landing / f"{batch_index}.parquet"
        pq.write_table(self.halves[batch_index], path)
        if batch_index:
            os.utime(path, (1e9, 1e9))

    def forget_commit(self, batch_id: int) -> None:
        """Delete a batch's commit log entry to simulate a failure after writing output but before committing."""
        for name in (str(batch_id), f".{batch_id}.crc"):
            (Path(self.folder) / "checkpoint" / "commits" / name).unlink()

    def run_with_stops(
        self, run_stream: Callable[[], DataFrame]
    ) -> tuple[pd.DataFrame, DataFrame]:
        """Return the results after the first batch and after the second batch has been processed and replayed."""
        self.deliver(0)
        first_batch_result = run_stream().toPandas()
        self.deliver(1)
        run_stream()
        self.forget_commit(1)
        return first_batch_result, run_stream()


def test_spend_model_is_updated_after_each_batch(spark, odd_dir, tmp_path):
    feed = Feed(odd_dir, "shop_members", tmp_path)
    first_batch_result, final_df = feed.run_with_stops(
        lambda: stream_spend_coefficients(spark, feed.data_dir, feed.folder)
    )
    for model, members in [
        (first_batch_result, feed.halves[0].to_pandas()),
        (final_df.toPandas(), load(odd_dir, "shop_members")),
    ]:
        values = members[[*FEATURES, LABEL]].to_numpy()
        values = values[np.isfinite(values).all(axis=1)]
        weights = brute_force.least_squares(values[:, :4], values[:, 4])
        assert dict(zip(model.term, model.coefficient)) == pytest.approx(
            dict(zip(["intercept", *FEATURES], weights))
        )
        assert list(model.member_count) == [len(values)] * 5
        residuals = (
            values[:, 4] - brute_force.add_intercept_column(values[:, :4]) @ weights
        )
        assert model.rmse.to_numpy() == pytest.approx(np.std(residuals))


def test_each_csv_file_is_scored_exactly_once(spark, odd_dir, tmp_path):
    feed = Feed(odd_dir, "shop_csv_files", tmp_path)
    _, final_df = feed.run_with_stops(
        lambda: stream_csv_spend_predictions(spark, feed.data_dir, feed.folder)
    )
    members = load(odd_dir, "shop_members")
    members = members[np.isfinite(members[[*FEATURES, LABEL]]).all(axis=1)]
    weights = brute_force.least_squares(members[list(FEATURES)], members[LABEL])
    records = (
        run_reference_sql(odd_dir, "shop_csv_load")
        .to_pandas()
        .dropna(subset=list(FEATURES))
    )
    expected = sorted(
        zip(
            records.file_id,
            records.member_id,
            brute_force.add_intercept_column(records[list(FEATURES)]) @ weights,
        )
    )
    assert sorted(final_df.collect()) == [
        (*key, pytest.approx(prediction)) for *key, prediction in expected
    ]
