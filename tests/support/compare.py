"""Helpers for reading tables without Spark and comparing results as multisets of rows."""

import importlib
import pkgutil
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

import fitloom

PACKAGE = Path(fitloom.__file__).parent
SQL_FILES = {
    path.stem: path
    for subpackage in ("plans", "streaming")
    for path in sorted((PACKAGE / subpackage).rglob("*.sql"))
}


def load(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def from_pandas(spark: SparkSession, pandas_df: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pandas(pandas_df, preserve_index=False))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    return run_sql(data_dir, SQL_FILES[name].read_text(encoding="utf-8"))


def get_function_for_sql(name: str) -> Callable:
    """Return the function that implements a reference SQL file, matched by name within the same package."""
    sql_dir = SQL_FILES[name].parent
    package = ".".join(sql_dir.relative_to(PACKAGE.parent).parts)
    modules = (
        importlib.import_module(f"{package}.{module.name}")
        for module in pkgutil.iter_modules([str(sql_dir)])
    )
    return next(getattr(module, name) for module in modules if hasattr(module, name))


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, including duplicates, ignoring row order and floating-point rounding."""
    assert actual.columns == expected.column_names
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == [
                (
                    pytest.approx(value, rel=1e-12, abs=1e-15, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            ]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sorted_rows(table: pa.Table) -> list[list]:
    columns = [
        [_strip_timezone(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(map(list, zip(*columns)), key=repr)


def _strip_timezone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value
