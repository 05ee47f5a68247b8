"""Assemble feature vectors from numeric columns."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import expr

from fitloom.functions.sql_text import quote_name


def to_numeric_array(columns: Iterable[str], data_type: str = "double") -> Column:
    """Cast the columns to ``data_type`` and combine them into an array, in the order given."""
    elements_sql = ", ".join(
        f"CAST({quote_name(name)} AS {data_type})" for name in columns
    )
    return expr(
        f"array({elements_sql})" if elements_sql else f"array()::array<{data_type}>"
    )


def to_dense_vector(columns: Iterable[str]) -> Column:
    """Assemble the columns into a dense MLlib vector."""
    return array_to_vector(to_numeric_array(columns))
