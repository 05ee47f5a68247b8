"""Safely escaped SQL fragments for expressions generated from a schema or a model.

Every Column operation is a call into the JVM, so an expression with hundreds of terms is much faster to
build as a single SQL string.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_name(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, without treating dots as nested field access."""
    return col(quote_name(name))


def text_literal(text: str) -> str:
    """Build a string literal, hex-encoded to prevent SQL injection from data values."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def double_literal(value: float) -> str:
    """Build a double literal that preserves the full precision of ``value``."""
    value = float(value)
    return f"{value!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"


def array_literal(values: list, data_type: str = "array<double>") -> str:
    """Build a numeric array literal, optionally nested. It is a single plan node regardless of length."""
    return f"from_json('{json.dumps(values)}', '{data_type}')"


def sum_sql(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced expression tree, so that thousands of them do not nest too deeply to plan."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    mid = len(terms) // 2
    return f"({sum_sql(terms[:mid])} + {sum_sql(terms[mid:])})"
