"""Checks and arithmetic shared by the models."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, greatest, lit, log1p, when

from fitloom.functions.sql_text import double_literal, quote_name, sum_sql


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return expr(
        " AND ".join(f"{quote_name(name)} IS NOT NULL" for name in columns) or "true"
    )


def all_finite(columns: Iterable[str]) -> Column:
    """Check that none of the columns is null, NaN or infinite.

    Only a finite number gives 0 when multiplied by 0. One check per column instead of three keeps the
    generated code for a wide table small enough for the JVM to compile.
    """
    return expr(
        " AND ".join(f"{quote_name(name)} * 0D <=> 0D" for name in columns) or "true"
    )


def linear_predictor(
    columns: Iterable[str], coefficients: Iterable[float], intercept: float
) -> Column:
    """Compute the dot product of the columns and coefficients, plus the intercept."""
    terms = [
        f"{double_literal(coefficient)} * {quote_name(name)}"
        for name, coefficient in zip(columns, coefficients, strict=True)
    ]
    return expr(sum_sql([double_literal(intercept), *terms]))


def sigmoid(margin: Column) -> Column:
    """Convert a logistic margin to a probability. Saturates at exactly 0 or 1 for extreme margins."""
    return 1.0 / (1.0 + exp(-margin))


def log_loss(margin: Column, is_positive: Column) -> Column:
    """Compute the per-row logistic loss from the margin, so that it stays finite for confident misclassifications."""
    signed_margin = when(is_positive, -margin).otherwise(margin)
    return greatest(signed_margin, lit(0.0)) + log1p(exp(-F.abs(margin)))


def indicator(condition: Column) -> Column:
    """Return 1.0 if the condition is true, 0.0 if it is false and null if it is null."""
    return condition.cast("double")
