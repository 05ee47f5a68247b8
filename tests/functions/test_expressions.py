import math

import pytest
from pyspark.sql.functions import col, lit

from fitloom.frames import create_local_dataframe
from fitloom.functions.hashing import portable_hash_below
from fitloom.functions.numbers import all_finite, log_loss, sigmoid
from fitloom.functions.sql_text import column, double_literal, text_literal
from tests.support import brute_force
from tests.support.odd_tables import EDGE_CASE_STRINGS


def test_literals_and_column_names_round_trip_through_sql(spark):
    numbers = [0.1, -1e-7, 5e-324, 1.7976931348623157e308, -math.inf]
    row = (
        spark.range(1)
        .selectExpr(
            *map(text_literal, EDGE_CASE_STRINGS), *map(double_literal, numbers)
        )
        .first()
    )
    assert list(row) == [*EDGE_CASE_STRINGS, *numbers]
    assert spark.range(1).toDF("a.b `c`").select(column("a.b `c`")).first()[0] == 0


def test_all_finite_is_never_null(spark):
    df = create_local_dataframe(
        spark, [(1.0,), (None,), (math.nan,), (math.inf,), (-math.inf,)], "value double"
    )
    assert [row[0] for row in df.select(all_finite(["value"])).collect()] == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_sigmoid_and_log_loss_are_finite_for_extreme_margins(spark):
    margins = create_local_dataframe(spark, [(-1e9,), (0.0,), (1e9,)], "margin double")
    rows = margins.select(
        sigmoid(col("margin")), log_loss(col("margin"), lit(True))
    ).collect()
    assert list(map(tuple, rows)) == [
        (0.0, 1e9),
        (0.5, pytest.approx(math.log(2))),
        (1.0, 0.0),
    ]


def test_portable_hash_matches_reference_implementation(spark):
    fractions = brute_force.hash_fraction(range(-20, 20), "split")
    cutoffs = [
        1e-12,
        0.7,
        1 - 1e-12,
        *fractions,
        *(math.nextafter(fraction, 1) for fraction in fractions),
    ]
    actual = spark.range(-20, 20).select(
        *(portable_hash_below(col("id"), "split:", cutoff) for cutoff in cutoffs)
    )
    assert list(map(list, actual.collect())) == [
        [fraction < cutoff for cutoff in cutoffs] for fraction in fractions
    ]
