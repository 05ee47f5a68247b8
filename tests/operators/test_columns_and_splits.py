import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fitloom.operators.columns import (
    ColumnRoles,
    cast_columns,
    find_numeric_string_columns,
)
from fitloom.operators.splits import assign_fold, with_holdout_flag, with_random_fold
from tests.support import brute_force


def test_column_roles_are_inferred_from_types_regardless_of_label_position(spark):
    schema = StructType.fromDDL(
        "Class string, id bigint, big bigint, exact decimal(9, 2), tiny tinyint, town string,"
        " day date, flag boolean, span interval day"
    )
    roles = ColumnRoles.of(schema, "class", drop=["ID", "not there"])
    assert (roles.categorical, roles.numeric) == (["town"], ["big", "exact", "tiny"])
    assert (roles.named("label"), roles.named("ignored")) == (
        ["Class"],
        ["day", "flag", "span"],
    )
    with pytest.raises(ValueError, match="no label column"):
        ColumnRoles.of(schema, "outcome")


def test_invalid_cast_returns_null(spark):
    df = spark.sql("SELECT '1.5' AS `a.b`, 'n/a' AS c, '2' AS d")
    assert tuple(cast_columns(df, ["a.b", "c"], "float").first()) == (1.5, None, "2")


def test_string_column_is_numeric_only_if_all_values_are_numeric(spark):
    df = spark.range(5000).selectExpr(
        "if(id < 4999, string(id), '-inf') AS numbers",
        "if(id < 4999, string(id), 'n/a') AS mixed",
        "'Ayr' AS town",
    )
    assert find_numeric_string_columns(df) == ["numbers"]


def test_holdout_split_depends_only_on_key_and_seed(spark):
    def get_holdout_ids(df, seed):
        return {
            row.id
            for row in with_holdout_flag(df, 0.3, seed, "id")
            .filter("held_out")
            .collect()
        }

    df = spark.range(10_000)
    holdout_ids = get_holdout_ids(df, 1)
    assert holdout_ids == get_holdout_ids(
        df.union(df).repartition(7).withColumn("other", lit(1)), 1
    )
    assert len(holdout_ids) == pytest.approx(3000, abs=200)
    assert len(holdout_ids & get_holdout_ids(df, 2)) == pytest.approx(900, abs=150)


def test_duplicate_rows_without_key_are_distributed_across_folds(spark):
    folds_df = with_random_fold(spark.range(9000).select(lit("same")), 3, seed=1)
    assert dict(folds_df.groupBy("fold").count().collect()) == pytest.approx(
        {0: 3000, 1: 3000, 2: 3000}, abs=200
    )


def test_keyed_folds_split_hash_range_evenly(spark):
    folds = [row[0] for row in spark.range(500).select(assign_fold("id", 5)).collect()]
    assert folds == list(
        (brute_force.hash_fraction(range(500), "fold") * 5).astype(int)
    )
