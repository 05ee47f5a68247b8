"""Test joins and rankings on skewed data, where one hot key accounts for a third of the rows."""

from pyspark.sql.functions import asc, desc, spark_partition_id

from fitloom import settings
from fitloom.operators import lookup
from fitloom.operators.lookup import join_lookup
from fitloom.operators.ranking import (
    get_latest_per_key,
    with_row_number,
    get_top_n_per_group,
)
from fitloom.sources.csv_exports import parse_files
from tests.support.compare import physical_plan


def skewed_rows(spark):
    key_expr = "CASE id % 6 WHEN 0 THEN 1 WHEN 1 THEN 1 WHEN 2 THEN NULL WHEN 3 THEN -1 ELSE id END AS key"
    return spark.range(12_000, numPartitions=64).selectExpr("id", key_expr)


def test_small_lookup_is_broadcast(spark):
    joined_df = join_lookup(
        skewed_rows(spark),
        spark.range(100).selectExpr("id AS key", "id AS value"),
        "key",
    )
    assert "BroadcastHashJoin" in physical_plan(joined_df)
    assert "Exchange hashpartitioning" not in physical_plan(joined_df)


def test_long_strings_and_arrays_count_toward_broadcast_limit(spark, configure):
    configure(settings.BROADCAST_BYTES.name, 10_000)
    assert lookup.fits_broadcast(spark.range(3).selectExpr("'short' AS text"))
    assert not lookup.fits_broadcast(
        spark.range(3).selectExpr("repeat('long', 1000) AS text")
    )
    assert not lookup.fits_broadcast(
        spark.range(3).selectExpr("sequence(1, 1000) AS numbers")
    )


def test_large_lookup_join_avoids_partition_skew_from_hot_keys(
    spark, configure, monkeypatch
):
    configure(settings.BROADCAST_BYTES.name, 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(lookup, "HOT_KEYS", 100)
    skewed_df = skewed_rows(spark)
    lookup_df = spark.range(10_000).selectExpr("id AS key", "string(id) AS value")
    joined_df = join_lookup(skewed_df, lookup_df, "key")
    assert set(joined_df.collect()) == set(
        skewed_df.join(lookup_df, "key", "left").collect()
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 12_000
    assert max(partition_sizes) < 12_000 / 4


def test_assigns_row_numbers_per_group(spark, any_size):
    df = spark.range(3000).selectExpr(
        "if(id < 2990, 'large', string(id % 3)) AS part", "hash(id) % 7 AS rank", "id"
    )
    numbered = with_row_number(
        df, "part", [desc("rank"), asc("id")], "number"
    ).toPandas()
    ordered = numbered.sort_values(["rank", "id"], ascending=[False, True])
    assert len(ordered) == 3000
    assert list(ordered.number) == list(ordered.groupby("part").cumcount())


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = get_top_n_per_group(skewed_rows(spark), "key", [desc("id")], 2)
    assert "Partial" in physical_plan(top_df).partition("Exchange")[2]
    assert [(row.id, row.place) for row in top_df.where("key = 1").collect()] == [
        (11_995, 1),
        (11_994, 2),
    ]


def test_returns_latest_row_per_key_and_preserves_flags(spark):
    df = spark.sql(
        "VALUES (1, NULL, 'first', true), (1, 2, NULL, false), (1, 1, 'old', false), (2, NULL, 'only', false)"
    )
    latest_df = get_latest_per_key(
        df.toDF("key", "version", "value", "flag"), ["key"], ["version"], ["flag"]
    )
    assert sorted(map(tuple, latest_df.collect())) == [
        (1, 2, None, True),
        (2, None, "only", False),
    ]


def count_stream_tasks(stream_df, base_dir) -> int:
    """Run the stream and return the number of tasks that produced output rows."""
    writer = stream_df.withColumn("task", spark_partition_id()).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        str(base_dir / "out"), "parquet", checkpointLocation=str(base_dir / "progress")
    ).awaitTermination()
    return (
        stream_df.sparkSession.read.parquet(str(base_dir / "out"))
        .select("task")
        .distinct()
        .count()
    )


def test_streaming_join_with_large_lookup_spreads_hot_key_across_tasks(
    spark, as_if_huge, tmp_path
):
    spark.range(800, numPartitions=8).selectExpr("1L AS key").write.parquet(
        str(tmp_path / "in")
    )
    stream_df = spark.readStream.schema("key long").parquet(str(tmp_path / "in"))
    lookup_df = spark.range(9).selectExpr("id AS key", "-id AS value")
    assert count_stream_tasks(join_lookup(stream_df, lookup_df, "key"), tmp_path) > 1
    assert spark.read.parquet(str(tmp_path / "out")).groupBy(
        "value"
    ).count().collect() == [(-1, 800)]


def test_streaming_parses_single_large_file_in_multiple_tasks(spark, tmp_path):
    spark.sql("SELECT 1L AS file_id, repeat('7\\n', 5000) AS file_text").write.parquet(
        str(tmp_path / "in")
    )
    stream_df = spark.readStream.schema("file_id long, file_text string").parquet(
        str(tmp_path / "in")
    )
    assert count_stream_tasks(parse_files(stream_df, {"number": "int"}), tmp_path) > 1
