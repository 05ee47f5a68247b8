from types import SimpleNamespace

import pytest
from pyspark import StorageLevel

from fitloom.folders import CHECKPOINT_DIR_CONF, new_output_path, get_checkpoint_dir
from fitloom.frames import cached, create_local_dataframe, rebalance_scan
from fitloom.session import SHUFFLE_PARTITIONS, get_fixed_partition_count


def session_without_setting(master: str, checkpoint_dirs: list[str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_output_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or get_checkpoint_dir(
        spark
    )
    assert (
        checkpoint_dir.rstrip("/")
        in new_output_path(spark, "scores")
        != new_output_path(spark, "scores")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_checkpoint_dir(session_without_setting(master, []))


def test_local_session_gets_default_checkpoint_dir():
    checkpoint_dirs = []
    assert [
        get_checkpoint_dir(session_without_setting("local[2]", checkpoint_dirs))
    ] == checkpoint_dirs


def test_only_outermost_cached_context_unpersists(spark):
    df = spark.range(17)
    with pytest.raises(InterruptedError), cached(df):
        with cached(df):
            pass
        assert df.storageLevel != StorageLevel.NONE
        raise InterruptedError
    assert df.storageLevel == StorageLevel.NONE


def test_input_with_enough_partitions_is_not_shuffled(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert rebalance_scan(df) is df


def test_local_partition_count_uses_default_parallelism_unless_configured(
    spark, configure
):
    configure(SHUFFLE_PARTITIONS, 200)
    assert get_fixed_partition_count(spark) == 200
    spark.conf.unset(SHUFFLE_PARTITIONS)
    assert get_fixed_partition_count(spark) == spark.sparkContext.defaultParallelism


def test_create_local_dataframe_accepts_nulls_and_empty_input(spark):
    schema = "name string, values array<double>"
    assert list(
        map(tuple, create_local_dataframe(spark, [(None, None)], schema).collect())
    ) == [(None, None)]
    assert create_local_dataframe(spark, [], schema).dtypes == [
        ("name", "string"),
        ("values", "array<double>"),
    ]
