"""Helpers for checkpointing, caching and repartitioning DataFrames, and for building small ones from Python values."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, zeroifnull
from pyspark.sql.types import StructType

from fitloom.folders import get_checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse and unpersist it on exit. An already cached DataFrame stays cached."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def rebalance_scan(scan: DataFrame, min_splits: int = 0) -> DataFrame:
    """Repartition a scan across all cores if its input splits would leave at least half of them idle.

    Also repartitions scans with fewer than ``min_splits`` splits, and streams, whose split count is not known in
    advance. Larger inputs are not shuffled.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    splits = 0 if scan.isStreaming else scan.rdd.getNumPartitions()
    return (
        scan.repartition(max(cores, splits))
        if 2 * splits <= cores or splits < min_splits
        else scan
    )


def get_partition_stats(rows: DataFrame) -> tuple[int, int]:
    """Return the row count of the largest partition and the total row count."""
    counts = rows.groupBy(spark_partition_id()).count()
    return tuple(
        counts.agg(zeroifnull(F.max("count")), zeroifnull(F.sum("count"))).first()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small, model-sized DataFrame. Its data is embedded in the plan, so reads start no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
