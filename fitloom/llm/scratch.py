"""Scratch tables and files on shared storage, where they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count

from pyarrow import NativeFile
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from fitloom.folders import new_output_path, temporary_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ZSTD_LEVEL_CONF = "parquet.compression.codec.zstd.level"

type Store = Callable[[DataFrame, str], DataFrame]


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as a write finishes, instead of waiting for garbage collection."""
    return _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def fast_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Write tables with a fast zstd level. Intended for tables of hashes, which compress poorly at any level."""
    return _override_conf(spark, _ZSTD_LEVEL_CONF, "-1")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame as Parquet. Unlike a checkpoint, it is columnar and gives the planner its true size."""
    return _written(rows, new_output_path(rows.sparkSession, name))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``stored`` whose tables are deleted when the context exits."""
    table_ids = count()
    with temporary_folder(spark) as folder:
        yield lambda rows, name: _written(rows, f"{folder}/{next(table_ids)}-{name}")


def join_skewed_aggregate(
    rows: DataFrame, aggregates: DataFrame, key: str, store: Store = stored
) -> DataFrame:
    """Join rows to their per-key aggregates on a join key that may be skewed.

    The aggregates are materialized first. In a direct join they would keep their partitioning, which prevents Spark
    from splitting the skewed partition.
    """
    return rows.join(store(aggregates, f"{key}-totals"), key)


def create_file(uri: str) -> NativeFile:
    """Open a new file for writing from within a task. The URI must include a file system scheme."""
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path)


def open_file(uri: str) -> NativeFile:
    """Open a file for random access from within a task."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def _written(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with eager_shuffle_cleanup(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop leaves local paths unescaped, and uses s3a:// where PyArrow expects s3://.
    if uri.startswith("file:"):
        return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
