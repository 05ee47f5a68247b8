"""Write streams to tables without losing or duplicating rows on restart."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fitloom.session import SHUFFLE_PARTITIONS, get_fixed_partition_count
from fitloom.sources.keyed_table import KeyedTable

# Duplicates can arrive arbitrarily late, so message IDs are never evicted. RocksDB keeps this unbounded state on disk.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and its sink. ``results`` reads the output written so far."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    results: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``1 minute``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _apply_state_store_defaults(self.spark):
            return (
                self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available input and return the results."""
        self.start().awaitTermination()
        return self.results()


def append_job(df: DataFrame, state_dir: str) -> StreamJob:
    """Build a job that appends each micro-batch to a Parquet table. Readers see only committed batches."""
    spark = df.sparkSession
    path = table_path(state_dir)
    writer = df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark, state_dir, writer, lambda: spark.read.schema(df.schema).parquet(path)
    )


def upsert_job(
    df: DataFrame, state_dir: str, key_cols: Sequence[str], version_cols: Sequence[str]
) -> StreamJob:
    """Build a job that upserts each micro-batch's new and updated rows. Replaying a batch is idempotent."""
    table = KeyedTable(
        df.sparkSession, table_path(state_dir), df.schema, key_cols, version_cols
    )
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: table.upsert(batch)
    )
    return StreamJob(df.sparkSession, state_dir, writer, table.read)


def table_path(state_dir: str) -> str:
    """Return the path of a job's output table, next to its checkpoint directory."""
    return f"{state_dir}/table"


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the session config when it starts."""
    defaults = {
        **STATE_STORE_DEFAULTS,
        SHUFFLE_PARTITIONS: get_fixed_partition_count(spark),
    }
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
