"""Size thresholds at which operators switch execution strategy. They affect speed and memory, never results.

Each can be set in the Spark configuration, for example ``--conf spark.fitloom.broadcastBytes=16000000``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration property."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's value, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum lookup table size for a broadcast join; larger tables use a shuffle join.
BROADCAST_BYTES = Setting("spark.fitloom.broadcastBytes", 64 * 2**20)

# Maximum size of partial sums merged in one process; larger inputs go through tree aggregation first.
MERGE_BYTES = Setting("spark.fitloom.mergeBytes", 32 * 2**20)

# Maximum size of sparse training data collected and fitted in one process; larger datasets stay on the executors.
LOCAL_FIT_BYTES = Setting("spark.fitloom.localFitBytes", 16 * 2**20)

# Maximum rows per group that a single task ranks or fits; larger groups are split across tasks.
ROWS_PER_TASK = Setting("spark.fitloom.rowsPerTask", 500_000)

# Maximum number of categories per column, or stored model terms, inlined as literals in the query plan.
INLINE_VALUES = Setting("spark.fitloom.inlineValues", 128)

# Maximum dimension of a dense feature vector; larger vectors stay sparse.
DENSE_SLOTS = Setting("spark.fitloom.denseSlots", 1024)
