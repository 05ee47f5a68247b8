"""Sampling for models that are fitted in a single process."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, lit, struct

from fitloom.frames import materialize
from fitloom.functions.hashing import seeded_uniform
from fitloom.operators.lookup import join_lookup


def stratified_sample(
    df: DataFrame, size: int, stratum_col: str | None = None, seed: int = 0
) -> DataFrame:
    """Sample about ``size`` distinct rows per stratum, selecting them by hash within their current partitions.

    Smaller strata are kept in full. Adds ``place``, the row's estimated rank in a random ordering of its stratum,
    which can be used to truncate the sample.
    """
    hashed = df.withColumns(
        {
            "_draw": seeded_uniform(struct("*"), seed),
            "_stratum": col(stratum_col) if stratum_col else lit(0),
        }
    )
    counts = materialize(
        hashed.groupBy("_stratum").agg(approx_count_distinct("_draw").alias("_count"))
    )
    ranked = join_lookup(hashed, counts, "_stratum").withColumn(
        "place", col("_draw") * col("_count")
    )
    return ranked.filter(col("place") < size).select(*df.columns, "place").distinct()
