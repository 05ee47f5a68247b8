"""Train/test splits and cross-validation folds.

Assignments are computed by hashing a key rather than by sampling. They need no sort or shuffle, never overlap,
keep duplicate records together, and remain stable when rows are added or tasks are retried.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, rand, struct, when

from fitloom.functions.hashing import portable_hash_below, seeded_uniform
from fitloom.functions.sql_text import column

SPLIT_SALT = "split:"
FOLD_SALT = "fold:"


def is_training(key: str, train_fraction: float) -> Column:
    """Return whether the key is in the training set, using a hash that is reproducible across engines."""
    return portable_hash_below(column(key), SPLIT_SALT, train_fraction)


def assign_split(key: str, train_fraction: float) -> Column:
    """Assign each key to ``train`` or ``test``."""
    return when(is_training(key, train_fraction), "train").otherwise("test")


def assign_fold(key: str, num_folds: int) -> Column:
    """Assign each key a zero-based fold index, independent of its train/test split."""
    threshold_flags = (
        ~portable_hash_below(column(key), FOLD_SALT, fold / num_folds)
        for fold in range(1, num_folds)
    )
    return sum((flag.cast("int") for flag in threshold_flags), lit(0))


def with_holdout_flag(
    df: DataFrame,
    fraction: float,
    seed: int,
    key: str | None = None,
    output_col: str = "held_out",
) -> DataFrame:
    """Add a random flag that is true with probability ``fraction``. Rows with the same key get the same value."""
    return df.withColumn(output_col, _draw(df, seed, key) < fraction)


def with_random_fold(
    df: DataFrame,
    num_folds: int,
    seed: int,
    key: str | None = None,
    output_col: str = "fold",
) -> DataFrame:
    """Add a random fold index from 0 to ``num_folds - 1``."""
    return df.withColumn(
        output_col, floor(_draw(df, seed, key) * num_folds).cast("int")
    )


def _draw(df: DataFrame, seed: int, key: str | None) -> Column:
    """Return a uniform random value per key, hashing all columns for rows with a null key.

    Without a key column, each row gets its own value. That value depends on the row's position in its file, so
    it is reproducible only if there is no shuffle between the scan and this expression.
    """
    if key is None:
        return rand(seed)
    null_key_fallback = seeded_uniform(struct(*map(column, df.columns)), seed)
    return when(column(key).isNotNull(), seeded_uniform(column(key), seed)).otherwise(
        null_key_fallback
    )
