"""Deterministic values in [0, 1), computed by hashing a row's key.

Unlike ``rand`` and ``randomSplit``, they are independent of partitioning and row order, so a task retried
after executor loss assigns every row the same value as before.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)


def portable_hash_below(key: Column, salt: str, fraction: float) -> Column:
    """Check whether the first eight hex digits of the salted key's MD5, divided by 2^32, are below ``fraction``.

    Reproducible in any SQL engine. The digits are compared as strings, which is twice as fast as parsing them.
    """
    if not 0 < fraction < 1:
        raise ValueError("a share must lie between 0 and 1")
    hash_prefix = substring(md5(concat(lit(salt), key.cast("string"))), 1, 8)
    return hash_prefix <= f"{math.ceil(fraction * 2**32) - 1:08x}"


def seeded_uniform(key: Column, seed: int) -> Column:
    """Hash the key and seed to a uniform value in [0, 1). Several times cheaper than the portable MD5 hash."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)
