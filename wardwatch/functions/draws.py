"""Deterministic, hash-based random values that depend only on a row's key and a seed.

Unlike ``rand`` and ``randomSplit``, results are stable across file layouts, partitioning and task retries.
"""

from collections.abc import Mapping
from itertools import accumulate
from math import isclose

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(key_col: str, seed: int, salt: str) -> Column:
    """Return a uniform value in [0, 1). Different salts give independent values, even with the same seed."""
    hash_value = F.xxhash64(F.lit(salt), F.lit(seed).cast("bigint"), F.col(key_col))
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)


def split_name(key_col: str, fractions: Mapping[str, float], seed: int) -> Column:
    """Assign a split name, using ``fractions`` as the probability of each split."""
    if not isclose(sum(fractions.values()), 1.0) or min(fractions.values()) < 0:
        raise ValueError(
            f"Shares must not be negative and must add up to 1, got {dict(fractions)}."
        )
    random_value = uniform(key_col, seed, "split")
    *names, last_split = fractions
    upper_bounds = accumulate(fractions.values())
    return F.coalesce(
        *[
            F.when(random_value < bound, name)
            for name, bound in zip(names, upper_bounds)
        ],
        F.lit(last_split),
    )


def hash_bucket(key_col: str, num_buckets: int, seed: int, salt: str) -> Column:
    """Assign a uniformly distributed bucket index from 0 to ``num_buckets - 1``."""
    return (uniform(key_col, seed, salt) * num_buckets).cast("int")
