"""Skew-resistant joins between a large table and a lookup table of any size with one row per join key.

A lookup whose estimated size is small enough is broadcast. A larger one uses a shuffle join, with hot keys salted by
``row_key``. Estimating the size scans the lookup, so materialize it first if it is expensive to compute. Joins are
null-safe: null keys match each other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 * 2**20
HOT_KEY_ROWS = 100_000
HOT_KEY_SAMPLES = 100
MAX_HOT_KEYS = 4_096


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of a DataFrame with a flat schema is at most ``BROADCAST_BYTES``."""
    byte_lengths = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(byte_lengths, F.lit(16 * len(df.columns)).cast("bigint"))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def left_join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    row_key: str,
    small: bool | None = None,
) -> DataFrame:
    """Left join ``df`` with ``lookup``, using a broadcast join if the lookup is small and a salted join otherwise.

    Pass an earlier result of :func:`fits_broadcast` as ``small`` to skip the size estimate.
    """
    if fits_broadcast(lookup) if small is None else small:
        return _join(df, F.broadcast(lookup), on, "left")
    return _salted_join(df, lookup, on, row_key, "left")


def full_join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], row_key: str
) -> DataFrame:
    """Like :func:`left_join_lookup`, but also keep unmatched lookup rows, with nulls in the other columns."""
    if not fits_broadcast(lookup):
        return _salted_join(df, lookup, on, row_key, "full")
    matched_keys = _join(
        df.select(*on), F.broadcast(lookup), on, "left_semi"
    ).distinct()
    unmatched_lookup = _join(lookup, F.broadcast(matched_keys), on, "left_anti")
    return left_join_lookup(df, lookup, on, row_key, small=True).unionByName(
        unmatched_lookup, allowMissingColumns=True
    )


def _join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def _salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], row_key: str, how: str
) -> DataFrame:
    """Join with the hottest keys salted into buckets of about ``HOT_KEY_ROWS`` rows, replicating their lookup rows.

    A key outside the top ``MAX_HOT_KEYS`` holds less than ``1 / MAX_HOT_KEYS`` of the rows and is joined unsalted.
    """
    join_key = F.struct(*on)
    stride = max(1, HOT_KEY_ROWS // HOT_KEY_SAMPLES)
    hot_keys = (
        df.filter(F.xxhash64(F.lit("sample"), row_key) % stride == 0)
        .groupBy(join_key.alias("_hot_key"))
        .agg(F.ceil(F.count("*") * stride / HOT_KEY_ROWS).alias("_parts"))
        .filter(F.col("_parts") > 1)
        .orderBy(F.desc("_parts"), "_hot_key")
        .limit(MAX_HOT_KEYS)
    )

    def with_bucket_count(input_df: DataFrame) -> DataFrame:
        return input_df.join(
            F.broadcast(hot_keys), join_key == F.col("_hot_key"), "left"
        )

    num_buckets = F.coalesce("_parts", F.lit(1))
    # The hash is the first join key, so the sort rarely has to compare strings.
    salted_hash = F.xxhash64("_salt", *on).alias("_hash")
    salted_df = (
        with_bucket_count(df)
        .withColumn("_salt", F.pmod(F.xxhash64(row_key), num_buckets))
        .select(*df.columns, salted_hash, F.lit(True).alias("_is_row"))
    )
    replicated_lookup = (
        with_bucket_count(lookup)
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        .select(*lookup.columns, salted_hash, (num_buckets == 1).alias("_is_only_copy"))
    )
    # A hot key always exists on the left side, so drop unmatched replicas of its lookup row: they are not new keys.
    return (
        _join(salted_df, replicated_lookup.hint("merge"), ["_hash", *on], how)
        .filter(F.col("_is_row") | F.col("_is_only_copy"))
        .drop("_hash", "_is_row", "_is_only_copy")
    )
