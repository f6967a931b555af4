"""Tests that skew-resistant operators match their standard equivalents, including on the large-data code paths."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, at, create_df, collect_sorted_rows
from wardwatch.operators import lookup, ordering, quantiles
from wardwatch.operators.ordering import OrderedWindow


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds so that small inputs trigger window slicing and key salting."""
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 2)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 20)


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing so that tests can inspect the row distribution."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def skewed(spark):
    """Create a DataFrame in which about two thirds of the rows share a hot key and many timestamps are tied."""
    rng = Random(1)
    keys = ["hot"] * 8 + [None, "", "é", "\U0001f3e5"]
    timestamps = [None, at(0), at(0), at(0.000_001), *map(at, range(1, 20))]
    rows = [
        (row_id, rng.choice(keys), rng.choice(timestamps), rng.randrange(-50, 50))
        for row_id in range(900)
    ]
    return create_df(
        spark, rows, "id bigint, key string, time timestamp_ntz, amount bigint"
    )


def max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("groups", [[], ["key"]])
def test_sliced_windows_match_native_windows(skewed, groups):
    window = Window.partitionBy(*groups).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    ordered_window = OrderedWindow(skewed, ["time", "id"], groups)
    cases = [
        (ordered_window.with_position("found"), F.row_number().over(window)),
        (
            ordered_window.with_sum_before("found", F.col("amount")),
            F.zeroifnull(F.sum("amount").over(preceding_window)),
        ),
        (
            ordered_window.with_max_before("found", F.col("amount")),
            F.max("amount").over(preceding_window),
        ),
        (
            ordered_window.with_previous("found", "id"),
            F.lag(F.struct("id")).over(window),
        ),
        (ordered_window.with_next("found", "id"), F.lead(F.struct("id")).over(window)),
    ]
    for actual_df, native_expr in cases:
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(
            skewed.withColumn("found", native_expr)
        )


@pytest.mark.usefixtures("as_if_large", "fixed_partitions")
def test_hot_key_sort_is_spread_across_partitions(skewed):
    assert (
        max_partition_fraction(
            OrderedWindow(skewed, ["time", "id"], ["key"]).with_previous(
                "previous", "id"
            )
        )
        < 0.3
    )


@pytest.mark.parametrize("limits", [None, "as_if_large"])
def test_lookup_joins_do_not_drop_or_duplicate_rows(spark, request, skewed, limits):
    if limits:
        request.getfixturevalue(limits)
    notes = {"hot": 1, None: 2, "": 3, "unused": 4}
    lookup_df = create_df(spark, list(notes.items()), "key string, note int")
    expected = [(*row, notes.get(row.key)) for row in skewed.collect()]
    assert_same_rows(
        lookup.left_join_lookup(skewed, lookup_df, ["key"], "id").collect(), expected
    )
    unmatched_row = (None, "unused", None, None, 4)
    assert_same_rows(
        lookup.full_join_lookup(skewed, lookup_df, ["key"], "id").collect(),
        [*expected, unmatched_row],
    )


@pytest.mark.usefixtures("as_if_large", "fixed_partitions")
def test_hot_key_join_is_spread_across_partitions(spark, skewed):
    lookup_df = create_df(spark, [("hot", 1)], "key string, note int")
    assert (
        max_partition_fraction(
            lookup.left_join_lookup(skewed, lookup_df, ["key"], "id")
        )
        < 0.3
    )


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    assert lookup.fits_broadcast(spark.range(1_000))
    assert not lookup.fits_broadcast(
        spark.range(1_000).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    )


@pytest.mark.parametrize("share", [0, 0.5, 0.95, 1])
def test_exact_quantiles_match_numpy(spark, share):
    rng = np.random.default_rng(2)
    groups = {
        "spread": rng.lognormal(size=40_000),
        "tied": rng.integers(0, 3, 5_000).astype(float),
        "crowded": 1 - rng.random(5_000) * 1e-12,
        "pair": np.array([1.0, 3.0]),
        "single": np.array([-4.0]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None]
    ]
    df = create_df(
        spark,
        [(row_id, *row) for row_id, row in enumerate(rows)],
        "id bigint, name string, value double",
    )
    actual = dict(quantiles.exact_quantile(df, "name", "value", share, "id").collect())
    assert actual == pytest.approx(
        {name: np.quantile(values, share) for name, values in groups.items()}, rel=1e-12
    )
