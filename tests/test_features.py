"""Tests for random splits, sampling and the cached time-to-next-event table."""

from math import sqrt

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, collect_sorted_rows, write_tables
from wardwatch.features import gaps, queries, splits
from wardwatch.sources.outputs import OutputTable
from wardwatch.sources.tables import table_path


def assert_sample_size_within_tolerance(
    sample_size: int, total_rows: int, fraction: float
) -> None:
    assert abs(sample_size - total_rows * fraction) <= 5 * sqrt(
        total_rows * fraction * (1 - fraction)
    )


def test_split_fractions_hold_in_every_row_range(spark):
    split_df = splits.with_split(
        spark.range(200_000).toDF("row_no"),
        splits.THREE_WAY_FRACTIONS,
        splits.THREE_WAY_SEED,
    )
    counts = (
        split_df.groupBy(F.floor(F.col("row_no") / 10_000), "split_name")
        .count()
        .collect()
    )
    assert len(counts) == 60
    for _, split_name, count in counts:
        assert_sample_size_within_tolerance(
            count, 10_000, splits.THREE_WAY_FRACTIONS[split_name]
        )


def test_different_seeds_produce_independent_splits(spark):
    first_test_df = splits.select_split(
        splits.with_split(spark.range(100_000).toDF("row_no"), seed=1), "test"
    )
    assert_sample_size_within_tolerance(
        splits.select_split(splits.with_split(first_test_df, seed=2), "test").count(),
        100_000,
        0.2 * 0.2,
    )


def test_sample_is_independent_of_split_with_same_seed(spark):
    sample_df = splits.draw_nested_samples(spark.range(100_000).toDF("row_no"), [10])
    assert_sample_size_within_tolerance(
        splits.select_split(splits.with_split(sample_df), "test").count(),
        100_000,
        0.1 * 0.2,
    )


def test_cached_time_to_next_is_reused_until_source_changes(spark, tmp_path, out):
    events = [
        (row_no, "flu", at(row_no**2), "Brill", "low", None, 0) for row_no in range(3)
    ]
    path = table_path(
        write_tables(tmp_path, {"labelled_events": events[:2]}), "labelled_events"
    )
    initial_files = gaps.get_cached_time_to_next(spark, path, out).inputFiles()
    assert collect_sorted_rows(
        gaps.get_cached_time_to_next(spark, path, out), "row_no", "gap_micros"
    ) == [(0, 1_000_000), (1, 0)]
    assert OutputTable(spark, out).read().inputFiles() == initial_files

    write_tables(tmp_path, {"labelled_events": events})
    assert collect_sorted_rows(
        gaps.get_cached_time_to_next(spark, path, out), "row_no", "gap_micros"
    )[1:] == [(1, 3_000_000), (2, 0)]
