"""Tests that streaming deduplication handles edge cases and computes each batch once. All payloads are synthetic."""

import re
from contextlib import contextmanager
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import at, create_messages_df, collect_sorted_rows
from wardwatch.session import cached
from wardwatch.sources.outputs import OutputTable
from wardwatch.streaming import sequences
from wardwatch.streaming.runner import await_and_stop


@pytest.fixture
def cleaned(spark, inbox, out):
    def run_deduplication(*batches: list[tuple]) -> list[tuple]:
        for batch in batches:
            inbox.deliver(batch)
        await_and_stop(sequences.start_deduplication(inbox.stream(), out))
        return collect_sorted_rows(OutputTable(spark, out).read())

    return run_deduplication


def test_batch_triggers_at_most_four_spark_jobs(spark, inbox, out):
    inbox.deliver([(i, at(1_000 * i), f"text {i % 3}") for i in range(20)])
    await_and_stop(query := sequences.start_deduplication(inbox.stream(), out))
    assert (
        0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)) <= 4
    )


def test_small_batch_uses_few_partitions_without_leaking_shuffle_config(
    spark, cleaned, monkeypatch
):
    conf_key = "spark.sql.shuffle.partitions"
    observed = []
    default_partitions = spark.conf.get(conf_key)

    @contextmanager
    def cached_spy(df):
        with cached(df):
            outer_session_partitions = spark.conf.get(conf_key)
            yield df
            observed.append(
                (
                    df.select("digest").rdd.getNumPartitions(),
                    outer_session_partitions,
                    df.sparkSession.conf.get(conf_key),
                )
            )

    monkeypatch.setattr(sequences, "cached", cached_spy)
    cleaned([(i, at(i), f"text {i}") for i in range(50)])
    assert observed == [(2, default_partitions, default_partitions)]


def test_duplicates_are_partially_aggregated_before_single_shuffle(spark, capsys):
    sequences._deduplicate_within_hour(create_messages_df(spark, ["same"] * 3)).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    (shuffle,) = re.finditer(r"^\(\d+\) Exchange", plan, re.MULTILINE)
    assert plan.index("partial_min") < shuffle.start()


def test_small_batch_writes_one_file_per_table(spark, out, cleaned):
    cleaned([(i, at(i), f"text {i}") for i in range(50)])
    for path in (out, f"{out}/_checkpoint/digests"):
        assert len(OutputTable(spark, path).read().inputFiles()) == 1


def test_deduplicates_by_payload_with_repeated_ids_and_empty_payloads(cleaned):
    expected = [(1, at(0), ""), (1, at(0), "a"), (1, at(7_200), "a"), (3, at(0), "A")]
    assert (
        cleaned(
            [(2, at(0), "a"), (0, at(1), ""), (4, at(0), None), *expected, *expected]
        )
        == expected
    )


def test_empty_batches_preserve_deduplication_state(cleaned):
    first = (1, at(0), "a")
    after_window = (5, at(10_201), "a")
    batches = (
        [],
        [first, (2, at(3_000), "a")],
        [],
        [(3, at(3_001), None)],
        [(4, at(6_600), "a"), after_window],
    )
    assert cleaned(*batches) == [first, after_window]


def test_null_arrival_times_are_deduplicated_separately(cleaned):
    expected = [(1, None, "a"), (2, at(0), "a"), (3, None, "b"), (4, at(10), "b")]
    assert (
        cleaned(
            [*expected[:3], (5, None, "a")],
            [expected[3], (6, None, "b"), (7, at(10), "a")],
        )
        == expected
    )


def test_deduplicates_across_batches_with_overlapping_time_ranges(cleaned):
    expected = [(1, at(0), "a"), (2, at(20_000), "b"), (3, at(100), "b")]
    assert (
        cleaned(expected[:2], [expected[2], (4, at(3_600), "a"), (5, at(19_999), "b")])
        == expected
    )


@pytest.mark.parametrize("night", [datetime(2025, 3, 9), datetime(2025, 11, 2)])
def test_dst_transition_does_not_affect_deduplication_window(cleaned, night):
    within_window = [(i, night + i * timedelta(minutes=60), "a") for i in range(9)]
    outside_window = [
        (10 + i, night + i * timedelta(minutes=61), "b") for i in range(9)
    ]
    assert cleaned(within_window + outside_window) == [
        within_window[0],
        *outside_window,
    ]


def test_failure_between_writes_does_not_lose_messages(cleaned, monkeypatch):
    def fail(*_) -> None:
        raise OSError("storage is away")

    expected = [(1, at(0), "a"), (3, at(20), "b")]
    cleaned(expected[:1])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is away"
    ):
        patch.setattr(OutputTable, "append", fail)
        cleaned([(2, at(10), "a"), expected[1]])
    assert cleaned([(4, at(30), "b")]) == expected
