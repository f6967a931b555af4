"""Streaming jobs produce the same results regardless of micro-batch boundaries and restarts."""

from datetime import datetime

import pytest

from tests.helpers import (
    at,
    delete_last_commit,
    create_df,
    payload,
    collect_sorted_rows,
)
from wardwatch.sources.messages import read_messages
from wardwatch.sources.outputs import OutputTable
from wardwatch.streaming import counts, outcomes, runner, sequences
from wardwatch.streaming.runner import await_and_stop


def test_out_of_order_outcome_does_not_overwrite_newer_label(spark, inbox, out):
    history = create_df(
        spark,
        [(1, "vaccination", at(0), "Ashford", "low", "routine", 0)],
        "labelled_events",
    )
    working_history = outcomes.WorkingHistory(spark, out)
    for message in [
        (2, at(20), payload(Is_Anomaly=1)),
        (1, at(10), payload(Is_Anomaly=0)),
        (3, at(30), payload()),
    ]:
        inbox.deliver([message])
        await_and_stop(working_history.start_merging(history, inbox.stream()))
        working_history.fold()
    assert collect_sorted_rows(
        working_history.read(), "row_no", "is_anomaly", "label_source"
    ) == [(1, 1, "reviewed")]
    assert collect_sorted_rows(working_history.quarantine.read()) == [
        (3, at(30), payload())
    ]


def test_deduplicates_chained_retries_across_restarts(spark, inbox, out):
    for message_id, seconds in enumerate([0, 3_600, 7_200, 10_800.000_001]):
        inbox.deliver(
            [(message_id, at(seconds), "same"), (10 + message_id, at(seconds), None)]
        )
        await_and_stop(sequences.start_deduplication(inbox.stream(), out))
    assert collect_sorted_rows(OutputTable(spark, out).read(), "message_id") == [
        (0,),
        (3,),
    ]


def test_sliding_windows_are_written_once_after_one_minute_watermark(spark, inbox, out):
    for batch in [[0, 50], [10, 400], [20, 1_000]]:
        inbox.deliver([(seconds, at(0), payload(seconds)) for seconds in batch])
        await_and_stop(counts.start_sliding_counts(inbox.stream(), out))
        delete_last_commit(out)
    expected = {-30: 2, 0: 3, 30: 1, 360: 1, 390: 1}
    actual = collect_sorted_rows(
        spark.read.parquet(out), "window_start", "window_end", "event_count"
    )
    assert actual == [
        (at(start), at(start + 60), count) for start, count in expected.items()
    ]


def test_hourly_counts_view_is_queryable_while_stream_runs(spark, inbox, out):
    query = counts.start_hourly_type_counts(
        inbox.stream(), out, every="100 milliseconds", view="live_counts"
    )
    try:
        for message_count in (1, 2):
            inbox.deliver([(message_count, at(0), payload())])
            query.processAllAvailable()
            assert collect_sorted_rows(spark.table("live_counts")) == [
                (at(0), at(3_600), "vaccination", message_count)
            ]
    finally:
        await_and_stop(query, seconds=0.1)
    assert not query.isActive


def test_micro_batches_write_incremental_counts(spark, inbox, out, monkeypatch):
    monkeypatch.setattr(runner, "SUM_UP_EVERY", 3)
    for message_id, hour in enumerate([0, 1, 2, 0, 3]):
        inbox.deliver([(message_id, at(0), payload(3_600 * hour))])
    await_and_stop(
        counts.start_hourly_type_counts(
            read_messages(spark, f"{inbox.path}?maxFilesPerTrigger=1"), out
        )
    )
    table = OutputTable(spark, out)
    assert [table.read_commit(commit_id).count() for commit_id in range(1, 6)] == [
        1,
        1,
        3,
        1,
        1,
    ]
    assert [
        count
        for _, count in collect_sorted_rows(table.read(), "window_start", "event_count")
    ] == [2, 1, 1, 1]


def test_deduplication_state_expires_after_one_hour(spark, inbox, out):
    for message_id, minutes in enumerate([0, 10, 65, 200]):
        inbox.deliver([(message_id, at(60 * minutes), f"text {message_id}")])
    await_and_stop(sequences.start_deduplication(inbox.stream(), out))
    digests = OutputTable(spark, f"{out}/_checkpoint/digests")
    assert [digests.notes(commit_id)["expired"] for commit_id in (2, 3, 4)] == [0, 1, 3]
    assert [digests.read_commit(commit_id).count() for commit_id in (2, 3, 4)] == [
        1,
        1,
        1,
    ]


def test_pre_epoch_events_are_not_dropped_as_late(spark, inbox, out):
    timestamps = ["0001-01-01 00:00:45", "1969-12-31 23:00:00", "2025-01-01 00:00:00"]
    inbox.deliver(
        [
            (message_id, at(0), payload(Timestamp=ts))
            for message_id, ts in enumerate(timestamps)
        ]
    )
    await_and_stop(counts.start_sliding_counts(inbox.stream(), out))
    starts = [
        (1, 1, 1),
        (1, 1, 1, 0, 0, 30),
        (1969, 12, 31, 22, 59, 30),
        (1969, 12, 31, 23),
    ]
    assert collect_sorted_rows(spark.read.parquet(out), "window_start") == [
        (datetime(*start),) for start in starts
    ]
