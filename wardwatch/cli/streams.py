"""CLI commands for streaming jobs.

By default, a job processes all available data and exits. If ``every`` sets a trigger interval, such as
``"10 seconds"``, it runs until stopped or until ``seconds`` have elapsed. Use a source such as
``FOLDER?maxBytesPerTrigger=10g`` to limit the micro-batch size.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from wardwatch.ingest.feed import decode
from wardwatch.ingest.history_csv import read_history
from wardwatch.schema import CATEGORY_TOPICS
from wardwatch.sources.database import EVENT_TABLE, table_sink
from wardwatch.sources.keyless import KeylessEventTable
from wardwatch.sources.messages import read_messages, create_topic_sink
from wardwatch.sources.outputs import OutputTable
from wardwatch.streaming import counts, routing, sequences, serving
from wardwatch.streaming.outcomes import WorkingHistory
from wardwatch.streaming.runner import start_console, await_and_stop

TriggerInterval = str | None
DurationSeconds = float | None


def watch(
    spark: SparkSession,
    feed: str,
    count_by: Sequence[str] | None = None,
    every: TriggerInterval = None,
    seconds: DurationSeconds = None,
) -> None:
    """Print incoming feed events, or their running counts grouped by the given columns."""
    events = decode(read_messages(spark, feed))
    if count_by:
        totals = events.groupBy(*count_by).count().sort("count", ascending=False)
        await_and_stop(start_console(totals, every, "complete"), seconds)
    else:
        await_and_stop(start_console(events, every), seconds)


def route(
    spark: SparkSession,
    feed: str,
    topics: str,
    store: str,
    folder: str,
    every: TriggerInterval = None,
    seconds: DurationSeconds = None,
) -> None:
    """Publish each message to its category topic, and append its event to STORE (a directory or JDBC URL)."""
    sinks = create_topic_sink(spark, topics), table_sink(spark, store, "row_id")
    await_and_stop(
        routing.start_router(read_messages(spark, feed), *sinks, folder, every), seconds
    )


def fan_out(
    spark: SparkSession,
    feed: str,
    topics: str,
    folder: str,
    every: TriggerInterval = None,
    seconds: DurationSeconds = None,
) -> None:
    """Publish each message to both its type topic and its severity topic."""
    await_and_stop(
        routing.start_fan_out(
            read_messages(spark, feed), create_topic_sink(spark, topics), folder, every
        ),
        seconds,
    )


def load_feed(
    spark: SparkSession,
    feed: str,
    table: str,
    folder: str,
    every: TriggerInterval = None,
    seconds: DurationSeconds = None,
) -> None:
    """Append valid events to a typed TABLE (a directory or JDBC URL), and all others to FOLDER/quarantine."""
    sinks = table_sink(spark, table, "message_id"), OutputTable(
        spark, f"{folder}/quarantine"
    )
    await_and_stop(
        routing.start_loader(read_messages(spark, feed), *sinks, folder, every), seconds
    )


def append_feed(
    spark: SparkSession,
    feed: str,
    jdbc_url: str,
    folder: str,
    table: str = EVENT_TABLE,
    every: TriggerInterval = None,
    seconds: DurationSeconds = None,
) -> None:
    """Append complete events to a keyless five-column database table, and all others to FOLDER/quarantine."""
    sinks = KeylessEventTable(spark, jdbc_url, table, job=folder), OutputTable(
        spark, f"{folder}/quarantine"
    )
    await_and_stop(
        routing.start_keyless_loader(read_messages(spark, feed), *sinks, folder, every),
        seconds,
    )


def drop_resends(
    spark: SparkSession,
    feed: str,
    output: str,
    every: TriggerInterval = None,
    seconds: DurationSeconds = None,
) -> None:
    """Write a deduplicated feed with producer retries removed."""
    await_and_stop(
        sequences.start_deduplication(read_messages(spark, feed), output, every),
        seconds,
    )


def live_gaps(
    spark: SparkSession,
    feed: str,
    output: str,
    every: TriggerInterval = None,
    seconds: DurationSeconds = None,
) -> None:
    """Compute the time since the previous event of the same type and location."""
    await_and_stop(
        sequences.start_time_since_previous(read_messages(spark, feed), output, every),
        seconds,
    )


def profile_topics(
    spark: SparkSession,
    source: str,
    output: str,
    topics: Sequence[str] = CATEGORY_TOPICS,
    every: TriggerInterval = None,
    seconds: DurationSeconds = None,
) -> None:
    """Maintain eleven running frequency reports for the given topics."""
    await_and_stop(
        counts.start_topic_profile(read_messages(spark, source, topics), output, every),
        seconds,
    )


def hourly_types(
    spark: SparkSession,
    feed: str,
    output: str,
    every: TriggerInterval = None,
    seconds: DurationSeconds = None,
) -> None:
    """Maintain running counts by hour and event type."""
    await_and_stop(
        counts.start_hourly_type_counts(read_messages(spark, feed), output, every),
        seconds,
    )


def hourly_locations(
    spark: SparkSession,
    feed: str,
    output: str,
    every: TriggerInterval = None,
    seconds: DurationSeconds = None,
) -> None:
    """Maintain a running count of distinct reporting locations per hour."""
    await_and_stop(
        counts.start_hourly_locations(read_messages(spark, feed), output, every),
        seconds,
    )


def sliding_counts(
    spark: SparkSession,
    feed: str,
    output: str,
    every: TriggerInterval = None,
    seconds: DurationSeconds = None,
) -> None:
    """Append the counts for each finalised one-minute sliding window."""
    await_and_stop(
        counts.start_sliding_counts(read_messages(spark, feed), output, every), seconds
    )


def severity_trend(
    spark: SparkSession,
    history: str,
    source: str,
    output: str,
    every: TriggerInterval = None,
    seconds: DurationSeconds = None,
) -> None:
    """Build the daily severity trend from the history, and merge streaming counts into it."""
    messages = read_messages(spark, source)
    await_and_stop(
        counts.start_severity_trend(
            read_history(spark, history), messages, output, every
        ),
        seconds,
    )


def merge_outcomes(
    spark: SparkSession,
    history: str,
    outcomes: str,
    folder: str,
    every: TriggerInterval = None,
    seconds: DurationSeconds = None,
) -> None:
    """Maintain a copy of the history in FOLDER/history, updating its labels from the outcome stream."""
    working_history = WorkingHistory(spark, folder)
    await_and_stop(
        working_history.start_merging(
            read_history(spark, history), read_messages(spark, outcomes), every
        ),
        seconds,
    )
    working_history.fold()


def score_feed(
    spark: SparkSession,
    feed: str,
    models: str,
    output: str,
    every: TriggerInterval = None,
    seconds: DurationSeconds = None,
) -> None:
    """Score every message with the latest anomaly model."""
    await_and_stop(
        serving.start_anomaly_scoring(
            read_messages(spark, feed), models, output, every
        ),
        seconds,
    )


def score_windows(
    spark: SparkSession,
    feed: str,
    models: str,
    output: str,
    every: TriggerInterval = None,
    seconds: DurationSeconds = None,
) -> None:
    """Predict outbreak risk for each finalised sliding window with the latest risk model."""
    await_and_stop(
        serving.start_window_scoring(read_messages(spark, feed), models, output, every),
        seconds,
    )


def serve(
    spark: SparkSession,
    history: str,
    feed: str,
    outcomes: str,
    folder: str,
    seconds: DurationSeconds = None,
) -> None:
    """Run window scoring and hourly retraining as one service, deploying promoted models without downtime."""
    streams = read_messages(spark, feed), read_messages(spark, outcomes)
    with serving.RiskService(read_history(spark, history), *streams, folder) as service:
        service.serve(seconds)
