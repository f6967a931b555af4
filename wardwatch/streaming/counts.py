"""Running counts over message streams. Partial aggregation means a hot key shuffles only one row per task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardwatch.functions import payloads
from wardwatch.functions.times import hour_start, parse_time
from wardwatch.ingest.feed import decode_timestamped_events
from wardwatch.reports.frequencies import frequency_profile
from wardwatch.reports.trends import (
    daily_severity_counts,
    locations_per_hour,
    sliding_counts,
)
from wardwatch.schema import CATEGORY_COLUMNS
from wardwatch.sources.outputs import OutputTable
from wardwatch.streaming.runner import start_parquet, start_running_totals


def start_topic_profile(
    messages: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the eleven frequency reports. Timestamps with a ``T`` separator are treated as invalid."""
    events = payloads.with_payload_fields(messages).select(*payloads.raw_event_fields())
    events = events.withColumn(
        "event_time", parse_time(F.col("event_time"), separators=" ")
    )
    return start_running_totals(
        events, frequency_profile, OutputTable(messages.sparkSession, path), every
    )


def start_hourly_type_counts(
    messages: DataFrame,
    path: str,
    every: str | None = None,
    view: str = "hourly_type_counts",
) -> StreamingQuery:
    """Maintain running counts per clock hour and type in a named view. Late messages are never dropped."""

    def count_by_hour_and_type(events: DataFrame) -> DataFrame:
        counts = events.groupBy(F.window("event_time", "1 hour"), "event_type").agg(
            F.count("*").alias("event_count")
        )
        return counts.selectExpr(
            "window.start window_start",
            "window.end window_end",
            "event_type",
            "event_count",
        )

    table = OutputTable(messages.sparkSession, path)
    return start_running_totals(
        decode_timestamped_events(messages, "event_type"),
        count_by_hour_and_type,
        table,
        every,
        view,
    )


def start_hourly_locations(
    messages: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the exact distinct location count per clock hour. State holds one row per hour and location."""
    hour = hour_start(F.col("event_time")).alias("window_start")
    # Aggregate first: Spark applies partial aggregation before the shuffle for count, but not for dropDuplicates.
    pair_counts = (
        decode_timestamped_events(messages, "event_location")
        .groupBy(hour, "event_location")
        .count()
    )
    new_pairs = pair_counts.dropDuplicates(["window_start", "event_location"])
    return start_running_totals(
        new_pairs, locations_per_hour, OutputTable(messages.sparkSession, path), every
    )


def start_sliding_counts(
    messages: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Append each finalised sliding window to a Parquet directory exactly once."""
    return start_parquet(
        sliding_counts(decode_timestamped_events(messages, *CATEGORY_COLUMNS)),
        path,
        every,
    )


def start_severity_trend(
    history: DataFrame, messages: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Backfill the daily severity trend from historical events, then add each micro-batch's counts exactly once."""
    trend = OutputTable(history.sparkSession, path)
    if not trend.exists():
        trend.snapshot(daily_severity_counts(history), 0)
    return start_running_totals(
        decode_timestamped_events(messages, "severity", strings_only=True),
        daily_severity_counts,
        trend,
        every,
    )
