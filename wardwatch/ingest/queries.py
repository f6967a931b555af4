"""Ingestion jobs that run on the standard tables in a data directory. Any output is written to the shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.ingest import event_files, feed, publish
from wardwatch.session import new_scratch_path
from wardwatch.sources.outputs import OutputTable
from wardwatch.sources.tables import read_table


def event_file_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events in raw text files by type."""
    return event_files.count_event_types(
        read_table(spark, data_dir, "event_file_lines")
    )


def event_file_high_risk_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the locations in raw text files by event count."""
    return event_files.rank_locations(read_table(spark, data_dir, "event_file_lines"))


def decode_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every feed message into a typed event with calendar fields."""
    return feed.decode(read_table(spark, data_dir, "feed_messages"))


def feed_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that can't be routed or stored, along with the rejection reason."""
    messages = read_table(spark, data_dir, "feed_messages")
    return feed.quarantine_dead_letters(
        messages, new_scratch_path(spark, "dead-letters")
    )


def profile_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types that producers actually send."""
    return feed.profile_keys(read_table(spark, data_dir, "feed_messages"))


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report messages that arrive too late for the windowed jobs, along with their lateness."""
    return feed.find_late_messages(read_table(spark, data_dir, "feed_messages"))


def publish_history_as_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history as JSON messages to the category topics."""
    topics_path = new_scratch_path(spark, "topics")
    publish.publish_history(read_table(spark, data_dir, "labelled_events"), topics_path)
    return (
        OutputTable(spark, topics_path)
        .read()
        .select(F.col("message_id").alias("row_no"), "topic", "payload")
    )
