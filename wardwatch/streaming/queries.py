"""Run the streaming jobs to completion over a data directory's message tables and return each job's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.models.classifiers import train_anomaly_forest
from wardwatch.models.registry import ModelRegistry
from wardwatch.schema import CATEGORY_TOPICS, DEAD_LETTER_TOPIC
from wardwatch.session import new_scratch_path
from wardwatch.sources.messages import stream_table
from wardwatch.sources.outputs import OutputTable
from wardwatch.sources.tables import read_table
from wardwatch.streaming import counts, outcomes, sequences, serving
from wardwatch.streaming.runner import await_and_stop


def live_topic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain eleven running frequency reports over the seven category topics."""
    path = new_scratch_path(spark, "topic-profile")
    await_and_stop(
        counts.start_topic_profile(
            stream_table(spark, data_dir, "topic_messages", CATEGORY_TOPICS), path
        )
    )
    return OutputTable(spark, path).read()


def stream_hourly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of feed events by hour and type."""
    path = new_scratch_path(spark, "hourly-types")
    await_and_stop(
        counts.start_hourly_type_counts(
            stream_table(spark, data_dir, "feed_messages"), path
        )
    )
    return OutputTable(spark, path).read()


def stream_hourly_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct locations in the feed per hour."""
    path = new_scratch_path(spark, "hourly-locations")
    await_and_stop(
        counts.start_hourly_locations(
            stream_table(spark, data_dir, "feed_messages"), path
        )
    )
    return OutputTable(spark, path).read()


def stream_sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed events in one-minute sliding windows, with a one-minute watermark for late events."""
    path = new_scratch_path(spark, "sliding-counts")
    await_and_stop(
        counts.start_sliding_counts(
            stream_table(spark, data_dir, "feed_messages"), path
        )
    )
    return spark.read.parquet(path)


def stream_severity_trend_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert counts from the topic stream into the historical daily severity trend."""
    path = new_scratch_path(spark, "severity-trend")
    history = read_table(spark, data_dir, "labelled_events")
    await_and_stop(
        counts.start_severity_trend(
            history, stream_table(spark, data_dir, "topic_messages"), path
        )
    )
    return OutputTable(spark, path).read()


def stream_drop_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate feed messages caused by producer retries."""
    path = new_scratch_path(spark, "cleaned-feed")
    await_and_stop(
        sequences.start_deduplication(
            stream_table(spark, data_dir, "feed_messages"), path
        )
    )
    return OutputTable(spark, path).read()


def stream_time_since_previous_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feed event, compute the time since the previous event of the same type and location."""
    path = new_scratch_path(spark, "live-gaps")
    await_and_stop(
        sequences.start_time_since_previous(
            stream_table(spark, data_dir, "feed_messages"), path
        )
    )
    return OutputTable(spark, path).read()


def merge_outcomes_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the outcome stream into the history, correcting labels and inserting new events."""
    working_history = outcomes.WorkingHistory(
        spark, new_scratch_path(spark, "merged-history")
    )
    history = read_table(spark, data_dir, "labelled_events")
    await_and_stop(
        working_history.start_merging(
            history, stream_table(spark, data_dir, "outcome_messages")
        )
    )
    return working_history.read()


def score_feed_for_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the anomaly forest, then use it to score every feed message."""
    base_path = new_scratch_path(spark, "anomaly-scoring")
    train_anomaly_forest(read_table(spark, data_dir, "labelled_events")).save(
        f"{base_path}/models"
    )
    feed = stream_table(spark, data_dir, "feed_messages")
    await_and_stop(
        serving.start_anomaly_scoring(
            feed, f"{base_path}/models", f"{base_path}/scored"
        )
    )
    return OutputTable(spark, f"{base_path}/scored").read()
