"""Replay the labelled history to the category topics to backfill new subscribers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions import payloads
from wardwatch.functions.routing import single_topic
from wardwatch.functions.times import from_instant
from wardwatch.sources.messages import KafkaTopics, is_kafka
from wardwatch.sources.outputs import OutputTable


def to_messages(history: DataFrame) -> DataFrame:
    """Serialize historical events as JSON messages routed to their category topics. The label is never included."""
    return history.select(
        F.col("row_no").alias("message_id"),
        from_instant(F.current_timestamp()).alias("arrived_at"),
        payloads.encode_event().alias("payload"),
        single_topic(F.col("event_type"), F.col("severity")).alias("topic"),
    )


def publish_history(history: DataFrame, destination: str) -> None:
    """Publish the history to Kafka or to a file sink partitioned by topic.

    The file sink skips message IDs that were already written. On Kafka, a rerun publishes the same keys again, and
    compacted topics deduplicate them.
    """
    messages = to_messages(history)
    if is_kafka(destination):
        KafkaTopics(destination).append(messages, 1)
        return
    output = OutputTable(history.sparkSession, destination, partition_by=["topic"])
    if output.exists():
        messages = messages.join(
            output.read().select("message_id"), "message_id", "left_anti"
        )
    output.append(messages, output.last_number() + 1)
