"""Message streams and topic sinks.

An address is either ``kafka://host:port[,host:port]/topic[,topic]`` or a path to Parquet files with the columns
``message_id``, ``arrived_at`` and ``payload``. Kafka requires Spark's ``spark-sql-kafka`` package on the classpath.
A path may end with ``?maxFilesPerTrigger=N`` or ``?maxBytesPerTrigger=N`` to limit the micro-batch size.
"""

import re
from collections.abc import Sequence
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardwatch.functions.times import from_instant
from wardwatch.schema import MESSAGE_SCHEMA
from wardwatch.sources.folders import HadoopFileSystem
from wardwatch.sources.outputs import OutputTable, Sink
from wardwatch.sources.tables import table_path

PARTITION_BITS = 16
OFFSET_BITS = 40


def is_kafka(address: str) -> bool:
    """Return whether an address refers to a Kafka cluster rather than a path."""
    return address.startswith("kafka://")


def kafka_options(address: str, topics: Sequence[str] | None = None) -> dict[str, str]:
    """Build Kafka source options from an address. Query parameters extend or override the defaults."""
    url = urlsplit(address)
    return {
        "kafka.bootstrap.servers": url.netloc,
        "subscribe": ",".join(topics) if topics else url.path.strip("/"),
        "startingOffsets": "earliest",
    } | dict(parse_qsl(url.query))


def from_kafka_records(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Convert Kafka records to messages.

    The message ID bit-packs the topic's index in ``topics`` (up to 256 entries), the offset and the partition.
    Add new topics at the end to keep IDs stable.
    """
    topic_index = F.greatest(
        F.array_position(F.lit(list(topics)), F.col("topic")) - 1, F.lit(0)
    )
    topic_and_offset = F.shiftleft(topic_index, OFFSET_BITS) + F.col("offset")
    return records.select(
        (F.shiftleft(topic_and_offset, PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        from_instant(F.col("timestamp")).alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
        "topic",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, keyed by ID to balance partitions and let consumers detect replays."""
    return messages.select(
        F.col("message_id").cast("string").alias("key"),
        F.col("payload").cast("binary").alias("value"),
        "topic",
    )


def read_messages(
    spark: SparkSession,
    address: str,
    topics: Sequence[str] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a stream of ``message_id``, ``arrived_at`` and ``payload``, starting from the earliest message.

    ``topics`` filters the stream to those topics. Files are read in the order in which they were written.
    """
    if is_kafka(address):
        options = kafka_options(address, topics)
        records = spark.readStream.load(format="kafka", **options)
        return from_kafka_records(records, options["subscribe"].split(",")).drop(
            "topic"
        )
    rate_limits = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    if limit_match := re.fullmatch(
        r"(.+)\?(max(?:Files|Bytes)PerTrigger)=(\w+)", address
    ):
        address = limit_match[1]
        rate_limits = {limit_match[2]: limit_match[3]}
    if HadoopFileSystem(spark, address).is_file(address):
        # Spark can stream from a directory or glob but not a single file, so turn the file name into a glob.
        parent_dir, separator, file_name = address.rpartition("/")
        address = f"{parent_dir}{separator}{{{file_name}}}"
    # The last two columns are a topic sink's partition columns; plain files may not have them.
    reader = spark.readStream.schema(f"{MESSAGE_SCHEMA}, commit string, topic string")
    stream = reader.options(**rate_limits).parquet(address)
    return (stream.filter(F.col("topic").isin(*topics)) if topics else stream).drop(
        "commit", "topic"
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, topics: Sequence[str] | None = None
) -> DataFrame:
    """Read a standard message table from a data directory as a stream."""
    return read_messages(spark, table_path(data_dir, table), topics)


class KafkaTopics:
    """Kafka sink that routes rows by their ``topic`` column. Delivery is at-least-once: replayed batches are resent."""

    def __init__(self, address: str):
        self._options = {
            name: value
            for name, value in kafka_options(address).items()
            if name.startswith("kafka.")
        }

    def create(self, schema: StructType) -> None:
        """Do nothing; topics are created by the broker."""

    def append(self, df: DataFrame, batch_number: int) -> None:
        to_kafka_records(df).write.save(format="kafka", mode="append", **self._options)


def create_topic_sink(spark: SparkSession, address: str) -> Sink:
    """Create a Kafka sink or a file sink partitioned by topic, depending on the address."""
    return (
        KafkaTopics(address)
        if is_kafka(address)
        else OutputTable(spark, address, partition_by=["topic"])
    )
