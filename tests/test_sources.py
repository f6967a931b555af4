"""Tests for output tables, database tables, message source and sink URIs, and the shared directory."""

from datetime import UTC, date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.helpers import NOON, create_df, create_messages_df, collect_sorted_rows
from wardwatch.session import get_shared_folder
from wardwatch.sources import outputs
from wardwatch.sources.folders import HadoopFileSystem
from wardwatch.sources.messages import (
    KafkaTopics,
    from_kafka_records,
    kafka_options,
    to_kafka_records,
    create_topic_sink,
)
from wardwatch.sources.outputs import OutputTable


def test_output_table_is_readable_only_after_create(spark, out):
    table = OutputTable(spark, out)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(spark.range(0).schema)
    assert (table.read().columns, table.read().count()) == (["id"], 0)


def test_append_is_idempotent_per_batch_id(spark, out):
    table = OutputTable(spark, out)
    table.create(spark.range(0).schema)
    for batch_id in (1, 2, 2):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_rows(table.read()) == [(1,), (2,)]
    assert collect_sorted_rows(table.read_after(1)) == [(2,)]
    assert collect_sorted_rows(table.read_after(2)) == []


def test_failed_write_preserves_existing_data(spark, out):
    table = OutputTable(spark, out)
    table.replace(spark.range(1))
    failing_df = spark.range(8).select(
        F.when(F.col("id") < 7, F.col("id"))
        .otherwise(F.raise_error("lost"))
        .alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [(0,)]
    table.replace(spark.range(5, 6))
    assert collect_sorted_rows(table.read()) == [(5,)]


def test_direct_parquet_read_returns_only_latest_version(spark, out):
    for start in (0, 5):
        OutputTable(spark, out, ["part"]).replace(
            spark.range(start, start + 2).withColumn("part", F.lit(f"p{start}"))
        )
    for path in (out, f"{out}/version=current"):
        assert collect_sorted_rows(spark.read.parquet(path), "id", "part") == [
            (5, "p5"),
            (6, "p5"),
        ]


def test_replace_dates_overwrites_only_specified_dates(spark, out):
    day1, day2, day3 = (date(2025, 1, day) for day in (1, 2, 3))
    schema = "event_date date, note string"
    table = OutputTable(spark, out)
    table.snapshot(
        create_df(spark, [(day, "old") for day in (None, day1, day2, day3)], schema)
    )
    table.replace_dates(
        create_df(spark, [(day1, "new"), (day2, "new")], schema), [day1, day2]
    )
    table.replace_dates(create_df(spark, [], schema), [day2])
    assert collect_sorted_rows(table.read()) == [
        (None, "old"),
        (day1, "new"),
        (day3, "old"),
    ]


def test_job_prunes_only_its_own_snapshots(spark, out, monkeypatch):
    monkeypatch.setattr(outputs, "SNAPSHOTS_KEPT", 1)
    OutputTable(spark, out).snapshot(spark.range(1))
    reopened_table = OutputTable(spark, out)
    for _ in range(3):
        reopened_table.snapshot(spark.range(1))
    assert list(reopened_table.commits()) == [1, 4]
    with pytest.raises(KeyError):
        HadoopFileSystem(spark, out).remove_own(out)


def test_kafka_uri_is_parsed_into_source_options(spark):
    assert kafka_options("kafka://a.example:9092,b.example:9092/feed") == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "feed",
        "startingOffsets": "earliest",
    }
    options = kafka_options(
        "kafka://a.example:9092?startingOffsets=latest", ["low", "high"]
    )
    assert (options["subscribe"], options["startingOffsets"]) == ("low,high", "latest")
    assert isinstance(create_topic_sink(spark, "kafka://a.example:9092"), KafkaTopics)


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    positions = [("feed", 0, 1), ("feed", 1, 0), ("feed", 1, 1), ("other", 1, 1)]
    records = [
        (*position, NOON.replace(tzinfo=UTC), "Évry".encode()) for position in positions
    ]
    schema = (
        "topic string, partition int, offset bigint, timestamp timestamp, value binary"
    )
    messages = from_kafka_records(
        create_df(spark, records, schema), ["feed", "other"]
    ).collect()
    assert len({message.message_id for message in messages}) == len(positions)
    assert {(message.arrived_at, message.payload) for message in messages} == {
        (NOON, "Évry")
    }


def test_kafka_record_values_are_utf8_encoded(spark):
    records_df = to_kafka_records(
        create_messages_df(spark, ["Évry"]).withColumn("topic", F.lit("low"))
    )
    assert collect_sorted_rows(records_df) == [("0", "Évry".encode(), "low")]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
