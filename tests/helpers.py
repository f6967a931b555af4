"""Helpers for building test inputs and comparing results."""

import json
import os
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardwatch.catalog import QUERIES
from wardwatch.plain_sql import load_query_sql
from wardwatch.schema import TABLE_SCHEMAS
from wardwatch.sources.messages import read_messages
from wardwatch.sources.tables import table_path
from wardwatch.streaming.runner import start_parquet, await_and_stop

NOON = datetime(2025, 3, 1, 12)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def payload(seconds: int = 0, **overrides) -> str:
    """Build a JSON event from defaults and field overrides; a field set to ``...`` is omitted."""
    event = {
        "EventType": "vaccination",
        "Timestamp": str(at(seconds)),
        "Location": "Ashford",
        "Severity": "low",
        "Details": "routine",
    }
    return json.dumps(
        {key: value for key, value in (event | overrides).items() if value is not ...}
    )


def to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows; ``schema`` is a DDL string or a table name in ``TABLE_SCHEMAS``."""
    ddl = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(to_arrow_table(rows, ddl), ddl)


def create_messages_df(spark: SparkSession, payloads: list[str | None]) -> DataFrame:
    """Create a messages DataFrame from payloads, with sequential ids starting at 0."""
    return create_df(
        spark,
        [(index, at(index), text) for index, text in enumerate(payloads)],
        "feed_messages",
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write tables defined in ``TABLE_SCHEMAS`` to ``data_dir`` as Parquet and return its path."""
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(rows, TABLE_SCHEMAS[name]), table_path(str(data_dir), name)
        )
    return str(data_dir)


class MessageFileSource:
    """A directory of message files, streamed one file per micro-batch."""

    def __init__(self, spark: SparkSession, source_dir: Path):
        source_dir.mkdir()
        self.path = str(source_dir)
        self._spark = spark
        self._files = 0

    def deliver(self, rows: list[tuple]) -> None:
        """Atomically add a file of ``(message_id, arrived_at, payload)`` rows, each with an optional topic."""
        self._files += 1
        staging_path = f"{self.path}/.{self._files}"
        path = f"{self.path}/{self._files}.parquet"
        pq.write_table(
            to_arrow_table(rows, TABLE_SCHEMAS["topic_messages"]), staging_path
        )
        os.utime(staging_path, (self._files, self._files))
        os.rename(staging_path, path)

    def stream(self, topics: tuple[str, ...] | None = None) -> DataFrame:
        return read_messages(self._spark, self.path, topics, files_per_batch=1)


def delete_last_commit(output_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the write, so the last batch is replayed."""
    commits_dir = Path(output_dir, "_checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def _sort_rows(rows: list) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        if actual_row != expected_row:
            assert list(actual_row) == [
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        relation = connection.sql(sql)
        return relation.columns, relation.fetchall()


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the output of the named query's reference SQL."""
    columns, expected = run_sql(load_query_sql(QUERIES[query_name]), data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def reference_roc_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing the scores of all anomalous and normal events pairwise."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    return float(
        np.mean(
            np.sign(scores[labels == 1][:, None] - scores[labels == 0][None, :]) + 1
        )
        / 2
    )


def consume_message_ids(
    spark: SparkSession,
    address: str,
    output_dir: str,
    topics: tuple[str, ...] | None = None,
) -> list[int]:
    """Consume messages, resuming from the checkpoint in ``output_dir``, and return all ids received so far."""
    await_and_stop(start_parquet(read_messages(spark, address, topics), output_dir))
    return sorted(
        row.message_id
        for row in spark.read.schema("message_id bigint").parquet(output_dir).collect()
    )
