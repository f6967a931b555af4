"""Helpers for starting and stopping streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardwatch.session import cached, new_scratch_path
from wardwatch.sources.outputs import OutputTable, sum_counts

SUM_UP_EVERY = 50


def _build_stream_writer(
    stream: DataFrame, base_path: str, every: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream.writeStream.option(
        "checkpointLocation", f"{base_path}/_checkpoint"
    ).trigger(**trigger)


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    base_path: str,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch and its 1-based number. A retried batch keeps its number."""
    writer = _build_stream_writer(stream, base_path, every).outputMode(mode)
    return writer.foreachBatch(
        lambda batch, batch_id: batch_handler(batch, batch_id + 1)
    ).start()


def start_parquet(
    stream: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet directory with exactly-once semantics."""
    return _build_stream_writer(stream, path, every).start(path, format="parquet")


def start_console(
    stream: DataFrame, every: str | None = None, mode: str = "append", limit: int = 20
) -> StreamingQuery:
    """Print the first rows of each micro-batch. Spark's console sink would collect the whole batch to the driver."""

    def show_batch(batch: DataFrame, batch_number: int) -> None:
        with cached(batch):
            print(f"Batch {batch_number}: {batch.count()} rows")
            batch.show(limit)

    return start_foreach_batch(
        stream,
        show_batch,
        new_scratch_path(stream.sparkSession, "console"),
        every,
        mode,
    )


def start_running_totals(
    stream: DataFrame,
    count_fn: Callable[[DataFrame], DataFrame],
    table: OutputTable,
    every: str | None = None,
    view: str | None = None,
) -> StreamingQuery:
    """Maintain running totals of ``count_fn`` across batches in a table and, optionally, a temporary view.

    ``count_fn`` returns key columns followed by a count column. Each batch writes only its own counts, which are
    summed on read. A snapshot of the totals is written every ``SUM_UP_EVERY`` batches to limit read amplification.
    """
    if not table.exists():
        table.create(count_fn(stream).schema)

    def refresh_view() -> None:
        if view:
            table.read().createOrReplaceTempView(view)

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        if table.commits(batch_number):
            replay_batch(batch)
        elif batch_number % SUM_UP_EVERY:
            table.add_counts(count_fn(batch), batch_number)
        else:
            table.snapshot(
                sum_counts(count_fn(batch).union(table.read())), batch_number
            )
        refresh_view()

    refresh_view()
    return start_foreach_batch(stream, process_batch, table.path, every, mode="update")


def replay_batch(batch: DataFrame) -> None:
    """Replay an already committed batch to the no-op sink so that Spark saves operator state after a restart."""
    batch.write.save(format="noop", mode="append")


def await_and_stop(query: StreamingQuery, seconds: float | None = None) -> None:
    """Block until the query finishes or the timeout expires, then stop it. Query failures are propagated."""
    try:
        query.awaitTermination(seconds)
    finally:
        query.stop()
