"""CLI commands for batch jobs. ``history`` is a path to Parquet files, another job's output, or CSV files."""

import inspect
from datetime import date

from pyspark.sql import SparkSession

from wardwatch.catalog import QUERIES
from wardwatch.features import codes, gaps, splits
from wardwatch.ingest import event_files, history_csv, publish, store
from wardwatch.ingest.feed import quarantine_dead_letters
from wardwatch.ingest.history_csv import read_history
from wardwatch.plans import (
    backfill,
    daily,
    dashboard,
    exploration,
    predictions,
    quality,
)
from wardwatch.sources.database import EVENT_TABLE, DatabaseTable
from wardwatch.sources.keyless import KeylessEventTable
from wardwatch.sources.messages import read_messages
from wardwatch.sources.outputs import OutputTable
from wardwatch.sources.tables import read_as


def list_queries(spark: SparkSession) -> None:
    """List the built-in queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name:<38}{inspect.getdoc(query_fn).splitlines()[0]}")


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    rows: int = 20,
) -> None:
    """Run a built-in query on a directory of standard tables, and print the first rows or write the full result."""
    if name not in QUERIES:
        raise SystemExit(f"There is no query {name!r}; list-queries names them all.")
    result = QUERIES[name](spark, data_dir)
    if output:
        OutputTable(spark, output).replace(result)
    else:
        result.show(rows)


def show(spark: SparkSession, output: str, rows: int = 20) -> None:
    """Print the schema and the first rows of a job's output, even while the job is running."""
    table = OutputTable(spark, output)
    df = table.read() if table.exists() else spark.read.parquet(output)
    df.printSchema()
    df.show(rows)


def export(spark: SparkSession, output: str, target: str) -> None:
    """Copy what any job's output holds now to TARGET/version=current as plain Parquet, replacing an earlier copy."""
    OutputTable(spark, target).replace(OutputTable(spark, output).read())


def count_keys(spark: SparkSession, files: str, output: str) -> None:
    """Count event types and locations in raw text files, and write tab-separated key/count pairs."""
    event_files.write_key_counts(spark, files, output)


def load_history(spark: SparkSession, files: str, output: str) -> None:
    """Load CSV files of labelled events into OUTPUT/events, sending malformed lines to OUTPUT/quarantine."""
    history_csv.load_history(history_csv.read_csv_lines(spark, files), output)


def export_history(
    spark: SparkSession, history: str, folder: str, files: int | None = None
) -> None:
    """Export the history as CSV files to a new directory."""
    history_csv.export_history(read_history(spark, history), folder, files)


def import_history(spark: SparkSession, files: str, output: str) -> None:
    """Import an entire CSV file or directory into OUTPUT/events; records without six fields go to OUTPUT/quarantine."""
    history_csv.import_history(spark, files, output)


def extract_keyless_events(
    spark: SparkSession,
    jdbc_url: str,
    output: str,
    table: str = EVENT_TABLE,
    connections: int = 8,
) -> None:
    """Extract a keyless five-column event table from a database into a typed table."""
    store.extract_events(
        KeylessEventTable(spark, jdbc_url, table, connections=connections), output
    )


def extract_events(
    spark: SparkSession,
    jdbc_url: str,
    output: str,
    table: str = EVENT_TABLE,
    key: str = "row_id",
    connections: int = 8,
) -> None:
    """Extract a string-typed event table from a database into a typed table."""
    store.extract_events(
        DatabaseTable(spark, jdbc_url, table, key, connections), output
    )


def dead_letters(spark: SparkSession, messages: str, output: str) -> None:
    """Quarantine recorded messages that cannot be routed or stored, along with the rejection reason."""
    quarantine_dead_letters(read_as(spark, messages, "feed_messages"), output)


def publish_history(spark: SparkSession, history: str, topics: str) -> None:
    """Publish the history as JSON messages to the category topics."""
    publish.publish_history(read_history(spark, history), topics)


def explore(spark: SparkSession, stored: str, output: str) -> None:
    """Write the event store's distributions, column summary, top locations, mean severities and correlations."""
    exploration.explore(read_as(spark, stored, "stored_events"), output)


def check_quality(
    spark: SparkSession,
    stored: str,
    output: str,
    limit: float = quality.DEFAULT_MAX_FAILURE_RATE,
) -> None:
    """Write the event store's data quality report, and fail if the fraction of rows failing any check exceeds LIMIT."""
    quality.run_quality_gate(
        read_as(spark, stored, "stored_events"), output, limit
    ).require_open()


def build_dashboard(spark: SparkSession, history: str, output: str) -> None:
    """Write the nine datasets used by the dashboard charts."""
    dashboard.build_dashboard(read_history(spark, history), output)


def report_predictions(
    spark: SparkSession,
    history: str,
    scored_feed: str,
    scored_windows: str,
    output: str,
) -> None:
    """Write the three prediction reports from the outputs of score-feed and score-windows."""
    predictions.report_predictions(
        read_history(spark, history), scored_feed, scored_windows, output
    )


def write_report(spark: SparkSession, history: str, report: str) -> None:
    """Write the daily report of events per type."""
    backfill.write_daily_report(read_history(spark, history), report)


def backfill_report(
    spark: SparkSession, history: str, stored: str, report: str, first: date, last: date
) -> None:
    """Backfill the daily report for dates FIRST to LAST from the history and the event store."""
    backfill.backfill(
        read_history(spark, history),
        read_as(spark, stored, "stored_events"),
        report,
        first,
        last,
    )


def cache_event_gaps(spark: SparkSession, history: str, output: str) -> None:
    """Cache the history with the time to the next event of the same type and location, unless already up to date."""
    gaps.get_cached_time_to_next(spark, history, output)


def dummy_encode(spark: SparkSession, history: str, output: str) -> None:
    """Write dummy-encoded events to OUTPUT/events and the position-to-category mapping to OUTPUT/positions."""
    events = codes.dummy_encode_events(
        read_history(spark, history), f"{output}/positions"
    )
    OutputTable(spark, f"{output}/events").replace(events)


def split_history(
    spark: SparkSession,
    history: str,
    output: str,
    validation: float = splits.THREE_WAY_FRACTIONS["validation"],
    test: float = splits.THREE_WAY_FRACTIONS["test"],
    seed: int = splits.THREE_WAY_SEED,
) -> None:
    """Write the history as training, validation and test sets."""
    fractions = {"train": 1 - validation - test, "validation": validation, "test": test}
    splits.write_splits(read_history(spark, history), output, fractions, seed)


def daily_run(spark: SparkSession, feed: str, history: str, folder: str) -> None:
    """Ingest, load, validate, analyse, backfill and report on new feed messages, resuming any failed run."""
    daily.DailyRun(read_history(spark, history), folder).run(read_messages(spark, feed))
