"""Write the daily report of event counts per type, and backfill date ranges from more complete data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.times import time_literal
from wardwatch.ingest.store import typed_events
from wardwatch.reports.trends import daily_type_counts
from wardwatch.sources.outputs import OutputTable


def write_daily_report(history: DataFrame, report_path: str) -> None:
    """Write the full report using only the history."""
    report = daily_type_counts(history).withColumn("backfilled", F.lit(False))
    OutputTable(history.sparkSession, report_path).snapshot(report)


def backfill(
    history: DataFrame,
    stored: DataFrame,
    report_path: str,
    first_date: date,
    last_date: date,
) -> DataFrame:
    """Overwrite an inclusive date range with counts from both the history and the event store, and return the report.

    All dates are replaced atomically, so an interrupted backfill changes nothing and is safe to retry.
    """
    if first_date > last_date:
        raise ValueError(
            f"The first date {first_date} lies after the last date {last_date}."
        )
    event_time = F.col("event_time")
    end = last_date + timedelta(days=1)
    # Valid timestamp strings sort chronologically, so both range filters can be pushed down to the Parquet scans.
    from_history = history.filter(
        (event_time >= time_literal(first_date)) & (event_time < time_literal(end))
    )
    from_store = typed_events(
        stored.filter(
            (event_time >= first_date.isoformat()) & (event_time < end.isoformat())
        )
    )
    events = from_history.select(event_time, "event_type").union(
        from_store.select(event_time, "event_type")
    )
    report = OutputTable(history.sparkSession, report_path)
    dates = [
        first_date + timedelta(days=offset) for offset in range((end - first_date).days)
    ]
    report.replace_dates(
        daily_type_counts(events).withColumn("backfilled", F.lit(True)), dates
    )
    return report.read()
