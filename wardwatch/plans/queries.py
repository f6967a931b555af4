"""Run the multi-step jobs on a data directory's standard tables, writing output to the shared scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardwatch.models.classifiers import train_anomaly_forest
from wardwatch.models.registry import ModelRegistry
from wardwatch.plans import (
    backfill,
    daily,
    dashboard,
    exploration,
    predictions,
    quality,
)
from wardwatch.session import run_concurrently, new_scratch_path
from wardwatch.sources.messages import stream_table
from wardwatch.sources.tables import read_table
from wardwatch.streaming import serving
from wardwatch.streaming.runner import await_and_stop


def build_dashboard_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine datasets for the dashboard's charts."""
    return dashboard.build_dashboard(
        read_table(spark, data_dir, "labelled_events"),
        new_scratch_path(spark, "dashboard"),
    )


def explore_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explore the event store's distributions by type, location, severity and time."""
    return exploration.explore(
        read_table(spark, data_dir, "stored_events"),
        new_scratch_path(spark, "exploration"),
    )


def stored_event_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the event store for nulls, unparseable timestamps, unknown severities and duplicates."""
    stored = read_table(spark, data_dir, "stored_events")
    return quality.run_quality_gate(stored, new_scratch_path(spark, "quality")).report


def backfill_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily report, then backfill December 2024 and January 2025 to include the event store."""
    history = read_table(spark, data_dir, "labelled_events")
    path = new_scratch_path(spark, "daily-report")
    backfill.write_daily_report(history, path)
    stored = read_table(spark, data_dir, "stored_events")
    return backfill.backfill(
        history, stored, path, date(2024, 12, 1), date(2025, 1, 31)
    )


def daily_end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily workflow on the feed and return the report of flagged events per day and location."""
    workflow = daily.DailyRun(
        read_table(spark, data_dir, "labelled_events"),
        new_scratch_path(spark, "daily-run"),
    )
    workflow.run(stream_table(spark, data_dir, "feed_messages"))
    return workflow.report.read()
