"""Eleven frequency reports derived from one aggregation of typed events by category and hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.times import calendar_fields, hour_start
from wardwatch.operators.counting import count_by_reports
from wardwatch.schema import CATEGORY_COLUMNS

FREQUENCY_REPORTS = {
    "type": ["event_type"],
    "location": ["event_location"],
    "severity": ["severity"],
    "hour": ["hour_of_day"],
    "weekday": ["day_of_week"],
    "month": ["month_no"],
    "year": ["year_no"],
    "type_location": ["event_type", "event_location"],
    "type_severity": ["event_type", "severity"],
    "location_severity": ["event_location", "severity"],
    "window_type": ["window_start", "event_type"],
}


def frequency_profile(events: DataFrame) -> DataFrame:
    """Count events by category, by pairs of categories, by calendar field and by hourly window and type.

    Null grouping keys are kept, except that events with a null timestamp are excluded from the hourly window report.
    """
    base_counts = events.groupBy(
        *CATEGORY_COLUMNS, hour_start(F.col("event_time")).alias("window_start")
    ).count()
    counts = count_by_reports(
        base_counts.withColumns(calendar_fields(F.col("window_start"))),
        FREQUENCY_REPORTS,
        "count",
    )
    return counts.filter(
        (F.col("report") != "window_type") | F.col("key_1").isNotNull()
    )
