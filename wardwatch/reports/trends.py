"""Event count trends by minute, hour, day and month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.times import (
    from_instant,
    hour_start,
    month_start,
    to_instant,
    weekday_name,
)
from wardwatch.ingest.feed import ALLOWED_LATENESS_SECONDS
from wardwatch.operators.counting import count_by, drop_null_rows
from wardwatch.operators.quantiles import with_box_plot_fences
from wardwatch.reports.distributions import TYPE_COLUMNS, crosstab_by_type
from wardwatch.schema import CATEGORY_COLUMNS


def event_date() -> Column:
    """Return the UTC date of ``event_time``."""
    return F.to_date("event_time").alias("event_date")


def monthly_type_counts(events: DataFrame) -> DataFrame:
    """Count events per calendar month and type."""
    return count_by(
        events, month_start(F.col("event_time")).alias("month_start"), "event_type"
    )


def daily_type_counts(events: DataFrame) -> DataFrame:
    """Count events per day and type."""
    return count_by(events, event_date(), "event_type")


def daily_severity_counts(events: DataFrame) -> DataFrame:
    """Count events per day and severity."""
    return count_by(events, event_date(), "severity")


def daily_type_matrix(events: DataFrame) -> DataFrame:
    """Pivot counts to one row per day and one column per type. Zeros become null so that charts show a gap."""
    crosstab = crosstab_by_type(events.select(event_date(), "event_type"), "event_date")
    return crosstab.withColumns({name: F.nullifzero(name) for name in TYPE_COLUMNS})


def weekday_counts(events: DataFrame) -> DataFrame:
    """Count events per day of the week (Monday = 1)."""
    day = F.col("event_date")
    return (
        count_by(events, event_date())
        .groupBy(
            (F.weekday(day) + 1).alias("weekday_no"),
            weekday_name(day).alias("weekday_name"),
        )
        .agg(F.sum("event_count").alias("event_count"))
    )


def hourly_location_counts(events: DataFrame) -> DataFrame:
    """Count events per clock hour and location, including null locations. Supports batch and streaming input."""
    events_with_hour = drop_null_rows(events, "event_time").withColumn(
        "window_start", hour_start(F.col("event_time"))
    )
    return events_with_hour.groupBy("window_start", "event_location").agg(
        F.count("*").alias("event_count")
    )


def locations_per_hour(location_counts: DataFrame) -> DataFrame:
    """Compute the exact distinct location count per hour from the output of :func:`hourly_location_counts`."""
    return location_counts.groupBy("window_start").agg(
        F.count("event_location").alias("location_count")
    )


def sliding_counts(events: DataFrame) -> DataFrame:
    """Count events per type, location and severity in one-minute windows that slide every 30 seconds.

    On a stream, a window is finalised once an event arrives with a timestamp more than a minute past the window end.
    """
    # Spark's watermark starts at the Unix epoch, so shift timestamps by enough whole days to put even year 1 after it.
    shift = F.expr("INTERVAL 720000 DAYS")
    return (
        events.withColumn("instant", to_instant(F.col("event_time") + shift))
        .withWatermark("instant", f"{ALLOWED_LATENESS_SECONDS} seconds")
        .groupBy(F.window("instant", "1 minute", "30 seconds"), *CATEGORY_COLUMNS)
        .agg(F.count("*").alias("event_count"))
        .select(
            (from_instant(F.col("window.start")) - shift).alias("window_start"),
            (from_instant(F.col("window.end")) - shift).alias("window_end"),
            *CATEGORY_COLUMNS,
            "event_count",
        )
    )


def box_plot_stats(daily_counts: DataFrame) -> DataFrame:
    """Compute quartiles, whiskers and outlier day counts per type from the output of :func:`daily_type_counts`."""
    count = F.col("event_count")
    within_fences = count.between(F.col("lower_fence"), F.col("upper_fence"))
    return (
        with_box_plot_fences(daily_counts, "event_type", "event_count")
        .groupBy("event_type")
        .agg(
            F.count("*").alias("day_count"),
            F.min(count).alias("min_count"),
            F.first("q1").alias("q1"),
            F.first("median").alias("median_count"),
            F.first("q3").alias("q3"),
            F.max(count).alias("max_count"),
            F.min(F.when(within_fences, count)).alias("low_whisker"),
            F.max(F.when(within_fences, count)).alias("high_whisker"),
            F.count_if(~within_fences).alias("outlier_days"),
        )
    )
