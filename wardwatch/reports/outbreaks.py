"""Reports on anomaly clusters by location and date, from the labelled history and saved model flags."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.scales import severity_level
from wardwatch.operators.counting import count_by, drop_null_rows
from wardwatch.operators.quantiles import with_box_plot_fences
from wardwatch.reports.trends import event_date


def is_flagged(df: DataFrame) -> Column:
    """Return whether ``is_anomaly`` equals 1. Models have saved that column as integers, floats and strings."""
    flag = F.col("is_anomaly")
    return (
        flag.isin("1", "1.0")
        if dict(df.dtypes)["is_anomaly"] == "string"
        else flag == 1
    )


def flag_counts(predictions: DataFrame, *keys: str) -> DataFrame:
    """Count scored and flagged rows, grouped by ``keys``."""
    return (
        drop_null_rows(predictions, *keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("scored_count"),
            F.count_if(is_flagged(predictions)).alias("flagged_count"),
        )
    )


def daily_outbreaks(*tables: DataFrame) -> DataFrame:
    """Count anomalies per day and location over the union of the input tables."""
    anomalies = [
        table.filter(is_flagged(table)).select("event_time", "event_location")
        for table in tables
    ]
    return count_by(
        reduce(lambda a, b: a.union(b), anomalies),
        event_date(),
        "event_location",
        name="outbreak_count",
    )


def _filter_above_upper_fence(daily_counts: DataFrame, count_col: str) -> DataFrame:
    return with_box_plot_fences(daily_counts, "event_location", count_col).filter(
        F.col(count_col) > F.col("upper_fence")
    )


def find_outlier_days(events: DataFrame) -> DataFrame:
    """Return the days on which a location's event count exceeded the upper box-plot fence of its own daily counts."""
    daily_counts = (
        drop_null_rows(events, "event_location", "event_time")
        .groupBy("event_location", event_date())
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_flagged(events)).alias("anomaly_count"),
        )
    )
    return _filter_above_upper_fence(daily_counts, "event_count").select(
        "event_location", "event_date", "event_count", "upper_fence", "anomaly_count"
    )


def find_outbreak_episodes(outbreaks: DataFrame) -> DataFrame:
    """Group consecutive outlier days from :func:`daily_outbreaks` into episodes with a start, duration and peak."""
    epoch_day = F.unix_date("event_date")
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the episode.
    episode_id = epoch_day - F.row_number().over(
        Window.partitionBy("event_location").orderBy("event_date")
    )
    return (
        _filter_above_upper_fence(outbreaks, "outbreak_count")
        .withColumn("episode", episode_id)
        .groupBy("event_location", "episode")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.count("*").cast("int").alias("day_count"),
            F.sum("outbreak_count").alias("outbreak_count"),
            F.max_by("event_date", F.struct("outbreak_count", -epoch_day)).alias(
                "peak_date"
            ),
        )
        .drop("episode")
    )


def location_scorecard(
    history: DataFrame, anomaly_flags: DataFrame, outbreak_flags: DataFrame
) -> DataFrame:
    """Compute each location's event count, mean severity, anomaly rate and model flag counts in one aggregation."""
    label = F.col("is_anomaly")
    dfs = [
        history.select(
            "event_location",
            F.lit(True).alias("is_event"),
            severity_level().alias("level"),
            F.when(label.isin(0, 1), label).alias("label"),
        ),
        anomaly_flags.select(
            "event_location", is_flagged(anomaly_flags).alias("anomaly_flag")
        ),
        outbreak_flags.select(
            "event_location", is_flagged(outbreak_flags).alias("outbreak_flag")
        ),
    ]
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return (
        drop_null_rows(combined, "event_location")
        .groupBy("event_location")
        .agg(
            F.count_if("is_event").alias("event_count"),
            F.avg("level").alias("mean_severity"),
            F.avg("label").alias("anomaly_rate"),
            F.count_if("anomaly_flag").alias("anomaly_flags"),
            F.count_if("outbreak_flag").alias("outbreak_flags"),
        )
    )
