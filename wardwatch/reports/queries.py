"""Report entry points that run on the standard tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from wardwatch.operators.counting import build_heatmap_grid
from wardwatch.reports import (
    correlations,
    distributions,
    drift,
    frequencies,
    outbreaks,
    summaries,
    trends,
)
from wardwatch.schema import CATEGORY_COLUMNS, EVENT_COLUMNS
from wardwatch.session import materialize
from wardwatch.sources.tables import read_table


def event_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event type's share of historical events."""
    return distributions.type_shares(read_table(spark, data_dir, "labelled_events"))


def anomaly_label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance of anomalous and normal historical events."""
    return distributions.label_shares(read_table(spark, data_dir, "labelled_events"))


def severity_counts_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored events per severity, from low to high."""
    return distributions.severity_counts(read_table(spark, data_dir, "stored_events"))


def top_ten_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten locations with the most stored events."""
    return distributions.top_locations(read_table(spark, data_dir, "stored_events"))


def location_counts_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical events per location, in heatmap axis order."""
    return distributions.location_counts(read_table(spark, data_dir, "labelled_events"))


def mean_severity_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean severity of stored events per location."""
    return distributions.mean_severity(read_table(spark, data_dir, "stored_events"))


def location_type_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate stored events by location and type."""
    return distributions.crosstab_by_type(
        read_table(spark, data_dir, "stored_events"), "event_location"
    )


def location_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event type's share of stored events per location."""
    return distributions.type_mix(read_table(spark, data_dir, "stored_events"))


def type_severity_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate stored events by type and severity."""
    return distributions.types_by_severity(read_table(spark, data_dir, "stored_events"))


def type_location_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full type-by-location heatmap grid for historical events."""
    axes = {"event_type": "type_position", "event_location": "location_position"}
    return build_heatmap_grid(read_table(spark, data_dir, "labelled_events"), axes)


def type_severity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full type-by-severity grid for historical events, including misspelt severities."""
    axes = {"event_type": "type_position", "severity": "severity_position"}
    return build_heatmap_grid(read_table(spark, data_dir, "labelled_events"), axes)


def history_frequency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eleven frequency reports over historical events, as a baseline for the streaming profile."""
    return frequencies.frequency_profile(read_table(spark, data_dir, "labelled_events"))


def monthly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical events per month and type."""
    return trends.monthly_type_counts(read_table(spark, data_dir, "labelled_events"))


def hourly_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct location count per hour for historical events."""
    return trends.locations_per_hour(
        trends.hourly_location_counts(read_table(spark, data_dir, "labelled_events"))
    )


def history_sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical events in the streaming job's sliding windows, to show the typical volume per window."""
    return trends.sliding_counts(read_table(spark, data_dir, "labelled_events"))


def daily_count_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each event type's daily counts."""
    return trends.box_plot_stats(
        trends.daily_type_counts(read_table(spark, data_dir, "labelled_events"))
    )


def past_outbreaks_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled and predicted anomalies per day and location."""
    return outbreaks.daily_outbreaks(
        read_table(spark, data_dir, "labelled_events"),
        read_table(spark, data_dir, "past_anomaly_flags"),
    )


def outbreak_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive days with unusually high anomaly counts into episodes per location."""
    return outbreaks.find_outbreak_episodes(past_outbreaks_by_day(spark, data_dir))


def unusual_days_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a location's event count is unusually high relative to its own baseline."""
    return outbreaks.find_outlier_days(read_table(spark, data_dir, "labelled_events"))


def predicted_outbreak_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count saved outbreak predictions by location and severity."""
    return outbreaks.flag_counts(
        read_table(spark, data_dir, "past_outbreak_flags"), "event_location", "severity"
    )


def predicted_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count saved anomaly predictions by location and type."""
    return outbreaks.flag_counts(
        read_table(spark, data_dir, "past_anomaly_flags"),
        "event_location",
        "event_type",
    )


def location_risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise event volume, severity, anomaly rate and model flags per location."""
    tables = ("labelled_events", "past_anomaly_flags", "past_outbreak_flags")
    return outbreaks.location_scorecard(
        *[read_table(spark, data_dir, table) for table in tables]
    )


def describe_stored_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each text column of the event store."""
    return summaries.describe_text_columns(
        read_table(spark, data_dir, "stored_events"), EVENT_COLUMNS
    )


def describe_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the numeric features of historical events, with exact quartiles."""
    return summaries.describe_numeric_columns(
        read_table(spark, data_dir, "labelled_events")
    )


def approx_describe_history_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the text columns of historical events using sketches."""
    return summaries.approx_describe_text_columns(
        read_table(spark, data_dir, "labelled_events"), [*CATEGORY_COLUMNS, "details"]
    )


def approx_distinct_locations_by_period(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate the distinct location count per hour, day and month."""
    return summaries.estimate_locations_by_period(
        read_table(spark, data_dir, "labelled_events")
    )


def category_code_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the encoded type, location and severity of stored events."""
    combination_counts = correlations.count_category_combinations(
        read_table(spark, data_dir, "stored_events")
    )
    return correlations.compute_code_correlations(materialize(combination_counts))


def label_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their correlation with the anomaly label."""
    return correlations.compute_label_correlations(
        read_table(spark, data_dir, "labelled_events")
    )


def feed_drift_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift of the feed's type, location and severity distributions from the historical baseline."""
    history = read_table(spark, data_dir, "labelled_events")
    feed = read_table(spark, data_dir, "feed_messages")
    return drift.compute_category_drift(history, feed)
