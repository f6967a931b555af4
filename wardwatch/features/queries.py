"""Feature queries over the standard tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardwatch.features import codes, gaps, splits, time_numbers
from wardwatch.session import new_scratch_path
from wardwatch.sources.tables import read_table, table_path


def risk_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add age and calendar features to the history and convert the event time to a numeric value."""
    return time_numbers.with_time_features(
        read_table(spark, data_dir, "labelled_events")
    )


def seasonal_basis_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each event's time of year as twelve smooth basis features."""
    return time_numbers.seasonal_features(
        read_table(spark, data_dir, "labelled_events")
    )


def min_max_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the five time features to the range 0 to 1."""
    return time_numbers.min_max_scale(read_table(spark, data_dir, "labelled_events"))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the five time features to zero mean and unit standard deviation."""
    return time_numbers.standardize(read_table(spark, data_dir, "labelled_events"))


def category_frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the frequency-ordered category indexes used by the models."""
    return codes.build_frequency_index(read_table(spark, data_dir, "labelled_events"))


def first_seen_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each stored event's categories in order of first appearance."""
    return codes.encode_by_first_seen(read_table(spark, data_dir, "stored_events"))


def dummy_coded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummy-encode each event and write the position-to-category mapping."""
    return codes.dummy_encode_events(
        read_table(spark, data_dir, "labelled_events"),
        new_scratch_path(spark, "positions"),
    )


def risk_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each event's unscaled sparse feature vector for the risk model."""
    return codes.build_sparse_risk_vectors(
        read_table(spark, data_dir, "labelled_events")
    )


def time_since_previous_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time since the previous event of the same type and location."""
    return gaps.time_since_previous(read_table(spark, data_dir, "labelled_events"))


def cache_time_to_next_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time until the next event of the same type and location, and cache the result."""
    cached = gaps.get_cached_time_to_next(
        spark, table_path(data_dir, "labelled_events"), new_scratch_path(spark, "gaps")
    )
    return cached.select("row_no", *gaps.SERIES_KEYS, "event_time", "gap_micros")


def split_history_three_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as training, validation and test sets."""
    split_events = splits.write_splits(
        read_table(spark, data_dir, "labelled_events"),
        new_scratch_path(spark, "splits"),
    )
    return split_events.select("row_no", "split_name")


def sample_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw reproducible 10% and 100% samples of the history."""
    return splits.draw_nested_samples(
        read_table(spark, data_dir, "labelled_events").drop("details"), [10, 100]
    )
