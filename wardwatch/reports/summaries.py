"""Exact and approximate column summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.scales import UNIX_SECONDS_SQL, severity_level
from wardwatch.functions.times import hour_start, month_start
from wardwatch.operators.categories import value_counts
from wardwatch.operators.counting import fill_missing_summary_rows, drop_null_rows
from wardwatch.operators.quantiles import summarise_integers

# An HLL sketch with 2**14 registers has a standard error of 0.8% and is nearly exact for a few hundred values.
DISTINCT_SKETCH_BITS = 14
# With this many counters, the frequency estimation error is below 0.2% of the row count.
MAX_TRACKED_VALUES = 2_000


def describe_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the value count, distinct count, and most frequent value with its count for each text column."""
    count = F.col("event_count")
    summary = (
        value_counts(df, columns)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("value_count"),
            F.count("*").alias("distinct_count"),
            F.min(F.struct(-count, "value"))["value"].alias("top_value"),
            F.max(count).alias("top_count"),
        )
    )
    return fill_missing_summary_rows(
        summary, columns, ["value_count", "distinct_count", "top_count"]
    )


def describe_numeric_columns(history: DataFrame) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for time, hour, severity and label."""
    features = {
        "unix_seconds": F.expr(UNIX_SECONDS_SQL),
        "hour_of_day": F.hour("event_time"),
        "severity_level": severity_level(),
        "is_anomaly": F.col("is_anomaly"),
    }
    feature_names = list(features)
    quartiles = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
    summary = summarise_integers(
        history.withColumns(features), feature_names, quartiles
    )
    return fill_missing_summary_rows(
        summary, feature_names, ["value_count"]
    ).withColumnRenamed("column_name", "feature_name")


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of non-null values, hashing them first because the sketch would skip empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), DISTINCT_SKETCH_BITS
    )


def approx_describe_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate :func:`describe_text_columns`, shuffling fixed-size sketches instead of all values."""

    def profile_column(column: str) -> Column:
        top_k_sql = f"approx_top_k(`{column}`, 1, {MAX_TRACKED_VALUES}) FILTER (WHERE `{column}` IS NOT NULL)"
        top_entry = F.get(F.expr(top_k_sql), 0)
        # If no frequency exceeds the sketch's error bound, any value is a valid estimate, so fall back to the minimum.
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count(column).alias("value_count"),
            F.hll_sketch_estimate(_distinct_sketch(column)).alias("distinct_estimate"),
            F.coalesce(top_entry["item"], F.min(column)).alias("top_value"),
            F.coalesce(top_entry["count"], F.least(F.count(column), F.lit(1))).alias(
                "top_count_estimate"
            ),
        )

    return df.agg(F.array(*map(profile_column, columns)).alias("profiles")).select(
        F.inline("profiles")
    )


def estimate_locations_by_period(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct locations per hour, day and month by rolling up hourly HLL sketches."""
    hourly = (
        drop_null_rows(events, "event_time")
        .groupBy(hour_start(F.col("event_time")).alias("hour"))
        .agg(
            F.count("*").alias("event_count"),
            _distinct_sketch("event_location").alias("sketch"),
        )
    )
    periods = hourly.withColumns(
        {
            "day": F.to_date("hour").cast("timestamp_ntz"),
            "month": month_start(F.col("hour")).cast("timestamp_ntz"),
        }
    )
    return (
        periods.unpivot(
            ["event_count", "sketch"], ["hour", "day", "month"], "grain", "period_start"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("location_estimate"),
        )
    )
