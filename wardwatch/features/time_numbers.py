"""Features derived solely from the event timestamp."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardwatch.functions.scales import DEFAULT_AS_OF, seasonal_basis, time_features
from wardwatch.operators.counting import drop_null_rows

SCALED_COLUMNS = (
    "seconds_scaled",
    "age_scaled",
    "hour_scaled",
    "weekday_scaled",
    "month_scaled",
)


def with_time_features(events: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Replace ``event_time`` with ``unix_seconds`` and add the event's age, hour, weekday and month."""
    features = time_features(as_of)
    base_columns = [
        "unix_seconds" if column == "event_time" else column
        for column in events.columns
    ]
    return events.withColumns(features).select(
        *dict.fromkeys([*base_columns, *features])
    )


def seasonal_features(history: DataFrame) -> DataFrame:
    """Return the day of year and the twelve seasonal basis features for each event."""
    basis = {
        f"basis_{month.lower()}": value
        for month, value in seasonal_basis("day_of_year").items()
    }
    return history.select(
        "row_no", F.dayofyear("event_time").alias("day_of_year")
    ).withColumns(basis)


def _scale_time_features(
    history: DataFrame,
    as_of: date,
    scale_fn: Callable[[Column, Row], Column],
    zero_variance_value: float,
) -> DataFrame:
    """Collect summary statistics for the five time features in one single-row aggregation, then scale without a shuffle."""
    features = [
        value.cast("double").alias(name)
        for name, value in zip(SCALED_COLUMNS, time_features(as_of).values())
    ]
    features_df = drop_null_rows(history, "event_time").select("row_no", *features)
    aggregations = {
        "least": F.min,
        "greatest": F.max,
        "mean": F.avg,
        "deviation": F.stddev_samp,
    }
    feature_stats = features_df.agg(
        *[
            F.struct(
                *[
                    agg_fn(name).alias(stat_name)
                    for stat_name, agg_fn in aggregations.items()
                ]
            )
            for name in SCALED_COLUMNS
        ]
    ).first()
    return features_df.withColumns(
        {
            name: (
                F.lit(zero_variance_value)
                if stats.least == stats.greatest
                else scale_fn(F.col(name), stats)
            )
            for name, stats in zip(SCALED_COLUMNS, feature_stats)
        }
    )


def min_max_scale(history: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Scale the five time features to the range [0, 1]."""
    return _scale_time_features(
        history,
        as_of,
        lambda value, stats: (value - stats.least) / (stats.greatest - stats.least),
        0.5,
    )


def standardize(history: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Standardize the five time features to zero mean and unit sample standard deviation."""
    return _scale_time_features(
        history, as_of, lambda value, stats: (value - stats.mean) / stats.deviation, 0.0
    )
