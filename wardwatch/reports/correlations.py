"""Pearson correlations, computed as weighted sums over event counts pre-aggregated by value combination."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.scales import MONTHS, seasonal_basis, severity_level
from wardwatch.operators.categories import index_by_first_appearance, with_codes
from wardwatch.operators.counting import rank_rows, drop_null_rows
from wardwatch.schema import CATEGORY_COLUMNS, SEVERITIES
from wardwatch.session import materialize


def _pearson(
    n: Column, x: Column, y: Column, xx: Column, yy: Column, xy: Column
) -> Column:
    """Compute the correlation from the row count and the sums of two variables, their squares and their product."""
    return F.try_divide(n * xy - x * y, F.sqrt((n * xx - x * x) * (n * yy - y * y)))


def _varies(value: Column) -> Column:
    return F.min(value) < F.max(value)


def count_category_combinations(events: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return the ``event_count`` and minimum ``row_id`` per combination of type, location, severity and extra keys."""
    return events.groupBy(*CATEGORY_COLUMNS, *extra_keys).agg(
        F.count("*").alias("event_count"), F.min("row_id").alias("row_id")
    )


def compute_code_correlations(counts: DataFrame) -> DataFrame:
    """Compute the correlation matrix of type, location and severity, label-encoded in order of first appearance.

    Null and unknown severities are encoded as -1. ``counts`` is the output of :func:`count_category_combinations`.
    It is read twice, so materialize it first.
    """
    counts = counts.withColumn(
        "severity", F.when(F.col("severity").isin(*SEVERITIES), F.col("severity"))
    )
    code_lookup = index_by_first_appearance(counts, CATEGORY_COLUMNS, "row_id")
    encoded = with_codes(
        counts,
        code_lookup,
        {column: f"{column}_code" for column in CATEGORY_COLUMNS},
        "row_id",
    )
    weight = F.col("event_count").cast("double")

    def correlate_pair(x_col: str, y_col: str) -> Column:
        x, y = (
            F.coalesce(f"{column}_code", F.lit(-1)).cast("double")
            for column in (x_col, y_col)
        )
        sums = [F.sum(weight * term) for term in (F.lit(1), x, y, x * x, y * y, x * y)]
        correlation = F.when(_varies(x) & _varies(y), _pearson(*sums)).alias(
            "correlation"
        )
        return F.struct(
            F.lit(x_col).alias("variable_1"),
            F.lit(y_col).alias("variable_2"),
            correlation,
        )

    matrix = F.array(
        *[
            correlate_pair(x_col, y_col)
            for x_col in CATEGORY_COLUMNS
            for y_col in CATEGORY_COLUMNS
        ]
    )
    return encoded.agg(matrix.alias("matrix")).select(F.inline("matrix"))


def compute_label_correlations(history: DataFrame) -> DataFrame:
    """Rank severity, the seasonal features and one-hot type and location indicators by correlation with the label.

    An indicator's correlation is derived from its category's counts, which avoids building a wide one-hot table.
    """
    is_valid = F.col("is_anomaly").isin(0, 1) & F.col("severity").isin(*SEVERITIES)
    events = drop_null_rows(history, "event_time").filter(is_valid)
    keys = ["severity", "day_of_year", "event_type", "event_location"]
    counts = materialize(
        events.withColumn("day_of_year", F.dayofyear("event_time"))
        .groupingSets([keys[:2], ["event_type"], ["event_location"]], *keys)
        .agg(
            F.count("*").cast("double").alias("events"),
            F.sum("is_anomaly").cast("double").alias("anomalies"),
        )
    )
    weight = F.col("events")
    anomalies = F.col("anomalies")
    day_counts = drop_null_rows(counts, "day_of_year")
    n, y = (
        F.lit(total or 0.0)
        for total in day_counts.agg(F.sum(weight), F.sum(anomalies)).first()
    )

    def correlate_with_label(name: str) -> Column:
        x = F.col(name)
        correlation = _pearson(
            n, F.sum(weight * x), y, F.sum(weight * x * x), y, F.sum(anomalies * x)
        )
        return F.struct(
            F.lit(name).alias("feature_name"),
            F.when(_varies(x), correlation).alias("correlation"),
        )

    numeric_features = (
        day_counts.withColumns(seasonal_basis("day_of_year"))
        .select(
            "events", "anomalies", *MONTHS, severity_level(lowest=0).alias("Severity")
        )
        .agg(
            F.array(*map(correlate_with_label, ["Severity", *MONTHS])).alias("entries")
        )
        .select(F.inline("entries"))
    )
    name = F.coalesce(
        F.concat(F.lit("EventType_"), "event_type"),
        F.concat(F.lit("Location_"), "event_location"),
    )
    indicators = counts.select(
        name.alias("feature_name"),
        _pearson(n, weight, y, weight, y, anomalies).alias("correlation"),
    )
    features = numeric_features.union(drop_null_rows(indicators, "feature_name"))
    return rank_rows(
        features,
        "rank_no",
        F.col("correlation").isNull(),
        -F.col("correlation"),
        "feature_name",
    )
