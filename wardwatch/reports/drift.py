"""Data drift between the live feed and the history used to train the models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions import payloads
from wardwatch.operators.categories import value_counts
from wardwatch.operators.counting import unpivot_columns
from wardwatch.schema import CATEGORY_COLUMNS, EVENT_KEYS
from wardwatch.session import materialize


def _with_shares(
    counts: DataFrame, count_col: str, output_col: str, *keys: str
) -> DataFrame:
    totals = counts.groupBy(*keys).agg(F.sum(count_col).alias("total"))
    return (
        counts.join(totals, list(keys))
        .withColumn(output_col, F.col(count_col) / F.col("total"))
        .drop("total")
    )


def compute_category_drift(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Count unseen values and compute the ``distance`` from the history, per arrival date and category column.

    The metric is total variation distance: half the sum of absolute differences between daily and historical shares.
    Both distributions sum to 1, so this equals the sum of the positive differences, and only values seen that day need
    to be looked up. Feed values that are not JSON strings are ignored.
    """
    keys = {column: EVENT_KEYS[column] for column in CATEGORY_COLUMNS}
    string_cols = [
        F.when(payloads.is_string(key), payloads.text(key)).alias(column)
        for column, key in keys.items()
    ]
    feed = payloads.with_payload_fields(messages, keys.values()).select(
        F.to_date("arrived_at").alias("arrival_date"), *string_cols
    )
    daily = unpivot_columns(feed, CATEGORY_COLUMNS, ["arrival_date"]).groupBy(
        "arrival_date", "column_name", "value"
    )
    daily = _with_shares(
        materialize(daily.count()), "count", "share", "arrival_date", "column_name"
    )
    baseline_counts = materialize(value_counts(history, CATEGORY_COLUMNS))
    baseline_shares = _with_shares(
        baseline_counts, "event_count", "usual_share", "column_name"
    )
    has_history = baseline_counts.select(
        "column_name", F.lit(True).alias("has_history")
    ).distinct()
    is_unseen = F.col("usual_share").isNull()
    positive_diff = F.greatest(F.col("share") - F.zeroifnull("usual_share"), F.lit(0.0))
    return (
        daily.join(baseline_shares, ["column_name", "value"], "left")
        .groupBy("arrival_date", "column_name")
        .agg(
            F.sum("count").alias("message_count"),
            F.zeroifnull(F.sum(F.when(is_unseen, F.col("count")))).alias(
                "unseen_messages"
            ),
            F.count_if(is_unseen).alias("unseen_values"),
            F.least(F.sum(positive_diff), F.lit(1.0)).alias("distance"),
        )
        .join(has_history, "column_name", "left")
        .withColumn("distance", F.when(F.col("has_history"), F.col("distance")))
        .select(
            "arrival_date",
            "column_name",
            "message_count",
            "unseen_messages",
            "unseen_values",
            "distance",
        )
    )
