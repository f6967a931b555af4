"""Evaluate saved predictions against ground-truth outcomes that arrived later."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.evaluation.metrics import CONFUSION_CELLS
from wardwatch.ingest.feed import ARRIVAL_ORDER, decode_outcomes
from wardwatch.operators.counting import drop_null_rows
from wardwatch.reports.outbreaks import is_flagged
from wardwatch.schema import EVENT_COLUMNS


def ordered_outcome_label() -> Column:
    """Return a struct of a decoded outcome's arrival order and label, so that ``max`` selects the latest label."""
    return F.struct(*ARRIVAL_ORDER, "is_anomaly")


def evaluate_flags_against_outcomes(
    flags: DataFrame, outcome_messages: DataFrame
) -> DataFrame:
    """Compute each location's confusion matrix from the latest outcome per event, and count unreviewed predictions.

    Uses a union and one aggregation instead of a join, so duplicate events are combined before the shuffle.
    """
    labels = (
        decode_outcomes(outcome_messages)
        .filter("is_verdict")
        .select(*EVENT_COLUMNS, ordered_outcome_label().alias("verdict"))
    )
    predictions = drop_null_rows(flags, "event_location").select(
        *EVENT_COLUMNS, is_flagged(flags).alias("flagged")
    )
    events = (
        predictions.unionByName(labels, allowMissingColumns=True)
        .groupBy(*EVENT_COLUMNS)
        .agg(
            F.count_if(~F.col("flagged")).alias("predicted_0"),
            F.count_if("flagged").alias("predicted_1"),
            F.max("verdict")["is_anomaly"].alias("label"),
        )
    )
    prediction_count = F.col("predicted_0") + F.col("predicted_1")

    def sum_for_label(row_count: Column, label: int | None) -> Column:
        return F.sum(F.when(F.col("label").eqNullSafe(label), row_count).otherwise(0))

    cell_counts = [
        sum_for_label(F.col(f"predicted_{prediction}"), label).alias(name)
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return (
        events.filter(prediction_count > 0)
        .groupBy("event_location")
        .agg(*cell_counts, sum_for_label(prediction_count, None).alias("unreviewed"))
    )
