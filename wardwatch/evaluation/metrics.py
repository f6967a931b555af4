"""Confusion matrix and error metrics for rows with a ``score`` and an ``is_anomaly`` label."""

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.operators.counting import row_weight

DECISION_THRESHOLD = 0.5

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {
    "true_pos": (1, 1),
    "false_pos": (0, 1),
    "false_neg": (1, 0),
    "true_neg": (0, 0),
}


def predict_label(score: Column) -> Column:
    """Return 1 if the score exceeds the decision threshold, otherwise 0."""
    return (score > DECISION_THRESHOLD).cast("int")


def filter_finite_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a finite score. Spark orders NaN above infinity, so NaN scores are dropped too."""
    return scores.filter((F.col("score") > -inf) & (F.col("score") < inf))


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep rows whose label is 0 or 1."""
    return df.filter(F.col("is_anomaly").isin(0, 1))


def get_valid_predictions(scores: DataFrame) -> DataFrame:
    """Keep rows with a finite score and a valid label, and add a ``prediction`` column."""
    return filter_labelled(filter_finite_scores(scores)).withColumn(
        "prediction", predict_label(F.col("score"))
    )


def classification_report(
    predictions: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute confusion matrix counts and derived metrics. A metric is null if its denominator is zero."""

    def count_cell(label: int, prediction: int) -> Column:
        matches = (F.col("is_anomaly") == label) & (F.col("prediction") == prediction)
        return F.zeroifnull(F.sum(F.when(matches, row_weight(weight))))

    true_pos, false_pos, false_neg, true_neg = map(F.col, CONFUSION_CELLS)
    anomaly_count = true_pos + false_neg
    counts = predictions.groupBy(*by).agg(
        *[count_cell(*cell).alias(name) for name, cell in CONFUSION_CELLS.items()]
    )
    return counts.withColumns(
        {
            "anomaly_count": anomaly_count,
            "accuracy": F.try_divide(
                true_pos + true_neg, anomaly_count + false_pos + true_neg
            ),
            "precision_rate": F.try_divide(true_pos, true_pos + false_pos),
            "recall_rate": F.try_divide(true_pos, anomaly_count),
            "missed_rate": F.try_divide(false_neg, anomaly_count),
            "f1": F.try_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg),
        }
    )


def error_metrics(
    predictions: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute MAE, MSE and R squared separately for the predicted labels and the raw scores."""
    label = F.col("is_anomaly")
    sample_weight = row_weight(weight)

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * sample_weight) / F.sum(sample_weight)

    def build_metrics(basis: str) -> Column:
        error = F.col(basis) - label
        return F.struct(
            F.lit(basis).alias("basis"),
            F.sum(sample_weight).alias("case_count"),
            weighted_mean(F.abs(error)).alias("mae"),
            weighted_mean(error * error).alias("mse"),
            (
                1
                - F.try_divide(
                    weighted_mean(error * error),
                    weighted_mean(label) * (1 - weighted_mean(label)),
                )
            ).alias("r_squared"),
        )

    metrics = predictions.groupBy(*by).agg(
        F.array(build_metrics("prediction"), build_metrics("score")).alias("errors")
    )
    return metrics.select(*by, F.inline("errors"))
