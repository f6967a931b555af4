"""Alarm thresholds derived from each model version's score distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.evaluation.metrics import filter_finite_scores
from wardwatch.operators.lookup import left_join_lookup
from wardwatch.operators.quantiles import SKETCH_ACCURACY, exact_quantile
from wardwatch.session import materialize

ALARM_QUANTILE = 0.95


def filter_above_percentile(
    scores: DataFrame, quantile: float = ALARM_QUANTILE
) -> DataFrame:
    """Keep cases scoring strictly above their model version's exact quantile, which is added as ``threshold``."""
    valid_scores = filter_finite_scores(scores).select(
        "model_version", "case_id", "score"
    )
    quantiles = exact_quantile(
        valid_scores, "model_version", "score", quantile, "case_id"
    )
    thresholds = materialize(quantiles.withColumnRenamed("quantile", "threshold"))
    return left_join_lookup(
        valid_scores, thresholds, ["model_version"], "case_id"
    ).filter(F.col("score") > F.col("threshold"))


def estimate_percentiles(
    scores: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles per model version in one pass. Each is an observed score with at most 0.01% rank error."""
    approx_percentiles = F.percentile_approx(
        "score", [percentile / 100 for percentile in percentiles], SKETCH_ACCURACY
    )
    return (
        filter_finite_scores(scores)
        .groupBy("model_version")
        .agg(
            F.count("*").alias("score_count"),
            F.map_from_arrays(F.lit(list(percentiles)), approx_percentiles).alias(
                "found"
            ),
        )
        .select("*", F.explode("found").alias("percentile_no", "threshold"))
        .select("model_version", "percentile_no", "score_count", "threshold")
    )
