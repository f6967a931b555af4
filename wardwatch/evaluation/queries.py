"""Model evaluation queries over the standard tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardwatch.evaluation import metrics, outcomes, promotion, silhouette, thresholds
from wardwatch.sources.tables import read_table

BY_VERSION = ["model_version"]


def _read_valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.get_valid_predictions(
        read_table(spark, data_dir, "past_model_scores")
    )


def model_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model version's confusion matrix, accuracy, precision, recall and F1."""
    return metrics.classification_report(
        _read_valid_predictions(spark, data_dir), BY_VERSION
    )


def model_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MSE and R squared for each model version."""
    return metrics.error_metrics(_read_valid_predictions(spark, data_dir), BY_VERSION)


def replay_promotion_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which model versions would have been promoted to production."""
    return promotion.replay_promotions(_read_valid_predictions(spark, data_dir))


def percentile_threshold_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cases scoring above their model version's exact 95th percentile."""
    return thresholds.filter_above_percentile(
        read_table(spark, data_dir, "past_model_scores")
    )


def approx_score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model version's score quartiles and alarm threshold."""
    return thresholds.estimate_percentiles(
        read_table(spark, data_dir, "past_model_scores")
    )


def label_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the two labels in the clustering job's feature space."""
    return silhouette.compute_label_silhouette_scores(
        read_table(spark, data_dir, "labelled_events")
    )


def check_flags_against_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare saved anomaly predictions with actual outcomes for each location."""
    return outcomes.evaluate_flags_against_outcomes(
        read_table(spark, data_dir, "past_anomaly_flags"),
        read_table(spark, data_dir, "outcome_messages"),
    )
