"""Model jobs that run on the standard tables in a data directory. Models are saved to the shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.features.splits import select_split, with_split
from wardwatch.models import (
    classifiers,
    clustering,
    diagnostics,
    forecast,
    network,
    reconstruction,
)
from wardwatch.models.registry import ModelRegistry
from wardwatch.models.retraining import Retrainer
from wardwatch.models.scoring import deploy_and_compare, score_stored_events
from wardwatch.session import from_records, run_concurrently, new_scratch_path
from wardwatch.sources.messages import stream_table
from wardwatch.sources.tables import read_table


def train_anomaly_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the anomaly random forest, then score the history with the reloaded model."""
    trained = classifiers.train_anomaly_forest(
        read_table(spark, data_dir, "labelled_events")
    )
    reloaded = trained.save(new_scratch_path(spark, "anomaly-model"), load_back=True)
    return reloaded.scores().withColumn(
        "test_accuracy", F.lit(reloaded.report["accuracy"]).cast("double")
    )


def compare_risk_model_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold scores from a random forest and gradient-boosted trees, using the same three folds."""
    return diagnostics.compare_model_kinds(
        read_table(spark, data_dir, "labelled_events")
    ).scores


def train_risk_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save a small multilayer perceptron, then score the history."""
    trained = classifiers.train_perceptron(
        read_table(spark, data_dir, "labelled_events")
    )
    return trained.save(new_scratch_path(spark, "perceptron")).scores()


def train_seasonal_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save gradient-boosted trees on seasonal features, then score the history."""
    trained = classifiers.train_seasonal_trees(
        read_table(spark, data_dir, "labelled_events")
    )
    return trained.save(new_scratch_path(spark, "seasonal-model")).scores()


def train_network_keep_best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a neural network classifier for ten epochs and return the test metrics for each epoch."""
    history = read_table(spark, data_dir, "labelled_events")
    report = network.train_network(history, new_scratch_path(spark, "network")).report
    epoch_metrics = [
        row
        | {
            "used_rows": report["used_rows"],
            "is_best": row["epoch_no"] == report["best_epoch"],
        }
        for row in report["epochs"]
    ]
    confusion_schema = (
        "true_pos bigint, false_pos bigint, false_neg bigint, true_neg bigint"
    )
    return from_records(
        spark,
        epoch_metrics,
        f"epoch_no int, used_rows bigint, {confusion_schema}, f1 double, is_best boolean",
    )


def reconstruction_error_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the events with the highest reconstruction error, using an unsupervised model."""
    history = read_table(spark, data_dir, "labelled_events")
    model_path = new_scratch_path(spark, "compression")
    reconstruction.train_reconstruction_model(history, model_path)
    flagged_df = reconstruction.flag_unusual_events(with_split(history), model_path)
    return flagged_df.select(
        "row_no", "split_name", "rebuild_error", "threshold", "prediction"
    )


def cluster_events_two_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster events with k-means (k=2) and evaluate the result by silhouette score."""
    return clustering.cluster_events(
        read_table(spark, data_dir, "labelled_events"),
        new_scratch_path(spark, "clusters"),
    )


def forecast_location_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly risk per location from earlier history and return it alongside the actuals."""
    return forecast.forecast_risk(read_table(spark, data_dir, "labelled_events"))


def retrain_and_promote_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the risk model for each hour of outcomes, promote it if it improves, and return the decisions."""
    retrainer = Retrainer(
        read_table(spark, data_dir, "labelled_events"),
        new_scratch_path(spark, "retraining"),
    )
    retrainer.collect_outcomes(stream_table(spark, data_dir, "outcome_messages"))
    retrainer.retrain()
    return retrainer.decisions()
