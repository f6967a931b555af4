"""A neural network classifier trained epoch by epoch, keeping the checkpoint with the best F1.

Spark ML's built-in solver takes one step per epoch, far too few to converge in ten epochs. Instead, events are
hash-partitioned into a fixed number of shards, and identical events in a shard are aggregated into weighted rows. One
task per shard runs mini-batch Adam, and Spark averages the tasks' weights after each epoch (McDonald, Hall and Mann
2010, "Distributed Training Strategies for the Structured Perceptron"). The weights are loaded into a standard Spark ML
multilayer perceptron, so scoring and persistence stay in the JVM.
"""

import logging
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.evaluation.metrics import classification_report
from wardwatch.features.splits import SEED, select_split, with_split
from wardwatch.functions import draws
from wardwatch.functions.scales import severity_level_sql
from wardwatch.models.classifiers import filter_known_severity
from wardwatch.models.inputs import (
    fit_feature_pipeline,
    prepare_examples,
    aggregate_weighted_rows,
)
from wardwatch.models.registry import ModelRegistry
from wardwatch.models.scoring import Trained, score
from wardwatch.schema import CATEGORY_COLUMNS
from wardwatch.session import materialize

log = logging.getLogger(__name__)

HIDDEN_UNITS = 32
SHARDS = 8

# All weights are collected to the driver after each epoch, so wider networks are rejected.
MAX_INPUTS = 50_000


def _make_partition_trainer(
    initial_weights: np.ndarray,
    seed: int,
    hidden_units: int,
    batch_size: int = 8,
    learning_rate: float = 0.01,
) -> Callable:
    """Build a ``mapInArrow`` function that trains on one partition and yields its weights and event count."""

    def unpack_layers(flat_weights: np.ndarray) -> list[np.ndarray]:
        """Return views of both layers' weights and biases, in Spark ML's storage order."""
        w1, b1, w2, b2 = np.split(
            flat_weights, [-3 * hidden_units - 2, -2 * hidden_units - 2, -2]
        )
        return [w1.reshape(-1, hidden_units), b1, w2.reshape(hidden_units, 2), b2]

    def compute_gradient(
        flat_weights: np.ndarray,
        features: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> np.ndarray:
        w1, b1, w2, b2 = unpack_layers(flat_weights)
        activations = 0.5 + 0.5 * np.tanh(0.5 * (features @ w1 + b1))
        logits = activations @ w2 + b2
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        output_delta = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(2)[labels]
        ) * sample_weights[:, None]
        hidden_delta = (output_delta @ w2.T) * activations * (1 - activations)
        return np.concatenate(
            [
                (features.T @ hidden_delta).ravel(),
                hidden_delta.sum(0),
                (activations.T @ output_delta).ravel(),
                output_delta.sum(0),
            ]
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = initial_weights.copy()
        first_moment = np.zeros_like(initial_weights)
        second_moment = np.zeros_like(initial_weights)
        rng = np.random.default_rng(seed)
        step = 0
        num_events = 0
        for batch in batches:
            features = batch["inputs"].flatten().to_numpy().reshape(len(batch), -1)
            labels = batch["is_anomaly"].to_numpy()
            event_counts = batch["weight"].to_numpy()
            # Split high-weight rows across several steps so that they do not dominate any single update.
            repeats = np.ceil(np.sqrt(event_counts)).astype(int)
            row_indexes = rng.permutation(np.arange(len(batch)).repeat(repeats))
            sample_weights = (
                event_counts
                / repeats
                * len(row_indexes)
                / event_counts.sum()
                / batch_size
            )
            num_events = num_events + event_counts.sum()
            # Decay the learning rate linearly so that each task's weights stabilise before they are averaged.
            lr_schedule = np.linspace(
                learning_rate, 0, ceil(len(row_indexes) / batch_size), endpoint=False
            )
            for batch_indexes, step_size in zip(
                np.array_split(row_indexes, len(lr_schedule)), lr_schedule
            ):
                grad = compute_gradient(
                    weights,
                    features[batch_indexes],
                    labels[batch_indexes],
                    sample_weights[batch_indexes],
                )
                step += 1
                first_moment = 0.9 * first_moment + 0.1 * grad
                second_moment = 0.999 * second_moment + 0.001 * grad * grad
                weights -= (
                    step_size
                    * (first_moment / (1 - 0.9**step))
                    / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
                )
        weight_indexes = np.arange(weights.size)
        yield pa.record_batch(
            {
                "place": weight_indexes,
                "weight": weights,
                "seen": np.full_like(weight_indexes, num_events),
            }
        )

    return train_partition


def _initialize_weights(train_df: DataFrame, num_features: int) -> np.ndarray:
    """Return initial weights with the output bias at the anomaly log-odds and alternating output signs per hidden unit.

    The fixed signs give each hidden unit the same role in every shard, which is required for parameter averaging.
    """
    class_counts = dict(train_df.groupBy("is_anomaly").sum("weight").collect())
    hidden_weights = np.random.default_rng(SEED).normal(
        0, num_features**-0.5, (num_features + 1) * HIDDEN_UNITS
    )
    output_weights = np.resize([0.5, -0.5, -0.5, 0.5], 2 * HIDDEN_UNITS)
    return np.concatenate(
        [
            hidden_weights,
            output_weights,
            [0, np.log(class_counts.get(1, 1) / class_counts.get(0, 1))],
        ]
    )


def _train_averaged_epoch(
    examples: DataFrame, weights: np.ndarray, epoch: int
) -> np.ndarray:
    """Train for one epoch and return the average of the partitions' parameters, weighted by event count.

    Values are summed as decimals so that the result does not depend on task completion order.
    """
    averaged_df = (
        examples.mapInArrow(
            _make_partition_trainer(weights, SEED + epoch, HIDDEN_UNITS),
            "place bigint, weight double, seen bigint",
        )
        .groupBy("place")
        .agg(
            F.sum((F.col("weight") * F.col("seen")).cast("decimal(38, 12)")).cast(
                "double"
            )
            / F.sum("seen")
        )
    )
    return averaged_df.toArrow().sort_by("place").column(1).to_numpy()


def _to_perceptron_model(
    weights: np.ndarray, sample_df: DataFrame, num_features: int
) -> MultilayerPerceptronClassificationModel:
    """Load the weights unchanged into a Spark ML perceptron model by fitting with zero iterations."""
    return MultilayerPerceptronClassifier(
        labelCol="is_anomaly",
        layers=[num_features, HIDDEN_UNITS, 2],
        initialWeights=Vectors.dense(weights),
        maxIter=0,
    ).fit(sample_df)


def train_network(
    history: DataFrame, model_path: str, epochs: int = 10, num_shards: int = SHARDS
) -> Trained:
    """Train on 80% of the history, evaluate after each epoch, save whenever F1 improves, and return the best model.

    The report contains ``used_rows``, ``best_epoch`` and the per-epoch test metrics under ``epochs``.
    """
    registry = ModelRegistry(history.sparkSession, model_path)
    split_df = with_split(
        filter_known_severity(history).select("row_no", *CATEGORY_COLUMNS, "is_anomaly")
    )
    shard = draws.hash_bucket("row_no", num_shards, SEED, "shard").alias("shard")
    weighted_df = aggregate_weighted_rows(
        split_df, "split_name", *CATEGORY_COLUMNS, shard
    )
    train_df = select_split(weighted_df, "train")
    used_rows = weighted_df.agg(F.sum("weight")).first()[0]
    numeric_exprs = {"severity_level": severity_level_sql(lowest=0)}
    feature_pipeline = fit_feature_pipeline(
        train_df,
        numeric_exprs,
        ["event_type", "event_location"],
        scaling="standard",
        weight="weight",
    )
    if (num_features := feature_pipeline.stages[-1].mean.size) > MAX_INPUTS:
        raise ValueError(
            f"The categories have too many values for a network: {num_features} inputs."
        )
    sharded_df = materialize(
        train_df.repartitionById(num_shards, "shard").sortWithinPartitions(
            F.xxhash64(*weighted_df.columns)
        )
    )
    features_df = prepare_examples(sharded_df, feature_pipeline, "weight")
    examples = features_df.select(
        vector_to_array("features", "float32").alias("inputs"), "is_anomaly", "weight"
    )
    test_df = prepare_examples(
        select_split(weighted_df, "test"), feature_pipeline, "weight"
    )
    sample_df = materialize(features_df.limit(1))
    weights = _initialize_weights(train_df, num_features)

    epoch_metrics, best_metrics = [], None
    for epoch in range(1, epochs + 1):
        weights = _train_averaged_epoch(examples, weights, epoch)
        network = _to_perceptron_model(weights, sample_df, num_features)
        metrics = (
            classification_report(score(network, test_df), weight="weight")
            .fillna(0, ["f1"])
            .first()
            .asDict()
        )
        epoch_metrics.append({"epoch_no": epoch, **metrics})
        log.info("Finished a pass: %s", epoch_metrics[-1])
        if best_metrics is None or metrics["f1"] > best_metrics["f1"]:
            best_metrics = epoch_metrics[-1]
            registry.deploy(
                PipelineModel([*feature_pipeline.stages, network]), **best_metrics
            )
    report = {
        "used_rows": used_rows,
        "best_epoch": best_metrics["epoch_no"],
        "epochs": epoch_metrics,
    }
    return Trained(registry.require_latest(), split_df, report)
