"""Scoring and holdout evaluation for fitted classifiers."""

import logging
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.evaluation.metrics import predict_label
from wardwatch.evaluation.roc import roc_and_accuracy
from wardwatch.ingest.store import typed_events
from wardwatch.models.registry import ModelRegistry
from wardwatch.operators.counting import all_not_null, row_weight
from wardwatch.operators.lookup import left_join_lookup
from wardwatch.schema import CATEGORY_COLUMNS
from wardwatch.session import materialize
from wardwatch.sources.outputs import OutputTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Trained:
    """The result of a training job: the model, its input rows with their ``split_name``, and its metrics.

    For low-cardinality features, ``combinations`` holds every feature combination that occurs in the rows.
    """

    model: PipelineModel
    rows: DataFrame
    report: dict
    combinations: DataFrame | None = None

    def save(self, model_path: str, load_back: bool = False) -> "Trained":
        """Deploy the model as the latest version in ``model_path``, with the report as its metadata.

        With ``load_back``, the result holds the reloaded model, which verifies that the saved copy loads.
        """
        registry = ModelRegistry(self.rows.sparkSession, model_path)
        registry.deploy(self.model, **self.report)
        log.info("Saved a model to %s: %s", model_path, self.report)
        return replace(self, model=registry.require_latest()) if load_back else self

    def scores(self) -> DataFrame:
        """Return each row's split, label, score and prediction. Each discrete feature combination is scored once."""
        if self.combinations is not None:
            score_lookup = materialize(score(self.model, self.combinations.distinct()))
            scored = left_join_lookup(
                self.rows, score_lookup, self.combinations.columns, "row_no"
            )
        else:
            scored = score(self.model, self.rows)
        return scored.select(
            "row_no", "split_name", "is_anomaly", "score", "prediction"
        )


def score(model: PipelineModel, events: DataFrame) -> DataFrame:
    """Add the anomaly probability ``score`` and the 0/1 ``prediction`` to a table or stream, without a shuffle."""
    scored = model.transform(events).select(
        *events.columns, vector_to_array("probability")[1].alias("score")
    )
    return scored.withColumn("prediction", predict_label(F.col("score")))


def evaluate_model(
    model: PipelineModel, test_df: DataFrame, weight_col: str | None = None
) -> dict:
    """Compute a model's exact ``roc_auc`` and its ``accuracy`` on labelled rows."""
    counts = materialize(
        score(model, test_df)
        .groupBy("is_anomaly", "score")
        .agg(F.sum(row_weight(weight_col)).alias("weight"))
    )
    return (
        roc_and_accuracy(counts, weight="weight")
        .select("roc_auc", "accuracy")
        .first()
        .asDict()
    )


def deploy_and_compare(
    registry: ModelRegistry, model: PipelineModel, events: DataFrame
) -> DataFrame:
    """Deploy a model as the next version, then score events with both the in-memory model and the registry's latest."""
    previous = registry.latest()
    registry.deploy(model, previous.version + 1 if previous else 1)
    current = registry.latest()
    trained_scores = (
        score(model, events)
        .withColumnRenamed("score", "trained_score")
        .drop("prediction")
    )
    return score(current.model, trained_scores).select(
        F.lit(current.version).alias("model_version"),
        "row_no",
        "is_anomaly",
        "trained_score",
        F.col("score").alias("loaded_score"),
    )


def score_stored_events(
    stored_events: DataFrame, model_path: str, output_path: str
) -> DataFrame:
    """Score the event store with the latest model and write the result. Incomplete events are kept with null scores."""
    spark = stored_events.sparkSession
    events = typed_events(stored_events).withColumn(
        "scorable", all_not_null("event_time", *CATEGORY_COLUMNS)
    )
    scored = score(ModelRegistry(spark, model_path).require_latest(), events)
    masked_cols = {
        name: F.when(F.col("scorable"), F.col(name)) for name in ("score", "prediction")
    }
    output = OutputTable(spark, output_path)
    output.replace(scored.withColumns(masked_cols))
    return output.read()
