"""Score the live feed with saved models."""

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardwatch.ingest.feed import decode, decode_timestamped_events
from wardwatch.models.registry import ModelRegistry
from wardwatch.models.retraining import Retrainer
from wardwatch.models.risk import BOOSTED, RiskSettings
from wardwatch.models.scoring import score
from wardwatch.reports.trends import sliding_counts
from wardwatch.schema import CATEGORY_COLUMNS, EVENT_COLUMNS
from wardwatch.sources.outputs import OutputTable
from wardwatch.streaming.runner import replay_batch, start_foreach_batch

log = logging.getLogger(__name__)


def start_anomaly_scoring(
    messages: DataFrame,
    model_path: str,
    path: str,
    every: str | None = None,
    preview_rows: int = 10,
) -> StreamingQuery:
    """Append every message, even if malformed, with its anomaly prediction, and print the first rows of each batch."""
    spark = messages.sparkSession
    events = decode(messages).select("message_id", *EVENT_COLUMNS)
    scored = score(ModelRegistry(spark, model_path).require_latest(), events)
    predictions = scored.select(
        *events.columns, F.col("prediction").alias("is_anomaly")
    )
    output = OutputTable(spark, path)
    output.create(predictions.schema)

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        output.append(batch, batch_number)
        if preview_rows:
            output.read_commit(batch_number).show(preview_rows)

    return start_foreach_batch(predictions, process_batch, path, every)


def start_window_scoring(
    messages: DataFrame, model_path: str, path: str, every: str | None = None
) -> StreamingQuery:
    """Score each finalized sliding window for outbreaks, using the latest model available for its micro-batch.

    If no model is deployed, windows are written to the ``unscored`` subdirectory instead.
    """
    spark = messages.sparkSession
    registry = ModelRegistry(spark, model_path)
    predictions = OutputTable(spark, path)
    unscored = OutputTable(spark, f"{path}/unscored")
    counts = sliding_counts(
        decode_timestamped_events(messages, *CATEGORY_COLUMNS, strings_only=True)
    ).drop("window_end")
    predictions.create(
        counts.withColumns(
            dict.fromkeys(("is_anomaly", "model_version"), F.lit(0))
        ).schema
    )

    def process_batch(windows: DataFrame, batch_number: int) -> None:
        if predictions.has_batch(batch_number) or unscored.has_batch(batch_number):
            replay_batch(windows)
        elif deployed := registry.latest():
            scored = score(
                deployed.model, windows.withColumn("event_time", F.col("window_start"))
            )
            prediction_cols = [
                F.col("prediction").alias("is_anomaly"),
                F.lit(deployed.version).alias("model_version"),
            ]
            predictions.append(
                scored.select(*windows.columns, *prediction_cols), batch_number
            )
        else:
            log.warning(
                "No model is deployed in %s, so batch %d isn't scored.",
                model_path,
                batch_number,
            )
            unscored.append(windows, batch_number)

    return start_foreach_batch(counts, process_batch, path, every)


class RiskService:
    """Context manager that combines window scoring and hourly retraining in one service.

    Scoring runs in the background while the context is open. Scoring and retraining share only the model registry, so
    a promoted model is used from the next micro-batch and scoring never blocks on training.
    """

    def __init__(
        self,
        history: DataFrame,
        feed: DataFrame,
        outcomes: DataFrame,
        base_path: str,
        settings: RiskSettings = BOOSTED,
        every: str = "10 seconds",
    ):
        self._feed = feed
        self._outcomes = outcomes
        self._every = every
        self.retrainer = Retrainer(history, base_path, settings)
        self.predictions = OutputTable(history.sparkSession, f"{base_path}/predictions")

    def __enter__(self) -> "RiskService":
        self.retrainer.deploy_first_model()
        model_path = self.retrainer.registry.path
        self._scoring = start_window_scoring(
            self._feed, model_path, self.predictions.path, self._every
        )
        return self

    def __exit__(self, *_) -> None:
        self._scoring.stop()

    def retrain(self, until: datetime | None = None) -> None:
        """Collect new outcomes and retrain for all hours they cover, or only those ending by ``until`` (UTC)."""
        self.retrainer.collect_outcomes(self._outcomes)
        self.retrainer.retrain(until)

    def catch_up(self) -> None:
        """Block until the scoring query has processed all available feed messages."""
        self._scoring.processAllAvailable()

    def serve(
        self,
        seconds: float | None = None,
        poll_interval: timedelta = timedelta(minutes=5),
    ) -> None:
        """Retrain after each completed hour, for the given duration or until scoring fails.

        Retraining failures are logged and retried later, while the deployed model continues scoring.
        """
        deadline = (
            datetime.now(UTC) + timedelta(seconds=seconds)
            if seconds
            else datetime.max.replace(tzinfo=UTC)
        )
        while (now := datetime.now(UTC)) < deadline:
            try:
                self.retrain(until=now.replace(tzinfo=None))
            except Exception:
                log.exception("Retraining failed; the live model stays.")
            wait_seconds = min(
                poll_interval, deadline - datetime.now(UTC)
            ).total_seconds()
            if wait_seconds > 0 and self._scoring.awaitTermination(
                max(wait_seconds, 0.01)
            ):
                return
