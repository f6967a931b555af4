"""The daily workflow: ingest, load, check quality, analyse, backfill, report."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions import payloads
from wardwatch.ingest.store import typed_events
from wardwatch.models.registry import ModelRegistry
from wardwatch.models.risk import BOOSTED, RiskSettings, fit_risk_model
from wardwatch.models.scoring import score
from wardwatch.reports.trends import event_date
from wardwatch.schema import EVENT_COLUMNS, SEVERITIES
from wardwatch.sources.outputs import OutputTable
from wardwatch.streaming.routing import start_router
from wardwatch.streaming.runner import await_and_stop

log = logging.getLogger(__name__)


def _rejection_reason() -> Column:
    """Return the reason a loaded event fails validation, or null if it is valid."""

    def is_not_true(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    return (
        F.when(is_not_true(F.col("event_type") != ""), "no_event_type")
        .when(
            is_not_true(F.col("location_is_text") & (F.col("event_location") != "")),
            "no_location",
        )
        .when(is_not_true(F.col("severity").isin(*SEVERITIES)), "unknown_severity")
        .when(F.col("event_time").isNull(), "unreadable_time")
    )


class DailyRun:
    """The daily workflow and its output tables, stored under one base path.

    Ingestion assigns an ID to each batch of new messages, and every stage commits its output under that ID. Stages
    that have already committed a batch are skipped, so a failed run resumes at the stage where it stopped.
    """

    def __init__(
        self, history: DataFrame, base_path: str, settings: RiskSettings = BOOSTED
    ):
        spark = history.sparkSession
        self._history = history
        self._folder = base_path
        self._settings = settings
        self.registry = ModelRegistry(spark, f"{base_path}/models")
        self.topics = OutputTable(spark, f"{base_path}/topics", partition_by=["topic"])
        self.stored = OutputTable(spark, f"{base_path}/stored")
        self.loaded = OutputTable(spark, f"{base_path}/loaded")
        self.quarantine = OutputTable(spark, f"{base_path}/quarantine")
        self.analysed = OutputTable(spark, f"{base_path}/analysed")
        self.report = OutputTable(spark, f"{base_path}/report")
        self.summary = OutputTable(spark, f"{base_path}/summary")

    def run(self, feed: DataFrame) -> None:
        """Process new feed messages through all stages, completing any unfinished earlier batches first."""
        location_is_text = payloads.is_string("Location").alias("location_is_text")
        await_and_stop(
            start_router(
                feed, self.topics, self.stored, self._folder, extras=[location_is_text]
            )
        )
        stages = {
            self.loaded: self.load,
            self.quarantine: self.check_quality,
            self.analysed: self.analyse,
            self.report: self.backfill_report,
            self.summary: self.summarise,
        }
        for batch_id in range(
            self.summary.last_number() + 1, self.stored.last_number() + 1
        ):
            for output, stage in stages.items():
                if not output.commits(batch_id):
                    log.info("Batch %d: writing %s", batch_id, output.path)
                    stage(batch_id)

    def load(self, batch_id: int) -> None:
        """Convert the batch's stored events to typed columns."""
        self.loaded.append(typed_events(self.stored.read_commit(batch_id)), batch_id)

    def check_quality(self, batch_id: int) -> None:
        """Quarantine invalid events, recording the rejection reason in ``problem``."""
        checked = self.loaded.read_commit(batch_id).withColumn(
            "problem", _rejection_reason()
        )
        self.quarantine.append(checked.filter(F.col("problem").isNotNull()), batch_id)

    def analyse(self, batch_id: int) -> None:
        """Score valid events with the deployed risk model, training and deploying one first if none exists."""
        if not self.registry.last_number():
            self.registry.deploy(fit_risk_model(self._history, self._settings))
        valid_df = (
            self.loaded.read_commit(batch_id)
            .filter(_rejection_reason().isNull())
            .select("row_id", *EVENT_COLUMNS)
        )
        self.analysed.append(score(self.registry.require_latest(), valid_df), batch_id)

    def backfill_report(self, batch_id: int) -> None:
        """Merge the batch's counts into the report by event date, including late data. Other dates are unchanged."""
        updates = self.analysed.read_commit(batch_id).select(
            event_date(),
            "event_location",
            F.lit(1).alias("event_count"),
            F.col("prediction").alias("flagged_count"),
        )
        dates = [day for (day,) in updates.select("event_date").distinct().collect()]
        if self.report.commits():
            updates = updates.union(
                self.report.read().filter(F.col("event_date").isin(dates))
            )
        totals = [F.sum(name).alias(name) for name in ("event_count", "flagged_count")]
        self.report.replace_dates(
            updates.groupBy("event_date", "event_location").agg(*totals),
            dates,
            batch_id,
        )

    def summarise(self, batch_id: int) -> None:
        """Record how many rows each stage wrote for the batch."""
        stages = ("topics", "stored", "loaded", "quarantine", "analysed", "report")
        row_counts = [
            getattr(self, stage)
            .read_commit(batch_id)
            .agg(F.lit(stage).alias("stage"), F.count("*").alias("row_count"))
            for stage in stages
        ]
        self.summary.append(
            reduce(DataFrame.union, row_counts).select(
                F.lit(batch_id).alias("batch_no"), "*"
            ),
            batch_id,
        )
