"""Hourly retraining of the risk model on outcomes, with promotion only on improvement."""

import logging
from datetime import datetime, timedelta
from itertools import batched
from threading import Semaphore

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.evaluation.promotion import outperforms
from wardwatch.features.splits import SEED, select_split, with_split
from wardwatch.functions import draws
from wardwatch.functions.times import hour_start, time_literal
from wardwatch.ingest.feed import decode_outcomes
from wardwatch.models.registry import ModelRegistry
from wardwatch.models.risk import (
    BOOSTED,
    RISK_INPUTS,
    Prepared,
    RiskSettings,
    fit_risk_model,
    room_for_fits,
    usable_events,
)
from wardwatch.models.scoring import evaluate_model
from wardwatch.session import from_records, run_concurrently
from wardwatch.sources.outputs import CommitStore, OutputTable
from wardwatch.streaming.runner import start_foreach_batch, await_and_stop

log = logging.getLogger(__name__)

# A backlog of hours, e.g. after an outage, is trained in batches of at most this size. Promotions are decided in order.
MAX_CONCURRENT_FITS = 4

DECISION_SCHEMA = (
    "round_no int, hour_start timestamp_ntz, outcomes_used bigint, roc_auc double, accuracy double,"
    " promoted boolean, live_version int"
)


class Retrainer:
    """Manages the models, collected outcomes and promotion decisions of one retraining job under ``base_path``.

    Round 0 deploys a model trained on the history alone, or adopts one that a hyperparameter search saved in the
    ``models`` subdirectory. Each later round covers a clock hour in which outcomes arrived. All rounds are evaluated on
    the same 20% holdout of the history, which is read only for the first. A restarted job resumes after its last
    decision.
    """

    def __init__(
        self, history: DataFrame, base_path: str, settings: RiskSettings = BOOSTED
    ):
        self._spark = history.sparkSession
        self._history = with_split(usable_events(history))
        self._settings = settings
        self._adopted = {}
        self._saved = OutputTable(
            self._spark, f"{base_path}/history", partition_by=["split_name"]
        )
        self._outcomes = OutputTable(self._spark, f"{base_path}/outcomes")
        self._decisions = CommitStore(self._spark, f"{base_path}/decisions")
        self.registry = ModelRegistry(self._spark, f"{base_path}/models")

    def collect_outcomes(self, messages: DataFrame) -> None:
        """Ingest the messages that have arrived on the outcome stream since the last call."""
        outcomes = decode_outcomes(messages).select(
            hour_start(F.col("arrived_at")).alias("hour_start"),
            "is_usable",
            F.col("message_id").alias("row_no"),
            *RISK_INPUTS,
            "is_anomaly",
        )
        self._outcomes.create(outcomes.schema)
        await_and_stop(
            start_foreach_batch(outcomes, self._outcomes.append, self._outcomes.path)
        )

    def deploy_first_model(self) -> None:
        """Train and deploy the initial model (round 0), unless a model is already live."""
        if not self.registry.last_number():
            self._save_history()
            [(model, metadata)] = self._challengers([None])
            self._decide(model, {"round_no": 0, **metadata})

    def retrain(self, until: datetime | None = None) -> None:
        """Run the pending rounds for all collected hours, or only for those that end by ``until`` (UTC)."""
        self._save_history()
        self._record_last_promotion()
        for batch in batched(self._due(until), MAX_CONCURRENT_FITS):
            challengers = self._challengers([hour for _, hour in batch])
            for (round_no, _), (model, metadata) in zip(batch, challengers):
                self._decide(model, {"round_no": round_no, **metadata})

    def decisions(self) -> DataFrame:
        """Return the decision log: one row per round, with its metrics."""
        return from_records(
            self._spark,
            [self._decisions.notes(n) for n in self._decisions.commits()],
            DECISION_SCHEMA,
        )

    def _due(self, until: datetime | None) -> list[tuple[int, datetime | None]]:
        """Return the number and hour of each pending round."""
        last_round = self._decisions.last_number()
        pending = [] if self._decisions.commits(0) else [(0, None)]
        if not self._outcomes.commits():
            return pending
        hours = self._outcomes.read().select("hour_start").distinct()
        if last_round:
            hours = hours.filter(
                F.col("hour_start")
                > time_literal(self._decisions.notes(last_round)["hour_start"])
            )
        if until:
            hours = hours.filter(
                F.col("hour_start") <= time_literal(until - timedelta(hours=1))
            )
        return pending + list(
            enumerate(sorted(hour for (hour,) in hours.collect()), last_round + 1)
        )

    def _save_history(self) -> None:
        """Snapshot the history once, downsampling training rows to ``max_rows`` and counting identical test rows."""
        if not self._saved.exists():
            train_df = select_split(self._history, "train")
            fraction = (
                min(1.0, self._settings.max_rows / max(1, train_df.count()))
                if self._settings.max_rows
                else 1.0
            )
            test_df = (
                select_split(self._history, "test")
                .groupBy("split_name", *RISK_INPUTS, "is_anomaly")
                .count()
            )
            self._saved.replace(
                _sample_events(train_df, fraction).unionByName(
                    test_df, allowMissingColumns=True
                ),
                share=fraction,
            )

    def _challengers(
        self, hours: list[datetime | None]
    ) -> list[tuple[PipelineModel, dict]]:
        """Train and evaluate a challenger for each hour, using the live model's settings.

        Only tree fitting holds examples in memory, so only that step is throttled; preprocessing and evaluation aren't.
        """
        settings = self._settings.following(self._live_notes())
        inherited = {} if settings == self._settings else {"recipe": settings.recipe()}
        train_dfs, outcomes_used = zip(*map(self._train_events, hours))
        usable_dfs = map(usable_events, train_dfs)
        prepared = run_concurrently(
            self._spark, lambda df: Prepared(*settings.prepare(df, "rates")), usable_dfs
        )
        fit_semaphore = Semaphore(
            room_for_fits(max(prepared, key=Prepared.count).examples)
            if len(hours) > 1
            else 1
        )

        def train_challenger(i: int) -> tuple[PipelineModel, dict]:
            with fit_semaphore:
                model = fit_risk_model(prepared[i], settings)
            metadata = {
                "hour_start": hours[i] and hours[i].isoformat(),
                "outcomes_used": outcomes_used[i],
            }
            return model, metadata | inherited | self._measured(model)

        return run_concurrently(self._spark, train_challenger, range(len(hours)))

    def _train_events(self, hour: datetime | None) -> tuple[DataFrame, int]:
        """Return the training set and the number of usable outcomes as of ``hour``.

        Outcomes are sampled at the same rate as the history to preserve their relative weight.
        """
        train_df = select_split(self._saved.read(), "train").drop("split_name", "count")
        if not hour:
            return train_df, 0
        outcomes = self._outcomes.read().filter(
            F.col("is_usable") & (F.col("hour_start") <= time_literal(hour))
        )
        return (
            train_df.union(
                _sample_events(outcomes, self._saved.current_notes()["share"]).select(
                    *train_df.columns
                )
            ),
            outcomes.count(),
        )

    def _measured(self, model: PipelineModel) -> dict:
        return evaluate_model(model, select_split(self._saved.read(), "test"), "count")

    def _live_notes(self) -> dict:
        live_version = self.registry.last_number()
        return self.registry.notes(live_version) if live_version else {}

    def _live_decision(self) -> dict:
        """Return the live model's promotion decision. A model deployed by another job is evaluated as round 0."""
        if "round_no" in (live_metadata := self._live_notes()):
            return live_metadata
        deployment = self.registry.latest()
        if self._adopted.get("live_version") != deployment.version:
            metadata = {
                "round_no": 0,
                "hour_start": None,
                "outcomes_used": 0,
                "promoted": True,
            }
            self._adopted = (
                metadata
                | {"live_version": deployment.version}
                | self._measured(deployment.model)
            )
        return self._adopted

    def _decide(self, model: PipelineModel, metadata: dict) -> None:
        live_version = self.registry.last_number()
        has_auc = metadata["roc_auc"] is not None
        promoted = not live_version or (
            has_auc and outperforms(metadata, self._live_decision())
        )
        decision = metadata | {
            "promoted": promoted,
            "live_version": live_version + promoted,
        }
        if promoted:
            self.registry.deploy(model, **decision)
        self._record(decision)
        log.info("Retrained the risk model: %s", decision)

    def _record_last_promotion(self) -> None:
        """Recover the last promotion from the model's metadata, in case the job stopped before recording it."""
        if self.registry.last_number():
            self._record(self._live_decision())

    def _record(self, decision: dict) -> None:
        self._decisions.record(decision["round_no"], **decision)


def _sample_events(events: DataFrame, fraction: float) -> DataFrame:
    return events.filter(draws.uniform("row_no", SEED, "retraining") < fraction)
