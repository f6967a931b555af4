"""Merge the outcome stream into a working copy of the labelled history.

Even a small batch of verdicts can touch any date, so rewriting the history on every micro-batch would have a cost
proportional to the history's size. Each batch therefore only appends its verdicts. They are merged on read, and
compacted into the affected dates every ``COMPACTION_INTERVAL`` batches. Each row stores the verdict that set its
label, which makes the merge idempotent and independent of message order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardwatch.evaluation.outcomes import ordered_outcome_label
from wardwatch.functions.times import month_start
from wardwatch.ingest.feed import decode_outcomes
from wardwatch.operators.lookup import full_join_lookup
from wardwatch.schema import EVENT_COLUMNS
from wardwatch.session import cached, materialize
from wardwatch.sources.outputs import OutputTable
from wardwatch.streaming.runner import start_foreach_batch

COMPACTION_INTERVAL = 500

_DATE_COLUMNS = ("event_date", "event_month")


def _with_date_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "event_date": F.to_date("event_time"),
            "event_month": month_start(F.col("event_time")),
        }
    )


def _upsert(history: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Label each row with the later of its stored and incoming verdicts, and insert rows for unmatched events."""
    return (
        full_join_lookup(
            history.drop(*_DATE_COLUMNS), verdicts, EVENT_COLUMNS, "row_no"
        )
        .withColumn("verdict", F.greatest("verdict", "incoming"))
        .withColumn("is_anomaly", F.coalesce("verdict.is_anomaly", "is_anomaly"))
        .drop("incoming")
    )


class WorkingHistory:
    """A working copy of the history, stored with its verdict and quarantine tables under one base path."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._folder = base_path
        self._copy = OutputTable(
            spark, f"{base_path}/history", partition_by=["event_month"]
        )
        self._verdicts = OutputTable(spark, f"{base_path}/verdicts")
        self.quarantine = OutputTable(spark, f"{base_path}/quarantine")

    def start_merging(
        self, history: DataFrame, messages: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Snapshot the history once, then ingest verdicts as they arrive and quarantine all other messages."""
        outcomes = decode_outcomes(messages).withColumn(
            "verdict", ordered_outcome_label()
        )
        null_verdict = F.lit(None).cast(outcomes.schema["verdict"].dataType)
        self._copy.snapshot(
            _with_date_columns(history).withColumn("verdict", null_verdict), 0
        )
        self._verdicts.create(outcomes.select(*EVENT_COLUMNS, "verdict").schema)
        self.quarantine.create(messages.schema)

        def process_batch(batch: DataFrame, batch_number: int) -> None:
            with cached(batch):
                self.quarantine.append(
                    batch.filter(~F.col("is_verdict")).select(*messages.columns),
                    batch_number,
                )
                self._verdicts.append(
                    batch.filter("is_verdict").select(*EVENT_COLUMNS, "verdict"),
                    batch_number,
                )
            if batch_number % COMPACTION_INTERVAL == 0:
                self.fold()

        return start_foreach_batch(outcomes, process_batch, self._folder, every)

    def fold(self) -> None:
        """Compact pending verdicts into the affected dates, committing under the latest verdict batch number."""
        batch_number = self._verdicts.last_number()
        if batch_number > self._copy.last_number():
            verdicts = self._waiting_verdicts()
            dates = [
                day
                for (day,) in verdicts.select(F.to_date("event_time"))
                .distinct()
                .collect()
            ]
            months = {day.replace(day=1) for day in dates}
            affected = self._copy.read().filter(
                F.col("event_month").isin(months) & F.col("event_date").isin(dates)
            )
            self._copy.replace_dates(
                _with_date_columns(_upsert(affected, verdicts)), dates, batch_number
            )

    def read(self) -> DataFrame:
        """Return the labelled history with all received verdicts applied and a ``label_source`` column."""
        verdicts = self._waiting_verdicts()
        label_source = F.when(F.col("row_no").isNull(), "added").when(
            F.col("verdict").isNull(), "history"
        )
        return _upsert(self._copy.read(), verdicts).select(
            "row_no",
            *EVENT_COLUMNS,
            "is_anomaly",
            label_source.otherwise("reviewed").alias("label_source"),
        )

    def _waiting_verdicts(self) -> DataFrame:
        """Return the latest uncompacted verdict for each event."""
        pending = self._verdicts.read_after(self._copy.last_number())
        return materialize(
            pending.groupBy(*EVENT_COLUMNS).agg(F.max("verdict").alias("incoming"))
        )
