"""Stateful streaming jobs that compare each message with earlier arrivals.

Spark's per-key state would send all of a hot key's messages through one task. These jobs instead process each
micro-batch as a static table and store their state in a small table versioned by batch number. The source must deliver
batches in arrival order; row order within a batch doesn't matter.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardwatch.features.gaps import SERIES_KEYS
from wardwatch.functions.times import hour_start, seconds_between
from wardwatch.ingest.feed import ARRIVAL_ORDER, decode_timestamped_events
from wardwatch.operators.counting import drop_null_rows
from wardwatch.operators.ordering import OrderedWindow
from wardwatch.session import cached
from wardwatch.sources.outputs import OutputTable
from wardwatch.streaming.runner import start_foreach_batch

DEDUP_WINDOW = timedelta(hours=1)


def _payload_digest() -> Column:
    return F.unhex(F.sha2("payload", 256)).alias("digest")


def _arrival_time() -> Column:
    """Return ``arrived_at``, replacing nulls with a minimum timestamp because session windows drop null times."""
    return F.coalesce("arrived_at", F.lit("0000-01-01").cast("timestamp_ntz"))


def _is_within_dedup_window(previous_arrival: Column) -> Column:
    return F.coalesce(
        _arrival_time() - previous_arrival <= F.lit(DEDUP_WINDOW), F.lit(False)
    )


def _deduplicate_within_hour(batch: DataFrame) -> DataFrame:
    """Return the batch's first message per payload and clock hour. ``is_last`` marks each payload's last hour.

    Only a payload's first message in a clock hour can be a non-duplicate, so messages are aggregated per hour before
    the shuffle. The hour is a session window because Spark partitions those by key alone, which avoids a second
    shuffle when comparing hours.
    """
    # Payloads share a common prefix, so sorting by their hash first is faster.
    group_keys = [F.hash("payload").alias("hash"), "payload"]
    hours = batch.groupBy(
        *group_keys,
        F.session_window(hour_start(_arrival_time()), "1 second").alias("hour"),
    ).agg(
        F.min(F.struct(*ARRIVAL_ORDER)).alias("first"),
        F.max("arrived_at").alias("last_arrival"),
    )
    payload_window = Window.partitionBy("hash", "payload").orderBy("hour")
    return hours.select("*", "first.*").select(
        *ARRIVAL_ORDER,
        "payload",
        _payload_digest(),
        "last_arrival",
        _is_within_dedup_window(F.lag("last_arrival").over(payload_window)).alias(
            "is_resend"
        ),
        F.lead("last_arrival").over(payload_window).isNull().alias("is_last"),
    )


@contextmanager
def _cache_hourly_records(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch's hourly records with a partition count based on its size, as AQE won't coalesce cached plans.

    With two shuffle partitions per input split, each task sorts less data after the shuffle than before it. The
    config change only affects the streaming query's cloned session.
    """
    conf = batch.sparkSession.conf
    num_splits = max(batch.rdd.getNumPartitions(), 1)
    max_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    conf.set("spark.sql.shuffle.partitions", min(2 * num_splits, max_partitions))
    with cached(_deduplicate_within_hour(batch)) as hours:
        conf.set("spark.sql.shuffle.partitions", max_partitions)
        yield hours.coalesce(num_splits)


def _drop_resent_messages(hours: DataFrame, previous_digests: DataFrame) -> DataFrame:
    """Drop messages whose payload was seen in the preceding hour, either in this batch or in ``previous_digests``."""
    deduplicated = hours.filter(~F.col("is_resend"))
    if previous_digests.inputFiles():
        is_new = F.col("payload").isNotNull()
        digest_window = Window.partitionBy("digest").orderBy(
            hour_start(_arrival_time())
        )
        deduplicated = (
            deduplicated.unionByName(previous_digests, allowMissingColumns=True)
            .withColumn(
                "last_seen", F.max(F.when(~is_new, _arrival_time())).over(digest_window)
            )
            .filter(is_new & ~_is_within_dedup_window(F.col("last_seen")))
        )
    return deduplicated.select("message_id", "arrived_at", "payload")


def _find_last_expired_batch(
    seen: OutputTable, batch_number: int, watermark: str
) -> int:
    """Return the last batch before ``batch_number`` up to which all messages arrived before ``watermark``."""
    last_expired = seen.notes(batch_number - 1).get("expired", 0)
    while (
        last_expired < batch_number - 1
        and seen.notes(last_expired + 1)["newest"] < watermark
    ):
        last_expired += 1
    return last_expired


def _record_seen_digests(
    hours: DataFrame, seen: OutputTable, batch_number: int
) -> None:
    """Record each payload's latest arrival, observing the batch's time range in the same pass for commit metadata."""
    observation = Observation()
    watermark = F.min("arrived_at") - F.lit(DEDUP_WINDOW)
    latest_arrival = F.max("last_arrival")
    digests = (
        hours.drop("message_id", "payload")
        .observe(
            observation,
            watermark.cast("string").alias("horizon"),
            latest_arrival.cast("string").alias("newest"),
        )
        .filter("is_last")
        .select("digest", F.col("last_arrival").alias("arrived_at"))
    )

    def build_metadata() -> dict:
        metrics = observation.get
        return {
            "newest": metrics["newest"] or "",
            "expired": _find_last_expired_batch(
                seen, batch_number, metrics["horizon"] or ""
            ),
        }

    seen.append_then_note(digests, batch_number, build_metadata)


def start_deduplication(
    messages: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the feed, appending only messages whose exact payload wasn't seen in the preceding hour.

    Each batch records the SHA-256 digests of its own payloads, and reads only those of the last hour's batches.
    """
    spark = messages.sparkSession
    stream = drop_null_rows(messages, "payload")
    output = OutputTable(spark, path)
    seen = OutputTable(spark, f"{path}/_checkpoint/digests")
    output.create(messages.select("message_id", "arrived_at", "payload").schema)
    seen.create(stream.select(_payload_digest(), "arrived_at").schema)

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        with _cache_hourly_records(batch) as hours:
            _record_seen_digests(hours, seen, batch_number)
            previous_digests = seen.read_after(
                seen.notes(batch_number)["expired"], up_to=batch_number - 1
            )
            output.append(_drop_resent_messages(hours, previous_digests), batch_number)

    return start_foreach_batch(stream, process_batch, path, every)


def _compute_event_gaps(events: DataFrame) -> DataFrame:
    gap = seconds_between(F.col("previous.event_time"), F.col("event_time"))
    return (
        OrderedWindow(events, ["is_new", *ARRIVAL_ORDER], SERIES_KEYS)
        .with_previous("previous", "message_id", "event_time")
        .filter("is_new")
        .select(
            "message_id",
            *SERIES_KEYS,
            "event_time",
            F.col("previous.message_id").alias("previous_message_id"),
            F.zeroifnull(gap).alias("gap_seconds"),
        )
    )


def _get_latest_events(events: DataFrame) -> DataFrame:
    latest_event = F.max(F.struct("is_new", *ARRIVAL_ORDER, "event_time"))
    return (
        events.groupBy(*SERIES_KEYS)
        .agg(latest_event.alias("last"))
        .select(*SERIES_KEYS, "last.*")
    )


def start_time_since_previous(
    messages: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Append each event's time gap from the previous arrival of the same type and location to a feature table."""
    spark = messages.sparkSession
    events = decode_timestamped_events(messages, *SERIES_KEYS, strings_only=True)
    output = OutputTable(spark, path)
    state = OutputTable(spark, f"{path}/_checkpoint/memory")
    state.create(events.schema)
    output.create(
        _compute_event_gaps(
            state.read_commit(0).withColumn("is_new", F.lit(True))
        ).schema
    )

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        previous_events = state.read_commit(batch_number - 1).withColumn(
            "is_new", F.lit(False)
        )
        with cached(
            batch.withColumn("is_new", F.lit(True)).union(previous_events)
        ) as combined_events:
            output.append(_compute_event_gaps(combined_events), batch_number)
            state.snapshot(
                _get_latest_events(combined_events).select(*events.columns),
                batch_number,
            )

    return start_foreach_batch(events, process_batch, path, every)
