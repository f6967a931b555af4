"""Decoding and auditing of JSON messages. The decoders accept both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions import payloads
from wardwatch.functions.routing import unroutable_reason
from wardwatch.functions.times import calendar_fields, seconds_between
from wardwatch.operators.ordering import OrderedWindow
from wardwatch.schema import EVENT_KEYS, LABEL_KEY
from wardwatch.session import materialize
from wardwatch.sources.outputs import OutputTable

ARRIVAL_ORDER = ("arrived_at", "message_id")
ALLOWED_LATENESS_SECONDS = 60


def decode(messages: DataFrame) -> DataFrame:
    """Decode every message into a typed event with calendar fields. Unparseable fields become null."""
    return (
        payloads.with_payload_fields(messages)
        .select(
            "message_id",
            payloads.is_object().alias("is_object"),
            *payloads.event_fields(),
        )
        .withColumns(calendar_fields(F.col("event_time")))
    )


def decode_timestamped_events(
    messages: DataFrame, *columns: str, strings_only: bool = False
) -> DataFrame:
    """Decode only ``event_time`` and the given event columns, dropping messages without a valid timestamp.

    With ``strings_only``, also drop messages in which any of the given columns is not a JSON string.
    """
    parsed = payloads.with_payload_fields(
        messages, [EVENT_KEYS[column] for column in ("event_time", *columns)]
    )
    for column in columns if strings_only else ():
        parsed = parsed.filter(payloads.is_string(EVENT_KEYS[column]))
    string_columns = [
        payloads.text(EVENT_KEYS[column]).alias(column) for column in columns
    ]
    events = parsed.select(
        *ARRIVAL_ORDER, payloads.event_time().alias("event_time"), *string_columns
    )
    return events.filter(F.col("event_time").isNotNull())


def decode_outcomes(messages: DataFrame) -> DataFrame:
    """Decode every outcome message into its event fields, its label and two validation flags.

    ``is_usable``: type, location, severity, timestamp and label are valid, so the row can be used for training.
    ``is_verdict``: the row is usable and its details are a string or null, so it can be matched to an event.
    """
    label = payloads.text(LABEL_KEY).try_cast("double")
    label = F.when(label.isin(0, 1) & ~payloads.is_string(LABEL_KEY), label.cast("int"))
    has_required_strings = (
        payloads.is_string("EventType")
        & payloads.is_string("Location")
        & payloads.is_string("Severity")
    )
    return (
        payloads.with_payload_fields(messages, [*EVENT_KEYS.values(), LABEL_KEY])
        .select(
            *messages.columns,
            *payloads.event_fields(),
            label.alias("is_anomaly"),
            has_required_strings.alias("is_usable"),
            (payloads.text("Details").isNull() | payloads.is_string("Details")).alias(
                "is_verdict"
            ),
        )
        .withColumn(
            "is_usable",
            F.col("is_usable")
            & F.col("event_time").isNotNull()
            & F.col("is_anomaly").isNotNull(),
        )
        .withColumn("is_verdict", F.col("is_verdict") & F.col("is_usable"))
    )


def find_dead_letters(messages: DataFrame) -> DataFrame:
    """Return messages that can't be routed or stored, with the first applicable reason and any missing keys."""
    reason = F.coalesce(
        unroutable_reason(), F.when(F.col("missing_keys") != "", "missing_key")
    )
    return (
        payloads.with_payload_fields(messages)
        .withColumn(
            "missing_keys", F.when(payloads.is_object(), payloads.missing_event_keys())
        )
        .select(
            "message_id",
            "arrived_at",
            reason.alias("reason"),
            "missing_keys",
            "payload",
        )
        .filter(F.col("reason").isNotNull())
    )


def quarantine_dead_letters(messages: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the quarantine table with the output of :func:`find_dead_letters` and return the table."""
    quarantine = OutputTable(messages.sparkSession, output_path)
    quarantine.replace(find_dead_letters(messages))
    return quarantine.read()


def profile_keys(messages: DataFrame) -> DataFrame:
    """Compute the message count and the first and last arrival times per top-level key and JSON type."""
    return (
        payloads.explode_key_types(messages)
        .groupBy("key_name", "json_kind")
        .agg(
            F.count("*").alias("message_count"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


def find_late_messages(
    messages: DataFrame, allowed_lateness_seconds: int = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Return messages whose event time lags the maximum among earlier arrivals by more than the allowed lateness."""
    return (
        OrderedWindow(materialize(decode_timestamped_events(messages)), ARRIVAL_ORDER)
        .with_max_before("newest_seen", F.col("event_time"))
        .withColumn(
            "seconds_behind", seconds_between(F.col("event_time"), F.col("newest_seen"))
        )
        .filter(F.col("seconds_behind") > allowed_lateness_seconds)
        .drop("arrived_at")
    )
