"""Time gaps between consecutive events of the same type and location.

The gap is 0 if there is no adjacent event, or if the event's type, location or timestamp is null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.times import micros_between
from wardwatch.ingest.history_csv import read_history
from wardwatch.operators.counting import all_not_null
from wardwatch.operators.ordering import OrderedWindow
from wardwatch.sources.outputs import OutputTable
from wardwatch.sources.tables import fingerprint

SERIES_KEYS = ("event_type", "event_location")


def _order_by_event_time(history: DataFrame) -> OrderedWindow:
    return OrderedWindow(history, ["event_time", "row_no"], SERIES_KEYS)


def _gap_micros(start_col: str, end_col: str) -> Column:
    """Return the gap in microseconds, or null if any series key or either timestamp is null."""
    return F.when(
        all_not_null(*SERIES_KEYS), micros_between(F.col(start_col), F.col(end_col))
    )


def time_since_previous(history: DataFrame) -> DataFrame:
    """Return each event's predecessor and the microseconds since it. This feature has no look-ahead leakage."""
    events = history.select("row_no", "event_time", *SERIES_KEYS)
    events_with_previous = _order_by_event_time(events).with_previous(
        "previous", "row_no", "event_time"
    )
    return events_with_previous.withColumn(
        "gap", _gap_micros("previous.event_time", "event_time")
    ).select(
        "row_no",
        F.when(F.col("gap").isNotNull(), F.col("previous.row_no")).alias(
            "previous_row_no"
        ),
        F.coalesce("gap", F.lit(0)).alias("gap_micros"),
    )


def with_time_to_next(history: DataFrame) -> DataFrame:
    """Add ``gap_micros``, the microseconds until the next event."""
    events_with_next = _order_by_event_time(history).with_next("next", "event_time")
    return events_with_next.withColumn(
        "gap_micros", F.coalesce(_gap_micros("event_time", "next.event_time"), F.lit(0))
    ).drop("next")


def get_cached_time_to_next(
    spark: SparkSession, history_path: str, cache_path: str
) -> DataFrame:
    """Read the cached :func:`with_time_to_next` table, rebuilding it only if the history files have changed."""
    cache = OutputTable(spark, cache_path)
    source_fingerprint = fingerprint(spark, history_path)
    if cache.current_notes().get("source") != source_fingerprint:
        cache.replace(
            with_time_to_next(read_history(spark, history_path)),
            source=source_fingerprint,
        )
    return cache.read()
