"""Event distributions by type, location, severity and label.

Strings are compared exactly, duplicate events are counted, and a row is excluded from a report only if one of that
report's grouping keys is null. Where a function takes a ``weight`` column, each row represents that many events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.scales import severity_level
from wardwatch.operators.counting import (
    count_by,
    build_crosstab,
    grand_total,
    rank_rows,
    row_weight,
    drop_null_rows,
)
from wardwatch.operators.ordering import OrderedWindow
from wardwatch.schema import EVENT_TYPES, SEVERITIES
from wardwatch.session import materialize

TYPE_COLUMNS = (*EVENT_TYPES, "other_types")


def _share_percent(counts: DataFrame) -> Column:
    return (100 * F.col("event_count") / grand_total(counts)).alias("share_percent")


def type_shares(events: DataFrame) -> DataFrame:
    """Return each event type's count, percentage and rank."""
    counts = materialize(count_by(events, "event_type"))
    ranked = OrderedWindow(counts, [-F.col("event_count"), "event_type"]).with_position(
        "rank_no"
    )
    return ranked.select("event_type", "event_count", _share_percent(counts), "rank_no")


def label_shares(events: DataFrame) -> DataFrame:
    """Return each label's count and percentage. Any non-zero label is reported as an anomaly."""
    counts = materialize(count_by(events, "is_anomaly"))
    name = F.when(F.col("is_anomaly") == 0, "Non-Anomaly").otherwise("Anomaly")
    return counts.select(
        "is_anomaly", name.alias("label_name"), "event_count", _share_percent(counts)
    )


def severity_counts(events: DataFrame) -> DataFrame:
    """Count events per severity, ranked from least to most severe with unknown values last."""
    level = F.coalesce(severity_level(), F.lit(len(SEVERITIES) + 1))
    return rank_rows(count_by(events, "severity"), "sort_position", level, "severity")


def location_counts(events: DataFrame) -> DataFrame:
    """Count events per location, ranked by name in code point order."""
    return rank_rows(
        count_by(events, "event_location"), "sort_position", "event_location"
    )


def top_locations(
    events: DataFrame, top_n: int = 10, weight: str | None = None
) -> DataFrame:
    """Return the ``top_n`` locations by event count, breaking ties by name in code point order."""
    top = (
        drop_null_rows(events, "event_location")
        .groupBy("event_location")
        .agg(F.sum(row_weight(weight)).alias("event_count"))
        .orderBy(F.desc("event_count"), "event_location")
        .limit(top_n)
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(-F.col("event_count"), "event_location", "event_count"))
    )
    return (
        top.agg(sorted_entries.alias("top"))
        .select(F.posexplode("top").alias("place", "entry"))
        .select(
            (F.col("place") + 1).alias("rank_no"),
            "entry.event_location",
            "entry.event_count",
        )
    )


def mean_severity(events: DataFrame, weight: str | None = None) -> DataFrame:
    """Return each location's mean severity on a scale of 1 to 3, over the events whose severity is known."""
    level = severity_level()
    event_weight = row_weight(weight)
    rated_count = F.sum(F.when(level.isNotNull(), event_weight).otherwise(0))
    return (
        drop_null_rows(events, "event_location")
        .groupBy("event_location")
        .agg(
            F.sum(event_weight).alias("event_count"),
            rated_count.alias("rated_count"),
            F.try_divide(F.sum(level * event_weight), rated_count).alias(
                "mean_severity"
            ),
        )
    )


def crosstab_by_type(events: DataFrame, group_col: str) -> DataFrame:
    """Cross-tabulate ``group_col`` against event type."""
    return build_crosstab(
        events,
        group_col,
        "event_type",
        {name: name for name in EVENT_TYPES},
        TYPE_COLUMNS[-1],
    )


def type_mix(events: DataFrame) -> DataFrame:
    """Return event type proportions per location, so that locations with different volumes can be compared."""
    total = sum(map(F.col, TYPE_COLUMNS))
    shares = [(F.col(name) / total).alias(name) for name in TYPE_COLUMNS]
    return crosstab_by_type(events, "event_location").select(
        "event_location", total.alias("event_count"), *shares
    )


def types_by_severity(events: DataFrame) -> DataFrame:
    """Cross-tabulate event type against severity."""
    return build_crosstab(
        events,
        "event_type",
        "severity",
        {name: f"{name}_count" for name in SEVERITIES},
        "other_count",
    )
