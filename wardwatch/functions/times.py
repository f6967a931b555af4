"""UTC timestamp parsing, formatting and arithmetic, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_literal(timestamp: date | str) -> Column:
    """Create a UTC timestamp literal. ``F.lit`` alone would interpret a Python datetime in the system time zone."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def _epoch() -> Column:
    return time_literal("1970-01-01")


def _microsecond() -> Column:
    return F.expr("INTERVAL '0.000001' SECOND")


def parse_time(text: Column, separators: str = " T") -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for other formats and invalid dates.

    ``separators`` lists the characters accepted between the date and the time.
    """
    pattern = rf"\A(?!0000)\d{{4}}-\d\d-\d\d[{separators}]\d\d:\d\d:\d\d\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(F.to_date(timestamp), "month")


def weekday_name(date_col: Column) -> Column:
    """Return the English weekday name for a date."""
    return F.date_format(date_col, "EEEE")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, _microsecond())


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr("INTERVAL '1' SECOND"))


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the only type Spark supports for watermarks."""
    return F.timestamp_micros(micros_between(_epoch(), timestamp))


def from_instant(instant: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``; the inverse of :func:`to_instant`."""
    return _epoch() + _microsecond() * F.unix_micros(instant)


def calendar_fields(timestamp: Column) -> dict[str, Column]:
    """Extract the date, hour, weekday (1 is Sunday), day of month, month and year, keyed by column name."""
    return {
        "event_date": F.to_date(timestamp),
        "hour_of_day": F.hour(timestamp),
        "day_of_week": F.dayofweek(timestamp),
        "day_of_month": F.dayofmonth(timestamp),
        "month_no": F.month(timestamp),
        "year_no": F.year(timestamp),
    }
