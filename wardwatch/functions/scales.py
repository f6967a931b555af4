"""Numeric encodings of severity, time and seasonality.

They are defined as SQL expressions so that a saved model can include them as its first stage and score raw events.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardwatch.schema import SEVERITIES

# Names of the twelve seasonal features.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Default reference date for computing event age; jobs can override it.
DEFAULT_AS_OF = date(2025, 4, 1)

UNIX_SECONDS_SQL = "unix_date(to_date(event_time)) * 86400L + hour(event_time) * 3600 + minute(event_time) * 60 + second(event_time)"


def severity_level_sql(lowest: int) -> str:
    """Build the SQL expression for :func:`severity_level`."""
    when_clauses = " ".join(
        f"WHEN '{severity}' THEN {level}"
        for level, severity in enumerate(SEVERITIES, lowest)
    )
    return f"CASE severity {when_clauses} END"


def severity_level(lowest: int = 1) -> Column:
    """Encode ``severity`` as an ordinal starting at ``lowest``. Unrecognized values become null."""
    return F.expr(severity_level_sql(lowest))


def time_features_sql(as_of: date) -> dict[str, str]:
    """Build SQL expressions for the risk model's five ``event_time`` features, in feature vector order."""
    return {
        "unix_seconds": UNIX_SECONDS_SQL,
        "days_since_event": f"datediff(DATE '{as_of.isoformat()}', to_date(event_time))",
        "hour_of_day": "hour(event_time)",
        "day_of_week": "dayofweek(event_time)",
        "month_no": "month(event_time)",
    }


def time_features(as_of: date) -> dict[str, Column]:
    """Return the expressions from :func:`time_features_sql` as columns."""
    return {name: F.expr(sql) for name, sql in time_features_sql(as_of).items()}


def seasonal_basis_sql(day_of_year: str) -> dict[str, str]:
    """Build SQL for twelve evenly spaced, periodic Gaussian basis functions, so late December is close to early January."""
    offsets = {
        month: f"abs(({day_of_year} - 1) / 364D - {index} / 12D)"
        for index, month in enumerate(MONTHS)
    }
    return {
        month: f"exp(-pow(12 * least({offset}, 1 - {offset}), 2))"
        for month, offset in offsets.items()
    }


def seasonal_basis(day_of_year: str) -> dict[str, Column]:
    """Return the expressions from :func:`seasonal_basis_sql` as columns."""
    return {
        month: F.expr(sql) for month, sql in seasonal_basis_sql(day_of_year).items()
    }
