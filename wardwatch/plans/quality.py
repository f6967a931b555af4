"""Data quality gate that validates the event store before downstream analysis."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.times import parse_time
from wardwatch.schema import EVENT_COLUMNS, SEVERITIES
from wardwatch.sources.outputs import OutputTable

DEFAULT_MAX_FAILURE_RATE = 0.01


class QualityError(RuntimeError):
    """Raised when failed data quality checks block downstream stages."""


@dataclass(frozen=True)
class QualityGateResult:
    """The written quality report and the names of the checks that failed."""

    report: DataFrame
    failed_checks: list[str]

    def require_open(self) -> None:
        """Raise :class:`QualityError` if any check failed."""
        if self.failed_checks:
            raise QualityError(
                f"Quality checks failed: {', '.join(self.failed_checks)}."
            )


def build_quality_report(
    stored: DataFrame, limit: float = DEFAULT_MAX_FAILURE_RATE
) -> DataFrame:
    """Evaluate eight checks in one pass. A check passes if its failure rate over all rows is at most ``limit``."""
    event_time = F.col("event_time")
    row_count = F.col("count")
    violations = {
        f"null_{column}": F.col(column).isNull() for column in EVENT_COLUMNS
    } | {
        "unreadable_time": event_time.isNotNull() & parse_time(event_time).isNull(),
        "unknown_severity": ~F.col("severity").isin(*SEVERITIES),
    }
    failures = {
        check: F.when(cond, row_count) for check, cond in violations.items()
    } | {"repeated_event": row_count - 1}
    sums = [
        F.zeroifnull(F.sum(count)).alias(name)
        for name, count in (failures | {"total_rows": row_count}).items()
    ]
    passed = F.col("failed_rows") <= F.lit(Decimal(str(limit))) * F.col("total_rows")
    return (
        stored.groupBy(*EVENT_COLUMNS)
        .count()
        .agg(*sums)
        .unpivot("total_rows", list(failures), "check_name", "failed_rows")
        .select("check_name", "failed_rows", "total_rows", passed.alias("passed"))
    )


def run_quality_gate(
    stored: DataFrame, output_path: str, limit: float = DEFAULT_MAX_FAILURE_RATE
) -> QualityGateResult:
    """Write the quality report, even if checks fail, and return the gate result."""
    output = OutputTable(stored.sparkSession, output_path)
    output.replace(build_quality_report(stored, limit))
    report = output.read()
    return QualityGateResult(
        report,
        [check.check_name for check in report.filter(~F.col("passed")).collect()],
    )
