"""Exploratory analysis of the string-typed event store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.times import weekday_name
from wardwatch.ingest.store import typed_events
from wardwatch.operators.counting import count_by_reports, drop_null_keys
from wardwatch.operators.lookup import left_join_lookup
from wardwatch.reports.correlations import (
    count_category_combinations,
    compute_code_correlations,
)
from wardwatch.reports.distributions import mean_severity, top_locations
from wardwatch.reports.summaries import describe_text_columns
from wardwatch.reports.trends import event_date
from wardwatch.schema import EVENT_COLUMNS
from wardwatch.session import run_concurrently, materialize
from wardwatch.sources.outputs import OutputTable

DISTRIBUTIONS = {
    "type": ["event_type"],
    "location": ["event_location"],
    "severity": ["severity"],
    "date": ["event_date"],
    "weekday": ["weekday"],
    "type_severity": ["event_type", "severity"],
    "location_type": ["event_location", "event_type"],
    "date_type": ["event_date", "event_type"],
}


def compute_distributions(base_counts: DataFrame) -> DataFrame:
    """Compute the eight distributions. Shares sum to 1 per report, or per location for ``location_type``."""
    with_weekday = base_counts.withColumn("weekday", weekday_name(F.col("event_date")))
    counts = drop_null_keys(
        count_by_reports(with_weekday, DISTRIBUTIONS, "event_count"), DISTRIBUTIONS
    )
    scope = F.when(F.col("report") == "location_type", F.col("key_1"))
    counts = materialize(
        counts.withColumns({"scope": scope, "cell": F.xxhash64("key_1", "key_2")})
    )
    totals = counts.groupBy("report", "scope").agg(F.sum("event_count").alias("total"))
    return left_join_lookup(counts, totals, ["report", "scope"], "cell").select(
        "report",
        "key_1",
        "key_2",
        "event_count",
        (F.col("event_count") / F.col("total")).alias("share"),
    )


def explore(stored: DataFrame, output_path: str) -> DataFrame:
    """Print the store's schema and first rows, write five profiling datasets, and return the distributions.

    The store is scanned twice: once for the column summary, and once for the counts used by the other datasets.
    """
    spark = stored.sparkSession
    stored.printSchema()
    stored.show(5)
    base_counts = materialize(
        count_category_combinations(typed_events(stored), event_date())
    )
    reports = OutputTable(spark, f"{output_path}/reports", partition_by=["report"])
    builders = {
        reports: lambda: compute_distributions(base_counts),
        OutputTable(
            spark, f"{output_path}/column_summary"
        ): lambda: describe_text_columns(stored, EVENT_COLUMNS),
        OutputTable(spark, f"{output_path}/top_locations"): lambda: top_locations(
            base_counts, weight="event_count"
        ),
        OutputTable(spark, f"{output_path}/mean_severity"): lambda: mean_severity(
            base_counts, weight="event_count"
        ),
        OutputTable(
            spark, f"{output_path}/correlations"
        ): lambda: compute_code_correlations(base_counts),
    }
    run_concurrently(spark, lambda table: table.replace(builders[table]()), builders)
    return reports.read()
