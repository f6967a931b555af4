"""Build the nine datasets for the dashboard's charts in one pass over the labelled history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.operators.counting import count_by_reports, drop_null_keys
from wardwatch.reports.trends import box_plot_stats, event_date
from wardwatch.schema import CATEGORY_COLUMNS
from wardwatch.session import materialize
from wardwatch.sources.outputs import OutputTable

COUNT_REPORTS = {
    "type": ["event_type"],
    "severity": ["severity"],
    "location": ["event_location"],
    "anomaly": ["is_anomaly"],
    "type_severity": ["event_type", "severity"],
    "type_location": ["event_type", "event_location"],
    "date_type": ["event_date", "event_type"],
    "date_severity": ["event_date", "severity"],
}

# Maps each statistic in the ninth report, ``daily_spread``, to its box-plot source column.
BOX_PLOT_STATS = {
    "min": "min_count",
    "q1": "q1",
    "median": "median_count",
    "q3": "q3",
    "max": "max_count",
}


def build_dashboard_reports_df(history: DataFrame) -> DataFrame:
    """Return all nine reports in long format: ``report, key_1, key_2, measure``."""
    base_counts = history.groupBy(*CATEGORY_COLUMNS, "is_anomaly", event_date()).count()
    counts = materialize(
        drop_null_keys(
            count_by_reports(base_counts, COUNT_REPORTS, "count"), COUNT_REPORTS
        )
    )
    daily_counts = counts.filter(F.col("report") == "date_type").withColumnRenamed(
        "key_2", "event_type"
    )
    stat_cols = [F.col(column).alias(name) for name, column in BOX_PLOT_STATS.items()]
    keys = [F.lit("daily_spread").alias("report"), F.col("event_type").alias("key_1")]
    spread = box_plot_stats(daily_counts).select(*keys, *stat_cols)
    return counts.withColumnRenamed("event_count", "measure").union(
        spread.unpivot(["report", "key_1"], list(BOX_PLOT_STATS), "key_2", "measure")
    )


def build_dashboard(history: DataFrame, output_path: str) -> DataFrame:
    """Write and return the reports, partitioned by ``report``. A rerun overwrites all nine atomically."""
    output = OutputTable(history.sparkSession, output_path, partition_by=["report"])
    output.replace(build_dashboard_reports_df(history))
    return output.read()
