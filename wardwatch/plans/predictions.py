"""The dashboard's three reports on model predictions for the live feed."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.reports.outbreaks import flag_counts, is_flagged
from wardwatch.reports.trends import event_date
from wardwatch.sources.outputs import OutputTable


def build_prediction_reports(
    history: DataFrame, scored_messages: DataFrame, scored_windows: DataFrame
) -> DataFrame:
    """Count rows and flags per location and type, severity or day, in one aggregation over all three tables.

    A row is excluded from a report only if one of that report's grouping keys is null.
    """

    def to_report_rows(df: DataFrame, secondary_keys: dict[str, Column]) -> DataFrame:
        keys = [
            F.struct(F.lit(name).alias("report"), key.alias("key_2"))
            for name, key in secondary_keys.items()
        ]
        flag = is_flagged(df).cast("int").alias("is_anomaly")
        return df.select(
            F.inline(F.array(*keys)), F.col("event_location").alias("key_1"), flag
        )

    by_day = {"past_outbreaks": event_date().cast("string")}
    dfs = [
        to_report_rows(history, by_day),
        to_report_rows(
            scored_messages, by_day | {"predicted_anomalies": F.col("event_type")}
        ),
        to_report_rows(scored_windows, {"predicted_outbreaks": F.col("severity")}),
    ]
    counts = flag_counts(reduce(DataFrame.union, dfs), "report", "key_1", "key_2")
    return counts.withColumnRenamed("scored_count", "row_count")


def report_predictions(
    history: DataFrame, messages_path: str, windows_path: str, output_path: str
) -> DataFrame:
    """Write reports on the two scoring jobs' outputs, partitioned by ``report``. A rerun overwrites all three."""
    spark = history.sparkSession
    scored = [OutputTable(spark, path).read() for path in (messages_path, windows_path)]
    output = OutputTable(spark, output_path, partition_by=["report"])
    output.replace(build_prediction_reports(history, *scored))
    return output.read()
