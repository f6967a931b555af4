"""Count aggregations over raw lines in the format ``event_id,event_type,timestamp,location,details``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.lines import split_plain_fields
from wardwatch.operators.lookup import left_join_lookup
from wardwatch.operators.ordering import OrderedWindow
from wardwatch.session import materialize
from wardwatch.sources.outputs import OutputTable
from wardwatch.sources.tables import read_lines

TYPE_FIELD = 1
LOCATION_FIELD = 3
FIELDS_NEEDED = 4


def _count_field_values(
    lines: DataFrame, key_col: str, *field_indices: int
) -> DataFrame:
    """Count occurrences of each non-empty value across the given fields, skipping lines that are blank or have too few fields."""

    def get_field(index: int) -> Column:
        return F.when(F.array_size("fields") >= FIELDS_NEEDED, F.get("fields", index))

    return (
        lines.select(
            split_plain_fields(F.col("line_text"), FIELDS_NEEDED).alias("fields")
        )
        .select(F.explode(F.array(*map(get_field, field_indices))).alias(key_col))
        .filter(F.col(key_col) != "")
        .groupBy(key_col)
        .agg(F.count("*").alias("event_count"))
    )


def count_event_keys(lines: DataFrame) -> DataFrame:
    """Count event types and locations together under a single key column."""
    return _count_field_values(lines, "key_text", TYPE_FIELD, LOCATION_FIELD)


def count_event_types(lines: DataFrame) -> DataFrame:
    """Count lines by event type."""
    return _count_field_values(lines, "event_type", TYPE_FIELD)


def rank_locations(lines: DataFrame) -> DataFrame:
    """Rank all locations by descending line count; ties share a rank."""
    counts = materialize(_count_field_values(lines, "event_location", LOCATION_FIELD))
    locations_per_count = counts.groupBy("event_count").agg(
        F.count("*").alias("locations")
    )
    ranks = OrderedWindow(locations_per_count, [-F.col("event_count")]).with_sum_before(
        "ahead", F.col("locations")
    )
    return left_join_lookup(counts, ranks, ["event_count"], "event_location").select(
        "event_location",
        "event_count",
        (F.col("ahead") + 1).cast("int").alias("rank_no"),
    )


def write_key_counts(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Count keys in a directory of text files, overwrite the output with tab-separated key/count lines and return the counts."""
    output = OutputTable(spark, output_path, file_format="text")
    counts = count_event_keys(read_lines(spark, input_path))
    output.replace(
        counts.select(F.concat_ws("\t", "key_text", "event_count").alias("value"))
    )
    output_lines = read_lines(spark, output.current)
    return output_lines.select(
        F.regexp_replace("line_text", r"\t\d+\z", "").alias("key_text"),
        F.substring_index("line_text", "\t", -1).cast("bigint").alias("event_count"),
    )
