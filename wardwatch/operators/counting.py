"""Counts, proportions, rankings and crosstabs. All use map-side partial aggregation before shuffling."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.operators.ordering import OrderedWindow
from wardwatch.session import materialize

COPIES_PER_TASK = 100_000


def count_by(
    df: DataFrame, *keys: Column | str, name: str = "event_count"
) -> DataFrame:
    """Count rows per combination of keys, excluding rows with a null key."""
    keys_df = df.select(*keys)
    return (
        drop_null_rows(keys_df, *keys_df.columns)
        .groupBy(*keys_df.columns)
        .agg(F.count("*").alias(name))
    )


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return reduce(and_, [F.col(column).isNotNull() for column in columns])


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(all_not_null(*columns))


def row_weight(weight_col: str | None) -> Column:
    """Return the number of events a row represents: ``weight_col`` if given, otherwise 1."""
    return F.col(weight_col) if weight_col else F.lit(1)


def grand_total(counts: DataFrame, column: str = "event_count") -> Column:
    """Return the sum of a column over the whole DataFrame as a scalar subquery."""
    return counts.agg(F.sum(column)).scalar()


def rank_rows(
    df: DataFrame,
    name: str,
    *order_by: Column | str,
    group_by: Sequence[str] = (),
    first: int = 1,
) -> DataFrame:
    """Materialize an aggregate to avoid recomputation, then number its rows in ascending order."""
    return OrderedWindow(materialize(df), order_by, group_by).with_position(name, first)


def count_by_reports(
    df: DataFrame, reports: Mapping[str, Sequence[str]], weight_col: str | None = None
) -> DataFrame:
    """Compute several grouped counts in one pass over a table or stream, as ``report, key_1, key_2, event_count``.

    ``reports`` maps each report to one or two key columns. Keys are cast to strings, and null keys are counted too.
    """

    def build_key_struct(report: str, first: str, second: str | None = None) -> Column:
        key_1 = F.col(first)
        key_2 = F.col(second) if second else F.lit(None)
        return F.struct(
            F.lit(report).alias("report"),
            key_1.cast("string").alias("key_1"),
            key_2.cast("string").alias("key_2"),
        )

    report_keys = F.inline(
        F.array(*[build_key_struct(report, *keys) for report, keys in reports.items()])
    )
    return (
        df.select(report_keys, row_weight(weight_col).alias("event_count"))
        .groupBy("report", "key_1", "key_2")
        .agg(F.sum("event_count").alias("event_count"))
    )


def drop_null_keys(
    counts: DataFrame, reports: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Drop the rows of :func:`count_by_reports` in which any key used by their report is null."""
    single_key_reports = [report for report, keys in reports.items() if len(keys) == 1]
    return counts.filter(
        F.col("key_1").isNotNull()
        & (F.col("key_2").isNotNull() | F.col("report").isin(single_key_reports))
    )


def build_crosstab(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    aliases: Mapping[str, str],
    other_col: str,
) -> DataFrame:
    """Build a crosstab with one row per ``index_col`` value and one count per ``pivot_col`` value; empty cells are 0.

    ``aliases`` maps pivot values to output column names, and all other values are counted in ``other_col``. The
    schema is therefore fixed, however many distinct values the data holds.
    """
    pivot = F.col(pivot_col)
    count_exprs = [
        F.count_if(pivot == value).alias(name) for value, name in aliases.items()
    ]
    return (
        drop_null_rows(df, index_col, pivot_col)
        .groupBy(index_col)
        .agg(*count_exprs, F.count_if(~pivot.isin(*aliases)).alias(other_col))
    )


def build_heatmap_grid(df: DataFrame, axes: Mapping[str, str]) -> DataFrame:
    """Build a dense heatmap grid over the observed values of two columns, with a null ``event_count`` in empty cells.

    ``axes`` maps each of the two columns to the name of its position column. Positions are 1-based in code point order.
    """
    (y_col, y_position), (x_col, x_position) = axes.items()
    counts = materialize(count_by(df, y_col, x_col))
    height, width = counts.agg(F.count_distinct(y_col), F.count_distinct(x_col)).first()
    cells = df.sparkSession.range(height * width).select(
        (F.call_function("div", F.col("id"), F.lit(width)) + 1)
        .cast("int")
        .alias(y_position),
        (F.col("id") % width + 1).cast("int").alias(x_position),
    )
    for column, position in axes.items():
        cells = cells.join(
            OrderedWindow(counts.select(column).distinct(), [column]).with_position(
                position
            ),
            position,
        )
    return cells.join(counts, [y_col, x_col], "left").select(
        *axes, *axes.values(), "event_count"
    )


def replicate_rows(counts: DataFrame, count_col: str, name: str) -> DataFrame:
    """Replicate each row ``count_col`` times, numbering the copies from 1.

    Rows with large counts are split into chunks and spread across tasks. The input is scanned twice.
    """
    total = F.col(count_col)
    chunk_start = F.col("_first")
    chunks = counts.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), total, F.lit(COPIES_PER_TASK)))
    )
    hot_chunks = chunks.filter(total > COPIES_PER_TASK).repartition(
        counts.sparkSession.sparkContext.defaultParallelism
    )
    copy_no = F.explode(
        F.sequence(chunk_start, F.least(total, chunk_start + (COPIES_PER_TASK - 1)))
    )
    return (
        chunks.filter(total <= COPIES_PER_TASK)
        .union(hot_chunks)
        .withColumn(name, copy_no)
        .drop(count_col, "_first")
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns into ``column_name`` and ``value``, dropping null values."""
    return df.unpivot(list(keep), list(columns), "column_name", "value").filter(
        F.col("value").isNotNull()
    )


def fill_missing_summary_rows(
    summary: DataFrame, column_names: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Return a summary row for each of ``column_names``. Missing rows get 0 in ``count_cols`` and null elsewhere."""
    names_df = summary.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(column_names))).alias("column_name")
    )
    return names_df.join(summary, "column_name", "left").fillna(0, list(count_cols))
