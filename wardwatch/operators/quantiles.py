"""Exact quantiles, interpolated linearly at position ``p * (n - 1)`` of the sorted values.

Spark's ``percentile`` holds all of a group's values in one task. Here the values are first aggregated into buckets,
each with a count (``size``), minimum (``least``) and maximum (``greatest``), and only the buckets are sorted.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.operators.counting import unpivot_columns
from wardwatch.operators.lookup import left_join_lookup
from wardwatch.operators.ordering import OrderedWindow
from wardwatch.session import materialize

BLOCK_BITS = 16
SKETCH_ACCURACY = 10_000
WHISKER_IQR_MULTIPLIER = 1.5


def summarise_integers(
    df: DataFrame, columns: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return count, mean, standard deviation, min, max and the named quantiles for each ``column_name`` with values.

    The first pass aggregates blocks of ``2**BLOCK_BITS`` consecutive integers, and the second counts individual values
    in the one or two blocks at each quantile. Shuffle size is therefore bounded by the value range, regardless of row
    count: a century of seconds has under 50,000 blocks.
    """
    value = F.col("value")
    size = F.col("size")
    mean = F.col("mean")
    values = unpivot_columns(df, columns).withColumn(
        "block", F.shiftright(value, BLOCK_BITS)
    )
    bucket_aggs = [
        F.count("*").alias("size"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
    ]
    column_window = Window.partitionBy("column_name")
    blocks = materialize(
        values.groupBy("column_name", "block")
        .agg(
            *bucket_aggs, F.avg(value).alias("mean"), F.var_pop(value).alias("variance")
        )
        .withColumn("start", F.sum(size).over(column_window.orderBy("block")) - size)
        .withColumn("value_count", F.sum(size).over(column_window))
        .withColumn(
            "mean_value", F.sum(size * mean).over(column_window) / F.col("value_count")
        )
    )
    start = F.col("start")
    in_block = [
        (position > start - 1) & (position < start + size)
        for position in map(_quantile_position, probabilities.values())
    ]
    target_blocks = blocks.filter(reduce(or_, in_block)).select(
        "column_name", "block", "value_count", "start"
    )
    quantiles = (
        values.join(F.broadcast(target_blocks), ["column_name", "block"])
        .groupBy(*target_blocks.columns, value)
        .agg(*bucket_aggs)
        .withColumn(
            "start",
            start
            + F.sum(size).over(
                Window.partitionBy(*target_blocks.columns).orderBy(value)
            )
            - size,
        )
        .groupBy("column_name")
        .agg(
            *[
                _interpolate_quantile(probability).alias(name)
                for name, probability in probabilities.items()
            ]
        )
    )
    sum_of_squares = F.sum(
        size * (F.col("variance") + (mean - F.col("mean_value")) ** 2)
    )
    moments = blocks.groupBy("column_name", "value_count", "mean_value").agg(
        F.sqrt(F.try_divide(sum_of_squares, F.col("value_count") - 1)).alias("std_dev"),
        F.min("least").cast("double").alias("min_value"),
        F.max("greatest").cast("double").alias("max_value"),
    )
    return moments.join(quantiles, "column_name").select(
        *moments.columns[:-1], *probabilities, "max_value"
    )


def exact_quantile(
    df: DataFrame, group_col: str, value_col: str, share: float, row_key: str
) -> DataFrame:
    """Return the exact ``quantile`` of each group's non-null values, for high-cardinality columns such as scores.

    The first pass uses approximate percentiles to find a narrow band around the quantile. The second counts each value
    inside the band and collapses those below and above it into one bucket each, so the input rows are never shuffled.
    """
    value = F.col(value_col)
    df = df.select(group_col, row_key, value_col).filter(value.isNotNull())
    margin = 3 / SKETCH_ACCURACY
    band = F.percentile_approx(
        value, [max(share - margin, 0.0), min(share + margin, 1.0)], SKETCH_ACCURACY
    )
    bands = df.groupBy(group_col).agg(
        F.count("*").alias("value_count"), band[0].alias("_low"), band[1].alias("_high")
    )
    is_above = value > F.col("_high")
    in_band = F.when(value.between(F.col("_low"), F.col("_high")), value)
    buckets = materialize(
        left_join_lookup(df, materialize(bands), [group_col], row_key)
        .groupBy(
            group_col,
            "value_count",
            is_above.alias("_is_above"),
            in_band.alias("_in_band"),
        )
        .agg(
            F.count("*").alias("size"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
    )
    with_offsets = OrderedWindow(buckets, ["least"], [group_col]).with_sum_before(
        "start", F.col("size")
    )
    return with_offsets.groupBy(group_col).agg(
        _interpolate_quantile(share).alias("quantile")
    )


def _quantile_position(share: float) -> Column:
    """Return a quantile's position in the sorted values. Decimal arithmetic keeps integer positions exact."""
    return F.lit(Decimal(str(share))) * (F.col("value_count") - 1)


def _interpolate_quantile(share: float) -> Column:
    """Return an aggregate expression that interpolates one quantile from a group's sorted buckets."""
    position = _quantile_position(share)
    lower = _value_at(F.floor(position))
    upper = _value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(
        (position - F.floor(position)).cast("double")
    )


def _value_at(position: Column) -> Column:
    first = F.col("start")
    last = F.col("start") + F.col("size") - 1
    value = (
        F.when(
            (position == first) | (F.col("least") == F.col("greatest")), F.col("least")
        )
        .when(position == last, F.col("greatest"))
        .otherwise(
            F.raise_error(
                "A quantile lies outside its band; the input changed between the two passes."
            )
        )
    )
    return F.max(F.when(position.between(first, last), value))


def with_box_plot_fences(
    daily_counts: DataFrame, group_col: str, count_col: str
) -> DataFrame:
    """Add ``q1``, ``median``, ``q3``, ``lower_fence`` and ``upper_fence`` of each group's counts to its rows.

    The input must have one row per group and day, so the date range bounds partition size and a plain window is safe.
    """
    quartiles = F.percentile(count_col, [0.25, 0.5, 0.75]).over(
        Window.partitionBy(group_col)
    )
    q1, median, q3 = (F.col("_quartiles")[index] for index in range(3))
    fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    return (
        daily_counts.withColumn("_quartiles", quartiles)
        .withColumns(
            {
                "q1": q1,
                "median": median,
                "q3": q3,
                "lower_fence": q1 - fence_offset,
                "upper_fence": q3 + fence_offset,
            }
        )
        .drop("_quartiles")
    )
