"""Window functions for groups of any size.

A standard window sorts each group in one task, which fails for hot keys and global orderings. Here, sampled boundaries
range-partition the rows into slices of roughly equal size, and the window runs within each slice. The boundaries only
affect how the work is distributed, never the result, and the rows are still shuffled just once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

MIN_SLICE_ROWS = 1_000
TARGET_SLICE_ROWS = 2_000_000
MAX_SLICES = 32_768
SLICES_PER_TASK = 8
SAMPLES_PER_SLICE = 16

SLICE = "_slice"

_TIMESTAMP_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def _compute_boundary_levels(keys: DataFrame) -> list[Column]:
    """Return a literal array of sampled boundary keys per binary search level: the median, the odd quartiles, etc.

    The levels hold fewer than ``MAX_SLICES`` keys in total. The list is empty if the rows fit in one slice.
    """
    row_count = keys.count()
    num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_slices = max(
        SLICES_PER_TASK * num_partitions, row_count // TARGET_SLICE_ROWS
    )
    depth = min(target_slices, row_count // MIN_SLICE_ROWS, MAX_SLICES).bit_length() - 1
    if depth < 1:
        return []
    fraction = min(1.0, 2**depth * SAMPLES_PER_SLICE / row_count)
    sample = keys.sample(fraction, seed=0).agg(
        F.sort_array(F.collect_list("_key")).alias("keys")
    )

    def odd_quantiles_json(num_slices: int) -> Column:
        bounds = F.expr(
            f"transform(sequence(1, {num_slices}, 2), odd -> get(keys, int(odd / {num_slices} * size(keys))))"
        )
        return F.to_json(bounds, _TIMESTAMP_JSON_OPTIONS)

    sample_size, *levels = sample.select(
        F.array_size("keys"), *[odd_quantiles_json(2 << n) for n in range(depth)]
    ).first()
    array_type = sample.schema["keys"].dataType
    return [
        F.from_json(F.lit(bounds), array_type, _TIMESTAMP_JSON_OPTIONS)
        for n, bounds in enumerate(levels)
        if 2 << n <= sample_size
    ]


class RangeSlicer:
    """Range-partitions rows into slices of roughly equal size, in ascending order of the sort keys."""

    def __init__(self, df: DataFrame, sort_keys: Sequence[Column | str]):
        columns = [F.col(key) if isinstance(key, str) else key for key in sort_keys]
        self._key = F.struct(
            *[column.alias(f"term_{i}") for i, column in enumerate(columns)]
        )
        self._levels = _compute_boundary_levels(df.select(self._key.alias("_key")))
        self.slices = 2 ** len(self._levels)

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign each row's ``SLICE`` by binary search, and flag boundary rows, which start a slice, as ``_is_cut``."""
        search_step = {
            SLICE: F.expr(f"2 * {SLICE} + if(_cut <= _key, 1, 0)"),
            "_is_cut": F.expr("_is_cut OR _cut = _key"),
        }
        df = df.withColumns(
            {"_key": self._key, SLICE: F.lit(0), "_is_cut": F.lit(False)}
        )
        for level in self._levels:
            df = df.withColumn("_cut", F.get(level, SLICE)).withColumns(search_step)
        return df.drop("_key", "_cut")


def preceding_rows(window: WindowSpec) -> WindowSpec:
    """Restrict the window frame to the rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


class OrderedWindow:
    """A window over a DataFrame, in ascending order within groups. Each method returns it with one added column.

    ``order_by`` must be unique within each group. Nulls form their own group and sort first. The input is scanned
    several times, so materialize it first if it is expensive to compute or may change between scans.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[Column | str],
        group_by: Sequence[str] = (),
    ):
        self._rows = df
        self._groups = list(group_by)
        self._order = list(order_by)
        slicer = RangeSlicer(df, [*group_by, *order_by])
        self._sliced = slicer.assign(df) if slicer.slices > 1 else None

    def with_position(self, name: str, first: int = 1) -> DataFrame:
        """Add a row number within each group, starting at ``first``."""
        return self.with_sum_before(name, F.lit(1)).withColumn(
            name, (F.col(name) + first).cast("int")
        )

    def with_sum_before(self, name: str, value: Column) -> DataFrame:
        """Add the running sum of ``value`` over the group's preceding rows; 0 for the first row."""
        return self._running(
            name,
            value,
            F.sum,
            lambda local, prefix: F.zeroifnull(local) + F.zeroifnull(prefix),
        )

    def with_max_before(self, name: str, value: Column) -> DataFrame:
        """Add the running maximum of ``value`` over the group's preceding rows; null for the first row."""
        return self._running(name, value, F.max, F.greatest)

    def with_previous(self, name: str, *columns: str) -> DataFrame:
        """Add a struct of ``columns`` from the group's previous row; null for the first row."""
        return self._with_neighbour(name, F.lag(F.struct(*columns)), looks_back=True)

    def with_next(self, name: str, *columns: str) -> DataFrame:
        """Add a struct of ``columns`` from the group's next row; null for the last row."""
        return self._with_neighbour(name, F.lead(F.struct(*columns)), looks_back=False)

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*extra_keys, *self._groups).orderBy(*self._order)

    def _with_neighbour(
        self, name: str, offset_expr: Column, looks_back: bool
    ) -> DataFrame:
        """Evaluate a lag or lead expression across slice boundaries.

        Each boundary row is replicated to both adjacent slices, then kept only in the one that holds its neighbour.
        """
        if self._sliced is None:
            return self._rows.withColumn(name, offset_expr.over(self._window()))
        is_boundary = F.col("_is_cut")
        slice_offset = F.col("_steps_back")
        return (
            self._sliced.withColumn(
                "_steps_back",
                F.explode(F.when(is_boundary, F.lit([0, 1])).otherwise(F.lit([0]))),
            )
            .withColumn(SLICE, F.col(SLICE) - slice_offset)
            .withColumn(name, offset_expr.over(self._window(SLICE)))
            .filter(~is_boundary | (slice_offset == int(looks_back)))
            .select(*self._rows.columns, name)
        )

    def _running(
        self, name: str, value: Column, agg_func: Callable, merge_func: Callable
    ) -> DataFrame:
        """Merge the running aggregate within each slice with the aggregate of the group's preceding slices."""
        if self._sliced is None:
            return self._rows.withColumn(
                name,
                merge_func(
                    agg_func(value).over(preceding_rows(self._window())), F.lit(None)
                ),
            )
        # ``explode`` stops the optimizer from inlining the whole binary search expression into the join key.
        df = self._sliced.withColumn(SLICE, F.explode(F.array(SLICE)))
        join_key = F.struct(SLICE, *self._groups)
        preceding_slices = preceding_rows(
            Window.partitionBy(*self._groups).orderBy(SLICE)
        )
        # Only groups that span a slice boundary have a prefix aggregate, so there is at most one row per slice.
        prefix_aggs = (
            df.groupBy(SLICE, *self._groups)
            .agg(agg_func(value).alias("_total"))
            .select(
                join_key.alias("_part"),
                agg_func("_total").over(preceding_slices).alias("_carried"),
            )
            .filter(F.col("_carried").isNotNull())
        )
        return (
            df.withColumn(
                "_inside", agg_func(value).over(preceding_rows(self._window(SLICE)))
            )
            .join(F.broadcast(prefix_aggs), join_key == F.col("_part"), "left")
            .select(
                *self._rows.columns,
                merge_func(F.col("_inside"), F.col("_carried")).alias(name),
            )
        )
