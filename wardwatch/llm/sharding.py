"""Partition documents into shards of nearly equal byte size, clustered by metadata with a k-d tree.

A node that covers multiple shards is split at the byte-weighted median of the dimension with the widest range relative
to the whole corpus. For an odd shard count, the split uses the corresponding quantile instead. All nodes of a level
are split together, and the medians are exact: they come from cumulative sums over a distributed sort of the metadata.
Only the split points, one per shard, are collected to the driver, and documents are then assigned to shards without a
shuffle.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.documents import unused_column_name, utf8
from wardwatch.operators.lookup import left_join_lookup
from wardwatch.operators.ordering import OrderedWindow
from wardwatch.session import materialize

MAX_SHARDS = 2**18
MAX_UNSPLIT_GROUP_FRACTION = 0.1

_SPLIT_KEY_SCHEMA = "struct<value: double, text_hash: bigint, doc_id: bigint>"
_SPLITS_SCHEMA = (
    f"array<struct<dimension: int, first_right: {_SPLIT_KEY_SCHEMA}, left_shards: int>>"
)


@dataclass(frozen=True)
class ShardTree:
    """The k-d tree's splits, indexed by level and node. The children of node ``n`` are ``2n`` and ``2n + 1``."""

    point: Column
    levels: list[list[dict | None]]

    def shard(self) -> Column:
        """Return a document's shard id, even if the document was not seen during fitting."""
        initial_state = F.struct(
            self.point.alias("point"), F.lit(0).alias("node"), F.lit(0).alias("shard")
        )

        def descend(state: Column, splits: Column) -> Column:
            child_offset = _child_offset(state.point, splits[state.node])
            shard = state.shard + child_offset * F.zeroifnull(
                splits[state.node].left_shards
            )
            return F.struct(
                state.point.alias("point"),
                (2 * state.node + child_offset).alias("node"),
                shard.alias("shard"),
            )

        return F.aggregate(
            _typed_literal(self.levels, f"array<{_SPLITS_SCHEMA}>"),
            initial_state,
            descend,
        ).shard


def stored_size() -> Column:
    """Return a document's size in a shard: its text length in bytes plus one separator byte."""
    return F.octet_length(utf8()).cast("bigint") + 1


def fit_shard_tree(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    target_bytes: int | None = None,
    shards: int | None = None,
) -> ShardTree:
    """Fit a k-d tree with leaves of about ``target_bytes`` each, or with ``shards`` leaves of about equal size.

    Dimensions are numeric or string columns. Strings are ordered by hash, which keeps equal values together. Null, NaN
    and infinite values sort first. Ties are broken by text hash, then by document id. Duplicate texts with identical
    metadata stay together unless they exceed ``MAX_UNSPLIT_GROUP_FRACTION`` of a shard; duplicate rows always do.
    A shard deviates from its target by at most about one such group, and may be empty if there are too few groups.
    """
    if (
        not dimensions
        or (target_bytes is None) == (shards is None)
        or (target_bytes or shards or 0) < 1
    ):
        raise ValueError(
            "Give at least one dimension, and either a positive target or a positive number of shards."
        )
    point = _build_point(docs, dimensions)
    points = materialize(
        docs.select(point.alias("point"), stored_size().alias("size")).select(
            "point.*", "size"
        )
    )
    total_bytes = points.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))
    if shards > MAX_SHARDS:
        raise ValueError(
            f"{shards} shards are more than {MAX_SHARDS}; choose larger ones."
        )
    cells = _group_into_cells(points, MAX_UNSPLIT_GROUP_FRACTION * total_bytes / shards)
    levels, shards_per_node, scales = [], [shards], None
    while max(shards_per_node) > 1 and total_bytes:
        extents = _compute_node_extents(cells, len(dimensions))
        scales = scales or [width or 1.0 for width in extents[0][1]]
        plans = [
            _plan_split(count, *extents.get(node, (0, [])), scales)
            for node, count in enumerate(shards_per_node)
        ]
        medians = _find_weighted_medians(cells, plans)
        levels.append(
            [
                plan | {"first_right": medians[n]} if n in medians else None
                for n, plan in enumerate(plans)
            ]
        )
        shards_per_node = [
            half
            for count in shards_per_node
            for half in (count - count // 2, count // 2)
        ]
        if max(shards_per_node) > 1:
            split = _typed_literal(levels[-1], _SPLITS_SCHEMA)[F.col("node")]
            cells = materialize(
                cells.withColumn(
                    "node", 2 * F.col("node") + _child_offset(F.col("point"), split)
                )
            )
    return ShardTree(point, levels)


def assign_shards(
    docs: DataFrame, tree: ShardTree, columns: Sequence[Column | str] = ("*",)
) -> DataFrame:
    """Return the selected ``columns`` with each row's ``size``, ``shard`` and ``slot``.

    ``slot`` is the zero-based row number within a shard, ordered by id (nulls first) and then by text hash.
    Numbering shuffles the selected columns once, in slices, so that no task holds a whole shard.
    """
    assigned = docs.select(
        F.struct(*columns).alias("row"),
        stored_size().alias("size"),
        tree.shard().alias("shard"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    numbered = OrderedWindow(
        materialize(assigned), ["doc_id", "text_hash"], ["shard"]
    ).with_sum_before("slot", F.lit(1))
    added_columns = ("size", "shard", "slot")
    passthrough_columns = [
        name
        for name in assigned.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return numbered.select(
        *[F.col("row")[name].alias(name) for name in passthrough_columns],
        *added_columns,
    )


def write_shards(docs: DataFrame, tree: ShardTree, path: str) -> None:
    """Write each shard to a new directory ``path/shard=N``. Reading its files in name order gives slot order."""
    hash_col = unused_column_name(docs, "_text_hash")
    assigned = docs.withColumns({"shard": tree.shard(), hash_col: F.xxhash64("text")})
    assigned.orderBy("shard", "doc_id", hash_col).drop(hash_col).write.partitionBy(
        "shard"
    ).parquet(path)


def _build_point(docs: DataFrame, dimensions: Sequence[Column | str]) -> Column:
    coordinates = []
    for dimension, (_, dtype) in zip(dimensions, docs.select(*dimensions).dtypes):
        column = F.col(dimension) if isinstance(dimension, str) else dimension
        coordinate = (
            F.when(column.isNotNull(), F.xxhash64(column))
            if dtype == "string"
            else column
        ).cast("double")
        coordinates.append(F.when(F.abs(coordinate) < math.inf, coordinate))
    tiebreakers = F.xxhash64("text").alias("text_hash"), F.col("doc_id").cast(
        "bigint"
    ).alias("doc_id")
    return F.struct(F.array(*coordinates).alias("coordinates"), *tiebreakers)


def _group_into_cells(points: DataFrame, max_group_bytes: float) -> DataFrame:
    """Build indivisible cells: one per duplicate group (with a null id), or one per document in oversized groups."""
    oversized = (
        points.groupBy("text_hash")
        .agg((F.sum("size") > max_group_bytes).alias("is_heavy"))
        .filter("is_heavy")
    )
    point = F.struct(
        "coordinates",
        "text_hash",
        F.when(F.col("is_heavy"), F.col("doc_id")).alias("doc_id"),
    )
    flagged = left_join_lookup(points, materialize(oversized), ["text_hash"], "doc_id")
    return materialize(
        flagged.groupBy(point.alias("point")).agg(
            F.sum("size").alias("size"), F.lit(0).alias("node")
        )
    )


def _compute_node_extents(
    cells: DataFrame, num_dimensions: int
) -> dict[int, tuple[int, list[float]]]:
    """Return each node's size in bytes and its width in each dimension."""
    values = [
        F.col("point.coordinates")[dimension] for dimension in range(num_dimensions)
    ]
    widths = F.array(*[F.zeroifnull(F.max(value) - F.min(value)) for value in values])
    return {
        node: (size, width)
        for node, size, width in cells.groupBy("node")
        .agg(F.sum("size"), widths)
        .collect()
    }


def _plan_split(
    shards: int, node_bytes: int, widths: list[float], scales: list[float]
) -> dict | None:
    if shards < 2 or not node_bytes:
        return None
    widest_dimension = max(
        range(len(widths)), key=lambda dimension: widths[dimension] / scales[dimension]
    )
    left_shards = shards - shards // 2
    return {
        "dimension": widest_dimension,
        "left_shards": left_shards,
        "left_bytes": node_bytes * left_shards / shards,
    }


def _find_weighted_medians(
    cells: DataFrame, plans: list[dict | None]
) -> dict[int, dict]:
    """For each node, return the split key of the first cell whose cumulative byte midpoint exceeds ``left_bytes``."""
    plan = _typed_literal(plans, "array<struct<dimension: int, left_bytes: double>>")[
        F.col("node")
    ]
    split_key = _split_key(F.col("point"), plan.dimension).alias("place")
    keyed_cells = cells.select(
        "node", "size", split_key, plan.left_bytes.alias("goal")
    ).dropna(subset="goal")
    cumulative = OrderedWindow(keyed_cells, ["place"], ["node"]).with_sum_before(
        "before", F.col("size")
    )
    medians = (
        cumulative.filter(F.col("before") + F.col("size") / 2 > F.col("goal"))
        .groupBy("node")
        .agg(F.min("place"))
    )
    return {node: first_right.asDict() for node, first_right in medians.collect()}


def _split_key(point: Column, dimension: Column) -> Column:
    value = point.coordinates[dimension].alias("value")
    return F.struct(
        value, point.text_hash.alias("text_hash"), point.doc_id.alias("doc_id")
    )


def _child_offset(point: Column, split: Column) -> Column:
    """Return 1 for the right child and 0 for the left. A node without a split routes all points left."""
    return F.when(_split_key(point, split.dimension) >= split.first_right, 1).otherwise(
        0
    )


def _typed_literal(value: list, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)
