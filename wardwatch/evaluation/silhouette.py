"""Silhouette scores for two clusters using squared Euclidean distance.

A point's mean squared distance to a cluster is its squared distance to the centroid plus the cluster's variance, which
avoids pairwise distances. Identical events are pre-aggregated, so each row is a point weighted by ``event_count``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardwatch.evaluation.metrics import filter_labelled
from wardwatch.operators.categories import index_by_frequency, with_codes
from wardwatch.operators.counting import count_by
from wardwatch.schema import CATEGORY_COLUMNS
from wardwatch.session import materialize

INDEX_COLUMNS = {
    "event_type": "type_index",
    "event_location": "location_index",
    "severity": "severity_index",
}


def squared_distance(feature_cols: Sequence[str], centroid: Sequence[float]) -> Column:
    """Return the squared Euclidean distance from the point in ``feature_cols`` to a fixed centroid."""
    return sum(
        (F.col(name) - float(coord)) * (F.col(name) - float(coord))
        for name, coord in zip(feature_cols, centroid)
    )


def compute_silhouette_scores(
    points: DataFrame, cluster_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute ``event_count`` and ``mean_silhouette`` for clusters 0 and 1. The score is null unless both exist."""
    weight = F.col("event_count")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight.cast("double") * value) / F.sum(weight)

    clusters = points.filter(F.col(cluster_col).isin(0, 1)).groupBy(cluster_col)
    cluster_stats = clusters.agg(
        F.sum(weight).alias("size"),
        F.array(*[weighted_mean(F.col(name)) for name in feature_cols]).alias("centre"),
        weighted_mean(squared_distance(feature_cols, [0] * len(feature_cols))).alias(
            "mean_square"
        ),
    ).collect()

    def mean_distance(stats: Row) -> Column:
        variance = max(
            0.0, stats.mean_square - sum(coord * coord for coord in stats.centre)
        )
        return squared_distance(feature_cols, stats.centre) + variance

    def silhouette(own_stats: Row, other_stats: Row) -> Column:
        if own_stats.size == 1:
            return F.lit(0.0)
        intra_dist = mean_distance(own_stats) * (own_stats.size / (own_stats.size - 1))
        inter_dist = mean_distance(other_stats)
        return F.zeroifnull(
            F.try_divide(inter_dist - intra_dist, F.greatest(intra_dist, inter_dist))
        )

    score = F.lit(None).cast("double")
    if len(cluster_stats) == 2:
        first, second = cluster_stats
        score = F.when(
            F.col(cluster_col) == first[cluster_col], silhouette(first, second)
        ).otherwise(silhouette(second, first))
    return clusters.agg(
        F.sum(weight).alias("event_count"),
        weighted_mean(score).alias("mean_silhouette"),
    )


def compute_label_silhouette_scores(history: DataFrame) -> DataFrame:
    """Compute silhouette scores for anomalous and normal events, using the three category indexes as features."""
    counts = materialize(
        count_by(filter_labelled(history), "is_anomaly", *CATEGORY_COLUMNS).withColumn(
            "cell", F.xxhash64("*")
        )
    )
    points = with_codes(
        counts,
        index_by_frequency(counts, CATEGORY_COLUMNS, "event_count"),
        INDEX_COLUMNS,
        "cell",
    )
    return compute_silhouette_scores(
        materialize(points), "is_anomaly", list(INDEX_COLUMNS.values())
    )
