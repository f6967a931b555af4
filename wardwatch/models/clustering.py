"""K-means clustering (k=2) of events by type, location and severity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.evaluation.silhouette import (
    INDEX_COLUMNS,
    compute_silhouette_scores,
    squared_distance,
)
from wardwatch.features.splits import SEED, select_split, with_split
from wardwatch.operators.categories import (
    index_by_frequency,
    dictionary_sizes,
    with_codes,
)
from wardwatch.operators.counting import drop_null_rows
from wardwatch.schema import CATEGORY_COLUMNS
from wardwatch.session import materialize
from wardwatch.sources.outputs import OutputTable

COORDINATES = list(INDEX_COLUMNS.values())


def add_category_indexes(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the three category index columns. Values missing from the dictionary get the next unused index."""
    cardinalities = dictionary_sizes(dictionary, CATEGORY_COLUMNS)
    return with_codes(events, dictionary, INDEX_COLUMNS, "row_no").fillna(
        {
            INDEX_COLUMNS[column]: cardinality
            for column, cardinality in cardinalities.items()
        }
    )


def with_nearest_centre(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Add the nearest cluster's ``cluster_no`` and the ``squared_distance`` to its centre."""
    distances = F.array(*[squared_distance(COORDINATES, centre) for centre in centres])
    nearest_cluster = (F.array_position(distances, F.array_min(distances)) - 1).cast(
        "int"
    )
    return points.withColumns(
        {"cluster_no": nearest_cluster, "squared_distance": F.array_min(distances)}
    )


def cluster_events(history: DataFrame, model_path: str) -> DataFrame:
    """Fit k-means on 80% of the events, assign all events to clusters, and report the silhouette on the other 20%.

    Identical events are aggregated into one weighted point before fitting. The saved model is the category index
    table, with the cluster centres and silhouette score in its metadata.
    """
    split_df = with_split(
        drop_null_rows(history, *CATEGORY_COLUMNS).select("row_no", *CATEGORY_COLUMNS)
    )
    grouped_events = split_df.groupBy("split_name", *CATEGORY_COLUMNS)
    weighted_df = materialize(
        grouped_events.agg(
            F.count("*").alias("event_count"), F.min("row_no").alias("row_no")
        )
    )
    dictionary = index_by_frequency(
        select_split(weighted_df, "train"), CATEGORY_COLUMNS, "event_count"
    )
    points = materialize(
        add_category_indexes(weighted_df, dictionary).sortWithinPartitions("row_no")
    )
    kmeans = KMeans(k=2, maxIter=20, tol=0.0, weightCol="event_count", seed=SEED)
    model = kmeans.fit(
        VectorAssembler(inputCols=COORDINATES, outputCol="features").transform(
            select_split(points, "train")
        )
    )
    centres = [centre.tolist() for centre in model.clusterCenters()]

    cluster_scores = compute_silhouette_scores(
        with_nearest_centre(select_split(points, "test"), centres),
        "cluster_no",
        COORDINATES,
    )
    cluster_size = F.col("event_count")
    silhouette = cluster_scores.agg(
        F.sum(F.col("mean_silhouette") * cluster_size) / F.sum(cluster_size)
    ).first()[0]
    OutputTable(history.sparkSession, model_path).replace(
        dictionary, centres=centres, test_silhouette=silhouette
    )
    assignments = with_nearest_centre(
        add_category_indexes(split_df, dictionary), centres
    ).drop(*CATEGORY_COLUMNS)
    return assignments.withColumn("test_silhouette", F.lit(silhouette).cast("double"))
