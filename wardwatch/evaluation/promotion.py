"""Champion/challenger rule for promoting a new model to production."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.evaluation.roc import roc_and_accuracy
from wardwatch.session import materialize


def outperforms(challenger, champion):
    """Return whether the challenger has strictly higher ROC AUC and accuracy. Takes two mappings or struct columns."""
    return (challenger["roc_auc"] > champion["roc_auc"]) & (
        challenger["accuracy"] > champion["accuracy"]
    )


def replay_promotions(predictions: DataFrame) -> DataFrame:
    """Determine which model versions would have been promoted, evaluating them in ascending order.

    Each decision depends on the previous one, so all are made in a single fold over just three values per version.
    """
    columns = ["model_version", "roc_auc", "accuracy"]
    version_metrics = materialize(
        roc_and_accuracy(predictions, ["model_version"])
        .filter(F.col("roc_auc").isNotNull())
        .select(*columns)
    )

    def promote_if_better(champions: Column, challenger: Column) -> Column:
        should_promote = F.coalesce(
            outperforms(challenger, F.try_element_at(champions, F.lit(-1))), F.lit(True)
        )
        return F.when(
            should_promote, F.concat(champions, F.array(challenger))
        ).otherwise(champions)

    sorted_versions = F.sort_array(F.collect_list(F.struct(*columns)))
    champions = version_metrics.agg(
        F.aggregate(sorted_versions, F.slice(sorted_versions, 1, 0), promote_if_better)[
            "model_version"
        ]
    )
    live_version = F.array_max(
        F.filter("champions", lambda champion: champion <= F.col("model_version"))
    )
    return version_metrics.withColumn("champions", champions.scalar()).select(
        *columns,
        (live_version == F.col("model_version")).alias("promoted"),
        live_version.alias("live_version")
    )
