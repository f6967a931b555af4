"""Risk model diagnostics: cross-validated classifier comparison and permutation feature importance."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.evaluation.roc import roc_and_accuracy
from wardwatch.features.splits import SEED
from wardwatch.functions import draws
from wardwatch.models.risk import (
    BOOSTED,
    FITS_AT_ONCE,
    FOREST,
    RiskSettings,
    fit_risk_model,
    room_for_fits,
    usable_events,
    with_fold,
)
from wardwatch.models.scoring import score
from wardwatch.operators.ordering import OrderedWindow
from wardwatch.schema import CATEGORY_COLUMNS
from wardwatch.session import from_records, run_concurrently, materialize
from wardwatch.sources.outputs import OutputTable

log = logging.getLogger(__name__)

# Maps each feature to the columns that the risk model's first stage derives for it.
INPUT_COLUMNS = {
    "time": ("_unix_seconds", "_days_since_event"),
    "hour": ("_hour_of_day",),
    "weekday": ("_day_of_week",),
    "month": ("_month_no",),
} | {column: (f"_{column}",) for column in CATEGORY_COLUMNS}


@dataclass(frozen=True)
class Comparison:
    """Out-of-fold scores and mean metrics for each model kind, and the kind with the highest ROC AUC."""

    scores: DataFrame
    means: dict[str, dict]
    winner: str | None


def compare_model_kinds(
    history: DataFrame,
    candidates: Sequence[RiskSettings] = (FOREST, BOOSTED),
    num_folds: int = 3,
) -> Comparison:
    """Cross-validate each candidate on usable events, fitting encoders, scaler and trees on the training folds only."""
    events = with_fold(usable_events(history), num_folds)
    fold_no = (F.col("fold") + 1).alias("fold_no")

    def score_held_out_fold(trial: tuple[RiskSettings, int]) -> DataFrame:
        settings = trial[0]
        is_held_out = F.col("fold") == trial[1]
        scored_df = score(
            fit_risk_model(events.filter(~is_held_out), settings, "indicators"),
            events.filter(is_held_out),
        )
        kind = F.lit(settings.classifier).alias("model_kind")
        return scored_df.select(kind, "row_no", fold_no, "is_anomaly", "score")

    trials = product(candidates, range(num_folds))
    keys = ["model_kind", "fold_no"]
    parallelism = min(
        FITS_AT_ONCE, room_for_fits(events.filter(F.col("fold") != 0), "indicators")
    )
    scores = materialize(
        reduce(
            DataFrame.union,
            run_concurrently(
                history.sparkSession, score_held_out_fold, trials, parallelism
            ),
        )
    )
    fold_metrics = materialize(roc_and_accuracy(scores, keys))
    mean_rows = (
        fold_metrics.groupBy("model_kind")
        .agg(F.avg("roc_auc"), F.avg("accuracy"))
        .collect()
    )
    mean_metrics = {
        kind: {"roc_auc": auc, "accuracy": accuracy}
        for kind, auc, accuracy in sorted(mean_rows)
    }
    auc_by_kind = {
        kind: metrics["roc_auc"]
        for kind, metrics in mean_metrics.items()
        if metrics["roc_auc"] is not None
    }
    best_kind = max(auc_by_kind, key=auc_by_kind.get, default=None)
    log.info("The better kind of risk model is %s: %s", best_kind, mean_metrics)
    fold_aucs = F.broadcast(
        fold_metrics.select(*keys, F.col("roc_auc").alias("fold_auc"))
    )
    return Comparison(
        scores.join(fold_aucs, keys).select(*scores.columns, "fold_auc"),
        mean_metrics,
        best_kind,
    )


def _with_permuted_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``donor`` struct holding the next row's ``columns`` in a random order, wrapping around at the end."""
    df = df.withColumn("draw", draws.uniform("row_no", SEED, "permutation"))
    first_values = df.agg(
        F.min_by(F.struct(*columns), F.struct("draw", "row_no"))
    ).scalar()
    shifted_df = OrderedWindow(df, ["draw", "row_no"]).with_next("donor", *columns)
    return shifted_df.withColumn("donor", F.coalesce("donor", first_values))


def compute_permutation_importance(
    model: PipelineModel, test_df: DataFrame, report_path: str
) -> DataFrame:
    """Write and return the drop in ROC AUC on usable test events when each feature is permuted individually."""
    input_stage, *remaining_stages = model.stages
    feature_by_column = {
        column: name for name, columns in INPUT_COLUMNS.items() for column in columns
    }
    permuted_cols = {
        column: F.when(F.col("input_name") == name, F.col("donor")[column]).otherwise(
            F.col(column)
        )
        for column, name in feature_by_column.items()
    }
    permuted_df = (
        _with_permuted_columns(
            input_stage.transform(usable_events(test_df)).select(
                "row_no", "is_anomaly", *feature_by_column
            ),
            list(feature_by_column),
        )
        .withColumn("input_name", F.explode(F.lit(["none", *INPUT_COLUMNS])))
        .withColumns(permuted_cols)
    )
    score_counts = materialize(
        score(PipelineModel(remaining_stages), permuted_df)
        .groupBy("input_name", "is_anomaly", "score")
        .count()
    )
    auc_by_feature = dict(
        roc_and_accuracy(score_counts, ["input_name"], "count")
        .select("input_name", "roc_auc")
        .collect()
    )
    baseline_auc = auc_by_feature.get("none")
    importances = {
        name: None if baseline_auc is None else baseline_auc - auc_by_feature[name]
        for name in INPUT_COLUMNS
    }
    ranking = [
        {
            "input_name": name,
            "test_auc": baseline_auc,
            "shuffled_auc": auc_by_feature.get(name),
            "importance": importances[name],
        }
        | {"importance_rank": rank}
        for rank, name in enumerate(
            sorted(importances, key=lambda name: (-(importances[name] or 0), name)), 1
        )
    ]
    schema = "input_name string, test_auc double, shuffled_auc double, importance double, importance_rank int"
    report_table = OutputTable(test_df.sparkSession, report_path)
    report_table.replace(from_records(test_df.sparkSession, ranking, schema))
    return report_table.read()
