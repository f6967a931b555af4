"""Backtest of the anomaly risk forecast by location, event type and month."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.evaluation.metrics import filter_labelled
from wardwatch.functions.times import month_start, time_literal
from wardwatch.models.inputs import (
    repartition_deterministically,
    fit_feature_pipeline,
    prepare_examples,
    aggregate_weighted_rows,
)
from wardwatch.models.scoring import score
from wardwatch.operators.counting import drop_null_rows

DEFAULT_CUT_OFF = datetime(2024, 10, 1)
KEYS = ("event_location", "event_type")

# Annual and semi-annual Fourier terms, which generalise to months missing from the training period.
SEASON_INPUTS = {
    f"{trig_func}_{harmonic}": f"{trig_func}(2 * pi() * {harmonic} * month(month_start) / 12)"
    for trig_func in ("sin", "cos")
    for harmonic in (1, 2)
}


def forecast_risk(history: DataFrame, cut_off: datetime = DEFAULT_CUT_OFF) -> DataFrame:
    """Fit a logistic regression on events before the cut-off, and return forecasts and actuals for the later period."""
    event_time = F.col("event_time")
    weighted_df = aggregate_weighted_rows(
        drop_null_rows(filter_labelled(history), "event_time", *KEYS),
        (event_time < time_literal(cut_off)).alias("is_past"),
        month_start(event_time).alias("month_start"),
        *KEYS,
    )
    train_df = weighted_df.filter("is_past")
    feature_pipeline = fit_feature_pipeline(
        train_df, SEASON_INPUTS, KEYS, weight="weight"
    )
    regression = LogisticRegression(
        labelCol="is_anomaly", weightCol="weight", regParam=0.01
    )
    model = PipelineModel(
        [
            *feature_pipeline.stages,
            regression.fit(
                prepare_examples(
                    repartition_deterministically(train_df), feature_pipeline, "weight"
                )
            ),
        ]
    )
    actuals = (
        weighted_df.filter(~F.col("is_past"))
        .groupBy("month_start", *KEYS)
        .agg(
            F.sum("weight").alias("event_count"),
            F.sum(F.col("weight") * F.col("is_anomaly")).alias("anomaly_count"),
        )
    )
    return score(model, actuals).select(
        *actuals.columns, F.col("score").alias("forecast_risk")
    )
