"""Random forest, gradient-boosted tree and multilayer perceptron classifiers on categorical and seasonal features."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.evaluation.metrics import (
    classification_report,
    error_metrics,
    filter_labelled,
)
from wardwatch.features.splits import (
    SEED,
    THREE_WAY_SEED,
    THREE_WAY_FRACTIONS,
    select_split,
    with_split,
)
from wardwatch.functions.scales import seasonal_basis_sql, severity_level_sql
from wardwatch.functions.times import month_start
from wardwatch.models.inputs import (
    MAX_TRAINING_ROWS,
    repartition_deterministically,
    fit_feature_pipeline,
    get_max_cardinality,
    prepare_examples,
    aggregate_weighted_rows,
)
from wardwatch.models.risk import RISK_INPUTS, usable_events
from wardwatch.models.scoring import Trained, evaluate_model, score
from wardwatch.operators.counting import drop_null_rows
from wardwatch.schema import CATEGORY_COLUMNS, SEVERITIES
from wardwatch.session import materialize

# A random forest runs every row through all its trees on each pass, so even a small partition keeps a task busy.
FOREST_ROWS_PER_TASK = 1_000


def filter_known_severity(history: DataFrame) -> DataFrame:
    """Return the labelled events that have one of the three known severities."""
    return filter_labelled(history).filter(F.col("severity").isin(*SEVERITIES))


def train_anomaly_forest(
    history: DataFrame,
    trees: int = 100,
    depth: int = 5,
    max_rows: int = MAX_TRAINING_ROWS,
) -> Trained:
    """Train a random forest on event type, location and severity. Null and unseen values share one category.

    Each tree bootstraps from the unaggregated training events, downsampled to about ``max_rows`` if there are more.
    """
    split_df = with_split(
        filter_labelled(history).select("row_no", *CATEGORY_COLUMNS, "is_anomaly")
    )
    weighted_df = aggregate_weighted_rows(split_df, "split_name", *CATEGORY_COLUMNS)
    train_df = repartition_deterministically(
        select_split(split_df, "train").withColumn("weight", F.lit(1)),
        max_rows,
        FOREST_ROWS_PER_TASK,
    )
    feature_pipeline = fit_feature_pipeline(train_df, {}, CATEGORY_COLUMNS, "indexes")
    forest = RandomForestClassifier(
        labelCol="is_anomaly",
        weightCol="weight",
        numTrees=trees,
        maxDepth=depth,
        maxBins=get_max_cardinality(feature_pipeline),
        cacheNodeIds=True,
        seed=SEED,
    )
    # Spark ML requires at least as many examples as categories, so add a zero-weight row for the unseen-value index.
    placeholder_df = history.sparkSession.sql("SELECT 0 AS is_anomaly, 0 AS weight")
    examples = prepare_examples(
        train_df.unionByName(placeholder_df, allowMissingColumns=True),
        feature_pipeline,
        "weight",
    )
    model = PipelineModel([*feature_pipeline.stages, forest.fit(examples)])
    return Trained(
        model,
        split_df,
        evaluate_model(model, select_split(weighted_df, "test"), "weight"),
        weighted_df.select(*CATEGORY_COLUMNS),
    )


def train_seasonal_trees(history: DataFrame, max_trees: int = 100) -> Trained:
    """Train gradient-boosted trees with early stopping on the validation split.

    The features are severity, one-hot encoded event type and location, and twelve seasonal basis values.
    """
    events = drop_null_rows(filter_known_severity(history), "event_time").drop(
        "details"
    )
    split_df = with_split(events, THREE_WAY_FRACTIONS, THREE_WAY_SEED)
    weighted_df = aggregate_weighted_rows(
        split_df,
        "split_name",
        *CATEGORY_COLUMNS,
        F.to_date("event_time").alias("event_time"),
    )
    train_df = select_split(weighted_df, "train")
    numeric_exprs = {
        "severity_level": severity_level_sql(lowest=0)
    } | seasonal_basis_sql("dayofyear(event_time)")
    feature_pipeline = fit_feature_pipeline(
        train_df, numeric_exprs, ["event_type", "event_location"], weight="weight"
    )
    train_val_df = weighted_df.filter(F.col("split_name") != "test").withColumn(
        "monitors", F.col("split_name") == "validation"
    )
    gbt_model = GBTClassifier(
        labelCol="is_anomaly",
        weightCol="weight",
        validationIndicatorCol="monitors",
        validationTol=0.001,
        maxIter=max_trees,
        stepSize=0.3,
        checkpointInterval=4,
        seed=THREE_WAY_SEED,
    ).fit(
        prepare_examples(
            repartition_deterministically(train_val_df),
            feature_pipeline,
            "weight",
            "monitors",
        )
    )
    model = PipelineModel([*feature_pipeline.stages, gbt_model])
    predictions = materialize(
        score(model, select_split(weighted_df, "test")).select(
            "is_anomaly", "score", "prediction", "weight"
        )
    )
    errors = (
        error_metrics(predictions, weight="weight")
        .filter(F.col("basis") == "prediction")
        .drop("basis")
    )
    report = (
        errors.first().asDict()
        | classification_report(predictions, weight="weight").first().asDict()
    )
    return Trained(model, split_df, report | {"trees": gbt_model.getNumTrees})


def train_perceptron(history: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Trained:
    """Train a 4-10-5-2 multilayer perceptron on the month and the three category indexes.

    The four features are standardised because raw indexes in the dozens would saturate the sigmoid units. Indexers and
    scaler are fitted on all training events; the network is fitted on a sample of about ``max_rows`` if there are more.
    """
    split_df = with_split(usable_events(history)).withColumn(
        "event_time", month_start(F.col("event_time"))
    )
    weighted_df = aggregate_weighted_rows(split_df, "split_name", *RISK_INPUTS)
    numeric_exprs = {"month_no": "month(event_time)"}
    feature_pipeline = fit_feature_pipeline(
        select_split(weighted_df, "train"),
        numeric_exprs,
        CATEGORY_COLUMNS,
        "indexes",
        "standard",
        "weight",
    )
    perceptron = MultilayerPerceptronClassifier(
        labelCol="is_anomaly", layers=[4, 10, 5, 2], seed=SEED
    )
    examples = prepare_examples(
        repartition_deterministically(select_split(split_df, "train"), max_rows),
        feature_pipeline,
    )
    model = PipelineModel([*feature_pipeline.stages, perceptron.fit(examples)])
    return Trained(
        model,
        split_df,
        evaluate_model(model, select_split(weighted_df, "test"), "weight"),
        weighted_df.select(*RISK_INPUTS),
    )
