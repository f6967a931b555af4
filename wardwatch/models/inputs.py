"""Pipeline stages that build ``features`` from raw event columns, and helpers for preparing training data."""

from collections.abc import Mapping, Sequence
from math import ceil
from typing import Literal, get_args

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    MinMaxScaler,
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions import draws
from wardwatch.operators.categories import value_counts
from wardwatch.operators.counting import row_weight, unpivot_columns
from wardwatch.operators.lookup import fits_broadcast
from wardwatch.session import from_records, materialize

Encoding = Literal["indicators", "indexes", "rates"]
Scaling = Literal["standard", "minmax"]

# Target encoding pseudo-count: each value's anomaly rate is smoothed with this many events at the global rate.
RATE_SMOOTHING = 50.0

# Default cap on the unaggregated labelled events used to fit a classifier. All events are still scored.
MAX_TRAINING_ROWS = 20_000_000

MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 250_000
DEFAULT_TASKS = 8

# Declares the label as binary, which saves the estimator a pass over the data and works even if only one class occurs.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def build_vocabularies(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, list[str]]:
    """Return each column's distinct values by descending frequency, breaking ties in code point order.

    Vocabularies are shipped to every task with the model, so this raises ``ValueError`` if they are too large to
    broadcast.
    """
    counts = materialize(value_counts(df, columns, weight))
    if not fits_broadcast(counts):
        raise ValueError(
            f"The columns {list(columns)} have too many different values for a model to carry."
        )
    sorted_counts = sorted(
        counts.collect(), key=lambda row: (-row.event_count, row.value)
    )
    return {
        column: [row.value for row in sorted_counts if row.column_name == column]
        for column in columns
    }


def _add_columns_stage(expressions: Sequence[str]) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {', '.join(expressions)} FROM __THIS__")


def _derived_column_names(categorical_cols: Sequence[str], suffix: str) -> list[str]:
    return [f"_{column}_{suffix}" for column in categorical_cols]


def build_feature_stages(
    numeric_exprs: Mapping[str, str],
    categorical_cols: Sequence[str],
    one_hot: bool = True,
    scaling: Scaling | None = None,
) -> list[Estimator | Transformer]:
    """Build the unfitted stages: input expressions, indexers, optional one-hot encoder, assembler and optional scaler.

    The first stage adds each numeric and categorical feature as an underscore-prefixed column.
    """
    if scaling not in (None, *get_args(Scaling)):
        raise ValueError(
            f"Scaling must be one of {get_args(Scaling)}, got {scaling!r}."
        )
    index_cols = _derived_column_names(categorical_cols, "index")
    encoded_cols = _derived_column_names(
        categorical_cols, "encoded" if one_hot else "index"
    )
    # Spark ML rejects the empty string as a category, so prefix every value.
    input_exprs = {
        column: f"concat('=', {column})" for column in categorical_cols
    } | dict(numeric_exprs)
    stages = [
        _add_columns_stage([f"{sql} AS _{name}" for name, sql in input_exprs.items()])
    ]
    for column, index_col in zip(categorical_cols, index_cols):
        stages.append(
            StringIndexer(
                inputCol=f"_{column}", outputCol=index_col, handleInvalid="keep"
            )
        )
    if one_hot:
        stages.append(OneHotEncoder(inputCols=index_cols, outputCols=encoded_cols))
    assembler = VectorAssembler(
        inputCols=[*(f"_{name}" for name in numeric_exprs), *encoded_cols],
        handleInvalid="keep",
    )
    stages.append(assembler.setOutputCol("_unscaled" if scaling else "features"))
    if scaling:
        scaler = (
            StandardScaler(withMean=True) if scaling == "standard" else MinMaxScaler()
        )
        stages.append(scaler.setParams(inputCol="_unscaled", outputCol="features"))
    return stages


def _build_target_encoding_sql(
    indexed_df: DataFrame, cardinalities: Mapping[str, int], weight: str | None
) -> list[str]:
    """Build a SQL expression for each index column that looks up its smoothed anomaly rate.

    A column's cardinality is also its index for unseen values. Unlike ``TargetEncoder``, this supports sample weights,
    and lookup cost is independent of cardinality.
    """
    category_stats = (
        unpivot_columns(
            indexed_df.withColumn("_events", row_weight(weight)),
            list(cardinalities),
            keep=["_events", "is_anomaly"],
        )
        .groupBy("column_name", F.col("value").cast("int"))
        .agg(F.sum("_events"), F.sum(F.col("_events") * F.col("is_anomaly")))
        .collect()
    )
    totals = {
        name: np.zeros((2, cardinality + 1))
        for name, cardinality in cardinalities.items()
    }
    for name, index, *sums in category_stats:
        totals[name][:, index] = sums
    lookup_exprs = []
    for name, (event_counts, anomaly_counts) in totals.items():
        rates = (
            anomaly_counts + RATE_SMOOTHING * anomaly_counts.sum() / event_counts.sum()
        ) / (event_counts + RATE_SMOOTHING)
        lookup_exprs.append(
            f"from_json('{rates.tolist()}', 'array<double>')[int({name})]"
        )
    return lookup_exprs


def _build_moment_matched_rows(vectors: DataFrame, weight: str | None) -> DataFrame:
    """Build two vectors that match the weighted mean and standard deviation of the data.

    ``StandardScaler`` does not support sample weights, so it is fitted on these instead. The statistics are rounded
    because the last digits of a floating-point sum depend on task completion order.
    """
    sample_weight = row_weight(weight).cast("double")
    moments = Summarizer.metrics("mean", "variance").summary(
        F.col("_unscaled"), sample_weight
    )
    (mean, variance), weight_sum, weight_sq_sum = vectors.agg(
        moments, F.sum(sample_weight), F.sum(sample_weight * sample_weight)
    ).first()
    half_variance = (
        variance.toArray()
        * (weight_sum - weight_sq_sum / weight_sum)
        / max(weight_sum - 1, 1)
        / 2
    )
    mean, offset = (
        np.array([float(f"{x:.10g}") for x in values])
        for values in (mean.toArray(), half_variance**0.5)
    )
    records = [
        {"inputs": (mean - offset).tolist()},
        {"inputs": (mean + offset).tolist()},
    ]
    synthetic_df = from_records(vectors.sparkSession, records, "inputs array<double>")
    return synthetic_df.select(array_to_vector(F.col("inputs")).alias("_unscaled"))


def fit_feature_pipeline(
    train_df: DataFrame,
    numeric_exprs: Mapping[str, str],
    categorical_cols: Sequence[str],
    encoding: Encoding = "indicators",
    scaling: Scaling | None = None,
    weight: str | None = None,
) -> PipelineModel:
    """Fit the pipeline that builds ``features`` from named SQL expressions and categorical columns.

    Categorical columns are one-hot encoded, indexed by descending frequency, or target encoded with the anomaly rate.
    Null and unseen values map to an all-zero vector, the next index or the global rate respectively, so every row can
    be scored. Frequencies, rates and scaling all use the ``weight`` column as the sample weight.
    """
    vocabularies = build_vocabularies(train_df, categorical_cols, weight)
    if not any(vocabularies.values()) and train_df.isEmpty():
        raise ValueError("There are no usable rows to train on.")
    input_stage, *unfitted_stages = build_feature_stages(
        numeric_exprs, categorical_cols, encoding == "indicators", scaling
    )
    indexer_labels = [
        [f"={value}" for value in values] or ["none"]
        for values in vocabularies.values()
    ]
    stages = [input_stage]
    remaining_stages = unfitted_stages[len(indexer_labels) :]
    for labels, indexer in zip(indexer_labels, unfitted_stages):
        stages.append(
            StringIndexerModel.from_labels(
                labels, indexer.getInputCol(), indexer.getOutputCol(), "keep"
            )
        )
    if encoding == "rates":
        cardinalities = dict(
            zip(
                _derived_column_names(categorical_cols, "index"),
                map(len, indexer_labels),
            )
        )
        encoded_cols = _derived_column_names(categorical_cols, "encoded")
        rate_exprs = _build_target_encoding_sql(
            PipelineModel(stages).transform(train_df), cardinalities, weight
        )
        stages.append(
            _add_columns_stage(
                [f"{sql} AS {name}" for sql, name in zip(rate_exprs, encoded_cols)]
            )
        )
        remaining_stages[0].setInputCols(
            [*(f"_{name}" for name in numeric_exprs), *encoded_cols]
        )
    if scaling == "standard":
        *assembly_stages, scaler = remaining_stages
        remaining_stages = [
            *assembly_stages,
            scaler.fit(
                _build_moment_matched_rows(
                    _fit_pipeline(stages + assembly_stages, train_df).transform(
                        train_df
                    ),
                    weight,
                )
            ),
        ]
    return _fit_pipeline(stages + remaining_stages, train_df)


def _fit_pipeline(
    stages: list[Estimator | Transformer], train_df: DataFrame
) -> PipelineModel:
    return Pipeline(stages=stages).fit(train_df)


def get_max_cardinality(feature_pipeline: PipelineModel) -> int:
    """Return the highest cardinality of any categorical column, including the index for unseen values."""
    return 1 + max(
        len(stage.labels)
        for stage in feature_pipeline.stages
        if isinstance(stage, StringIndexerModel)
    )


def aggregate_weighted_rows(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate to one training row per label and key combination, with the event count as ``weight``.

    For low-cardinality features, this keeps the training set bounded as the history grows.
    """
    return materialize(
        df.groupBy("is_anomaly", *keys).agg(F.count("*").alias("weight"))
    )


def downsample_rows(df: DataFrame, max_rows: int | None) -> tuple[DataFrame, int]:
    """Sample by ``row_no`` down to about ``max_rows`` rows if needed, and return the rows and their expected count."""
    row_count = df.count()
    if max_rows and row_count > max_rows:
        return (
            df.filter(
                draws.uniform("row_no", row_count, "training") < max_rows / row_count
            ),
            max_rows,
        )
    return df, row_count


def repartition_deterministically(
    df: DataFrame,
    max_rows: int | None = None,
    min_rows_per_task: int = MIN_ROWS_PER_TASK,
    partition_multiple: int = 1,
) -> DataFrame:
    """Repartition and sort training rows so that their layout depends only on their content and count.

    Estimators sample per partition and zip rows by position, so a deterministic layout makes a fit reproducible on any
    cluster and after executor loss. Rows must be unique, so include their key. Inputs larger than ``max_rows`` are
    sampled by ``row_no`` to about that size. ``min_rows_per_task`` is the smallest partition worth its own task, and
    the partition count is rounded up to a multiple of ``partition_multiple``.
    """
    df, row_count = downsample_rows(df, max_rows)
    num_partitions = max(
        min(DEFAULT_TASKS, row_count // min_rows_per_task),
        row_count // MAX_ROWS_PER_TASK + 1,
    )
    row_hash = F.xxhash64(*df.columns)
    partitioned_df = df.repartition(
        ceil(num_partitions / partition_multiple) * partition_multiple, row_hash
    ).sortWithinPartitions(row_hash)
    return materialize(
        partitioned_df.withMetadata("is_anomaly", _BINARY_LABEL_METADATA)
    )


def prepare_examples(
    df: DataFrame, feature_pipeline: PipelineModel, *extra_cols: str
) -> DataFrame:
    """Return ``features``, the label and ``extra_cols`` for rows from :func:`repartition_deterministically`.

    Feature vectors are computed lazily as the estimator reads them, so wide or centred vectors are never materialized.
    """
    return feature_pipeline.transform(df).select("features", "is_anomaly", *extra_cols)
