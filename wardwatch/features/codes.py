"""Categorical encodings for event type, location and severity."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.scales import DEFAULT_AS_OF, severity_level, time_features
from wardwatch.operators import categories
from wardwatch.operators.counting import drop_null_rows
from wardwatch.schema import CATEGORY_COLUMNS
from wardwatch.sources.outputs import OutputTable

CODE_COLUMNS = {
    "event_type": "type_code",
    "event_location": "location_code",
    "severity": "severity_code",
}
INDICATOR_COLUMNS = {"event_type": "type_flags", "event_location": "location_flags"}


def build_frequency_index(events: DataFrame) -> DataFrame:
    """Build the category index used by the models, with 0 assigned to the most frequent value."""
    return categories.index_by_frequency(events, CATEGORY_COLUMNS).withColumnsRenamed(
        {"value": "category_value", "code": "category_index"}
    )


def encode_by_first_seen(stored_events: DataFrame) -> DataFrame:
    """Label-encode the three categorical columns in order of first appearance, using -1 for null."""
    category_index = categories.index_by_first_appearance(
        stored_events, CATEGORY_COLUMNS, "row_id"
    )
    encoded = categories.with_codes(
        stored_events, category_index, CODE_COLUMNS, "row_id"
    )
    return encoded.select("row_id", *CODE_COLUMNS.values()).fillna(
        -1, list(CODE_COLUMNS.values())
    )


def dummy_encode_events(history: DataFrame, positions_path: str) -> DataFrame:
    """Encode severity as an ordinal and type and location as one-hot arrays; write the position-to-value mapping."""
    category_index = categories.index_by_value(history, list(INDICATOR_COLUMNS))
    OutputTable(history.sparkSession, positions_path).replace(category_index)
    cardinalities = categories.dictionary_sizes(category_index, list(INDICATOR_COLUMNS))

    def one_hot_encode(column: str) -> Column:
        code = F.col(INDICATOR_COLUMNS[column])
        size = cardinalities[column]
        zero = F.lit(0)
        one_hot = F.concat(
            F.array_repeat(zero, code),
            F.array(F.lit(1)),
            F.array_repeat(zero, size - 1 - code),
        )
        return F.coalesce(one_hot, F.array_repeat(zero, size)).alias(
            INDICATOR_COLUMNS[column]
        )

    encoded = categories.with_codes(
        history, category_index, INDICATOR_COLUMNS, "row_no"
    )
    return encoded.select(
        "row_no",
        severity_level(lowest=0).alias("severity_code"),
        *map(one_hot_encode, INDICATOR_COLUMNS)
    )


def build_sparse_risk_vectors(
    history: DataFrame, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build sparse vectors (non-zero indices and values) from the five time features and one-hot encoded categories.

    Each one-hot encoding drops its least frequent value, which is implied by the remaining indicators.
    """
    events = drop_null_rows(history, "event_time", *CATEGORY_COLUMNS)
    category_index = categories.index_by_frequency(events, CATEGORY_COLUMNS)
    numeric_features = time_features(as_of)
    slots = [
        (F.col(name) != 0, F.lit(index), F.col(name).cast("double"))
        for index, name in enumerate(numeric_features)
    ]
    size = len(numeric_features)
    for column, cardinality in categories.dictionary_sizes(
        category_index, CATEGORY_COLUMNS
    ).items():
        code = F.col(CODE_COLUMNS[column])
        slots.append((code < cardinality - 1, code + size, F.lit(1.0)))
        size += cardinality - 1
    return (
        categories.with_codes(events, category_index, CODE_COLUMNS, "row_no")
        .withColumns(numeric_features)
        .select(
            "row_no",
            F.lit(size).alias("vector_size"),
            F.array_compact(
                F.array(*[F.when(is_nonzero, index) for is_nonzero, index, _ in slots])
            ).alias("positions"),
            F.array_compact(
                F.array(*[F.when(is_nonzero, value) for is_nonzero, _, value in slots])
            ).alias("entries"),
        )
    )
