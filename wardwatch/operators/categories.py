"""Dictionary encoding for categorical columns.

A dictionary covers several input columns and has the schema ``column_name, value, code``. It is an ordinary
DataFrame, built in one pass and never collected to the driver, so it may be as large as the data.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.operators.counting import rank_rows, row_weight, unpivot_columns
from wardwatch.operators.lookup import left_join_lookup, fits_broadcast
from wardwatch.session import materialize


def _assign_codes(values: DataFrame, *order_by: Column | str) -> DataFrame:
    return materialize(
        rank_rows(values, "code", *order_by, group_by=["column_name"], first=0)
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Return the ``event_count`` per ``column_name`` and non-null ``value``, optionally weighted by ``weight_col``."""
    unpivoted = unpivot_columns(df, columns, keep=[weight_col] if weight_col else [])
    return unpivoted.groupBy("column_name", "value").agg(
        F.sum(row_weight(weight_col)).alias("event_count")
    )


def index_by_frequency(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Assign zero-based codes by descending frequency, breaking ties in code point order."""
    return _assign_codes(
        value_counts(df, columns, weight_col), -F.col("event_count"), "value"
    )


def index_by_value(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign zero-based codes in code point order."""
    return _assign_codes(unpivot_columns(df, columns).distinct(), "value")


def index_by_first_appearance(
    df: DataFrame, columns: Sequence[str], row_key: str
) -> DataFrame:
    """Assign zero-based codes by each value's minimum ``row_key``, so later rows never change existing codes."""
    unpivoted = unpivot_columns(df, columns, keep=[row_key])
    return _assign_codes(
        unpivoted.groupBy("column_name", "value").agg(
            F.min(row_key).alias("first_row")
        ),
        "first_row",
    )


def dictionary_sizes(dictionary: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return the cardinality of each column in the dictionary."""
    return (
        dictionary.agg(
            *[F.count_if(F.col("column_name") == name).alias(name) for name in columns]
        )
        .first()
        .asDict()
    )


def with_codes(
    df: DataFrame, dictionary: DataFrame, output_cols: Mapping[str, str], row_key: str
) -> DataFrame:
    """Encode each column into the one that ``output_cols`` maps it to. Null and unseen values get a null code."""
    can_broadcast = fits_broadcast(dictionary)
    for column, output_col in output_cols.items():
        codes = (
            dictionary.filter(F.col("column_name") == column)
            .select("value", "code")
            .toDF(column, output_col)
        )
        df = left_join_lookup(df, codes, [column], row_key, can_broadcast)
    return df
