"""Helpers for reading a corpus and joining results back to its documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators import lookup
from wardwatch.session import materialize
from wardwatch.sources.tables import table_path

ROW_KEY_BYTES = 64


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus from a data directory: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items to exclude from the training data: ``item_id`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def utf8(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def row_key() -> Column:
    """Build the document join key. The text hash distinguishes documents with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores until it doesn't collide with an existing column."""
    existing_cols = {column.lower() for column in df.columns}
    while name in existing_cols:
        name += "_"
    return name


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    name = unused_column_name(docs, "_result")
    docs = docs.withColumn(name, struct_col)
    return docs.withColumns(
        {field: F.col(name)[field] for field in docs.schema[name].dataType.names}
    ).drop(name)


def join_by_key(
    docs: DataFrame, key: Column, table: DataFrame, table_bytes: int, how: str
) -> DataFrame:
    """Join on the table's ``key`` column, broadcasting the table if it is small enough to avoid shuffling ``docs``."""
    left_key = unused_column_name(docs, "_key")
    right_key = unused_column_name(docs, "_table_key")
    table = table.withColumnRenamed("key", right_key)
    table = (
        F.broadcast(table)
        if table_bytes <= lookup.BROADCAST_BYTES
        else table.hint("merge")
    )
    return (
        docs.withColumn(left_key, key)
        .join(table, F.col(left_key) == F.col(right_key), how)
        .drop(left_key, right_key)
    )


def with_collected_items(
    docs: DataFrame, key: Column, items: DataFrame, output_col: str, item_bytes: int
) -> DataFrame:
    """Add a possibly empty array of the distinct ``item`` values matching each document's ``key``.

    Items must be positions in the document, so that array size is bounded by text length. ``output_col`` must not
    collide with an existing column.
    """
    collected = materialize(
        items.groupBy("key").agg(F.collect_set("item").alias(output_col))
    )
    size_bytes = (
        collected.agg(
            F.sum(ROW_KEY_BYTES + item_bytes * F.size(output_col).cast("bigint"))
        ).first()[0]
        or 0
    )
    return join_by_key(docs, key, collected, size_bytes, "left").withColumn(
        output_col, F.coalesce(output_col, F.array())
    )
