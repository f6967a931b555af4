"""Batch readers. Every table is read with an explicit schema to avoid a schema inference pass."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardwatch.schema import TABLE_SCHEMAS
from wardwatch.sources.outputs import OutputTable


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a standard table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a standard table from a data directory."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_as(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet files or another job's output with the columns of a standard table."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[table])
    output = OutputTable(spark, path)
    return (
        output.read().select(*schema.names)
        if output.exists()
        else spark.read.schema(schema).parquet(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of ``file_name`` and ``line_text``. Supports LF and CRLF line endings."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_name"),
        F.regexp_replace("value", r"\r\z", "").alias("line_text"),
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash file metadata to detect added, removed or rewritten files under ``path``. File contents are not read."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"
