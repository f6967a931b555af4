"""Helpers for processing text with NumPy and Arrow inside Spark tasks, in batches of bounded byte size."""

import re
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from wardwatch.session import ship_library

SLICE_BYTES = 2**20
TRANSFER_BYTES = 2**22
SCAN_BATCH_ROWS = 256

# Base for all polynomial hashes here: an odd multiplier with well-mixed bits (2**64 divided by the golden ratio).
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most ``limit``. An oversized row gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + limit, side="right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``limit`` bytes of ``text``."""
    for batch in batches:
        for row_slice in slices(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[row_slice]


def chunk_long_text(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a single oversized text at whitespace into chunks of about ``limit`` bytes. Yield other batches unchanged."""
    if len(texts) != 1 or texts.nbytes <= limit:
        yield texts
        return
    for chunk_match in re.finditer(rb"(?s).{1,%d}\S*" % limit, texts[0].as_py()):
        yield pa.array([chunk_match[0]], pa.binary())


def _configure_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow and Parquet reader batch sizes, unless already configured.

    Spark's defaults suit small rows. With documents, each worker would hold several copies of a 64 MB batch, and each
    scan task a buffer of 4,096 texts that grows by doubling.
    """
    ship_library(spark)
    batch_limits = {
        "spark.sql.execution.arrow.maxBytesPerBatch": TRANSFER_BYTES,
        "spark.sql.parquet.columnarReaderBatchSize": SCAN_BATCH_ROWS,
    }
    for config_key, limit in batch_limits.items():
        if spark.conf.get(config_key, None) is None:
            spark.conf.set(config_key, limit)


def apply_arrow_udf(
    batch_fn: Callable,
    return_type: str,
    texts: Column,
    *extra_columns: Column,
    limit: int = SLICE_BYTES
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF. It receives Arrow arrays and must return one value per row.

    ``texts`` must contain non-null binary values or lists. Each call receives about ``limit`` bytes or list elements.
    """
    _configure_workers(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            length_fn = (
                pc.list_value_length
                if isinstance(columns[0], pa.ListArray)
                else pc.binary_length
            )
            for row_slice in slices(length_fn(columns[0]).to_numpy(), limit):
                yield pa.array(
                    batch_fn(*(column[row_slice] for column in columns)), arrow_type
                )

    return F.arrow_udf(process_batches, return_type)(texts, *extra_columns)


def map_arrow_partitions(
    df: DataFrame, partition_fn: Callable, schema: str
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's record batches. It must yield batches of columns in ``schema`` order."""
    _configure_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(batches):
        for columns in partition_fn(batches):
            yield pa.record_batch(
                [
                    pa.array(values, field.type)
                    for values, field in zip(columns, arrow_schema)
                ],
                arrow_schema,
            )

    return df.mapInArrow(process_partition, schema)


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the zero-copy inverse of :func:`flatten_binary_array`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def normalize_code_points(
    texts: pa.Array, keep_digits: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and each text's offset. Non-letters map to 0, except digits with ``keep_digits``.

    An extra 0 delimiter precedes each text and follows the last one.
    """
    decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
    code_points = np.frombuffer(
        " ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
    )
    return _get_normalization_table(keep_digits).take(code_points), np.cumsum(
        [0, *(len(text) + 1 for text in decoded)]
    )


@cache
def _get_normalization_table(keep_digits: bool) -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    table = code_points * (np.strings.isalnum if keep_digits else np.strings.isalpha)(
        characters
    )
    uppercase_code_points = np.flatnonzero(np.strings.istitle(characters) & (table > 0))
    table[uppercase_code_points] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase_code_points
    ]
    return table


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]


def run_lengths(starts: np.ndarray, total_length: int) -> np.ndarray:
    """Return the lengths of the runs beginning at ``starts`` in an array of ``total_length`` elements."""
    ends = np.full(len(starts), total_length)
    ends[:-1] = starts[1:]
    return ends - starts


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return offsets + np.arange(len(offsets))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """Return ``base`` raised to the powers 1 through ``count``, modulo 2**64."""
    return np.cumprod(np.full(count, base))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective finalizer to 64-bit hashes so that high and low bits are equally well mixed."""
    hashes = (hashes ^ (hashes >> 32)) * HASH_BASE
    return hashes ^ (hashes >> 29)
