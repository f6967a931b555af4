"""Remove boilerplate lines that repeat across documents, such as menus, footers and disclaimers.

The first pass builds two Bloom filters. The second pass shuffles only the SHA-256 digests of lines that the seen-twice
filter flags as candidates, to count them exactly and choose which document keeps each. The third rewrites the texts.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import compress
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wardwatch.llm.batches import map_arrow_partitions, apply_arrow_udf, slice_batches
from wardwatch.llm.bloom import DuplicateBloomFilter, build_duplicate_filter
from wardwatch.llm.documents import (
    row_key,
    unused_column_name,
    utf8,
    with_collected_items,
)
from wardwatch.operators.lookup import left_join_lookup
from wardwatch.session import materialize

MIN_CHARS = 20
MIN_DOCUMENTS = 3


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    keep: Literal["first", "last"] = "first",
    with_counts: bool = True,
    expected_lines: int | None = None,
) -> DataFrame:
    """Remove repeated lines from ``text``; ``with_counts`` adds ``n_lines`` (before removal) and ``n_dropped``.

    Lines are split on line feeds and compared after stripping ASCII whitespace and lowercasing A-Z. A line with at
    least ``min_chars`` code points that appears under at least ``min_documents`` ids is kept only under the first or
    last id, which retains all its occurrences. Rows with the same id count as one document. Rows with a null id do not
    count toward the threshold and lose all repeated lines. A null or empty text counts as one empty line and is left
    unchanged. No rows are dropped.

    ``expected_lines`` sizes the Bloom filters and skips the line-counting scan. A bad estimate only affects speed.
    """
    if min_documents < 2:
        raise ValueError(
            "A line must be in at least two documents to count as repeated."
        )
    keep_agg = {"first": F.min, "last": F.max}[keep]
    texts = docs.select(row_key().alias("key"), utf8().alias("text"))
    line_count = (
        expected_lines
        or docs.agg(F.sum(F.regexp_count("text", F.lit("\n")) + 1)).first()[0]
        or 0
    )

    def hash_batch_lines(batch: pa.Array) -> np.ndarray:
        return _hash_lines(
            line for text in batch.to_pylist() for line in _index_lines(text, min_chars)
        )

    duplicate_filter = build_duplicate_filter(
        texts.select("text"), hash_batch_lines, line_count
    )
    candidates = materialize(
        map_arrow_partitions(
            texts,
            lambda batches: _find_candidate_lines(batches, duplicate_filter, min_chars),
            "key struct<doc_id: bigint, text_hash: bigint>, digest binary, numbers array<int>",
        )
    )
    repeated_lines = materialize(
        candidates.groupBy("digest")
        .agg(
            F.count_distinct("key.doc_id").alias("documents"),
            keep_agg("key.doc_id").alias("keeper"),
        )
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )
    lines_to_drop = (
        left_join_lookup(candidates, repeated_lines, ["digest"], "key")
        .filter(
            F.col("keeper").isNotNull()
            & ~F.col("keeper").eqNullSafe(F.col("key.doc_id"))
        )
        .select("key", F.explode("numbers").alias("item"))
    )
    temp_col = unused_column_name(docs, "_lines")
    rewritten = apply_arrow_udf(
        _remove_lines,
        "text binary, n_lines bigint, n_dropped bigint",
        utf8(),
        F.col(temp_col),
    )
    count_columns = {
        field: F.col(temp_col)[field]
        for field in ("n_lines", "n_dropped")
        if with_counts
    }
    return (
        with_collected_items(docs, row_key(), lines_to_drop, temp_col, item_bytes=4)
        .withColumn(temp_col, rewritten)
        .withColumns(
            {
                "text": F.coalesce(F.col(temp_col)["text"].cast("string"), "text"),
                **count_columns,
            }
        )
        .drop(temp_col)
    )


def _index_lines(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    """Map each normalized line of at least ``min_chars`` code points to its line numbers in the text."""
    line_numbers = defaultdict(list)
    for line_number, line in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
        if (
            len(line) >= 4 * min_chars
            or len(line.decode(errors="replace")) >= min_chars
        ):
            line_numbers[line].append(line_number)
    return line_numbers


def _hash_lines(lines: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, lines), np.uint64)


def _find_candidate_lines(
    batches: Iterable[pa.RecordBatch],
    duplicate_filter: DuplicateBloomFilter,
    min_chars: int,
) -> Iterator[tuple]:
    for batch in slice_batches(batches):
        texts = enumerate(batch["text"].to_pylist())
        entries = [
            (row, *entry)
            for row, text in texts
            for entry in _index_lines(text, min_chars).items()
        ]
        if entries := list(
            compress(
                entries,
                duplicate_filter.suspects(_hash_lines(line for _, line, _ in entries)),
            )
        ):
            rows, lines, line_numbers = zip(*entries)
            yield batch["key"].take(list(rows)), [
                sha256(line).digest() for line in lines
            ], line_numbers


def _remove_lines(texts: pa.Array, dropped: pa.Array) -> Iterator[tuple]:
    """Yield each rewritten text (null if unchanged) with its original and dropped line counts."""
    for text, drop_indices in zip(texts.to_pylist(), map(set, dropped.to_pylist())):
        lines = text.split(b"\n")
        cleaned_text = (
            b"\n".join(
                line for index, line in enumerate(lines) if index not in drop_indices
            )
            if drop_indices
            else None
        )
        yield cleaned_text, len(lines), len(drop_indices)
