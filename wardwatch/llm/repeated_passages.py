"""Exact substring deduplication: use suffix arrays to remove every long byte string that repeats in a corpus.

Suffixes that share their first ``min_bytes`` bytes are adjacent in a suffix array. A corpus-wide suffix array does not
fit on one machine, so it is built in independent partitions. Each sliding window of ``min_bytes`` bytes selects an
*anchor* (a minimizer): the smallest hash of a shorter substring within it. Identical windows select the same anchor,
and adjacent windows usually do, so a text splits into overlapping *segments* with one anchor each. Segments that share
an anchor share a suffix array. A segment whose anchor is selected nowhere else cannot contain a repeat, so its bytes
never leave their task.

An anchor with more than ``MAX_SEGMENTS`` segments is a hot key. Its segments are deduplicated before the shuffle, and
the distinct ones are reprocessed with longer, more selective anchors. The final round uses whole windows as anchors,
so no remaining group can grow with the corpus, and no window is skipped.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.batches import (
    HASH_BASE,
    SLICE_BYTES,
    flatten_binary_array,
    map_arrow_partitions,
    apply_arrow_udf,
    powers,
    run_lengths,
    run_starts,
    slices,
    slice_batches,
)
from wardwatch.llm.documents import (
    row_key,
    unused_column_name,
    utf8,
    with_struct_fields,
    with_collected_items,
)
from wardwatch.llm.suffix_array import sort_suffixes
from wardwatch.operators.lookup import left_join_lookup
from wardwatch.session import materialize, materialize_as_parquet

MIN_BYTES = 400
MAX_SEGMENTS = 32
HASH_BATCH_SIZE = 2**15
SORT_BATCH_BYTES = 2**20
COMPARE_BATCH_SIZE = 2**20

# Intermediate texts are identified by their source document's key and their start offset in that document.
_ORIGIN_SCHEMA = "key struct<doc_id: bigint, text_hash: bigint>, offset int"


def remove_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Add ``removed_spans`` (the ``start`` and ``end`` of each maximal run of repeated bytes) and ``kept_bytes``.

    A byte of the UTF-8 text is repeated if it lies in a substring of ``min_bytes`` bytes that also occurs elsewhere,
    in any document. Occurrences may overlap but never span documents, and all are removed, including the first. Each
    row is a separate document regardless of id, so duplicate rows count as repeats of each other. Null, empty and short
    texts are unaffected. A span may end mid-character, so ``kept_bytes`` may not be valid UTF-8.
    """
    if min_bytes < 1:
        raise ValueError("A passage has at least one byte.")
    texts = docs.select(
        row_key().alias("key"), F.lit(0).alias("offset"), utf8().alias("text")
    )
    spans = _find_repeated_spans(texts, min_bytes).select(
        "key", F.expr("shiftleft(bigint(start), 32) + end AS item")
    )
    temp_col = unused_column_name(docs, "_spans")
    passages = apply_arrow_udf(
        _extract_passages,
        "removed_spans array<struct<start: int, end: int>>, kept_bytes binary",
        utf8(),
        temp_col,
    )
    return with_struct_fields(
        with_collected_items(docs, row_key(), spans, temp_col, item_bytes=8), passages
    ).drop(temp_col)


def _find_repeated_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return spans (``key``, ``start``, ``end``) that together cover exactly the repeated bytes."""
    max_candidates = max(1, min_bytes * 4 // 5)
    span_dfs, non_hot_dfs = [], []
    for num_candidates in sorted(
        {max_candidates, math.isqrt(max_candidates), 1}, reverse=True
    ):
        segments = materialize_as_parquet(
            _find_shared_segments(texts, min_bytes, num_candidates), "segments"
        )
        non_hot_dfs.append(segments.filter(F.col("group_size") <= MAX_SEGMENTS))
        hot_segments = segments.filter(F.col("group_size") > MAX_SEGMENTS).select(
            "key", "offset", "text"
        )
        if hot_segments.isEmpty():
            break
        first_occurrence = F.min(F.struct("key", "offset")).alias("first")
        distinct_segments = materialize_as_parquet(
            hot_segments.groupBy("text").agg(
                first_occurrence, F.count("*").alias("copies")
            ),
            "hot-segments",
        )
        duplicates = left_join_lookup(
            hot_segments,
            distinct_segments.filter(F.col("copies") > 1).drop("first"),
            ["text"],
            "key",
        ).dropna(subset="copies")
        span_dfs.append(
            duplicates.selectExpr(
                "key", "offset AS start", "offset + length(text) AS end"
            )
        )
        texts = distinct_segments.select("first.*", "text")
    # Groups of similar size need about the same number of suffix-sorting steps, so batch them together.
    groups = (
        reduce(DataFrame.union, non_hot_dfs)
        .repartition("anchor")
        .sortWithinPartitions("group_size", "anchor")
    )
    schema = f"{_ORIGIN_SCHEMA}, end int"
    repeats = map_arrow_partitions(
        groups,
        lambda batches: (
            _find_repeats_in_segments(batch, min_bytes)
            for batch in _rebatch_by_anchor(batches)
        ),
        schema,
    )
    return reduce(
        DataFrame.union, span_dfs, repeats.withColumnRenamed("offset", "start")
    )


def _find_shared_segments(
    texts: DataFrame, min_bytes: int, num_candidates: int
) -> DataFrame:
    """Return the segments whose anchor is selected at multiple positions, each with its anchor's segment count."""

    def compute_bounds(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            rows, *columns = _compute_segment_bounds(
                *flatten_binary_array(batch["text"]), min_bytes, num_candidates
            )
            yield batch["key"].take(rows), batch["offset"].take(rows), *columns

    bounds = map_arrow_partitions(
        texts,
        compute_bounds,
        f"{_ORIGIN_SCHEMA}, start int, end int, anchor bigint, picks int",
    )
    bounds = materialize_as_parquet(bounds, "segment-outlines")
    shared_anchors = bounds.groupBy("anchor").agg(
        F.count("*").alias("group_size"), F.sum("picks").alias("places")
    )
    shared_anchors = materialize(
        shared_anchors.filter(F.col("places") > 1).drop("places")
    )
    shared_bounds = left_join_lookup(bounds, shared_anchors, ["anchor"], "key").dropna(
        subset="group_size"
    )
    bounds_agg = F.collect_set(F.struct("start", "end", "anchor", "group_size")).alias(
        "wanted"
    )
    texts_with_bounds = texts.join(
        shared_bounds.groupBy("key", "offset").agg(bounds_agg).hint("merge"),
        ["key", "offset"],
    )
    return map_arrow_partitions(
        texts_with_bounds,
        _extract_segments,
        f"{_ORIGIN_SCHEMA}, text binary, anchor bigint, group_size bigint",
    )


def _select_anchors(
    data: np.ndarray, min_bytes: int, num_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of the windows where the anchor position changes, and their anchors.

    Each window selects from the ``num_candidates`` equal-length substrings it contains. Candidates are compared by
    the upper 32 bits of their polynomial hashes, with ties going to the leftmost.
    """
    anchor_length = min_bytes - num_candidates + 1
    block_size = min(len(data), HASH_BATCH_SIZE + min_bytes - 1)
    weights = powers(HASH_BASE, block_size) * HASH_BASE
    inverse_powers = powers(np.uint64(pow(int(HASH_BASE), -1, 2**64)), block_size)
    positions = np.arange(block_size)
    window_starts = [positions[:0]]
    anchors = [positions[:0]]
    last_position = -1
    for start in range(0, len(data) - min_bytes + 1, HASH_BATCH_SIZE):
        block = data[start : start + block_size]
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * weights[: len(block)], out=prefix_sums[1:])
        hashes = (
            (prefix_sums[anchor_length:] - prefix_sums[:-anchor_length])
            * inverse_powers[: len(prefix_sums) - anchor_length]
        ).view(np.int64)
        minima = hashes & -(2**32) | positions[: len(hashes)]
        covered = 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        change_indices = run_starts(minima)
        anchor_positions = minima[change_indices] & 2**32 - 1
        is_new = start + anchor_positions != last_position
        last_position = start + anchor_positions[-1]
        window_starts.append(start + change_indices[is_new])
        anchors.append(hashes[anchor_positions[is_new]])
    return np.concatenate(window_starts), np.concatenate(anchors)


def _compute_segment_bounds(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, num_candidates: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's row index, start, end, anchor and number of selected anchor positions."""
    window_starts, anchors = _select_anchors(data, min_bytes, num_candidates)
    starts = np.sort(np.append(window_starts, offsets[:-1]))
    starts = starts[run_starts(starts)]
    rows = offsets[:-1].searchsorted(starts, side="right") - 1
    in_bounds = starts + min_bytes <= offsets[rows + 1]
    starts, rows = starts[in_bounds], rows[in_bounds]
    anchors = anchors[window_starts.searchsorted(starts, side="right") - 1]
    # Periodic text selects the same anchor repeatedly. Merge these selections into segments of bounded length.
    buckets = (starts - offsets[rows]) // num_candidates
    is_segment_start = np.ones(len(starts), bool)
    is_segment_start[1:] = (
        (anchors[1:] != anchors[:-1])
        | (rows[1:] != rows[:-1])
        | (buckets[1:] != buckets[:-1])
    )
    anchor_counts = run_lengths(np.flatnonzero(is_segment_start), len(is_segment_start))
    starts = starts[is_segment_start]
    rows = rows[is_segment_start]
    anchors = anchors[is_segment_start]
    ends = np.minimum(
        starts + run_lengths(starts, len(data)) + min_bytes - 1, offsets[rows + 1]
    )
    return rows, starts - offsets[rows], ends - offsets[rows], anchors, anchor_counts


def _extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in slice_batches(batches):
        texts, rows = (
            batch["text"].to_pylist(),
            pc.list_parent_indices(batch["wanted"]).to_numpy(),
        )
        starts, ends, anchors, group_sizes = (
            field.to_numpy() for field in batch["wanted"].flatten().flatten()
        )
        offsets = batch["offset"].to_numpy()[rows] + starts
        for chunk in slices(ends - starts, SLICE_BYTES):
            segments = [
                texts[row][start:end]
                for row, start, end in zip(rows[chunk], starts[chunk], ends[chunk])
            ]
            yield batch["key"].take(rows[chunk]), offsets[chunk], segments, anchors[
                chunk
            ], group_sizes[chunk]


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup segments into batches of about ``SORT_BATCH_BYTES`` bytes without splitting an anchor's group."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        bounds = np.append(run_starts(batch["anchor"].to_numpy()), len(batch))
        chunks = slices(
            np.diff(flatten_binary_array(batch["text"])[1][bounds]), SORT_BATCH_BYTES
        )
        *complete, pending = [
            batch[bounds[chunk.start] : bounds[chunk.stop]] for chunk in chunks
        ] or [None]
        yield from complete
    if pending is not None:
        yield pending


def _find_repeats_in_segments(segments: pa.RecordBatch, min_bytes: int) -> tuple:
    """Return the key, start and end of each run of windows that match a neighbor in their group's suffix array."""
    data, offsets = flatten_binary_array(segments["text"])
    suffixes = sort_suffixes(
        data, np.append(offsets[run_starts(segments["anchor"].to_numpy())], len(data))
    )
    has_full_window = np.arange(len(data)) + min_bytes <= offsets[1:].repeat(
        np.diff(offsets)
    )
    suffixes = suffixes[has_full_window[suffixes]]
    windows = sliding_window_view(data, min_bytes)
    step = max(1, COMPARE_BATCH_SIZE // min_bytes)
    is_repeated = np.zeros(len(data), bool)
    for start in range(0, len(suffixes), step):
        chunk = suffixes[start : start + step + 1]
        window_bytes = windows[chunk]
        matches = np.flatnonzero((window_bytes[1:] == window_bytes[:-1]).all(axis=1))
        is_repeated[chunk[matches]] = is_repeated[chunk[matches + 1]] = True
    positions = np.flatnonzero(is_repeated)
    rows = offsets.searchsorted(positions, side="right") - 1
    run_indices = run_starts(positions + rows - np.arange(len(positions)))
    starts = (
        segments["offset"].to_numpy()[rows[run_indices]]
        + positions[run_indices]
        - offsets[rows[run_indices]]
    )
    return (
        segments["key"].take(rows[run_indices]),
        starts,
        starts + run_lengths(run_indices, len(positions)) + min_bytes - 1,
    )


def _extract_passages(texts: pa.Array, packed_spans: pa.Array) -> Iterator[tuple]:
    for text, packed in zip(texts.to_pylist(), packed_spans.to_pylist()):
        spans = []
        for start, end in (divmod(span, 2**32) for span in sorted(packed)):
            if spans and start <= spans[-1][1]:
                spans[-1] = spans[-1][0], max(end, spans[-1][1])
            else:
                spans.append((start, end))
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        yield spans, b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
