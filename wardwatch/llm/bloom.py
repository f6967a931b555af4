"""A pair of Bloom filters for detecting candidate duplicates among 64-bit hashes.

Each hash sets four bits of one 64-bit word, one per 16-bit lane. It is inserted into the seen-once filter, and into the
seen-twice filter if the first already contains it. Filter pairs merge by the same rule, so each task builds partial
filters and shuffles only the nonzero words to the task that owns their shard. The seen-once filter stays in those tasks.
The seen-twice filter is broadcast and capped at ``MAX_TWICE_WORDS`` words; its false positive rate rises as it
saturates, but it has no false negatives.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from wardwatch.llm.batches import map_arrow_partitions, run_starts, slice_batches

HASHES_PER_WORD = 4
MAX_TWICE_WORDS = 2**23
MIN_SHARD_WORDS = 2**12
MAX_SHARDS = 2**10
HASH_BATCH_SIZE = 2**20

# Beyond this many hashes the seen-twice filter saturates and matches nearly everything, so it isn't worth a scan.
MAX_USEFUL_HASHES = 2**34

_QUARTER_BIT_OFFSETS = (0, 16, 32, 48)
_WORD_DTYPE = np.dtype([("place", "<u4"), ("once", "<u8"), ("twice", "<u8")])


@dataclass(frozen=True)
class FilterShape:
    """Shard count and words per shard for each filter. All values are powers of two."""

    shards: int
    once_words: int
    twice_words: int

    @classmethod
    def for_count(cls, num_hashes: int) -> "FilterShape":
        num_words = max(
            MIN_SHARD_WORDS, 1 << (num_hashes // HASHES_PER_WORD).bit_length()
        )
        num_shards = min(MAX_SHARDS, num_words // MIN_SHARD_WORDS)
        return cls(
            num_shards,
            num_words // num_shards,
            max(1, min(num_words, MAX_TWICE_WORDS) // num_shards),
        )

    def locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's word index across all shards of the seen-once filter, and its bitmask within that word."""
        masks = sum(
            np.uint64(1 << bit_offset) << (hashes >> bit_offset // 4 & 15)
            for bit_offset in _QUARTER_BIT_OFFSETS
        )
        return (hashes >> 16).view(np.int64) % (self.shards * self.once_words), masks


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """Broadcast Bloom filter of the hashes seen at least twice."""

    shape: FilterShape
    words: Broadcast

    def suspects(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is true for every hash seen more than once. False positives are possible."""
        word_indices, masks = self.shape.locate(hashes)
        return (
            self.words.value[
                word_indices // self.shape.once_words,
                word_indices % self.shape.twice_words,
            ]
            & masks
            == masks
        )


def build_duplicate_filter(
    texts: DataFrame, hash_fn: Callable[[pa.Array], np.ndarray], expected_hashes: int
) -> DuplicateBloomFilter:
    """Build a duplicate filter from the hashes of the ``text`` column, sized for about ``expected_hashes`` insertions."""
    broadcast = texts.sparkSession.sparkContext.broadcast
    if expected_hashes >= MAX_USEFUL_HASHES:
        return DuplicateBloomFilter(
            FilterShape(1, 1, 1), broadcast(~np.zeros((1, 1), np.uint64))
        )
    shape = FilterShape.for_count(expected_hashes)
    schema = "shard int, words binary"
    partial_filters = map_arrow_partitions(
        texts,
        lambda batches: (
            _build_partial_filters(shape, hashes)
            for hashes in _iter_hash_batches(batches, hash_fn)
        ),
        schema,
    )
    filters_by_shard = partial_filters.repartition("shard").sortWithinPartitions(
        "shard"
    )
    seen_twice = np.zeros((shape.shards, shape.twice_words), np.uint64)
    for shard, words in map_arrow_partitions(
        filters_by_shard, lambda batches: _merge_partial_filters(shape, batches), schema
    ).collect():
        seen_twice[shard] = np.frombuffer(words, np.uint64)
    return DuplicateBloomFilter(shape, broadcast(seen_twice))


def _iter_hash_batches(
    batches: Iterable[pa.RecordBatch], hash_fn: Callable
) -> Iterator[np.ndarray]:
    buffer, num_buffered = [], 0
    for batch in slice_batches(batches):
        buffer.append(hash_fn(batch["text"]))
        num_buffered += len(buffer[-1])
        if num_buffered >= HASH_BATCH_SIZE:
            yield np.concatenate(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.concatenate(buffer)


def _intersect_words(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the bitwise AND of each word pair, or 0 if any 16-bit lane is empty and so no complete hash can match."""
    intersection = left & right
    return intersection * (
        intersection.view(np.uint16).reshape(-1, len(_QUARTER_BIT_OFFSETS)) != 0
    ).all(axis=1)


def _build_partial_filters(
    shape: FilterShape, hashes: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    """Return the IDs of the shards that the hashes map to and, per shard, the serialized updated words of both filters."""
    word_indices, masks = shape.locate(hashes)
    sort_order = word_indices.argsort()
    word_indices = word_indices[sort_order]
    masks = masks[sort_order]
    prefix_masks = np.zeros_like(masks)
    stride = 1
    while (is_same_word := word_indices[stride:] == word_indices[:-stride]).any():
        prefix_masks[stride:] |= (
            prefix_masks[:-stride] | masks[:-stride]
        ) * is_same_word
        stride *= 2
    word_starts = run_starts(word_indices)
    updates = np.empty(len(word_starts), _WORD_DTYPE)
    shard_ids, updates["place"] = np.divmod(word_indices[word_starts], shape.once_words)
    updates["once"] = np.bitwise_or.reduceat(masks, word_starts)
    updates["twice"] = np.bitwise_or.reduceat(
        _intersect_words(masks, prefix_masks), word_starts
    )
    shard_starts = run_starts(shard_ids)
    return shard_ids[shard_starts], [
        shard_updates.tobytes() for shard_updates in np.split(updates, shard_starts[1:])
    ]


def _merge_partial_filters(
    shape: FilterShape, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[list, list]]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["words"])
    )
    for shard, shard_rows in groupby(rows, key=lambda row: row[0]):
        seen_once = np.zeros(shape.once_words, np.uint64)
        seen_twice = np.zeros(shape.twice_words, np.uint64)
        for _, serialized in shard_rows:
            updates = np.frombuffer(serialized.as_py(), _WORD_DTYPE)
            word_indices = updates["place"]
            np.bitwise_or.at(
                seen_twice,
                word_indices % shape.twice_words,
                updates["twice"]
                | _intersect_words(seen_once[word_indices], updates["once"]),
            )
            seen_once[word_indices] |= updates["once"]
        yield [shard], [seen_twice.tobytes()]
