"""Detect benchmark passages in training documents, tolerating a few word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. The masks are chosen so
that any allowed set of substitutions in a window leaves at least one placement intact, so there are no false negatives.
Document seeds are joined to benchmark seeds, and each hit is verified by comparing its context word by word.

Nearly all document seeds are filtered out within their task by a fixed-size broadcast Bloom filter of the benchmark
seeds. Only seeds that pass the filter are emitted, along with the hashes of their context words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.batches import (
    HASH_BASE,
    normalize_code_points,
    map_arrow_partitions,
    powers,
    mix_hashes,
    slice_batches,
    chunk_long_text,
)
from wardwatch.llm.documents import (
    ROW_KEY_BYTES,
    join_by_key,
    row_key,
    unused_column_name,
    utf8,
    with_collected_items,
)
from wardwatch.operators import lookup
from wardwatch.session import materialize

MAX_WINDOW = 32
MAX_BITMAP_WORDS = 2**23
TEXT_BATCH_BYTES = 2**18

# Unicode blocks for Chinese and Japanese. Both are written without spaces, so each character counts as a word.
_CJK_CODE_POINTS = range(0x2E80, 0xA000)
_BITS_PER_SEED = 4
_KEY_SCHEMA = "key struct<doc_id: bigint, text_hash: bigint>"


@dataclass(frozen=True)
class OverlapRule:
    """Match criteria: two texts overlap where ``window`` aligned words have at most ``substitutions`` mismatches.

    Positions past the end of either text count as mismatches. A benchmark item too short to meet this threshold must
    match exactly and in full. Items shorter than the shortest mask are ignored, as such phrases are too common.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self):
        if self.window > MAX_WINDOW:
            raise ValueError(f"A window has at most {MAX_WINDOW} words.")
        if not all(
            set(mask) <= {"0", "1"} and mask[:1] == mask[-1:] == "1"
            for mask in self.masks
        ):
            raise ValueError("A mask consists of 0 and 1, and begins and ends with 1.")
        placements = [
            {shift + pos for pos in positions}
            for positions in self.hashed_places
            for shift in range(self.window - positions[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"The masks miss a window with substitutions at {substituted}."
                )

    @property
    def hashed_places(self) -> list[list[int]]:
        return [
            [pos for pos, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        ]

    @property
    def context(self) -> np.ndarray:
        """Word offsets, relative to a seed's first word, covering every window that can contain the seed."""
        return np.arange(min(map(len, self.masks)) - self.window, self.window)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each alignment of a document ``key`` and an ``item_id``, with its matching ``first_word``/``last_word``.

    Words are case-insensitive runs of letters and digits, indexed from 0. Text shared by several items is searched
    once and reported under their smallest id, so a common template produces no extra pairs.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint").alias("key"), utf8().alias("text")
    )
    schema = "seed bigint, {0}_word bigint, {0}_words bigint, {0}_context array<bigint>".format
    item_seeds = map_arrow_partitions(
        items,
        lambda batches: _generate_seeds(batches, rule, None),
        f"item_id bigint, {schema('item')}",
    )
    min_matches = F.least("item_words", F.lit(rule.window - rule.substitutions)).alias(
        "needed"
    )
    benchmark_seeds = materialize(
        item_seeds.groupBy("seed", "item_context", min_matches)
        .agg(F.min(F.struct("item_id", "item_word")).alias("first"))
        .select("seed", "item_context", "needed", "first.*")
    )
    seed_count = benchmark_seeds.count()
    bloom_filter = _build_seed_bloom_filter(benchmark_seeds, seed_count)
    texts = docs.select(row_key().alias("key"), utf8().alias("text"))
    doc_seeds = map_arrow_partitions(
        texts,
        lambda batches: _generate_seeds(batches, rule, bloom_filter),
        f"{_KEY_SCHEMA}, {schema('doc')}",
    )
    # Nothing downstream needs hits partitioned by seed, so Spark can split skewed keys if the join shuffles.
    can_broadcast = (
        seed_count * (ROW_KEY_BYTES + rule.context.nbytes) <= lookup.BROADCAST_BYTES
    )
    hits = doc_seeds.join(
        (
            F.broadcast(benchmark_seeds)
            if can_broadcast
            else benchmark_seeds.hint("merge")
        ),
        "seed",
    )
    return (
        _verify_hits(hits, rule)
        .groupBy(
            "key", "item_id", (F.col("doc_word") - F.col("item_word")).alias("shift")
        )
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
        .drop("shift")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add a ``contaminated`` flag and each row's sorted ``overlaps`` from :func:`find_overlaps`.

    Null and empty texts never match, on either side. Each row is evaluated on its own text, regardless of its id.
    """
    overlap = F.struct("first_word", "last_word", "item_id").alias("item")
    tmp_col = unused_column_name(docs, "_overlaps")
    flagged = with_collected_items(
        docs,
        row_key(),
        find_overlaps(docs, benchmark, rule).select("key", overlap),
        tmp_col,
        40,
    )
    return flagged.withColumns(
        {"contaminated": F.size(tmp_col) > 0, "overlaps": F.sort_array(tmp_col)}
    ).drop(tmp_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag."""
    contaminated_keys = materialize(
        find_overlaps(docs, benchmark, rule).select("key").distinct()
    )
    return join_by_key(
        docs,
        row_key(),
        contaminated_keys,
        contaminated_keys.count() * ROW_KEY_BYTES,
        "left_anti",
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word, and each text's start offset into the hashes followed by the final end offset."""
    hashes, offsets = zip(
        *map(_polynomial_hashes, chunk_long_text(texts, TEXT_BATCH_BYTES))
    )
    return np.concatenate(hashes), sum(offsets)


def _polynomial_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    codes, offsets = normalize_code_points(texts, keep_digits=True)
    is_cjk = codes - np.uint32(_CJK_CODE_POINTS.start) < len(_CJK_CODE_POINTS)
    starts = 1 + np.flatnonzero(
        (codes[1:] != 0) & ((codes[:-1] == 0) | is_cjk[:-1] | is_cjk[1:])
    )
    weights = powers(HASH_BASE, len(codes))
    inverse_weights = weights[::-1][starts] * np.uint64(
        pow(int(HASH_BASE), -len(codes), 2**64)
    )
    return mix_hashes(
        np.add.reduceat(codes * weights, starts) * inverse_weights
    ), starts.searchsorted(offsets)


def _generate_seeds(
    batches: Iterable[pa.RecordBatch], rule: OverlapRule, bloom_filter: Broadcast | None
) -> Iterator[tuple]:
    """Yield key, seed, start position, text word count and context for seeds that pass the optional Bloom filter."""
    weights = (
        mix_hashes(powers(HASH_BASE, len(rule.masks) * rule.window)).reshape(
            len(rule.masks), -1
        )
        | 1
    )
    for batch in slice_batches(batches, TEXT_BATCH_BYTES):
        hashes, offsets = _word_hashes(batch["text"])
        for positions, factors in zip(rule.hashed_places, weights):
            count = max(0, len(hashes) - positions[-1])
            seeds = mix_hashes(
                sum(
                    hashes[pos : pos + count] * factor
                    for pos, factor in zip(positions, factors)
                )
            )
            starts = (
                np.arange(count)
                if bloom_filter is None
                else _probe_bloom_filter(seeds, bloom_filter.value)
            )
            rows = offsets.searchsorted(starts, side="right") - 1
            in_bounds = starts + positions[-1] < offsets[rows + 1]
            starts, rows = starts[in_bounds], rows[in_bounds]
            if len(starts):
                first = offsets[rows]
                end = offsets[rows + 1]
                indices = starts[:, None] + rule.context
                context = hashes.take(indices, mode="clip") * (
                    (indices >= first[:, None]) & (indices < end[:, None])
                )
                context_lists = pa.FixedSizeListArray.from_arrays(
                    context.view(np.int64).ravel(), len(rule.context)
                )
                yield batch["key"].take(rows), seeds[starts].view(
                    np.int64
                ), starts - first, end - first, context_lists


def _build_seed_bloom_filter(benchmark_seeds: DataFrame, seed_count: int) -> Broadcast:
    """Build and broadcast a Bloom filter. A seed's upper 32 bits select a bitmap word, its low bits the bits to set."""
    size = min(MAX_BITMAP_WORDS, 2 << seed_count.bit_length())
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {6 * i}) & 63))"
        for i in range(_BITS_PER_SEED)
    )
    word_idx = F.shiftright("seed", 32).bitwiseAND(size - 1).cast("int").alias("word")
    nonzero_words = (
        benchmark_seeds.groupBy(word_idx)
        .agg(F.bit_or(F.expr(mask_expr)).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(size, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return benchmark_seeds.sparkSession.sparkContext.broadcast(bitmap)


def _probe_bloom_filter(seeds: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    seeds = seeds.view(np.int64)
    words = bitmap[seeds >> 32 & len(bitmap) - 1]
    candidates = np.flatnonzero(words >> (seeds & 63) & 1)
    for i in range(1, _BITS_PER_SEED):
        candidates = candidates[
            words[candidates] >> (seeds[candidates] >> 6 * i & 63) & 1 == 1
        ]
    return candidates


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return a row for each window around a hit with enough matching words, including its first and last match."""
    width = len(rule.context)
    doc_ctx = F.col("doc_context")
    item_ctx = F.col("item_context")
    match_mask = sum(
        F.shiftleft(((doc_ctx[i] == item_ctx[i]) & (doc_ctx[i] != 0)).cast("bigint"), i)
        for i in range(width)
    )
    window_masks = [
        2**rule.window - 1 << start for start in range(width - rule.window + 1)
    ]
    bits = F.col("agreeing").bitwiseAND(F.col("window"))
    context_start = F.col("doc_word") + int(rule.context[0])
    return (
        hits.withColumn("agreeing", match_mask)
        .withColumn("window", F.explode(F.lit(window_masks)))
        .filter(F.bit_count(bits) >= F.col("needed"))
        .withColumn(
            "first_word", context_start + F.bit_count(bits.bitwiseAND(-bits) - 1)
        )
        .withColumn("last_word", context_start + F.length(F.bin(bits)) - 1)
    )
