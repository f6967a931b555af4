"""Compute exact token counts without shuffling text, using a two-tier pre-token cache.

A text's token count is the sum of its pre-tokens' counts. The first tier is a fixed-size broadcast hash table of token
counts for frequent pre-tokens, probed one batch at a time. Misses fall back to a cache in each Python worker, and only
misses in both tiers reach the tokenizer. Both tiers store the tokenizer's own results, so their contents affect
performance but never the counts.
"""

import json
import math
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wardwatch.llm.batches import (
    HASH_BASE,
    flatten_binary_array,
    map_arrow_partitions,
    apply_arrow_udf,
)
from wardwatch.llm.documents import utf8
from wardwatch.llm.pretokens import WorkerCache, pretokenize, read_vocabulary

SLOT_BITS = 19
TABLE_ENTRIES = 2**17
KEY_BYTES = 15
CACHE_ENTRIES = 300_000
MERGE_FANOUT = 32

_PRETOKEN_COUNTS_SCHEMA = "pretoken array<binary>, uses array<bigint>"

# Normalizers and split patterns, in tokenizer file format, for which no token crosses a pre-token boundary.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * min(count, 8)) - 1 for count in range(KEY_BYTES + 2)], np.uint64
)
_HIGH_BYTE_MASKS = np.array(
    [(1 << 8 * min(max(count - 8, 0), 7)) - 1 for count in range(KEY_BYTES + 2)],
    np.uint64,
)


class TokenCountTable:
    """Hash table of token counts for short pre-tokens. Slots store the full key, so there are no false positives."""

    def __init__(self, pretokens: pa.Array, token_counts: list[int]):
        """Build the table, keeping the first pre-token on a hash collision."""
        slots, low, high = self._keys(pretokens)
        slots, first_indices = np.unique(slots, return_index=True)
        self._low, self._high = np.zeros((2, 2**SLOT_BITS), np.uint64)
        self._lengths = np.zeros(2**SLOT_BITS, np.int16)
        self._low[slots], self._high[slots] = low[first_indices], high[first_indices]
        self._lengths[slots] = np.array(token_counts)[first_indices]

    def lengths_of(self, pretokens: pa.Array) -> np.ndarray:
        """Return each pre-token's token count, or -1 if it is not in the table."""
        slots, low, high = self._keys(pretokens)
        is_hit = (self._low[slots] == low) & (self._high[slots] == high)
        return np.where(is_hit, self._lengths[slots], -1).astype(np.int64)

    @staticmethod
    def _keys(pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each pre-token's slot, plus its first ``KEY_BYTES`` bytes and length packed into two uint64s."""
        data, offsets = flatten_binary_array(pretokens)
        padded = np.append(data, np.zeros(16, np.uint8))
        uint64_windows = np.ndarray(len(data) + 9, "<u8", padded, strides=1)
        starts = offsets[:-1]
        sizes = np.minimum(np.diff(offsets), KEY_BYTES + 1)
        low = uint64_windows[starts] & _LOW_BYTE_MASKS[sizes]
        high = (
            uint64_windows[starts + 8] & _HIGH_BYTE_MASKS[sizes]
            | sizes.view(np.uint64) << 56
        )
        return (
            ((low + high * HASH_BASE + (low >> 32)) * HASH_BASE >> 64 - SLOT_BITS).view(
                np.int64
            ),
            low,
            high,
        )


class TokenCounter:
    """Caching tokenizer wrapper. Encodes whole texts unless the tokenizer is known to respect pre-token boundaries."""

    def __init__(self, vocabulary: bytes, is_sentencepiece: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if is_sentencepiece:
            processor = SentencePieceProcessor(model_proto=vocabulary)
            self._encode = lambda texts: processor.encode(texts, num_threads=1)
        else:
            tokenizer = Tokenizer.from_buffer(vocabulary)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = lambda texts: tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        self.takes_pretokens = not is_sentencepiece and _respects_pretoken_boundaries(
            json.loads(vocabulary)
        )
        self._cache = WorkerCache(self.encoded_lengths, CACHE_ENTRIES)

    def encoded_lengths(self, texts: list[bytes]) -> list[int]:
        batches = batched((text.decode(errors="replace") for text in texts), 1024)
        return [
            len(tokens) for batch in batches for tokens in self._encode(list(batch))
        ]

    def count(self, texts: pa.Array, table: TokenCountTable) -> np.ndarray:
        pretokens, offsets = (
            pretokenize(texts)
            if self.takes_pretokens
            else (texts, np.arange(len(texts) + 1))
        )
        token_counts = table.lengths_of(pretokens)
        miss_indices = np.flatnonzero(token_counts < 0)
        token_counts[miss_indices] = self._cache.values_of(
            pretokens.take(miss_indices), pa.int64()
        )
        return np.diff(np.append(0, token_counts.cumsum())[offsets])


@lru_cache(maxsize=1)
def _get_token_counter(vocabulary: bytes, is_sentencepiece: bool) -> TokenCounter:
    """Return the per-process counter, so its cache stays warm across tasks."""
    return TokenCounter(vocabulary, is_sentencepiece)


def _respects_pretoken_boundaries(config: dict) -> bool:
    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            config[stage].get(steps_key, [config[stage]]) if config.get(stage) else []
        )

    pretokenizers = get_steps("pre_tokenizer", "pretokenizers")
    if (
        not pretokenizers
        or pretokenizers[-1]["type"] != "ByteLevel"
        or pretokenizers[-1]["add_prefix_space"]
    ):
        return False
    return (
        pretokenizers[:-1]
        == ([] if pretokenizers[-1].get("use_regex", True) else [_WORD_SPLIT])
        and all(
            step in _LOCAL_NORMALIZERS and _WORD_SPLIT in pretokenizers
            for step in get_steps("normalizer", "normalizers")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \t\r\n.,;:!?")
            for token in config.get("added_tokens", [])
        )
    )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, matching the full-text count from tokenizers (``.json``) or sentencepiece (``.model``).

    No BOS or EOS tokens are added, and truncation and padding are disabled. Special-token strings within a text follow
    the library's default handling. Null and empty texts have 0 tokens, and each row is counted independently.
    An initial scan of all texts selects the pre-tokens for the broadcast table.
    """
    tokenizer_args = read_vocabulary(tokenizer_path), tokenizer_path.endswith(".model")
    counter = TokenCounter(*tokenizer_args)
    frequent_pretokens = (
        find_frequent_pretokens(docs)
        if counter.takes_pretokens
        else pa.array([], pa.binary())
    )
    table = TokenCountTable(
        frequent_pretokens, counter.encoded_lengths(frequent_pretokens.to_pylist())
    )
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer_args, table))

    def count_batch_tokens(texts: pa.Array) -> np.ndarray:
        return _get_token_counter(*broadcast_state.value[0]).count(
            texts, broadcast_state.value[1]
        )

    return docs.withColumn(
        "n_tokens", apply_arrow_udf(count_batch_tokens, "bigint", utf8())
    )


def find_frequent_pretokens(docs: DataFrame) -> pa.Array:
    """Return up to ``TABLE_ENTRIES`` short pre-tokens that repeat in the corpus, in descending order of frequency.

    Each task aggregates its texts into a bounded set of partial counts, which are merged by tree aggregation.
    Pre-tokens that are rare in every partition are pruned and left to the worker cache.
    """
    partial_counts = map_arrow_partitions(
        docs.select(utf8().alias("text")),
        lambda batches: _merge_top_counts(map(_count_pretokens, batches)),
        _PRETOKEN_COUNTS_SCHEMA,
    )
    num_partitions = max(
        2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / MERGE_FANOUT)
        partial_counts = map_arrow_partitions(
            partial_counts.repartition(num_partitions),
            lambda batches: _merge_top_counts(map(_flatten_partial_counts, batches)),
            _PRETOKEN_COUNTS_SCHEMA,
        )
    return (
        partial_counts.select("pretoken")
        .toArrow()["pretoken"]
        .combine_chunks()
        .flatten()
    )


def _count_pretokens(batch: pa.RecordBatch) -> list[pa.Array]:
    pretokens, _ = pretokenize(batch["text"])
    return (
        pretokens.filter(pc.less_equal(pc.binary_length(pretokens), KEY_BYTES))
        .value_counts()
        .flatten()
    )


def _flatten_partial_counts(batch: pa.RecordBatch) -> list[pa.Array]:
    return [column.flatten() for column in batch.columns]


def _merge_top_counts(
    partial_counts: Iterable[list[pa.Array]],
) -> Iterator[list[pa.Array]]:
    """Yield one row with the most frequent pre-tokens and their counts, or no rows if the input is empty."""
    count_tables = []
    for columns in partial_counts:
        count_tables.append(pa.table(columns, ["pretoken", "uses"]))
        totals = (
            pa.concat_tables(count_tables)
            .group_by("pretoken", use_threads=False)
            .aggregate([("uses", "sum")])
        )
        count_tables = [
            totals.rename_columns({"uses_sum": "uses"}).sort_by(
                [("uses", "descending")]
            )[: 2 * TABLE_ENTRIES]
        ]
    for count_table in count_tables:
        top_counts = count_table[:TABLE_ENTRIES].filter(pc.field("uses") > 1)
        yield [
            pa.ListArray.from_arrays(
                [0, len(top_counts)], top_counts[name].combine_chunks()
            )
            for name in ("pretoken", "uses")
        ]
