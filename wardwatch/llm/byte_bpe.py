"""Byte-level BPE as a monoid: the encodings of two byte strings combine into the encoding of their concatenation.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the BPE encoding of its own bytes
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Joining two encodings therefore only requires
re-encoding a window around the boundary. If the window's outermost tokens are unchanged, every adjacent pair comes
from one of three valid encodings and nothing outside the window can change; otherwise the window is doubled.

Each pre-token is encoded by recursively joining the encodings of its halves. Workers cache the results, and all
uncached pre-tokens in a batch are reduced together so that NumPy vectorizes the joins at each tree level. Tokens never
span pre-tokens, so above that level a join is a plain concatenation, as it always is in decoding.
"""

import base64
from functools import cache, lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    apply_arrow_udf,
    concat_ranges,
    slices,
)
from wardwatch.llm.documents import utf8, with_struct_fields
from wardwatch.llm.pretokens import WorkerCache, pretokenize, read_vocabulary

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_CACHE_ENTRIES = 300_000
REDUCED_AT_ONCE = 2**17
SHORT_WINDOW = 64
DECODING_FANOUT = 64

TOKEN_CONTINUATION = -1
_NO_TOKEN = 2**31 - 1


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file into a token-to-rank mapping. Each line holds a Base64 token and its rank."""
    lines = (line.rpartition(b" ") for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for every single byte.")
    return ranks


class TreeEncoder:
    """BPE encoder for a single vocabulary, with a bounded pre-token cache.

    An encoding is stored in ``ids`` with one entry per byte of ``data``: the id of the token that starts at that byte,
    or ``TOKEN_CONTINUATION``.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._cache = WorkerCache(self._packed_ids, MAX_CACHE_ENTRIES)
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[split:] in ranks and token[:split] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._pair_ranks = np.array([*merges.values(), _NO_TOKEN])
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._byte_pair_ranks = self._rank_together(
            self.byte_ids.repeat(256), np.tile(self.byte_ids, 256)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        can_pretokenize = self._pattern.pattern == SPLIT_PATTERN
        pretokens, offsets = (
            pretokenize(texts)
            if can_pretokenize
            else (texts, np.arange(len(texts) + 1))
        )
        packed_ids, byte_offsets = flatten_binary_array(
            self._cache.values_of(pretokens, pa.large_binary())
        )
        return pa.ListArray.from_arrays(
            byte_offsets[offsets] // 4, packed_ids.view(np.int32)
        )

    def _packed_ids(self, texts: list[bytes]) -> list[bytes]:
        """Return each text's token ids as packed int32 bytes. Regex matches in the vocabulary are never split."""
        matches = [
            self._pattern.findall(text.decode(errors="replace")) for text in texts
        ]
        pretokens = list(map(str.encode, chain.from_iterable(matches)))
        data, offsets = flatten_binary_array(pa.array(pretokens, pa.large_binary()))
        vocab_ids = np.fromiter(
            map(self._ranks.get, pretokens, repeat(_NO_TOKEN)), np.int32, len(pretokens)
        )
        sizes = np.diff(offsets)
        needs_split = vocab_ids == _NO_TOKEN
        ids = np.where(
            needs_split.repeat(sizes), self.byte_ids[data], TOKEN_CONTINUATION
        )
        ids[offsets[:-1][~needs_split]] = vocab_ids[~needs_split]
        for batch in slices(sizes, REDUCED_AT_ONCE):
            span = slice(offsets[batch.start], offsets[batch.stop])
            starts = offsets[batch][needs_split[batch]] - span.start
            self.reduce(
                data[span], ids[span], starts, starts + sizes[batch][needs_split[batch]]
            )
        token_starts = np.flatnonzero(ids != TOKEN_CONTINUATION)
        bounds = token_starts.searchsorted(offsets[np.cumsum([0, *map(len, matches)])])
        return (
            build_binary_array(ids[token_starts].view(np.uint8), 4 * bounds)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def reduce(
        self, data: np.ndarray, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        """Encode disjoint ranges of single-byte ``ids`` in place by recursively encoding and joining their halves."""
        is_splittable = ends - starts > 1
        if is_splittable.any():
            starts = starts[is_splittable]
            ends = ends[is_splittable]
            splits = (starts + ends) // 2
            self.reduce(data, ids, np.append(starts, splits), np.append(splits, ends))
            self.join(data, ids, starts, splits, ends)

    def join(
        self,
        data: np.ndarray,
        ids: np.ndarray,
        starts: np.ndarray,
        splits: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Combine the encodings on either side of each range's split point, updating ``ids`` in place."""
        token_offsets = np.append(np.flatnonzero(ids != TOKEN_CONTINUATION), len(ids))
        split_idx = token_offsets.searchsorted(splits)
        n_left = n_right = np.ones(len(splits), np.int64)
        while len(split_idx):
            left = np.maximum(
                token_offsets.take(split_idx - n_left, mode="clip"), starts
            )
            right = np.minimum(
                token_offsets.take(split_idx + n_right, mode="clip"), ends
            )
            last_start = np.minimum(
                token_offsets.take(split_idx + n_right - 1, mode="clip"), right - 1
            )
            sizes = right - left
            positions = concat_ranges(left, sizes)
            window_starts = sizes.cumsum() - sizes
            window_ids = self._merge(
                data[positions], window_starts, window_starts + sizes
            )
            left_changed = (left > starts) & (window_ids[window_starts] != ids[left])
            right_changed = (right < ends) & (
                window_ids[window_starts + last_start - left] != ids[last_start]
            )
            changed = left_changed | right_changed
            ids[positions] = np.where(changed.repeat(sizes), ids[positions], window_ids)
            n_left, n_right, retry = (
                n_left << left_changed,
                n_right << right_changed,
                np.flatnonzero(changed),
            )
            starts, split_idx, ends, n_left, n_right = (
                x[retry] for x in (starts, split_idx, ends, n_left, n_right)
            )

    def _merge(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Encode contiguous windows. Each step merges the lowest-ranked pair per window, the leftmost on a tie."""
        ids = self.byte_ids[data]
        positions = np.arange(len(data))
        next_pos = positions + 1
        prev_pos = np.arange(-1, len(data))
        candidates = (
            self._byte_pair_ranks[data.astype(np.intp) << 8 | np.roll(data, -1)] << 32
            | positions
        )
        candidates[ends - 1] = no_merge = _NO_TOKEN << 32
        # Memoize long windows: most come from runs of a single character and are identical.
        is_long = ends - starts > SHORT_WINDOW
        merge_long = cache(self._merge_long)
        for window in map(slice, starts[is_long], ends[is_long]):
            ids[window], candidates[window] = (
                merge_long(data[window].tobytes()),
                no_merge,
            )
        # A finished window has no merge candidates left, so reduceat can treat it as part of the previous window.
        while len(
            active := np.flatnonzero(
                (best := np.minimum.reduceat(candidates, starts)) < no_merge
            )
        ):
            starts = starts[active]
            ends = ends[active]
            best = best[active]
            rank, left = best >> 32, best & 2**32 - 1
            right = next_pos[left]
            next_pos[left] = merged_end = next_pos[right]
            ids[left], ids[right], candidates[left], candidates[right] = (
                rank,
                TOKEN_CONTINUATION,
                no_merge,
                no_merge,
            )
            prev_pos[merged_end] = left
            affected = np.append(prev_pos[left[left > starts]], left[merged_end < ends])
            candidates[affected] = (
                self._rank_together(ids[affected], ids[next_pos[affected]]) << 32
                | affected
            )
        return ids

    def _rank_together(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``_NO_TOKEN`` if the pair cannot be merged."""
        return self._pair_ranks[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def _merge_long(self, data: bytes) -> list[int]:
        """Apply the same merges using a heap, since one vectorized step per merge is quadratic in the window size."""
        get_rank, size = self._ranks.get, len(data)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        candidates = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2], -1)) >= 0
        ]
        heapify(candidates)
        while candidates:
            _, start, middle, end = heappop(candidates)
            if next_pos[start] != middle or next_pos[middle] != end:
                continue
            next_pos[start], next_pos[middle], prev_pos[end] = end, 0, start
            if start and (rank := get_rank(data[prev_pos[start] : end], -1)) >= 0:
                heappush(candidates, (rank, prev_pos[start], start, end))
            if end < size and (rank := get_rank(data[start : next_pos[end]], -1)) >= 0:
                heappush(candidates, (rank, start, end, next_pos[end]))
        return [
            get_rank(data[start:end]) if end else TOKEN_CONTINUATION
            for start, end in zip(range(size), next_pos)
        ]


@lru_cache(maxsize=1)
def _get_encoder(rank_file: bytes, pattern: str) -> TreeEncoder:
    """Return the per-process encoder, reused so that its caches stay warm across tasks."""
    return TreeEncoder(parse_ranks(rank_file), pattern)


def encode_documents(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids`` by encoding each match of ``pattern`` with a ``.tiktoken`` rank file, as tiktoken would.

    There are no special tokens. Null and empty texts yield an empty list, and rows are encoded independently.
    Letter and digit classes come from the regex package, which may include newer Unicode characters than tiktoken.
    """
    rank_file = docs.sparkSession.sparkContext.broadcast(read_vocabulary(ranks_path))

    def encode(texts: pa.Array) -> pa.Array:
        return _get_encoder(rank_file.value, pattern).encode(texts)

    return docs.withColumn(
        "token_ids", apply_arrow_udf(encode, "array<int>", utf8(), limit=2**21)
    )


def round_trip_documents(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids`` and their ``decoded`` bytes in a single UDF, using one Python worker instead of two."""
    rank_file = docs.sparkSession.sparkContext.broadcast(read_vocabulary(ranks_path))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _get_encoder(rank_file.value, pattern).encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decode(ids, _get_decoding_table(rank_file.value))],
            ["token_ids", "decoded"],
        )

    return with_struct_fields(
        docs,
        apply_arrow_udf(
            encode_and_decode, "token_ids array<int>, decoded binary", utf8()
        ),
    )


def decode_documents(
    docs: DataFrame, ranks_path: str, token_ids: Column | str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, which is null for a null list or an unknown id."""
    rank_file = docs.sparkSession.sparkContext.broadcast(read_vocabulary(ranks_path))
    id_lists = F.coalesce(token_ids, F.array(F.lit(-1)))
    return docs.withColumn(
        "decoded",
        apply_arrow_udf(
            lambda ids: decode(ids, _get_decoding_table(rank_file.value)),
            "binary",
            id_lists,
        ),
    )


@lru_cache(maxsize=1)
def _get_decoding_table(rank_file: bytes) -> pa.Array:
    """Return token bytes indexed by id, with a trailing null entry for unknown ids."""
    tokens_by_rank = {rank: token for token, rank in parse_ranks(rank_file).items()}
    return pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 2)],
        pa.binary(),
    )


def decode(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    """Decode each id list by concatenating its tokens in a tree reduction. ``tokens`` must end with a null entry."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    nodes = tokens.take(
        np.where((ids < 0) | (ids >= len(tokens)), len(tokens) - 1, ids)
    )
    counts = pc.list_value_length(id_lists).to_numpy()
    while (counts != 1).any():
        n_parents = np.maximum(1, -(-counts // DECODING_FANOUT))
        starts = (counts.cumsum() - counts).repeat(
            n_parents
        ) + DECODING_FANOUT * concat_ranges(0, n_parents)
        nodes = pc.binary_join(
            pa.ListArray.from_arrays(np.append(starts, len(nodes)), nodes), b""
        )
        counts = n_parents
    return nodes
