"""Find all fingerprints within a small Hamming distance of each other using a hierarchical Gray-order index.

Adjacent fingerprints in Gray order share many bits. The index is a tree over runs of adjacent fingerprints, in which
each node stores the bits common to its subtree that no ancestor stores. A search accumulates Hamming distance as it
descends and prunes a subtree once the threshold is exceeded (Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).

With a single ordering, each part of the index would have to be compared with most others. The 64 bits are therefore
split into blocks, some of which must match exactly between near duplicates, with one Gray order per choice of leading
blocks (the prefix). Spark sorts each order and splits it into pages of bounded size, each indexed by a single task.
Fingerprints with the same prefix may span many pages; those runs are compared pairwise, unless the bits common to each
run already rule out a match.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.batches import map_arrow_partitions, run_starts
from wardwatch.llm.components import union_components
from wardwatch.session import materialize

BITS = 64
FANOUT = 4
PAGE_SIZE = 2**16
SEARCH_BATCH_SIZE = 2**16
FINGERPRINTS_PER_LEAD = 256
MAX_LEADING_BLOCKS = 4


class GrayIndex:
    """Tree index over one page of fingerprints sorted in Gray order."""

    def __init__(self, fingerprints: np.ndarray):
        ones, zeros = fingerprints, ~fingerprints
        self._levels = []
        while len(ones) > 1:
            starts = np.arange(0, len(ones), FANOUT)
            shared_ones = np.bitwise_and.reduceat(ones, starts)
            shared_zeros = np.bitwise_and.reduceat(zeros, starts)
            ancestor_masks = (shared_ones | shared_zeros).repeat(FANOUT)[: len(ones)]
            self._levels.append(((ones | zeros) & ~ancestor_masks, ones))
            ones, zeros = shared_ones, shared_zeros
        self._levels.append((ones | zeros, ones))

    def search(
        self,
        queries: np.ndarray,
        max_distance: int,
        match_mask: int = 0,
        earlier_only: bool = False,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, entry) indices within ``max_distance`` whose ``match_mask`` bits are equal.

        With ``earlier_only``, the queries are the page itself, and each is compared only with the preceding entries.
        """
        root = np.zeros(len(queries), np.int64)
        stack = [
            (
                len(self._levels) - 1,
                np.arange(len(queries)),
                root,
                root.astype(np.uint8),
            )
        ]
        while stack:
            height, query, node, distances = stack.pop()
            masks, patterns = self._levels[height]
            diff_bits = (
                queries[query] ^ patterns.take(node, mode="clip")
            ) & masks.take(node, mode="clip")
            distances = distances + np.bitwise_count(diff_bits)
            is_candidate = (
                (node < len(masks))
                & (distances <= max_distance)
                & (diff_bits & np.uint64(match_mask) == 0)
            )
            if earlier_only:
                is_candidate &= node * FANOUT**height < query
            query = query[is_candidate]
            node = node[is_candidate]
            distances = distances[is_candidate]
            if height == 0:
                yield query, node
                continue
            for start in range(0, len(query), SEARCH_BATCH_SIZE):
                batch = slice(start, start + SEARCH_BATCH_SIZE)
                children = (node[batch, None] * FANOUT + np.arange(FANOUT)).ravel()
                stack.append(
                    (
                        height - 1,
                        query[batch].repeat(FANOUT),
                        children,
                        distances[batch].repeat(FANOUT),
                    )
                )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges (``node``, smaller ``root``) with the same connectivity as all near-duplicate ``fingerprint`` pairs.

    Each task returns a spanning forest of the pairs it finds, so a dense cluster yields at most one row per member.
    """
    if not 0 <= max_distance < BITS - MAX_LEADING_BLOCKS:
        raise ValueError(
            f"The bit distance must be from 0 to {BITS - MAX_LEADING_BLOCKS - 1}."
        )
    prefixes = _leading_blocks(fingerprints.count(), max_distance)
    prefix_masks = [
        sum(((1 << len(block)) - 1) << block.start for block in prefix)
        for prefix in prefixes
    ]
    permuted = F.posexplode(
        F.array(*[_permute_blocks(F.col("fingerprint"), prefix) for prefix in prefixes])
    )
    entries = (
        fingerprints.select("fingerprint")
        .distinct()
        .select("fingerprint", permuted.alias("order", "rank"))
    )
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    parts = materialize(
        map_arrow_partitions(
            entries.orderBy("order", "rank").select("order", "fingerprint"),
            lambda batches: _iter_pages_and_boundaries(
                batches, prefix_masks, page_size
            ),
            "order int, lead bigint, first bigint, ones bigint, zeros bigint, members binary",
        )
    )
    pages = parts.filter(F.col("lead").isNull()).select(
        "order", "members", F.lit(b"").alias("visitors")
    )
    searches = pages.unionByName(
        _find_boundary_candidates(parts.filter(F.col("lead").isNotNull()), max_distance)
    )
    return map_arrow_partitions(
        searches,
        lambda batches: _build_spanning_forests(batches, prefix_masks, max_distance),
        "node bigint, root bigint",
    )


def _leading_blocks(count: int, max_distance: int) -> list[tuple[range, ...]]:
    """Choose the prefix blocks for each order. Larger inputs get longer prefixes, which only affects performance."""
    n_leading = 1
    while (
        n_leading < MAX_LEADING_BLOCKS
        and count
        > FINGERPRINTS_PER_LEAD << BITS * n_leading // (max_distance + n_leading)
    ):
        n_leading += 1
    offsets = [
        BITS * block // (max_distance + n_leading)
        for block in range(max_distance + n_leading + 1)
    ]
    return list(
        combinations([range(*bounds) for bounds in pairwise(offsets)], n_leading)
    )


def _permute_blocks(fingerprint: Column, prefix: tuple[range, ...]) -> Column:
    """Permute a fingerprint so that the ``prefix`` blocks become its most significant bits."""
    offsets = sorted(
        {0, BITS, *(block.start for block in prefix), *(block.stop for block in prefix)}
    )
    blocks = sorted(
        (range(*bounds) for bounds in pairwise(offsets)),
        key=lambda block: block in prefix,
    )
    permuted, shift = F.lit(0).cast("bigint"), 0
    for block in blocks:
        bits = F.shiftrightunsigned(
            F.shiftleft(fingerprint, BITS - block.stop), BITS - len(block)
        )
        permuted = permuted.bitwiseOR(F.shiftleft(bits, shift))
        shift = shift + len(block)
    return permuted


def _iter_pages(
    batches: Iterable[pa.RecordBatch], page_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    order, buffer = None, np.empty(0, np.int64)
    for batch in batches:
        orders = batch["order"].to_numpy()
        starts = run_starts(orders)
        for next_order, chunk in zip(
            orders[starts], np.split(batch["fingerprint"].to_numpy(), starts[1:])
        ):
            if next_order != order and len(buffer):
                yield order, buffer
                buffer = buffer[:0]
            order = next_order
            buffer = np.concatenate([buffer, chunk])
            while len(buffer) >= page_size:
                yield order, buffer[:page_size]
                buffer = buffer[page_size:]
    if len(buffer):
        yield order, buffer


def _iter_pages_and_boundaries(
    batches: Iterable[pa.RecordBatch], prefix_masks: list[int], page_size: int
) -> Iterator[Iterable]:
    """Yield each page and its boundary runs: the first and last same-prefix runs, which may continue on other pages."""
    for order, page in _iter_pages(batches, page_size):
        prefixes = page & np.uint64(prefix_masks[order]).view(np.int64)
        parts = [
            (None, page),
            *(
                (prefix, page[prefixes == prefix])
                for prefix in {prefixes[0], prefixes[-1]}
            ),
        ]
        and_reduce = np.bitwise_and.reduce
        yield zip(
            *[
                (
                    order,
                    prefix,
                    part[0],
                    and_reduce(part),
                    and_reduce(~part),
                    part.tobytes(),
                )
                for prefix, part in parts
            ]
        )


def _find_boundary_candidates(boundary_runs: DataFrame, max_distance: int) -> DataFrame:
    """Find candidate pairs of boundary runs, pruning on their shared bits before joining in the member fingerprints."""
    summaries = boundary_runs.select("order", "lead", "first", "ones", "zeros")
    distance_lower_bound = F.expr(
        "bit_count((ones & other_zeros) | (zeros & other_ones))"
    )
    members = boundary_runs.select("order", "first", "members").hint("merge")
    return (
        summaries.join(
            summaries.toDF("order", "lead", "other", "other_ones", "other_zeros"),
            ["order", "lead"],
        )
        .filter(
            (F.col("first") < F.col("other")) & (distance_lower_bound <= max_distance)
        )
        .join(members, ["order", "first"])
        .join(members.toDF("order", "other", "visitors"), ["order", "other"])
        .repartition("order", "first", "other")
        .select("order", "members", "visitors")
    )


def _build_spanning_forests(
    batches: Iterable[pa.RecordBatch], prefix_masks: list[int], max_distance: int
) -> Iterator[tuple]:
    for batch in batches:
        for order, *packed in zip(
            batch["order"].to_pylist(), batch["members"], batch["visitors"]
        ):
            members, probes = (
                np.frombuffer(value.as_py(), np.uint64) for value in packed
            )
            nodes, node_idx = np.unique(
                np.concatenate([probes, members]).view(np.int64), return_inverse=True
            )
            roots = np.arange(len(nodes))
            queries = probes if len(probes) else members
            for query, member in GrayIndex(members).search(
                queries, max_distance, prefix_masks[order], queries is members
            ):
                union_components(roots, node_idx[query], node_idx[len(probes) + member])
            is_non_root = nodes[roots] != nodes
            yield nodes[is_non_root], nodes[roots[is_non_root]]
