"""Non-recursive suffix array construction by grouping (Baier, "Linear-time Suffix Sorting", 2016).

Phase 1 groups suffixes by their Lyndon prefix, which extends to the next smaller suffix. Suffixes are initially grouped
by first byte, and groups are processed in descending order. A group's prefix is final by the time it is processed. Each
member appends that prefix to the prefix of its previous smaller suffix, which then moves to a new group at the top of
its old group's range. Phase 2 processes the groups in ascending order. Members of a group differ only in how often
their prefix repeats and in the suffix that follows, which is in a lower group and therefore already ranked.

The steps for a single text are sequential. To vectorize them with NumPy, many texts are sorted in one batch, and each
step processes the next group of every text.
"""

from typing import NamedTuple

import numpy as np

from wardwatch.llm.batches import concat_ranges, run_lengths, run_starts


def sort_suffixes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of texts ``data[offsets[i]:offsets[i + 1]]`` as indices into ``data``."""
    text_ids = np.arange(len(offsets) - 1)
    # Prefix each text with a sentinel smaller than any byte, which also terminates the previous text.
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[:-1], 0)
    sentinel_positions = offsets + np.arange(len(offsets))
    symbol_text_ids = text_ids.astype(np.min_scalar_type(len(text_ids))).repeat(
        np.diff(sentinel_positions)
    )
    groups = _SuffixGroups(symbols, symbol_text_ids)
    suffix_array = np.delete(
        groups.emit(groups.refine(sentinel_positions)), sentinel_positions[:-1]
    )
    return suffix_array - symbol_text_ids[suffix_array] - 1


class _RefinementStep(NamedTuple):
    """The members of one group per text, with each member's remaining prefix repeat count and the run's end offset."""

    members: np.ndarray
    repeats: np.ndarray
    following: np.ndarray


class _SuffixGroups:
    """Groups of suffixes that share a known prefix. A group's id is its first index in the suffix array."""

    def __init__(self, symbols: np.ndarray, symbol_text_ids: np.ndarray):
        num_suffixes = len(symbols)
        order = symbols.argsort(kind="stable")
        order = order[symbol_text_ids[order].argsort(kind="stable")]
        group_starts = run_starts(
            symbol_text_ids.astype(np.int64) << 9 | symbols[order]
        )
        self.group_of, self.size, self.ending_at, self.list_start, self.list_size = (
            np.zeros((5, num_suffixes), np.int32)
        )
        # Lazy deletion: a moved suffix stays in its old group's list and is skipped. Each suffix moves at most once.
        self.lists = np.empty(2 * num_suffixes, np.int32)
        self.lists_used = 0
        self.prefix_end = np.arange(1, num_suffixes + 1, dtype=np.int32)
        self.previous_smaller = np.arange(-1, num_suffixes, dtype=np.int32)
        self._found(order, group_starts, group_starts)

    def _found(
        self, members: np.ndarray, group_starts: np.ndarray, group_ids: np.ndarray
    ) -> None:
        """Create a group for each run of ``members``. Runs begin at ``group_starts`` and are in text order."""
        sizes = run_lengths(group_starts, len(members))
        self.group_of[members] = group_ids.repeat(sizes)
        self.size[group_ids] = self.list_size[group_ids] = sizes
        self.ending_at[group_ids + sizes - 1] = group_ids
        self.list_start[group_ids] = self.lists_used + group_starts
        self.lists[self.lists_used : self.lists_used + len(members)] = members
        self.lists_used += len(members)

    def refine(self, sentinel_positions: np.ndarray) -> list[_RefinementStep]:
        """Refine the groups in descending order, processing one group per text in each step."""
        lower_bounds = sentinel_positions[:-1]
        cursors = sentinel_positions[1:] - 1
        steps = []
        while True:
            is_active = cursors > lower_bounds
            lower_bounds = lower_bounds[is_active]
            cursors = cursors[is_active]
            if not len(cursors):
                return steps
            group_ids = self.ending_at[cursors].astype(np.intp)
            sizes = self.list_size[group_ids]
            candidates = self.lists[
                concat_ranges(self.list_start[group_ids], sizes)
            ].astype(np.intp)
            steps.append(
                self._append_to_parents(
                    candidates[self.group_of[candidates] == group_ids.repeat(sizes)]
                )
            )
            cursors = group_ids - 1

    def _append_to_parents(self, members: np.ndarray) -> _RefinementStep:
        """Extend each parent's prefix by those of its children and regroup it. Adjacent members share a parent."""
        ends = self.prefix_end[members]
        is_head = np.ones(len(members), bool)
        np.not_equal(members[1:], ends[:-1], out=is_head[1:])
        heads = is_head.nonzero()[0]
        child_counts = run_lengths(heads, len(members))
        parents = self.previous_smaller[members[heads]].astype(np.intp)
        new_ends = ends[heads + child_counts - 1]
        self.prefix_end[parents] = new_ends
        self.previous_smaller[new_ends] = parents

        sort_keys = self.group_of[parents].astype(np.int64) << 32 | child_counts
        order = sort_keys.argsort(kind="stable")
        sort_keys = sort_keys[order]
        parents = parents[order]
        old_group_ids = sort_keys >> 32
        old_group_starts = run_starts(old_group_ids)
        group_starts = run_starts(sort_keys)
        moved_counts = run_lengths(old_group_starts, len(parents))
        old_group_ids = old_group_ids[old_group_starts]
        self.size[old_group_ids] = remaining_counts = (
            self.size[old_group_ids] - moved_counts
        )
        self.ending_at[old_group_ids + np.maximum(remaining_counts - 1, 0)] = (
            old_group_ids
        )
        self._found(
            parents,
            group_starts,
            concat_ranges(old_group_ids + remaining_counts, moved_counts)[group_starts],
        )
        return _RefinementStep(
            members,
            -concat_ranges(1 - child_counts, child_counts),
            new_ends.repeat(child_counts),
        )

    def emit(self, steps: list[_RefinementStep]) -> np.ndarray:
        """Build the suffix array in ascending group order. Sentinels keep rank 0, and their slots are left unset."""
        num_suffixes = len(self.group_of)
        suffix_array = np.zeros(num_suffixes, np.int64)
        rank = np.zeros(num_suffixes + 1, np.int32)
        for members, repeats, following in reversed(steps):
            group_ids = self.group_of[members].astype(np.int64)
            members = members[(group_ids + repeats << 32 | rank[following]).argsort()]
            group_starts = run_starts(group_ids)
            slots = concat_ranges(
                group_ids[group_starts], run_lengths(group_starts, len(group_ids))
            )
            suffix_array[slots], rank[members] = members, slots
        return suffix_array
