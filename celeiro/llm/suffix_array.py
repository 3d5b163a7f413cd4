"""Non-recursive suffix array construction by grouping (Baier, "Linear-time Suffix Sorting", 2016).

A suffix's Lyndon prefix extends to the next smaller suffix. The first phase sorts the suffixes into
groups with equal Lyndon prefixes. It starts from groups with the same first byte and processes them
in descending order. The current group's prefix is complete, and is appended to the prefix of each
member's previous smaller suffix, which moves that suffix up into a new group. The second phase
emits the groups in ascending order: the suffix following a member's prefix is smaller, so its rank
is already known.

Texts are sorted as a batch: each pass processes the next group of every text, so the per-suffix
work is vectorized in numpy. Each suffix is visited once per phase and causes at most one move.
Where the paper orders a pass's suffixes by counting sort, this implementation uses numpy's sort.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from celeiro.llm.arrays import concat_ranges, find_runs


class GroupBatch(NamedTuple):
    """The concatenated members of one suffix group from each text."""

    members: np.ndarray
    # The suffix array slots that these groups occupy.
    slots: np.ndarray
    # Per member: the number of consecutive repeats of its Lyndon prefix, and where they end.
    repeats: np.ndarray
    rests: np.ndarray


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts in ``data``, given their ``lengths``.

    Entries are offsets into ``data``. Suffixes don't cross text boundaries.
    """
    symbols = np.insert(data.astype(np.int16) + 1, np.cumsum(lengths), 0)
    text_idx = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths + 1)
    groups = _SuffixGroups(text_idx * np.int64(257) + symbols)
    batches = list(_iter_groups_descending(groups, symbols == 0))

    # A group's first slot is its members' provisional rank until the group is emitted.
    ranks = groups.of
    for members, slots, repeats, repeat_ends in reversed(batches):
        # A member's repeat count never exceeds its group's slot count.
        order = np.argsort(
            (ranks[members] + repeats) * len(symbols) + ranks[repeat_ends]
        )
        ranks[members[order]] = slots

    is_byte = symbols != 0
    suffixes = np.empty(len(data), np.int64)
    suffixes[ranks[is_byte] - text_idx[is_byte] - 1] = np.arange(len(data))
    return suffixes


def _iter_groups_descending(
    groups: _SuffixGroups, is_sentinel: np.ndarray
) -> Iterator[GroupBatch]:
    """Yield every text's groups in descending order, refining the lower groups after each pass."""
    previous_smaller = np.arange(-1, len(is_sentinel) - 1)
    prefix_ends = np.arange(1, len(is_sentinel) + 1, dtype=np.int32)
    visited = np.zeros(len(is_sentinel), bool)
    last_slots = np.flatnonzero(is_sentinel)
    # A text's first slot, which follows the previous text's last slot, holds its sentinel.
    while len(last_slots := last_slots[~is_sentinel[last_slots - 1]]):
        first_slots, members = groups.ending_at(last_slots)
        visited[members] = True
        pending = members[visited[members - 1]]
        while len(pending):
            previous_smaller[pending] = ancestors = previous_smaller[
                previous_smaller[pending]
            ]
            pending = pending[visited[ancestors]]

        # Members that point to the same suffix are contiguous.
        pointers = previous_smaller[members]
        starts, counts = find_runs(pointers)
        parents, stops = pointers[starts], starts + counts
        prefix_ends[parents] = repeat_ends = prefix_ends[members[stops - 1]]
        repeats = stops.repeat(counts) - np.arange(len(members))
        yield GroupBatch(
            members,
            concat_ranges(first_slots, last_slots - first_slots + 1),
            repeats,
            repeat_ends.repeat(counts),
        )

        in_text = ~is_sentinel[parents]
        groups.promote(parents[in_text], counts[in_text])
        last_slots = first_slots - 1


class _SuffixGroups:
    """Ordered groups of suffixes, each identified by its first slot in the suffix array.

    Member lists are append-only. Suffixes that have left a group are filtered out on read.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.of = np.empty(len(keys), np.int64)
        self._size, self._first, self._list_at, self._listed = np.empty(
            (4, len(keys)), np.int32
        )
        self._lists = np.empty(2 * len(keys), np.int32)
        self._used = 0
        order = np.argsort(keys, kind="stable")
        starts, sizes = find_runs(keys[order])
        self._add(order, starts, starts, sizes)

    def ending_at(self, last_slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the groups that end at ``last_slots``, and their members in text order."""
        first_slots = self._first[last_slots].astype(np.int64)
        counts = self._listed[first_slots]
        candidates = self._lists[
            concat_ranges(self._list_at[first_slots], counts)
        ].astype(np.int64)
        return (
            first_slots,
            candidates[self.of[candidates] == first_slots.repeat(counts)],
        )

    def promote(self, suffixes: np.ndarray, counts: np.ndarray) -> None:
        """Move suffixes into new groups just above their old ones, ordered by ascending count."""
        keys = self.of[suffixes] << 32 | counts
        order = keys.argsort(kind="stable")
        keys = keys[order]
        starts, n_moved = find_runs(keys >> 32)
        old_groups = keys[starts] >> 32
        self._size[old_groups] = n_remaining = self._size[old_groups] - n_moved
        self._first[old_groups + np.maximum(n_remaining - 1, 0)] = old_groups
        starts, sizes = find_runs(keys)
        self._add(
            suffixes[order],
            starts,
            concat_ranges(old_groups + n_remaining, n_moved)[starts],
            sizes,
        )

    def _add(
        self,
        members: np.ndarray,
        starts: np.ndarray,
        first_slots: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.of[members] = first_slots.repeat(sizes)
        self._size[first_slots] = self._listed[first_slots] = sizes
        self._first[first_slots + sizes - 1] = first_slots
        self._list_at[first_slots] = self._used + starts
        self._lists[self._used : self._used + len(members)] = members
        self._used += len(members)
