"""Non-recursive, linear-time suffix array construction by grouping (GSACA, Baier 2016).

Phase one groups suffixes by their longest Lyndon prefix. It processes the groups in descending order and appends each
group's prefix to that of its members' previous smaller suffixes, moving those into new, higher groups. Phase two
processes the groups in ascending order and induces the order within each from the ranks of the suffixes that follow
the prefixes.

The groups of a single text must be processed sequentially, so the algorithm is vectorized across many short texts:
each array operation advances every text by one group.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from playlens.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
    find_runs,
)


class _InductionStep(NamedTuple):
    """One finalized group per text, with the groups' suffix array ``slots`` and their ``members``.

    Members with contiguous prefixes form a chain. A chain's exit is the smaller suffix that starts right after it.
    """

    slots: np.ndarray
    members: np.ndarray
    chain_lengths: np.ndarray
    exits: np.ndarray


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts in ``data``, as positions into ``data``."""
    # Prefix each text with a sentinel smaller than any byte, which also terminates the previous text.
    symbols = np.insert(data.astype(np.uint16) + 1, lengths_to_offsets(lengths)[:-1], 0)
    size = len(symbols)
    max_length = int(lengths.max(initial=0))
    if size * size * (max_length + 1) >= 2**63:
        raise ValueError(
            f"{size} bytes in texts of up to {max_length} are too many to sort at once."
        )
    groups = _SuffixGroups(symbols, lengths)
    steps = list(groups.descend())

    rank = np.zeros(size + 1, np.int64)
    for slots, members, chain_lengths, exits in reversed(steps):
        n_repeats = chain_lengths.cumsum().repeat(chain_lengths) - np.arange(
            len(members)
        )
        sort_key = (
            groups.of_suffix[members] * (max_length + 1) + n_repeats
        ) * size + rank[exits].repeat(chain_lengths)
        rank[members[sort_key.argsort()]] = slots

    is_byte = symbols > 0
    suffix_array = np.empty(size, np.int64)
    suffix_array[rank[:-1][is_byte]] = np.arange(len(data))
    return suffix_array[is_byte]


class _SuffixGroups:
    """Suffix groups, identified by their first slot. Members are the initially listed suffixes that have not moved."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        size = len(symbols)
        self.borders = lengths_to_offsets(lengths + 1)
        # 2 * size is enough: each suffix is listed once initially and causes at most one move when its group is finalized.
        self.lists = np.empty(2 * size, np.int64)
        self.n_listed = size
        for start, stop in zip(self.borders, self.borders[1:]):
            self.lists[start:stop] = start + symbols[start:stop].argsort(kind="stable")
        group_starts, counts = find_runs(symbols[self.lists[:size]])
        self.of_slot = group_starts.repeat(counts)
        self.of_suffix = np.empty(size, np.int64)
        self.of_suffix[self.lists[:size]] = self.of_slot
        self.list_start, self.list_length, self.end = (
            np.zeros(size, np.int32) for _ in range(3)
        )
        (
            self.list_start[group_starts],
            self.list_length[group_starts],
            self.end[group_starts],
        ) = (group_starts, counts, group_starts + counts)

    def descend(self) -> Iterator[_InductionStep]:
        """Finalize the highest remaining group of each text, one step at a time, until only the sentinels remain."""
        # Suffixes in pending groups form a doubly linked list. Any suffix between two neighbors is greater than both.
        prev_suffix = np.arange(-1, len(self.of_slot))
        next_suffix = np.arange(1, len(self.of_slot) + 1)
        sentinels = self.borders[:-1]
        cursors = self.borders[1:] - 1
        while (is_active := cursors > sentinels).any():
            sentinels = sentinels[is_active]
            cursors = cursors[is_active]
            current_groups = self.of_slot[cursors]
            members = self._members(current_groups)

            predecessors = prev_suffix[members]
            is_chain_start = np.ones(len(members), bool)
            np.not_equal(predecessors[1:], members[:-1], out=is_chain_start[1:])
            chain_starts = is_chain_start.nonzero()[0]
            chain_lengths = run_lengths(chain_starts, len(members))
            prev_smaller = predecessors[chain_starts]
            exits = next_suffix[members[chain_starts + chain_lengths - 1]]
            next_suffix[prev_smaller], prev_suffix[exits] = exits, prev_smaller

            self._move_up(prev_smaller, chain_lengths)
            yield _InductionStep(
                concat_ranges(current_groups, cursors - current_groups + 1),
                members,
                chain_lengths,
                exits,
            )
            cursors = current_groups - 1

    def _members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes currently in ``groups``, in text order within each group."""
        counts = self.list_length[groups]
        candidates = self.lists[concat_ranges(self.list_start[groups], counts)]
        return candidates[self.of_suffix[candidates] == groups.repeat(counts)]

    def _move_up(self, suffixes: np.ndarray, n_appended: np.ndarray) -> None:
        """Move ``suffixes`` into new groups at the top of their current ones, ordered by number of appended prefixes."""
        old_groups = self.of_suffix[suffixes]
        sort_key = old_groups * len(self.of_slot) + n_appended
        order = sort_key.argsort(kind="stable")
        suffixes = suffixes[order]
        old_groups = old_groups[order]

        group_starts, n_moved = find_runs(old_groups)
        old_groups = old_groups[group_starts]
        self.end[old_groups] = first_free_slots = self.end[old_groups] - n_moved
        slots = concat_ranges(first_free_slots, n_moved)

        group_starts, counts = find_runs(sort_key[order])
        new_groups = slots[group_starts]
        self.of_suffix[suffixes] = self.of_slot[slots] = new_groups.repeat(counts)
        (
            self.list_start[new_groups],
            self.list_length[new_groups],
            self.end[new_groups],
        ) = (self.n_listed + group_starts, counts, new_groups + counts)
        self.lists[self.n_listed : self.n_listed + len(suffixes)] = suffixes
        self.n_listed += len(suffixes)
