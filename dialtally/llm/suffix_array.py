"""Non-recursive suffix array construction using Lyndon-prefix groups.

Based on Baier, "Linear-time Suffix Sorting - A New Approach for Suffix Array Construction" (2016).
The Lyndon prefix of a suffix extends up to the next smaller suffix. Phase one sorts the suffixes into groups
with equal Lyndon prefixes, and phase two sorts within each group. Both phases are vectorized over as many
adjacent, mutually independent groups as possible.
"""

import numpy as np

from dialtally.llm.arrays import lengths_to_offsets, concat_ranges, find_equal_runs

_MIN_LOOKAHEAD = 64


def sort_suffixes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions of `data` in suffix order. Suffixes end at the string boundaries given by `offsets`."""
    num_strings = len(offsets) - 1
    # Terminate each string with a unique sentinel that sorts below all bytes and all earlier sentinels.
    text = np.insert(
        data.astype(np.int32) + num_strings, offsets[1:], np.arange(num_strings)[::-1]
    )
    order = suffix_array(text)[num_strings:]
    return (
        order
        - np.repeat(np.arange(num_strings, dtype=np.int32), np.diff(offsets) + 1)[order]
    )


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of an integer sequence. The last symbol must be smaller than all others."""
    if not len(text):
        return np.empty(0, np.int32)
    return _order_within_groups(*lyndon_groups(text))


def lyndon_groups(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix, return its group's start index in the suffix array and the end of its Lyndon prefix.

    Suffixes are initially grouped by first symbol. The highest unprocessed group is always final: each member's
    prefix is appended to that of its previous smaller suffix, which is then promoted above the rest of its group.
    """
    size = len(text)
    groups = _Groups(text)
    group_ids = groups.of_suffix
    prefix_ends = np.arange(1, size + 2, dtype=np.int32)
    # The suffix whose partial prefix ends just before each position. By the time a position is processed, this is
    # its previous smaller suffix. -1 is a sentinel for the position before the text.
    previous = np.arange(-1, size, dtype=np.int32)

    high, lookahead = size, _MIN_LOOKAHEAD
    while high:
        low = max(high - lookahead, 0)
        members = groups.members(low, high)
        if not len(members):
            lookahead *= 2
            continue
        # A lower group containing the parent of one of these members may still split. Groups above it can't.
        member_groups = group_ids[members]
        parent_groups = group_ids[previous[members]]
        is_final = member_groups > parent_groups.max(
            initial=-1, where=parent_groups < member_groups
        )
        min_final_group = int(member_groups[is_final.argmax()])
        high, lookahead = min_final_group, max(
            2 * (high - min_final_group), lookahead // 2, _MIN_LOOKAHEAD
        )

        # When members are adjacent in the text, append the leftmost first.
        children = members[
            is_final & (parent_groups >= 0) & (parent_groups < min_final_group)
        ]
        while len(children):
            parents = previous[children]
            child_ends = prefix_ends[children]
            prefix_ends[parents], previous[child_ends] = child_ends, parents
            groups.promote(parents, group_ids[children])
            children = child_ends[group_ids[child_ends] >= min_final_group]
    return group_ids[:-1], prefix_ends[:-1]


class _Groups:
    """An ordered partition of the suffixes. A group's id is its start index in the suffix array."""

    def __init__(self, text: np.ndarray):
        size = len(text)
        self.of_suffix = np.full(size + 1, -1, np.int32)
        self._sizes = np.zeros(size, np.int32)
        # Append-only membership buffer, written on group creation. Each suffix moves once per child.
        self._roll = np.empty(2 * size, np.int32)
        self._enrolled = 0
        self._roll_begins = np.zeros(size, np.int32)
        self._roll_lengths = np.zeros(size, np.int32)
        order = np.argsort(text.astype(np.min_scalar_type(text.max())), kind="stable")
        begins, lengths = find_equal_runs(text[order])
        self._found(begins, order, begins, lengths)

    def members(self, low: int, high: int) -> np.ndarray:
        """Return the members of the groups with ids in `[low, high)`, in ascending group order."""
        group_ids = low + np.flatnonzero(self._sizes[low:high])
        lengths = self._roll_lengths[group_ids]
        candidates = self._roll[concat_ranges(self._roll_begins[group_ids], lengths)]
        return candidates[self.of_suffix[candidates] == np.repeat(group_ids, lengths)]

    def promote(self, suffixes: np.ndarray, child_groups: np.ndarray) -> None:
        """Move `suffixes` into new groups at the top of their current groups, one per distinct child group."""
        keys = (self.of_suffix[suffixes].astype(np.int64) << 32) | child_groups
        order = np.argsort(keys)
        keys = keys[order]
        begins, lengths = find_equal_runs(keys)
        old_groups = keys[begins] >> 32
        np.subtract.at(self._sizes, old_groups, lengths.astype(np.int32))
        split_offsets = begins - begins[np.searchsorted(old_groups, old_groups)]
        self._found(
            old_groups + self._sizes[old_groups] + split_offsets,
            suffixes[order],
            begins,
            lengths,
        )

    def _found(
        self,
        group_ids: np.ndarray,
        suffixes: np.ndarray,
        begins: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        self.of_suffix[suffixes] = np.repeat(group_ids, lengths)
        self._sizes[group_ids] = self._roll_lengths[group_ids] = lengths
        self._roll_begins[group_ids] = self._enrolled + begins
        self._roll[self._enrolled : self._enrolled + len(suffixes)] = suffixes
        self._enrolled += len(suffixes)


def _order_within_groups(group_ids: np.ndarray, prefix_ends: np.ndarray) -> np.ndarray:
    """Fill the suffix array in ascending order, breaking ties between equal prefixes by the next smaller suffix."""
    size = len(group_ids)
    is_singleton = np.bincount(group_ids)[group_ids] == 1
    order = np.full(size + 1, -1, np.int32)
    order[group_ids[is_singleton]] = np.flatnonzero(is_singleton)

    by_end = np.sort(
        (prefix_ends[~is_singleton].astype(np.int64) << 32)
        | np.flatnonzero(~is_singleton)
    ).astype(np.int32)
    end_counts = np.bincount(prefix_ends[~is_singleton], minlength=size + 1).astype(
        np.int32
    )
    end_offsets = lengths_to_offsets(end_counts).astype(np.int32)
    next_slot = np.arange(size, dtype=np.int32)

    cursor, lookahead = 0, _MIN_LOOKAHEAD
    while cursor < size:
        window = order[cursor : cursor + lookahead]
        first_gap = window.argmin()
        placed = window[:first_gap] if window[first_gap] < 0 else window
        cursor = cursor + len(placed)
        lookahead = max(4 * len(placed), lookahead // 2, _MIN_LOOKAHEAD)

        suffixes = by_end[concat_ranges(end_offsets[placed], end_counts[placed])]
        sort_keys = np.sort(
            (group_ids[suffixes].astype(np.int64) << 32) | np.arange(len(suffixes))
        )
        begins, lengths = find_equal_runs(sort_keys >> 32)
        target_groups = sort_keys[begins] >> 32
        order[concat_ranges(next_slot[target_groups], lengths)] = suffixes[
            sort_keys & 0xFFFFFFFF
        ]
        next_slot[target_groups] += lengths
    return order[:-1]
