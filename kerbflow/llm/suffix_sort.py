"""Deep-shallow suffix sorting, vectorized across all groups in a bucket.

Follows Manzini and Ferragina, "Engineering a lightweight suffix array construction algorithm"
(2004). Multikey quicksort orders the suffixes by their first few bytes, which fully sorts most of
them. The remaining groups share long prefixes and are sorted with blind tries, which order suffixes
only by the bytes at branching positions.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kerbflow.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from kerbflow.llm.text import sliding_uint64

SHALLOW_DEPTH = 16


@dataclass(frozen=True)
class _Groups:
    """Suffix groups stored contiguously. A group's rank is its start index in the suffix array."""

    members: np.ndarray
    sizes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def joined(cls, parts: list["_Groups"]) -> "_Groups":
        fields = zip(
            *((part.members, part.sizes, part.ranks) for part in parts), strict=True
        )
        return cls(*map(np.concatenate, fields))

    def starts(self) -> np.ndarray:
        return lengths_to_offsets(self.sizes)[:-1]

    def split(self, group_mask: np.ndarray) -> tuple["_Groups", "_Groups"]:
        """Return the groups selected by `group_mask` and the remaining groups."""
        member_mask = np.repeat(group_mask, self.sizes)
        return self._part(member_mask, group_mask), self._part(
            ~member_mask, ~group_mask
        )

    def _part(self, member_mask: np.ndarray, groups: np.ndarray) -> "_Groups":
        indices = np.flatnonzero(groups)
        return _Groups(
            self.members.compress(member_mask), self.sizes[indices], self.ranks[indices]
        )


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int, shallow_depth: int = SHALLOW_DEPTH
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes, which must all lie in `data`.

    Returns the suffix array and the start index of each run of equal prefixes within it.
    """
    shallow_depth = min(shallow_depth, depth) // 8 * 8
    initial_group = _Groups(starts, np.array([len(starts)]), np.zeros(1, np.int64))
    groups = _multikey_quicksort(data, initial_group, shallow_depth)
    unsorted_groups, sorted_groups = groups.split(
        (groups.sizes > 1) & (shallow_depth < depth)
    )
    leaves = _Groups.joined(
        [
            sorted_groups,
            *_blind_trie_leaves(
                data[shallow_depth:], unsorted_groups, depth - shallow_depth
            ),
        ]
    )
    suffix_array = np.empty_like(starts)
    suffix_array[concat_ranges(leaves.ranks, leaves.sizes)] = leaves.members
    return suffix_array, np.sort(leaves.ranks[leaves.sizes > 0])


def _multikey_quicksort(data: np.ndarray, groups: _Groups, max_depth: int) -> _Groups:
    """Partition groups until each has a single suffix or a common prefix of `max_depth` bytes.

    Keys are eight bytes long. Each pass does a three-way partition of every group around a
    median-of-three pivot. Only the partition equal to the pivot advances to the next key.
    """
    keys_by_offset = sliding_uint64(data, ">").astype(np.uint64)
    rng = np.random.default_rng(0)
    depths = np.zeros(1, np.int64)
    sorted_parts = []
    while True:
        is_unsorted = (groups.sizes > 1) & (depths < max_depth)
        (groups, sorted_groups), depths = groups.split(is_unsorted), depths[is_unsorted]
        sorted_parts.append(sorted_groups)
        if not len(depths):
            return _Groups.joined(sorted_parts)
        starts, sizes = groups.starts(), groups.sizes
        keys = keys_by_offset[groups.members + np.repeat(depths, sizes)]
        a, b, c = keys[starts + (rng.random((3, len(sizes))) * sizes).astype(np.int64)]
        pivots = np.repeat(np.clip(c, np.minimum(a, b), np.maximum(a, b)), sizes)
        partitions, ranks = [], groups.ranks
        for mask in (keys < pivots, keys == pivots, keys > pivots):
            counts = np.add.reduceat(mask, starts, dtype=np.int64)
            partitions.append(_Groups(groups.members.compress(mask), counts, ranks))
            ranks = ranks + counts
        groups = _Groups.joined(partitions)
        depths = np.concatenate([depths, depths + 8, depths])


def _blind_trie_leaves(
    data: np.ndarray, nodes: _Groups, max_depth: int
) -> list[_Groups]:
    """Build one blind trie per group, level by level, and return the leaves with their ranks.

    A node uses only the length of its suffixes' longest common prefix (LCP) and each child's
    branching byte; the prefix itself is not stored. Sorting children by that byte puts them in
    suffix order. A leaf is a single suffix, or several that share their first `max_depth` bytes.
    """
    leaves = []
    while len(nodes.sizes):
        suffixes = sliding_window_view(data, max_depth)[nodes.members]
        starts = nodes.starts()
        mismatches = np.ones((len(suffixes), max_depth + 1), bool)
        np.not_equal(
            suffixes,
            np.repeat(suffixes[starts], nodes.sizes, axis=0),
            out=mismatches[:, :max_depth],
        )
        lcp = np.minimum.reduceat(mismatches.argmax(axis=1), starts)
        nodes, equal_groups = nodes.split(lcp < max_depth)
        parent_idx = parent_indices(nodes.sizes)
        branch_keys = (
            parent_idx << 8 | data[nodes.members + lcp[lcp < max_depth][parent_idx]]
        )
        order = np.argsort(branch_keys)
        child_starts, sizes = find_runs(branch_keys[order])
        ranks = child_starts + (nodes.ranks - nodes.starts())[parent_idx[child_starts]]
        nodes, singletons = _Groups(nodes.members[order], sizes, ranks).split(sizes > 1)
        leaves += [equal_groups, singletons]
    return leaves
