"""A compressed trie of ordered sets for Jaccard similarity search.

Each set is an integer bitmask with one bit per element, in element order. An edge stores a run of
elements, so its overlap with a query takes one `&` and is computed once for the whole subtree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import and_, or_
from typing import NamedTuple


class OrderedSet(NamedTuple):
    """A set's label, its size, and a bitmask of the elements it may share with other sets."""

    label: int
    size: int
    bits: int


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class SetTrie:
    """A trie node for `sets`, which share the prefix before `start`. Children are built lazily."""

    def __init__(self, sets: list[OrderedSet], start: int = 0):
        suffixes = [entry.bits >> start for entry in sets]
        common_bits = reduce(and_, suffixes)
        union_bits = reduce(or_, suffixes)
        span = (
            union_bits.bit_length()
            if common_bits == union_bits
            else _lowest_set_bit(common_bits ^ union_bits)
        )
        self._sets = sets
        self._start = start
        self._end = start + span
        self._edge = common_bits & ((1 << span) - 1)
        self._longest_rest = max((suffix >> span).bit_count() for suffix in suffixes)
        self._smallest = min(entry.size for entry in sets)
        self._labels_apart = [entry.label for entry in sets]
        self._branches: tuple[list[OrderedSet], list[SetTrie]] | None = None

    def similar(
        self,
        query: OrderedSet,
        min_pct: int,
        find_cluster: Callable[[int], int] | None = None,
    ) -> Iterator[tuple[OrderedSet, int]]:
        """Yield (set, intersection size) for each set with `100 * intersection >= min_pct * union`.

        A subtree is pruned when its overlap upper bound misses the threshold even for its smallest
        set. The bound is the overlap so far plus the size of the query's suffix or the subtree's
        longest suffix, whichever is smaller. If `find_cluster` is given, a subtree is also pruned
        when all of its labels are already in the query's cluster.
        """

        def meets_threshold(overlap: int, size: int) -> bool:
            return 100 * overlap >= min_pct * (query.size + size - overlap)

        stack = [(self, 0)]
        while stack:
            node, overlap = stack.pop()
            if find_cluster and node._lies_in(find_cluster(query.label), find_cluster):
                continue
            overlap += (query.bits >> node._start & node._edge).bit_count()
            max_overlap = overlap + min(
                (query.bits >> node._end).bit_count(), node._longest_rest
            )
            if meets_threshold(max_overlap, node._smallest):
                terminal_sets, children = node._branch()
                yield from (
                    (entry, overlap)
                    for entry in terminal_sets
                    if meets_threshold(overlap, entry.size)
                )
                stack += [(child, overlap) for child in children]

    def _branch(self) -> tuple[list[OrderedSet], list[SetTrie]]:
        """Return the sets that end at this node, and one child per distinct next element."""
        if self._branches is None:
            sets_by_next_bit: dict[int, list[OrderedSet]] = {}
            for entry in self._sets:
                sets_by_next_bit.setdefault(
                    _lowest_set_bit(entry.bits >> self._end), []
                ).append(entry)
            terminal_sets = sets_by_next_bit.pop(-1, [])
            children = [
                SetTrie(sets, self._end + offset)
                for offset, sets in sets_by_next_bit.items()
            ]
            self._branches = terminal_sets, children
        return self._branches

    def _lies_in(self, cluster: int, find_cluster: Callable[[int], int]) -> bool:
        """Check whether every label in this subtree belongs to `cluster`.

        Clusters only merge, so a label found in the first label's cluster is never rechecked.
        """
        labels = self._labels_apart
        if find_cluster(labels[0]) != cluster:
            return False
        while len(labels) > 1 and find_cluster(labels[-1]) == cluster:
            labels.pop()
        return len(labels) == 1
