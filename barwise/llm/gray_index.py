"""A search tree over 64-bit fingerprints in Gray order.

Neighbours in Gray order differ in few bits, so a run of them agrees on most.
What all members of a run agree on is kept once, in the node above them, and a
member keeps only the bits that its node leaves open. A search adds up differing
bits on the way down and drops a whole node once they exceed the limit.

Fingerprints belong to buckets; each bucket has a tree of its own, and all trees
are built and searched together with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CHILDREN = 8
#: Searches followed at once: bounds the memory of a step.
MAX_OPEN = 1 << 20


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """The place of each fingerprint in the Gray code sequence."""
    rank = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


@dataclass
class Level:
    """Nodes of one height: their bits, those of them that the node above leaves
    open, the first child of each, and the fingerprint after its last one."""

    bits: np.ndarray
    own: np.ndarray
    child: np.ndarray
    end: np.ndarray


class GrayIndex:
    """Trees over distinct fingerprints per bucket. ``order`` lists the given
    fingerprints by bucket and Gray rank; all places below refer to that order."""

    def __init__(self, fingerprints: np.ndarray, bucket: np.ndarray):
        self.order = np.lexsort((gray_rank(fingerprints), bucket))
        self.fingerprints = bits = fingerprints[self.order]
        group = bucket[self.order]
        mask = np.full(len(bits), ~np.uint64(0))
        child, end = np.arange(len(bits) + 1), np.arange(1, len(bits) + 1)
        self.levels: list[Level] = []
        while True:
            starts = np.concatenate(([True], group[1:] != group[:-1]))
            first_of_group = np.flatnonzero(starts)
            place = np.arange(len(bits)) - np.repeat(first_of_group, np.diff(np.append(first_of_group, len(bits))))
            if not place.any():
                self.levels.append(Level(bits, mask, child, end))
                break
            first = np.flatnonzero(place % CHILDREN == 0)
            agreed = (np.bitwise_and.reduceat(mask, first)
                      & ~(np.bitwise_or.reduceat(bits, first) ^ np.bitwise_and.reduceat(bits, first)))
            above = np.cumsum(place % CHILDREN == 0) - 1
            self.levels.append(Level(bits, mask & ~agreed[above], child, end))
            bits, mask, group = bits[first] & agreed, agreed, group[first]
            child, end = np.append(first, len(above)), end[np.append(first[1:], len(above)) - 1]
        self.root = np.cumsum(np.concatenate(([True], bucket[self.order][1:] != bucket[self.order][:-1]))) - 1

    def near(self, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places ``(i, j)``, i before j, of fingerprints of one bucket that
        differ in at most ``limit`` bits; each pair once."""
        for start in range(0, len(self.order), MAX_OPEN // CHILDREN):
            asked = np.arange(start, min(start + MAX_OPEN // CHILDREN, len(self.order)))
            yield from self._descend(len(self.levels) - 1, asked, self.root[asked], np.zeros(len(asked), np.uint8), limit)

    def _descend(self, height: int, asked: np.ndarray, node: np.ndarray, differing: np.ndarray,
                 limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if height == 0:
            later = node > asked
            yield asked[later], node[later]
            return
        if len(asked) > MAX_OPEN // CHILDREN:
            half = len(asked) // 2
            for part in (slice(None, half), slice(half, None)):
                yield from self._descend(height, asked[part], node[part], differing[part], limit)
            return
        child, below = self.levels[height].child, self.levels[height - 1]
        count = child[node + 1] - child[node]
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        node, asked, differing = np.repeat(child[node], count) + step, np.repeat(asked, count), np.repeat(differing, count)
        differing = differing + np.bitwise_count((self.fingerprints[asked] ^ below.bits[node]) & below.own[node])
        close = (differing <= limit) & (below.end[node] > asked + 1)
        yield from self._descend(height - 1, asked[close], node[close], differing[close], limit)


def join_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union-find on arrays: join the sets of ``a[k]`` and ``b[k]`` for all k.
    ``root`` gives each place the smallest place of its set, and is updated."""
    while True:
        a, b = root[a], root[b]
        differ = a != b
        if not differ.any():
            return
        a, b = a[differ], b[differ]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]
