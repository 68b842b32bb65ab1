"""Pairs of words one edit apart, found in a trie of letter counts.

The letters form a few groups. A word's path through the trie is how many letters
of the first group it has, then of the second, and so on. One inserted, deleted or
replaced letter changes at most two of these numbers: one goes up by one, or one
goes down, or both. So a search may spend a surplus of one and a deficit of one on
its way down; the words it reaches are then compared letter by letter.

Words are given as Latin-1 bytes, one for each letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from barwise.llm.text_scan import Block

GROUPS = 8
#: Searches followed at once: bounds the memory of a step.
MAX_OPEN = 1 << 19


def letter_counts(words: Block) -> np.ndarray:
    """How many letters of each group a word has, at most 255, packed into one
    number with the first group on top."""
    cell = np.repeat(np.arange(len(words)) * GROUPS, np.diff(words.offsets)) + words.data % GROUPS
    counts = np.minimum(np.bincount(cell, minlength=GROUPS * len(words)), 255).astype(np.uint8)
    return counts.reshape(-1, GROUPS).view(">u8").ravel().astype(np.uint64)


class LetterTrie:
    """Tries over the words of each bucket, built and searched together.
    ``bucket`` must not fall from one word to the next."""

    def __init__(self, words: Block, bucket: np.ndarray):
        packed = letter_counts(words)
        self.order = np.lexsort((packed, bucket))
        self.counts = packed[self.order]
        bucket = bucket[self.order]
        new = np.concatenate(([True], bucket[1:] != bucket[:-1]))
        #: Per depth: where the words of each node start, and the last end.
        self.starts = [np.append(np.flatnonzero(new), len(new))]
        for depth in range(GROUPS):
            path = self.counts >> np.uint64(8 * (GROUPS - 1 - depth))
            new = new | np.concatenate(([True], path[1:] != path[:-1]))
            self.starts.append(np.append(np.flatnonzero(new), len(new)))

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of words, by their places as given, that a surplus and a deficit
        of one letter may turn into each other; each pair once."""
        for start in range(0, len(self.order), MAX_OPEN):
            asked = np.arange(start, min(start + MAX_OPEN, len(self.order)))
            node = np.searchsorted(self.starts[0], asked, side="right") - 1
            nothing = np.zeros(len(asked), np.uint8)
            for a, b in self._descend(0, asked, node, nothing, nothing):
                yield self.order[a], self.order[b]

    def _descend(self, depth: int, asked: np.ndarray, node: np.ndarray, surplus: np.ndarray,
                 deficit: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if len(asked) > MAX_OPEN:
            half = len(asked) // 2
            for part in (slice(None, half), slice(half, None)):
                yield from self._descend(depth, asked[part], node[part], surplus[part], deficit[part])
            return
        starts = self.starts[depth]
        first, end = starts[node], starts[node + 1]
        if depth == GROUPS:
            first = np.maximum(first, asked + 1)
            asked, other = _spread(asked, first, end)
            yield asked, other
            return
        below = self.starts[depth + 1]
        which, node = _spread(np.arange(len(asked)), np.searchsorted(below, first), np.searchsorted(below, end))
        asked, shift = asked[which], np.uint64(8 * (GROUPS - 1 - depth))
        own = (self.counts[asked] >> shift & np.uint64(255)).astype(np.int16)
        change = (self.counts[below[node]] >> shift & np.uint64(255)).astype(np.int16) - own
        surplus, deficit = surplus[which] + np.maximum(change, 0), deficit[which] + np.maximum(-change, 0)
        within = (surplus <= 1) & (deficit <= 1) & (below[node + 1] > asked + 1)
        yield from self._descend(depth + 1, asked[within], node[within], surplus[within], deficit[within])


def _spread(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value with every number from its first to before its end."""
    count = np.maximum(end - first, 0)
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(values, count), np.repeat(first, count) + step


class Letters:
    """Comparison of many pairs of words at once, by the hashes of their parts."""

    def __init__(self, words: Block):
        self.start, self.size = words.offsets[:-1], np.diff(words.offsets)
        self.hash = words.prefix_hash()

    def same(self, a: np.ndarray, b: np.ndarray, from_a: np.ndarray, from_b: np.ndarray, size: np.ndarray) -> np.ndarray:
        a, b = self.start[a] + from_a, self.start[b] + from_b
        return self.hash(a, a + size) == self.hash(b, b + size)

    def one_edit_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether one inserted, deleted or replaced letter turns a into b. Words differ."""
        swap = self.size[a] > self.size[b]
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        more = self.size[b] - self.size[a]
        # The length of the common beginning, by halving.
        low, high, zero = np.zeros(len(a), np.int64), self.size[a], np.zeros(len(a), np.int64)
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = self.same(a, b, zero, zero, middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        replaced = (more == 0) & (low < self.size[a])
        rest = low + replaced
        near = replaced | (more == 1)
        return near & self.same(a, b, np.where(near, rest, 0), np.where(near, rest + more, 0), np.where(near, self.size[a] - rest, 0))
