"""Suffix arrays by two-stage sorting, with NumPy."""

from __future__ import annotations

import numpy as np


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether the suffix at each place is smaller than the one after it."""
    size = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    # Inside a run of one character, the first different one decides; the
    # empty suffix is the smallest, so the last run has larger suffixes.
    turn = np.append(change, size - 1)[np.searchsorted(change, np.arange(size))]
    following = np.append(text, np.int16(-1))
    return following[turn + 1] > text[turn]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Places in ``text`` (uint8, no zeros but as separators) in the order of
    the ``depth`` bytes that follow them.

    Only suffixes smaller than their successors are sorted directly. One scan
    over the buckets of first characters, in ascending order, induces the rest:
    a suffix larger than its successor takes the next free place of its bucket
    when the scan meets the successor.
    """
    text = text.astype(np.uint8)
    padded = np.concatenate((text, np.zeros(depth, np.uint8)))
    small = smaller_than_next(text.astype(np.int16))
    places = np.flatnonzero(small)
    places = places[np.argsort(text[places], kind="stable")]
    first, view = text[places], np.lib.stride_tricks.sliding_window_view(padded, depth)
    bounds = np.flatnonzero(np.concatenate(([True], first[1:] != first[:-1], [True]))) if len(first) else []
    # One bucket's strings are copied at a time.
    for a, b in zip(bounds[:-1], bounds[1:]):
        own = places[a:b]
        places[a:b] = own[np.argsort(view[own].view(f"S{depth}").ravel(), kind="stable")]
    pending: dict[int, list[np.ndarray]] = {c: [] for c in np.unique(text).tolist()}
    # The last suffix is larger than the empty one after it.
    pending[int(text[-1])].append(np.array([len(text) - 1]))
    done = []
    for char in sorted(pending):
        sorted_ones = places[np.searchsorted(first, char):np.searchsorted(first, char, side="right")]
        wave = np.concatenate(pending[char]) if pending[char] else sorted_ones[:0]
        while True:
            last = not len(wave)
            met = sorted_ones if last else wave
            done.append(met)
            before = met[met > 0] - 1
            before = before[~small[before]]
            chars = text[before]
            for other in np.unique(chars).tolist():
                if other != char:
                    pending[other].append(before[chars == other])
            if last:
                break
            wave = before[chars == char]
    return np.concatenate(done)


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``starts`` (a mask over ``text``) begin a string of ``length``
    bytes that another of them begins, too: neighbours in the suffix array
    with a common prefix of at least that length."""
    order = suffix_array(text, length)
    order = order[starts[order]]
    view = np.lib.stride_tricks.sliding_window_view(text, length)
    common = np.zeros(max(0, len(order) - 1), bool)
    likely = np.arange(len(common))
    # Common prefixes are measured eight bytes at a time, while they last.
    for at in range(0, length, 8):
        width = slice(min(at, length - 8), min(at, length - 8) + 8)
        a, b = (np.ascontiguousarray(view[order[likely + k], width]).view(np.uint64).ravel() for k in (0, 1))
        likely = likely[a == b]
    common[likely] = True
    out = np.zeros(len(text), bool)
    out[order[:-1][common]] = True
    out[order[1:][common]] = True
    return out
