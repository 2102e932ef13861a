"""Repeated strings of a minimum length, from a Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

PACKED = 7


def sorted_starts(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions ordered by the ``depth`` symbols from there on, cyclically.

    ``text`` holds symbols below 512.  The order by few symbols gives that by
    two or three times as many, and only starts that are still equal are sorted
    again.
    """
    n = len(text)
    at = np.arange(n)
    key = np.zeros(n, np.int64)
    for i in range(PACKED):
        key = key << 9 | text[(at + i) % n]
    order = np.argsort(key, kind="stable")
    rank, known = np.zeros(n, np.int64), PACKED
    slots, sorted_key = at, key[order]
    while True:
        first = np.concatenate([[True], sorted_key[1:] != sorted_key[:-1]])
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(first, np.arange(len(slots)), 0))]
        alone = first & np.concatenate([first[1:], [True]])
        slots = slots[~alone]
        if known >= depth or not len(slots):
            return order
        start = order[slots]
        key = rank[start] * n + rank[(start + known) % n]
        reach = 2
        if n < 1 << 21:
            key, reach = key * n + rank[(start + 2 * known) % n], 3
        by = np.argsort(key, kind="stable")
        order[slots], sorted_key = start[by], key[by]
        known *= reach


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Which positions start a string of ``length`` symbols that also starts elsewhere.

    Rows of the transform with a common prefix form an interval.  Extending all
    intervals of one length to the left gives those of the next, and each new
    end of an interval is a place where neighbouring rows share just that many
    symbols.  An interval whose end is known already is not extended again, and
    the search stops at ``length``: rows still together then are repeats.
    """
    n = len(text)
    order = sorted_starts(text, length)
    last = text[order - 1]
    by_symbol = np.argsort(last, kind="stable")
    left = np.empty(n, np.int64)
    left[by_symbol] = np.arange(n)
    same = last[by_symbol[1:]] == last[by_symbol[:-1]]
    before, after = np.full(n, -1), np.full(n, n)
    before[by_symbol[1:][same]] = by_symbol[:-1][same]
    after[by_symbol[:-1][same]] = by_symbol[1:][same]
    apart = np.zeros(n + 1, bool)
    apart[0] = True
    low, high = np.array([0]), np.array([n - 1])
    for _ in range(length):
        size = high - low + 1
        row = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        # The first and last row of each symbol in an interval bound the extended one.
        starts = np.sort(left[row[before[row] < np.repeat(low, size)]])
        ends = np.sort(left[row[after[row] > np.repeat(high, size)]])
        new = ~apart[ends + 1]
        low, high = starts[new], ends[new]
        apart[high + 1] = True
        if not len(low):
            break
    out = np.zeros(n, bool)
    out[order] = ~apart[:-1] | ~apart[1:]
    return out
