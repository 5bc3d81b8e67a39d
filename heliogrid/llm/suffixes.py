"""Find repeated strings in a block of bytes through its Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


def suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """Starts of all rotations of ``data``, sorted by at least their first ``length`` bytes.

    Ranks of 8 bytes are doubled to 16, 32 and so on; only rotations that still share a rank
    are sorted again.
    """
    size = len(data)
    key = np.zeros(size, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | np.roll(data, -i)
    order = np.argsort(key, kind="stable")
    new = np.concatenate([[True], key[order[1:]] != key[order[:-1]]])
    known = 8
    while True:
        # A rank is the place where the rotations that share it begin.
        first = np.maximum.accumulate(np.where(new, np.arange(size), 0))
        if known >= length:
            return order
        rank = np.empty(size, np.int64)
        rank[order] = first
        open_ = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(open_):
            return order
        starts = order[open_]
        key = first[open_] * size + rank[(starts + known) % size]
        resorted = np.argsort(key, kind="stable")
        order[open_], key = starts[resorted], key[resorted]
        new[open_[1:]] |= key[1:] != key[:-1]
        known *= 2


def repeated_starts(data: np.ndarray, length: int) -> np.ndarray:
    """Marks the positions whose next ``length`` bytes (round the end) also start elsewhere.

    Suffixes that follow each other share a common prefix; the lengths of these prefixes are
    found in increasing order.  The suffixes that begin with a string w form an interval of
    the transform.  Putting each byte that precedes them in front of w gives the intervals of
    the strings one longer, and where such an interval ends for the first time, the common
    prefix is as long as w.  After ``length`` steps the ends not yet found are those where
    neighbours share ``length`` bytes or more.
    """
    size = len(data)
    order = suffix_order(data, length)
    before = data[order - 1]                                    # the transform
    by_byte = np.argsort(before, kind="stable")
    step = np.empty(size, np.int64)                             # where a suffix goes with its byte in front
    step[by_byte] = np.arange(size)
    follower = np.full(size, size, np.int64)                    # the next suffix with the same byte in front
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    follower[by_byte[:-1][same]] = by_byte[1:][same]

    ends = np.zeros(size + 1, bool)
    ends[0] = ends[size] = True
    new = np.array([size])
    for _ in range(length):
        known = np.flatnonzero(ends)
        begin = known[np.searchsorted(known, new) - 1]
        sizes = new - begin
        member = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        last = member[follower[member] >= np.repeat(new, sizes)]
        found = step[last] + 1
        new = np.sort(found[~ends[found]])
        if not len(new):
            break
        ends[new] = True
    marks = np.zeros(size, bool)
    marks[order] = ~(ends[:-1] & ends[1:])
    return marks
