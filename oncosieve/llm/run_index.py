"""Long repeats in a set of similar strings from a run-compressed Burrows-Wheeler transform.

In the sorted order of all suffixes, the longest repeat that starts at a place
is shared with one of the two neighbours. Walking through a string, this length
shrinks by one from each place to the next, except where a run of equal letters
in the transform begins or ends. So lengths are compared only there, and all
others follow in one stream. Similar strings give few runs.
"""

from __future__ import annotations

import numpy as np

from oncosieve.llm.hashing import SpanHashes


def suffix_order(letters: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places of all suffixes in sorted order; ``ends`` are separators, each different and smaller than any letter."""
    rank = letters.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    # The first key packs as many letters as fit, each later one two ranks.
    bits = (len(ends) + 257).bit_length()
    key, step = rank + 1, 1
    while (step + 1) * bits < 63:
        following = np.zeros(len(rank), np.int64)
        following[:-step] = rank[step:] + 1
        key, step = (key << bits) | following, step + 1
    while True:
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank[order] = new
        if new[-1] == len(rank) - 1:
            return order
        following = np.zeros(len(rank), np.int64)
        following[:-step] = rank[step:] + 1
        key, step = (rank << 32) | following, 2 * step


def _common(hashes: SpanHashes, one: np.ndarray, other: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Length of the common start of the suffixes at ``one`` and ``other``, within their strings."""
    most = np.minimum(room[one], room[other])
    low = np.zeros(len(one), np.int64)
    for bit in range(int(most.max(initial=0)).bit_length() - 1, -1, -1):
        longer = low + (1 << bit)
        fits = np.flatnonzero(longer <= most)
        equal = hashes.of(one[fits], one[fits] + longer[fits]) == hashes.of(other[fits], other[fits] + longer[fits])
        low[fits[equal]] = longer[fits[equal]]
    return low


def repeat_lengths(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each place of the strings, joined with a separator after each, the longest repeat that starts there.

    The second array holds where each string starts.
    """
    sizes = np.array([len(s) for s in strings], np.int64)
    ends = np.cumsum(sizes + 1) - 1
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
    room = np.repeat(ends, sizes + 1) - np.arange(len(text))
    order = suffix_order(text, ends)
    before = text[order - 1].astype(np.int16)  # the transform
    before[np.isin(order - 1, ends) | (order == 0)] = -1
    hashes = SpanHashes(text)
    # The first row of each run after another, and the last row of the run before it.
    turn = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] < 0)) + 1
    shared = _common(hashes, order[turn - 1], order[turn], room)
    longest = np.zeros(len(text), np.int64)
    place = np.arange(len(text))
    for known, edge in ((order[turn], order[0]), (order[turn - 1], order[-1])):
        sample = np.full(len(text), -1, np.int64)
        sample[known] = shared
        sample[edge] = 0
        last = np.maximum.accumulate(np.where(sample >= 0, place, -1))
        np.maximum(longest, np.where(last >= 0, sample[last] - (place - last), 0), out=longest)
    return longest, ends - sizes
