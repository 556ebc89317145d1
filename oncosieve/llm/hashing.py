"""Hashes of words and byte spans, computed for a whole batch of texts at once.

A text column arrives as one byte buffer with row offsets. With a running sum
of ``value(byte) * BASE**position`` (mod 2**64), the hash of any span is a
difference of two sums, scaled back to position 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

BLANKS = np.zeros(256, bool)
BLANKS[[32, *range(9, 14)]] = True


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` mod 2**64; kept and extended between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, 1 << 16), base, np.uint64)
        factors[0] = 1
        have = _powers[base] = np.cumprod(factors)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes in one array, and where each row starts (one more entry at the end)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, starts, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with at most ``most`` bytes of text, or a single longer row."""
    sizes = np.diff(text_bytes(batch.column(column))[1])
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if i > start and held + size > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if len(sizes) > start:
        yield batch.slice(start)


class SpanHashes:
    """Hashes of spans of one byte array."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.back = powers(pow(BASE, -1, 1 << 64), len(data) + 1)

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix(self.raw(start, end))


def lower(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z only."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between blanks (space, tab to carriage return): start, end and row of each."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~BLANKS[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[rows] = True  # a word never runs on into the next row
    start = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return start, end, np.searchsorted(rows, start, side="right") - 1


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the column's lower-cased words in order, and where each row's words start."""
    data, rows = text_bytes(column)
    data = lower(data)
    start, end, row = words(data, rows)
    return SpanHashes(data).of(start, end), np.searchsorted(row, np.arange(len(rows)))


def shingle_sets(column: pa.Array, size: int = 5) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its ``size``-word shingles.

    A row with fewer words has its whole word sequence as the only one; a
    row without words has none.
    """
    hashes, first = word_hashes(column)
    rolled = np.zeros(len(hashes), np.uint64)
    scale = powers(0xD6E8FEB86659FD93, size)
    for i in range(size):
        rolled[:len(hashes) - i] += hashes[i:] * scale[i]
    rolled = mix(rolled)
    out = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= size:
            part = np.sort(rolled[start:end - size + 1])
            out.append(part[np.concatenate(([True], part[1:] != part[:-1]))])
        elif end > start:
            short = (hashes[start:end] * scale[:end - start]).sum(dtype=np.uint64)
            out.append(mix(np.array([short + np.uint64(end - start)], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
