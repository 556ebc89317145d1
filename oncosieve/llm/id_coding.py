"""Range coder for token ids that mixes predictions of order 0, 1 and 2.

Ids are cut into blocks of ``BLOCK`` ids. Every block starts from a fresh model
and decodes on its own, so all blocks of a segment are coded side by side: one
numpy operation advances each block by one id.

For the next id, the model names the id that last followed the same two ids
(order 2) and the one that last followed the same single id (order 1). How
often such guesses held so far in the block, given how well both contexts have
done before, sets their shares of the coder's range. The rest is shared out by
the segment's id frequencies (order 0), so every id keeps a place.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2048
_TOTAL_BITS, _ORDER0_BITS, _SLOT_BITS = 22, 18, 12
_TOTAL = 1 << _TOTAL_BITS
_GUESSED = _TOTAL // 16 * 15  # the most that guesses may take of the range
_SLOTS = (1 << _SLOT_BITS) - 1
_STATE = np.uint64((1 << 48) - 1)
_LOW_PART = np.uint64((1 << 32) - 1)
_FULL_RANGE = np.uint64(1 << 48)
_U = np.uint64


class _Model:
    """Predictions of all blocks; encoder and decoder step it alike."""

    def __init__(self, blocks: int):
        slots = 1 << _SLOT_BITS
        # Each slot holds an id and, in the lowest two bits, how often in a row it came true.
        self.seen1, self.seen2 = np.zeros(blocks * slots, np.int32), np.zeros(blocks * slots, np.int32)
        self.hits = np.ones(blocks * 96, np.int32)  # order 0, 1, 2 for each pair of trusts
        self.block = np.arange(blocks, dtype=np.int32) << _SLOT_BITS
        self.gates = np.arange(blocks, dtype=np.int32) * 96
        self.last, self.before = np.zeros(blocks, np.int32), np.zeros(blocks, np.int32)

    def predict(self, n: int) -> None:
        """Guesses of the first ``n`` blocks and their shares of the range."""
        spread = self.last[:n] * 40503
        self.at1 = self.block[:n] + ((spread >> 3) & _SLOTS)
        self.at2 = self.block[:n] + (((spread + self.before[:n] * 30011) >> 4) & _SLOTS)
        self.was1, self.was2 = self.seen1[self.at1], self.seen2[self.at2]
        self.id1, self.id2 = self.was1 >> 2, self.was2 >> 2
        self.gate = self.gates[:n] + ((self.was2 & 3) * 8 + (self.was1 & 3) * 2 + (self.id1 == self.id2)) * 3
        hits1, hits2 = self.hits[self.gate + 1], self.hits[self.gate + 2]
        share = _GUESSED // (self.hits[self.gate] + hits1 + hits2)
        self.share2 = hits2 * share
        self.guessed = hits1 * share + self.share2
        self.rest = (_TOTAL - self.guessed).astype(np.int64)

    def learn(self, ids: np.ndarray, right1: np.ndarray, right2: np.ndarray) -> None:
        n = len(ids)
        self.hits[self.gate + np.where(right2, 2, right1)] += 2
        fresh = ids << 2
        self.seen1[self.at1] = np.where(ids == self.id1, np.minimum(self.was1 + 1, fresh + 3), fresh)
        self.seen2[self.at2] = np.where(right2, np.minimum(self.was2 + 1, fresh + 3), fresh)
        self.before[:n] = self.last[:n]
        self.last[:n] = ids

    def spans(self, starts: np.ndarray, at: np.ndarray, right1: np.ndarray, right2: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
        """Start and size, within the range, of the ids ranked ``at`` or guessed right."""
        first = self.guessed + (starts[at] * self.rest >> _ORDER0_BITS)
        last = self.guessed + (starts[at + 1] * self.rest >> _ORDER0_BITS)
        first = np.where(right2, 0, np.where(right1, self.share2, first))
        last = np.where(right2, self.share2, np.where(right1, self.guessed, last))
        return first.astype(_U), (last - first).astype(_U)


def _starts(counts: np.ndarray) -> np.ndarray:
    """Where each id's share of the order-0 range starts, from its scaled count."""
    return np.concatenate(([0], np.cumsum(counts)))


def _scaled(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their frequencies, at least 1 each, scaled to the order-0 range."""
    there, counts = np.unique(ids, return_counts=True)
    if len(there) > 1 << (_ORDER0_BITS - 1):
        raise ValueError(f"more than {1 << (_ORDER0_BITS - 1)} distinct ids in a segment")
    free = (1 << _ORDER0_BITS) - len(there)
    scaled = 1 + counts * free // len(ids)
    scaled[np.argmax(scaled)] += (1 << _ORDER0_BITS) - scaled.sum()
    return there, scaled


def _layout(n_ids: int) -> tuple[int, int]:
    """Number of blocks, and length of the last."""
    blocks = -(-n_ids // BLOCK)
    return blocks, n_ids - (blocks - 1) * BLOCK


def encode(ids: np.ndarray) -> tuple[bytes, list[bytes], list[int]]:
    """Id frequencies, coded blocks and the crc32 of each block's ids, for one or more ids."""
    ids = np.asarray(ids, np.int64)
    there, scaled = _scaled(ids)
    table = zlib.compress(np.diff(there, prepend=0).astype("<u4").tobytes() + scaled.astype("<u4").tobytes())
    starts, rank = _starts(scaled), np.searchsorted(there, ids)
    blocks, tail = _layout(len(ids))
    padded = np.zeros((blocks, BLOCK), np.int32)
    padded.reshape(-1)[:len(ids)] = ids
    ranks = np.zeros((blocks, BLOCK), np.int64)
    ranks.reshape(-1)[:len(ids)] = rank
    padded, ranks = np.ascontiguousarray(padded.T), np.ascontiguousarray(ranks.T)

    model = _Model(blocks)
    low, width = np.zeros(blocks, _U), np.full(blocks, _FULL_RANGE)
    out, filled = np.zeros((blocks, 2 * BLOCK + 4), np.uint16), np.zeros(blocks, np.int64)
    for step in range(min(BLOCK, len(ids))):
        n = blocks if step < tail else blocks - 1
        now, at = padded[step, :n], ranks[step, :n]
        model.predict(n)
        right1, right2 = now == model.id1, now == model.id2
        first, size = model.spans(starts, at, right1, right2)
        model.learn(now, right1, right2)

        unit = width[:n] >> _U(_TOTAL_BITS)
        low[:n] += unit * first
        width[:n] = unit * size
        for b in np.flatnonzero(low[:n] > _STATE).tolist():  # a carry into what is written already
            at_word = filled[b] - 1
            while out[b, at_word] == 0xFFFF:
                out[b, at_word] = 0
                at_word -= 1
            out[b, at_word] += 1
        low[:n] &= _STATE
        while len(full := np.flatnonzero(width[:n] <= _LOW_PART)):
            out[full, filled[full]] = low[full] >> _U(32)
            filled[full] += 1
            low[full] = (low[full] & _LOW_PART) << _U(16)
            width[full] <<= _U(16)
    for shift in (32, 16, 0):
        out[np.arange(blocks), filled] = (low >> _U(shift)) & _U(0xFFFF)
        filled += 1
    coded = [out[b, :filled[b]].astype("<u2").tobytes() for b in range(blocks)]
    raw = ids.astype("<u4")
    return table, coded, [zlib.crc32(raw[b * BLOCK:(b + 1) * BLOCK].tobytes()) for b in range(blocks)]


def decode(n_ids: int, table: bytes, coded: list[bytes], checks: list[int]) -> np.ndarray:
    """The ids that ``encode`` was given; raises ValueError when a block's checksum differs."""
    there, scaled = np.frombuffer(zlib.decompress(table), "<u4").reshape(2, -1).astype(np.int64)
    there, starts = np.cumsum(there).astype(np.int32), _starts(scaled)
    by_place = np.repeat(np.arange(len(there)), scaled)
    blocks, tail = _layout(n_ids)
    words = np.zeros((blocks, max(map(len, coded)) // 2 + 4), _U)
    for b, data in enumerate(coded):
        words[b, :len(data) // 2] = np.frombuffer(data, "<u2")

    model = _Model(blocks)
    value = (words[:, 0] << _U(32)) | (words[:, 1] << _U(16)) | words[:, 2]
    width, taken = np.full(blocks, _FULL_RANGE), np.full(blocks, 3)
    out = np.zeros((BLOCK, blocks), np.int32)
    for step in range(min(BLOCK, n_ids)):
        n = blocks if step < tail else blocks - 1
        model.predict(n)
        unit = width[:n] >> _U(_TOTAL_BITS)
        place = np.minimum(value[:n] // unit, _U(_TOTAL - 1)).astype(np.int64)
        rest = np.maximum(place - model.guessed, 0)
        at = by_place[(((rest + 1) << _ORDER0_BITS) - 1) // model.rest]
        right1, right2 = place < model.guessed, place < model.share2
        first, size = model.spans(starts, at, right1, right2)
        now = np.where(right2, model.id2, np.where(right1, model.id1, there[at]))
        model.learn(now, right1, right2)
        out[step, :n] = now

        value[:n] -= unit * first
        width[:n] = unit * size
        while len(short := np.flatnonzero(width[:n] <= _LOW_PART)):
            value[short] = (value[short] << _U(16)) | words[short, np.minimum(taken[short], words.shape[1] - 1)]
            taken[short] += 1
            width[short] <<= _U(16)
    ids = np.ascontiguousarray(out.T).reshape(-1)[:n_ids]
    raw = ids.astype("<u4")
    for b, check in enumerate(checks):
        if zlib.crc32(raw[b * BLOCK:(b + 1) * BLOCK].tobytes()) != check:
            raise ValueError(f"block {b} is damaged")
    return ids
