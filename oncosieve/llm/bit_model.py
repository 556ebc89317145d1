"""Word model that predicts the bits of each word's code and mixes contexts online.

Frequent words have Huffman codes; all others share one code and are told apart
by their counts. Each bit is predicted in three hashed contexts: its place in the
code tree with the last very common word (which gives away the language), with
the last word, and with the last two. The predictions are log odds, added up with
weights that a gate picks by the bit's depth. Each document starts from weights
fitted on all training documents and refines them as it is read, block by block,
from the errors made.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

CONTEXTS = 3
SLOT_BITS = 20
GATES = 8
COMMON_WORDS = 64
BLOCK_WORDS = 128
END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a document in place of a word's hash


def code_lengths(counts: list[int]) -> list[int]:
    """Lengths of the Huffman codes for two or more counts."""
    heap = [(n, i) for i, n in enumerate(counts)]
    heapq.heapify(heap)
    parent: dict[int, int] = {}
    node = len(counts)
    while len(heap) > 1:
        (n, a), (m, b) = heapq.heappop(heap), heapq.heappop(heap)
        parent[a] = parent[b] = node
        heapq.heappush(heap, (n + m, node))
        node += 1
    depth = {node - 1: 0}
    for i in range(node - 2, -1, -1):
        depth[i] = depth[parent[i]] + 1
    return [depth[i] for i in range(len(counts))]


@dataclass
class CodeBook:
    """Codes of the frequent words, by sorted hash, and last that of all other words."""

    hashes: np.ndarray
    common: np.ndarray  # 1 .. COMMON_WORDS for the most frequent words, else 0
    lengths: np.ndarray
    begins: np.ndarray  # where the bits of each code begin in the arrays below
    bit: np.ndarray
    gate: np.ndarray
    node: np.ndarray  # hash of the place in the code tree that the bit is read at

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray, others: int) -> CodeBook:
        """Canonical codes for words given most frequent first; ``others`` is what all other words count."""
        lengths = np.array(code_lengths([*counts.tolist(), max(others, 1)]) if len(hashes) else [1])
        codes, code, last = np.zeros(len(lengths), np.int64), 0, 0
        for i in np.argsort(lengths, kind="stable").tolist():
            code <<= int(lengths[i]) - last
            last = int(lengths[i])
            codes[i] = code
            code += 1
        order = np.argsort(hashes)
        rank = np.arange(len(hashes))
        common = np.where(rank < COMMON_WORDS, rank + 1, 0)[order]
        order = np.append(order, len(hashes))
        lengths, codes = lengths[order], codes[order]
        begins = np.cumsum(lengths) - lengths
        depth = np.arange(lengths.sum()) - np.repeat(begins, lengths)
        left, path = np.repeat(lengths, lengths) - depth, np.repeat(codes, lengths)
        node = ((np.int64(1) << depth) | (path >> left)).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        return cls(np.sort(hashes), np.append(common, 0), lengths, begins, ((path >> (left - 1)) & 1).astype(np.int8),
                   np.minimum(depth // 2, GATES - 1).astype(np.int8), node)

    def find(self, words: np.ndarray) -> np.ndarray:
        """Number of each word's code; the last for words without one of their own."""
        if not len(self.hashes):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, at, len(self.hashes))


@dataclass
class Bits:
    """All code bits of a run of documents."""

    word: np.ndarray  # number of the word that each bit belongs to
    bit: np.ndarray
    gate: np.ndarray
    slots: list[np.ndarray]  # by context


def bits(book: CodeBook, words: np.ndarray, starts: np.ndarray) -> Bits:
    """Bits of documents whose words begin at ``starts``, with the slots of their contexts."""
    code = book.find(words)
    first = np.zeros(len(words), np.int64)
    first[starts] = starts
    first = np.maximum.accumulate(first)
    place = np.arange(len(words))
    # The last very common word before each word of the same document.
    seen = np.maximum.accumulate(np.where(book.common[code] > 0, place, -1))
    before = np.concatenate(([-1], seen[:-1]))
    topic = np.where(before >= first, book.common[code[before]], 0).astype(np.uint64)
    one = np.where(place > first, np.concatenate(([END], words[:-1])), END)
    two = np.where(place > first + 1, np.concatenate(([END, END], words[:-2]))[:len(words)], END)
    odd = np.uint64(0x9E3779B97F4A7C15)
    contexts = [(topic + np.uint64(1)) * odd, one * odd, (one ^ (two >> np.uint64(7))) * odd + two]

    lengths = book.lengths[code]
    word = np.repeat(place, lengths)
    at = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths - book.begins[code], lengths)
    node = book.node[at]
    down = np.uint64(64 - SLOT_BITS)
    slots = []
    for context in contexts:
        mixed = (np.repeat(context, lengths) ^ node) * np.uint64(0xFF51AFD7ED558CCD)
        slots.append((mixed >> down).astype(np.int32))
    return Bits(word, book.bit[at], book.gate[at], slots)


def count_bits(found: Bits, half: np.ndarray, counts: np.ndarray) -> None:
    """Add zeros and ones to ``counts[half, context, slot * 2 + bit]``; ``half`` is that of each bit's document."""
    first = half.astype(np.int64) * counts[0].size + found.bit
    for context, slots in enumerate(found.slots):
        np.add.at(counts.reshape(-1), first + (slots.astype(np.int64) * 2 + context * counts.shape[2]), np.uint32(1))


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Predicted log odds of a one for every context and slot."""
    pairs = counts.reshape(CONTEXTS, -1, 2).astype(np.float32) + np.float32(0.4)
    return np.log(pairs[:, :, 1] / pairs[:, :, 0])


def start_weights() -> np.ndarray:
    return np.tile(np.array([0.6, 0.3, 0.1, 0.0]), (GATES, 1))


def weight_terms(found: Bits, half: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Slope (first column) and curvature, by gate, of the log probability of all bits at the start weights.

    ``odds[half]`` are those that each half of the documents has taught. A
    document is predicted from the half that it does not belong to.
    """
    first = (1 - half.astype(np.int32)) * np.int32(odds[0].size)
    terms = np.zeros((GATES, CONTEXTS + 1, CONTEXTS + 2))
    for gate, weights in enumerate(start_weights().astype(np.float32)):
        own = np.flatnonzero(found.gate == gate)
        x = np.ones((CONTEXTS + 1, len(own)), np.float32)
        for context, slots in enumerate(found.slots):
            x[context] = odds.reshape(-1)[first[own] + slots[own] + np.int32(context * odds.shape[2])]
        chance = 1 / (1 + np.exp(-(weights @ x)))
        terms[gate, :, 0] = x @ (found.bit[own] - chance)
        terms[gate, :, 1:] = (x * (chance * (1 - chance))) @ x.T
    return terms


def fitted_weights(terms: np.ndarray) -> np.ndarray:
    """The start weights, moved by one Newton step on the summed ``weight_terms``; few bits move them little."""
    steps = np.linalg.solve(terms[:, :, 1:] + 200 * np.eye(CONTEXTS + 1), terms[:, :, :1])
    return (start_weights() + steps[:, :, 0]).round(6)


def read(found: Bits, odds: np.ndarray, weights: np.ndarray, starts: np.ndarray, n_words: int
         ) -> tuple[np.ndarray, np.ndarray]:
    """Natural log probability of each document, and each document's weights after it.

    Documents are read side by side. A block of words is predicted with the
    weights that the earlier blocks of its document have left.
    """
    doc_of = np.searchsorted(starts, np.arange(n_words), side="right") - 1
    block = (np.arange(n_words) - starts[doc_of]) // BLOCK_WORDS
    block = block.astype(np.min_scalar_type(block.max(initial=0)))  # small numbers sort faster
    order = np.argsort(block[found.word], kind="stable")
    ends = np.cumsum(np.bincount(block[found.word])) if len(order) else np.zeros(0, np.int64)
    own = np.tile(weights, (len(starts), 1))
    row = (doc_of[found.word] * GATES + found.gate)[order]
    inputs = [odds[c][s[order]].astype(np.float64) for c, s in enumerate(found.slots)]
    sign = found.bit[order] * 2.0 - 1
    total = np.zeros(len(starts))
    begin = 0
    for end in ends.tolist():
        at = row[begin:end]
        x = [v[begin:end] for v in inputs]
        side = sign[begin:end]
        mixed = own[at, CONTEXTS] + sum(own[at, c] * v for c, v in enumerate(x))
        right = side * mixed
        small = np.exp(-np.abs(right))
        total -= np.bincount(at // GATES, np.log(1 + small) - np.minimum(right, 0), len(starts))
        error = side * np.where(right > 0, small, 1) / (1 + small)  # the bit less its predicted probability
        for c, v in enumerate([*x, np.ones(end - begin)]):
            own[:, c] += 0.5 * np.bincount(at, error * v, len(own)) / (np.bincount(at, v * v, len(own)) + 200)
        begin = end
    return total, own.reshape(len(starts), GATES, CONTEXTS + 1)
