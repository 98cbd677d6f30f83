"""A compressed full-text index over word sequences: backward search on a wavelet matrix.

Suffixes are sorted only as far as the longest query needs, which keeps every
backward step exact for matches up to that length.  The sorted order's preceding
words are kept as bit planes of packed 64-bit words with running counts.
"""

from __future__ import annotations

import numpy as np


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the distinct keys."""
    order = np.argsort(keys)
    ordered = keys[order]
    out = np.empty(len(keys), np.int64)
    out[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
    return out


def _shifted(ranks: np.ndarray, by: int) -> np.ndarray:
    out = np.zeros_like(ranks)
    out[: len(ranks) - by] = ranks[by:]
    return out


class BitPlane:
    """Bits with constant-time counts of the ones before a place."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        raw = np.packbits(bits, bitorder="little")
        packed[: len(raw)] = raw
        self.words = packed.view("<u8")
        counts = np.bitwise_count(self.words).astype(np.int32)
        self.before = np.concatenate(([0], np.cumsum(counts)[:-1])).astype(np.int32)
        self.zeros = len(bits) - int(counts.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class WordIndex:
    """Counts occurrences of word runs of up to ``depth`` words.

    ``symbols`` holds small word numbers from 1; 0 separates texts and never matches.
    ``weights`` says how often the text around each place stands in the corpus.
    """

    def __init__(self, symbols: np.ndarray, depth: int, weights: np.ndarray) -> None:
        n = len(symbols)
        self.depth = depth
        ranks, have, target = symbols.astype(np.int64), 1, depth - 1
        while have * 2 <= target:
            ranks = _ranks(ranks * (n + 1) + _shifted(ranks, have)) + 1
            have *= 2
        tail = _shifted(ranks, depth - have)
        order = np.argsort(ranks * (n + 2) + tail, kind="stable")
        first, second = ranks[order], _shifted(ranks, target - have)[order]
        new = np.ones(n, bool)
        new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        heads = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        #: Bounds of the places whose next ``depth - 1`` words are the same.
        self.low = heads[group]
        self.high = np.append(heads[1:], n)[group]
        self.weight = np.concatenate(([0], np.cumsum(weights[order])))
        preceding = symbols[order - 1].astype(np.int64)
        sizes = np.bincount(symbols, minlength=int(symbols.max(initial=0)) + 1)
        self.first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        self.planes: list[tuple[int, BitPlane]] = []
        for bit in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            bits = (preceding >> bit & 1).astype(bool)
            self.planes.append((bit, BitPlane(bits)))
            preceding = np.concatenate((preceding[~bits], preceding[bits]))
        every = np.arange(len(sizes))
        self.start = self._follow(every, np.zeros(len(sizes), np.int64))

    def _follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, plane in self.planes:
            ones = plane.ones(at)
            at = np.where(symbol >> bit & 1, plane.zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One backward step: the places of ``symbol`` followed by each interval's match."""
        both = self._follow(np.concatenate((symbol, symbol)), np.concatenate((low, high)))
        base = self.first[symbol] - self.start[symbol]
        return base + both[: len(symbol)], base + both[len(symbol) :]


def window_counts(index: WordIndex, symbols: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Weighted occurrences of the ``index.depth`` words from every place of the texts.

    Texts are runs of ``symbols`` and must be part of what the index was built from.
    They are read from their ends, all at once: the match grows by a word a step,
    and at full depth gives up its last word first.  Places with fewer words left in
    their text count 0.
    """
    order = np.argsort(-lengths, kind="stable")
    ends, sizes = (begins + lengths)[order], lengths[order]
    counts = np.zeros(len(symbols), np.int64)
    low, high = np.zeros(len(order), np.int64), np.full(len(order), len(symbols), np.int64)
    active = len(order)
    for step in range(1, int(sizes[0]) + 1 if len(sizes) else 0):
        active = int(np.searchsorted(-sizes[:active], -step, "right"))
        low, high, at = low[:active], high[:active], ends[:active] - step
        if step > index.depth:
            low, high = index.low[low], index.high[low]
        low, high = index.extend(symbols[at], low, high)
        if step >= index.depth:
            counts[at] = index.weight[high] - index.weight[low]
    return counts
