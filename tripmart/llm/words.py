"""Word boundaries and 64-bit word hashes of whole byte buffers, computed with numpy.

A word is a longest run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  Hashes are polynomials modulo 2**64 read off one
running sum over the buffer, so the cost does not depend on the number of words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
#: Factor of the hashes of word runs.
HASH_BASE = np.uint64(_BASE)
_MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
#: Buffers are hashed in blocks of about this many bytes.
BLOCK_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (splitmix64's finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(_MIX[0])
    x = (x ^ (x >> np.uint64(27))) * np.uint64(_MIX[1])
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``[start, end)`` of one block, in order."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = 1 << max(12, int(len(data)).bit_length())
    up, down = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    return mix64((total[ends] - total[starts]) * down[starts])


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of a byte buffer."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, hashes)`` of the words of a text of any length."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_spans(data)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
        hashes[at:to] = span_hashes(data[base : ends[to - 1]], starts[at:to] - base, ends[at:to] - base)
        at = to
    return starts, ends, hashes


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` consecutive word hashes (none if there are fewer)."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out = out * HASH_BASE + words[i : len(words) - n + 1 + i]
    return mix64(out)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least value in every window of ``width`` values."""
    if len(values) < width:
        return values[:0]
    best, have = values, 1
    while have * 2 <= width:
        best, have = np.minimum(best[:-have], best[have:]), have * 2
    rest = width - have
    return np.minimum(best[: len(best) - rest], best[rest:]) if rest else best


def slabs(texts: Iterable[bytes], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Group consecutive texts into lists of about ``limit`` bytes: ``(first index, texts)``."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        if held and size + len(text) > limit:
            yield first, held
            first, held, size = i, [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield first, held
