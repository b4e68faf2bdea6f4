"""Hashed word shingles of a text, computed with NumPy over its UTF-8 bytes."""

from __future__ import annotations

import numpy as np

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so powers of it never vanish modulo 2**64
_powers = np.ones(1, np.uint64)


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        factors = np.full(max(n, 2 * len(_powers)), _BASE, np.uint64)
        factors[0] = 1
        _powers = np.multiply.accumulate(factors)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word, in order; A-Z count as a-z."""
    data = np.frombuffer(text, np.uint8)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[0::2], edges[1::2] - edges[0::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    letters = _LOWER[data[inside]] + np.uint64(1)
    return mix(np.add.reduceat(letters * _powers_to(int(lengths.max()))[place], first))


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``width`` words.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    run = np.full(n, width, np.uint64)
    for i in range(width):
        run = mix(run + words[i : i + n])
    return np.unique(run)
