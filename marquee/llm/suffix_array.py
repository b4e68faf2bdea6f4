"""Suffix arrays and common prefixes of byte strings by induced sorting, in NumPy."""

from __future__ import annotations

import numpy as np


def _rank(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Dense ranks of ``keys`` and how many there are."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
    return ranks, int(ranks[order[-1]]) + 1 if len(keys) else 0


def classify(text: np.ndarray) -> np.ndarray:
    """For each suffix, whether it is smaller than the next one; the end counts as smallest."""
    n = len(text)
    step = np.sign(np.diff(text.astype(np.int16), append=np.int16(-1)))
    decided = np.where(step != 0, np.arange(n), n - 1)
    return step[np.minimum.accumulate(decided[::-1])[::-1]] > 0


def _sorted_leftmost(text: np.ndarray, smaller: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes that begin at the leftmost-smaller places ``at``, sorted to ``depth`` bytes.

    The substrings between these places are named by rank. Names of ever longer
    runs of them follow by ranking pairs of names, until all differ or a run is
    longer than ``depth``.
    """
    symbols = np.append(text.astype(np.int64) * 2 + smaller, np.zeros(7, np.int64))
    lengths = np.append(at[1:], len(text) - 1) - at + 1
    names = np.zeros(len(at), np.int64)
    for first in range(0, int(min(lengths.max(), depth + 7)), 7):
        open_ = np.flatnonzero(lengths > first)
        if first:  # only groups with a longer member can still change
            open_ = np.flatnonzero(np.isin(names, names[open_]))
        word = np.zeros(len(open_), np.int64)
        for i in range(7):
            place = np.minimum(at[open_] + first + i, len(symbols) - 1)
            word = (word << 9) | np.where(lengths[open_] > first + i, symbols[place] + 1, 0)
        # Ranks inside a group are added to the group's own, which leaves room for them.
        inner, _ = _rank(word)
        if first:
            key = names * (len(at) + 1)
            key[open_] += inner
            names, _ = _rank(key)
        else:
            names = inner
    run, covered = 1, 2
    while covered < depth and run < len(at):
        after = np.zeros(len(at), np.int64)
        after[:-run] = names[run:] + 1
        names, different = _rank(names * (len(at) + 2) + after)
        if different == len(at):
            break
        run, covered = 2 * run, 2 * covered
    return at[np.argsort(names)]


def _deal(places: list[np.ndarray], text: np.ndarray, inbox: list[list[np.ndarray]]) -> None:
    """Appends places to the inbox of their byte, in order."""
    found = np.concatenate(places)
    letters = text[found]
    order = np.argsort(letters, kind="stable")
    found, counts = found[order], np.bincount(letters, minlength=256)
    ends = np.cumsum(counts)
    for letter in np.flatnonzero(counts):
        inbox[letter].append(found[ends[letter] - counts[letter] : ends[letter]])


def _induce(text: np.ndarray, kind: np.ndarray, letters: range, seeds: list[np.ndarray], first: list[np.ndarray]) -> list[np.ndarray]:
    """Sorts the suffixes of one kind from those after them, one first byte at a time.

    ``seeds`` are the sorted suffixes of the other kind by first byte, in the
    order of the scan.
    """
    inbox: list[list[np.ndarray]] = [[] for _ in range(256)]
    if first:
        _deal(first, text, inbox)
    none = np.zeros(0, np.int32)
    result = [none] * 256
    for letter in letters:
        wave, done, onward = np.concatenate([none, *inbox[letter]]), [none], [none]
        while len(wave):
            done.append(wave)
            before = wave[wave > 0] - 1
            before = before[kind[before]]
            same = text[before] == letter
            onward.append(before[~same])
            wave = before[same]
        before = seeds[letter][seeds[letter] > 0] - 1
        onward.append(before[kind[before]])
        result[letter] = np.concatenate(done)
        _deal(onward, text, inbox)
    return result


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``text`` (bytes), sorted by their first ``depth`` bytes at least."""
    n = len(text)
    smaller = classify(text)
    at = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    if len(at):
        at = _sorted_leftmost(text, smaller, at, depth)
    bounds = np.searchsorted(text[at], np.arange(257))
    leftmost = [at[bounds[c] : bounds[c + 1]] for c in range(256)]
    larger = _induce(text, ~smaller, range(256), leftmost, [np.array([n - 1], np.int32)])
    smallest = _induce(text, smaller, range(255, -1, -1), [part[::-1] for part in larger], [])
    return np.concatenate([part for c in range(256) for part in (larger[c], smallest[c][::-1])])


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the suffix sorted before it and the length of their common prefix.

    Where a place and its left neighbour follow two places that are neighbours
    too, its value is one less. Only the other places are compared. Lengths below
    ``least`` may be given as smaller than they are, which spares most of the work.
    """
    n = len(text)
    previous = np.full(n, -1, np.int32)
    previous[suffixes[1:]] = suffixes[:-1]
    here = np.arange(n, dtype=np.int32)
    follows = np.zeros(n, bool)
    follows[1:] = (previous[1:] > 0) & (previous[:-1] == previous[1:] - 1)
    follows[follows] = text[here[follows] - 1] == text[previous[follows] - 1]
    compare = np.flatnonzero(~follows)
    padded = np.append(text, np.zeros(8, np.uint8))
    words = np.ndarray((n + 1,), "<u8", padded.tobytes(), strides=(1,))
    a, b = compare.astype(np.int64), previous[compare].astype(np.int64)
    length = np.zeros(len(compare), np.int64)
    open_ = np.flatnonzero(b >= 0)
    if least >= 8:  # a long common prefix shows at its end
        open_ = open_[np.maximum(a[open_], b[open_]) + least <= n]
        open_ = open_[words[a[open_] + least - 8] == words[b[open_] + least - 8]]
    while len(open_):
        i, j = a[open_] + length[open_], b[open_] + length[open_]
        apart = words[np.minimum(i, n)] ^ words[np.minimum(j, n)]
        lowest = (apart & (~apart + np.uint64(1))).astype(np.float64)
        equal = np.where(apart == 0, 8, np.log2(np.maximum(lowest, 1)).astype(np.int64) // 8)
        length[open_] += np.minimum(equal, n - np.maximum(i, j))
        open_ = open_[(equal == 8) & (np.maximum(i, j) + 8 < n)]
    total = np.zeros(n, np.int64)
    total[compare] = length + compare
    last = np.maximum.accumulate(np.where(follows, 0, here))
    return previous, np.maximum(total[last] - here, 0)
