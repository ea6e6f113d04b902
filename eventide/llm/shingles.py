"""Hashes of the runs of words in a text."""

from __future__ import annotations

import numpy as np

from eventide.functions import ship_with_tasks

ship_with_tasks(__name__)

GRAM = 5
SLICE = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BLANKS = np.zeros(256, bool)
_BLANKS[[9, 10, 11, 12, 13, 32]] = True
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        _powers = tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(
            np.full(size - 1, f, np.uint64), dtype=np.uint64)]) for f in (_FACTOR, _INVERSE))
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _slice_hashes(data: bytes) -> np.ndarray:
    """Hashes of the words of some bytes: differences of a running polynomial sum, brought to
    the same power."""
    chars = np.frombuffer(data, np.uint8)
    word = np.concatenate([[False], ~_BLANKS[chars], [False]]).astype(np.int8)
    edges = np.flatnonzero(np.diff(word))
    if not len(edges):
        return np.zeros(0, np.uint64)
    powers, inverse = _power_tables(len(chars) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
        (chars.astype(np.uint64) + np.uint64(1)) * powers[:len(chars)], dtype=np.uint64)])
    return mix((total[edges[1::2]] - total[edges[::2]]) * inverse[edges[::2]])


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for every word (a run of anything but ASCII white space) of the whole text, which
    is read in slices that end between words."""
    data, found, start = (text or "").encode("utf-8", "replace"), [], 0
    while start < len(data):
        end = start + SLICE
        while end < len(data) and not _BLANKS[data[end]]:
            end += 1
        found.append(_slice_hashes(data[start:end]))
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """The distinct hashes, in order, of all runs of five words. A text of fewer words is one
    run; a text without words has none."""
    words = word_hashes(text)
    runs = max(min(len(words), 1), len(words) - GRAM + 1)
    out = np.zeros(runs, np.uint64)
    for i in range(min(GRAM, len(words))):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + runs])
    return np.unique(out)
