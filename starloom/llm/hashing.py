"""Hashes of words and byte runs, computed for whole texts at once with numpy."""

from __future__ import annotations

import numpy as np

ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a text: words are parted by ASCII white space, A-Z in lower case.

    Works on all bytes at once: a polynomial over each word's bytes, then scrambled.
    """
    data = np.frombuffer(text.lower(), dtype=np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    inside = np.flatnonzero(~blank)
    if not len(inside):
        return np.empty(0, np.uint64)
    first = np.flatnonzero(np.diff(inside, prepend=-2) != 1)
    sizes = np.diff(first, append=len(inside))
    place = np.arange(len(inside)) - np.repeat(first, sizes)
    terms = (data[inside].astype(np.uint64) + np.uint64(1)) * powers(int(sizes.max()))[place]
    return mix(np.add.reduceat(terms, first) + sizes.astype(np.uint64))


_POWERS = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        _POWERS = np.concatenate([[np.uint64(1)], np.cumprod(np.full(2 * n, ODD))])
    return _POWERS
