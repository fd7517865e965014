"""Hashes of words and of runs of words, for whole texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# An odd number has an inverse among 64-bit numbers, so the hash of any stretch follows from two sums over the text.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IN_WORD = np.array([byte not in b"\x20\x09\x0a\x0b\x0c\x0d" for byte in range(256)])


@lru_cache(64)
def _powers_up_to(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _powers(base: int, n: int) -> np.ndarray:
    return _powers_up_to(base, 1 << n.bit_length())[:n]


def _stretches(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the values of each stretch, wherever it stands."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    found = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(values) + 1)[starts]
    found ^= found >> np.uint64(32)
    found *= np.uint64(_BASE)
    return found ^ (found >> np.uint64(29))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, A-Z lower-cased, and the number of words up to the end of each text."""
    encoded = [text.encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b"\n".join(encoded).lower(), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    ends = np.searchsorted(edges[::2], np.cumsum([len(text) + 1 for text in encoded]) - 1)
    return _stretches(data + np.uint8(1), edges[::2], edges[1::2]), ends


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words."""
    starts = np.arange(max(0, len(words) - size + 1))
    return _stretches(words, starts, starts + size)


def shingle_hashes(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's runs of ``size`` words, and where each text's begin. One with fewer words is one run."""
    words, ends = word_hashes(texts)
    begins = np.concatenate([[0], ends[:-1]])
    starts, own_end = np.arange(len(words)), np.repeat(ends, ends - begins)
    starts = np.flatnonzero((starts + size <= own_end) | (starts == np.repeat(begins, ends - begins)))
    return _stretches(words, starts, np.minimum(starts + size, own_end[starts])), np.searchsorted(starts, begins)
