"""Hashes of strings of bytes, for whole arrays at once."""

from __future__ import annotations

import hashlib

import numpy as np

#: Longest array of bytes that can be hashed at once.
LONGEST = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20_011).integers(0, 2**64, 256, dtype=np.uint64)


def _powers(base: int) -> np.ndarray:
    powers = np.full(LONGEST + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def mix(h: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit words that spreads every bit."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class Rolling:
    """Polynomial hashes, modulo 2**64, of any substrings of ``data``."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _DOWN[: len(data)], out=self._sums[1:])

    def substrings(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * _UP[start] + (end - start).astype(np.uint64))

    def every(self, length: int) -> np.ndarray:
        """Hashes of the substrings of one length, from every start."""
        n = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:n]) * _UP[:n])


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words of a text, A-Z lower-cased; words are what ASCII white space leaves."""
    data = _LOWER[np.frombuffer(text.encode(), np.uint8)]
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACE[data]
    starts, ends = np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])
    if len(data) <= LONGEST:
        return Rolling(data).substrings(starts, ends)
    parts, i = [], 0
    while i < len(starts):
        j = int(np.searchsorted(ends, starts[i] + LONGEST, side="right"))
        if j == i:  # one word longer than can be hashed at once
            digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
            parts.append(np.frombuffer(digest, np.uint64))
            i += 1
            continue
        first = starts[i]
        parts.append(Rolling(data[first : ends[j - 1]]).substrings(starts[i:j] - first, ends[i:j] - first))
        i = j
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)
