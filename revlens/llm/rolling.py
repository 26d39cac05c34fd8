"""Hashes of many substrings of one text at once, with NumPy."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to the n-th at least."""
    if len(_powers[0]) <= n:
        size = 1 << int(n).bit_length()
        for i, base in enumerate((_BASE, _INVERSE)):
            table = np.full(size + 1, base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each hash over the whole word; one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Substrings:
    """Equal substrings of any texts have equal hashes, wherever they start."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self._inverse = _power_tables(n)[1]
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTES[data] * _powers[0][:n], out=self._sums[1:])

    def between(self, start, end) -> np.ndarray:
        """Hashes of data[start:end], for arrays of starts and ends."""
        return scramble((self._sums[end] - self._sums[start]) * self._inverse[start])

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all substrings of one size, in order of their start."""
        n = len(self._sums) - size
        if n <= 0:
            return np.zeros(0, np.uint64)
        return scramble((self._sums[size:] - self._sums[:n]) * self._inverse[:n])
