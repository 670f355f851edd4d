"""64-bit hashes of any substrings of a byte array, from one running sum."""

from __future__ import annotations

import numpy as np

BYTE_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64, endpoint=False)
BASE = 0x9E3779B97F4A7C15
POWERS = np.ones(1, dtype=np.uint64)
INVERSES = np.ones(1, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Substrings:
    """Hashes of substrings of `data` (uint8): equal bytes give equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        global POWERS, INVERSES
        if len(POWERS) <= len(data):
            POWERS, INVERSES = powers(BASE, 2 * len(data) + 1), powers(pow(BASE, -1, 2**64), 2 * len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * POWERS[:len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * INVERSES[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all substrings of `length` bytes, by start."""
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * INVERSES[:n])
