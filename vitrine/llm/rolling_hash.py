"""64-bit fingerprints of all fixed-width windows of a byte array, in numpy."""

from __future__ import annotations

from functools import cache
from hashlib import blake2b

import numpy as np

#: Bytes that one call can take; positions then fit the low bits of a word.
POSITION_BITS = 21
MAX_BYTES = 1 << POSITION_BITS


@cache
def _tables(stream: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte a random word, and the powers of a random odd number and of its inverse."""
    random = np.random.default_rng(20_240 + stream)
    words = random.integers(0, 2**64, 256, np.uint64)
    base = int(random.integers(0, 2**61)) * 8 + 5
    powers = np.full(MAX_BYTES + 1, base, np.uint64)
    inverses = np.full(MAX_BYTES + 1, pow(base, -1, 2**64), np.uint64)
    powers[0] = inverses[0] = 1
    return words, np.cumprod(powers, dtype=np.uint64), np.cumprod(inverses, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class PrefixHash:
    """Polynomial prefix sums of a block, from which any stretch gets its fingerprint."""

    def __init__(self, data: np.ndarray, stream: int = 0):
        words, powers, self._inverses = _tables(stream)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(words[data] * powers[:len(data)], out=self._sums[1:])

    def windows(self, width: int) -> np.ndarray:
        """Fingerprints of all windows of ``width`` bytes."""
        n = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:n]) * self._inverses[:n]) if n else np.zeros(0, np.uint64)

    def stretches(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of the stretches from ``begins`` to ``ends``."""
        return mix((self._sums[ends] - self._sums[begins]) * self._inverses[begins] + (ends - begins).astype(np.uint64))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` successive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def word_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The fingerprint of each word, whose bounds must be in order."""
    out = np.zeros(len(begins), np.uint64)
    i = 0
    while i < len(begins):
        j = int(np.searchsorted(ends, begins[i] + MAX_BYTES, "right"))
        if j == i:  # one word longer than a block
            out[i] = int.from_bytes(blake2b(data[begins[i]:ends[i]].tobytes(), digest_size=8).digest(), "little")
            j = i + 1
        else:
            prefix = PrefixHash(data[begins[i]:ends[j - 1]])
            out[i:j] = prefix.stretches(begins[i:j] - begins[i], ends[i:j] - begins[i])
        i = j
    return out
