"""Hashes of word shingles and byte spans, computed for a whole text at once."""

from __future__ import annotations

import functools

import numpy as np

SHINGLE = 5  # words
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2**64


@functools.lru_cache(maxsize=None)  # one entry per doubling of the text length
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << bits
    up, down = np.full(n, _STEP), np.full(n, np.uint64(pow(int(_STEP), -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Spans:
    """Hashes any spans of some bytes from one running sum over them."""

    def __init__(self, data: bytes):
        self.bytes = np.frombuffer(data, np.uint8)
        up, self.down = _powers(max(len(data), 1023).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[self.bytes] * up[:len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])


def shingle_hashes(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Hashes of a text's word shingles in order, repeats included.

    Letters A-Z count as small ones. A text with fewer words has one shingle,
    all its words; a text without words has none.
    """
    data = b" ".join((text or "").encode().lower().split())
    if not data:
        return np.zeros(0, np.uint64)
    spans = Spans(data)
    gaps = np.flatnonzero(spans.bytes == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
    return spans.hashes(starts[:max(len(starts) - size + 1, 1)], ends[min(size, len(ends)) - 1:])
