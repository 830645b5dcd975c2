"""Word shingles as 64-bit hashes, for set comparisons of texts."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.Generator(np.random.PCG64(2718)).integers(1, 2**64 - 1, 256, np.uint64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64; kept and grown on demand."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 17)
        steps = (np.full(size, x % 2**64, np.uint64) for x in (_BASE, pow(_BASE, -1, 2**64)))
        _powers = tuple(np.cumprod(np.concatenate((np.ones(1, np.uint64), s[1:]))) for s in steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix64's finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of a text, in order; A-Z count as a-z, words end at ASCII white space."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    space = np.concatenate(([True], _SPACE[data], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _power_tables(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * power[: len(data)])))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words.

    A text with fewer words has its whole word sequence as its one shingle; a text without words has none.
    """
    words = word_hashes(text)
    size = min(size, len(words))
    if not size:
        return words
    out = words[: len(words) - size + 1]
    for k in range(1, size):
        out = mix(out * _U(_BASE) + words[k : len(words) - size + 1 + k])
    return np.unique(out)
