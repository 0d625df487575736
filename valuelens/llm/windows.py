"""Fixed-length windows of token sequences, hashed and cut into short paths with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Tokens hashed at once: bounds the memory that a very long text takes.
SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64))


def byte_tokens(text: str | None) -> np.ndarray:
    """One 64-bit hash for each UTF-8 byte."""
    return BYTE_HASHES[np.frombuffer((text or "").encode(), np.uint8)]


def word_tokens(text: str | None) -> np.ndarray:
    """One 64-bit hash for each run without ASCII white space."""
    import xxhash

    words = (text or "").encode().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` for i from 0 to ``n``, modulo 2**64."""
    if len(_powers.get(base, ())) <= n:
        steps = np.full(max(n, 1 << 14) + 1, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n + 1]


class RollingHash:
    """Hashes of any stretch of a token sequence, in constant time each."""

    def __init__(self, tokens: np.ndarray):
        n = len(tokens)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(tokens * _power(_BASE, n)[:n], out=self.sums[1:])
        self.scale = _power(pow(_BASE, -1, 2**64), n)

    def every(self, length: int) -> np.ndarray:
        """The hash of each stretch of ``length`` tokens."""
        hashes = self.sums[length:] - self.sums[:len(self.sums) - length]
        hashes *= self.scale[:len(hashes)]
        return hashes

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each stretch ``[start, end)``; stretches of unequal length differ."""
        return mixed(mixed((self.sums[end] - self.sums[start]) * self.scale[start]) + (end - start).astype(np.uint64))


@dataclass(frozen=True)
class Paths:
    """Runs of neighbouring windows that share their leading key; arrays of equal length.

    ``key`` depends on each window's tokens alone, so equal windows have equal keys
    wherever they occur. ``content`` identifies all tokens from the first
    window's start to the last one's end.
    """

    key: np.ndarray
    content: np.ndarray
    start: np.ndarray
    count: np.ndarray
    #: Whether the key occurs more than once in the path, so that two of its windows may be equal.
    twice: np.ndarray | None


def paths(tokens: np.ndarray, window: int, part: int, find_twice: bool = False) -> Iterator[Paths]:
    """Cut all windows of ``tokens`` into paths. A window's key is the smallest hash of its stretches of ``part`` tokens."""
    for at in range(0, max(1, len(tokens) - window + 1), SLICE):
        piece = tokens[at:at + SLICE + window - 1]
        if len(piece) < window:
            return
        rolling, width = RollingHash(piece), window - part + 1
        parts = rolling.every(part)
        keys = _running(np.minimum, parts, width)
        start = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1))
        count = np.diff(np.append(start, len(keys)))
        twice = _occurs_twice(parts, keys, width) if find_twice else None
        yield Paths(keys[start], rolling.of(start, start + count - 1 + window), start + at, count, twice)


def _occurs_twice(parts: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
    """For each path: whether several of its stretches have its key."""
    padded = np.concatenate((np.zeros(width - 1, np.uint64), keys, np.zeros(width - 1, np.uint64)))
    # Stretches that are the smallest of some window, in runs of equal hashes: one run for each path.
    least = parts[parts == _running(np.maximum, padded, width)]
    runs = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    return np.diff(np.append(runs, len(least))) > 1


def window_hashes(tokens: np.ndarray, window: int, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of every window in the runs of ``count`` windows from ``start``."""
    at = np.repeat(start - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
    out = np.zeros(len(at), np.uint64)
    for low in range(0, len(tokens), SLICE):
        here = (at >= low) & (at < low + SLICE)
        if here.any():
            out[here] = RollingHash(tokens[low:low + SLICE + window - 1]).every(window)[at[here] - low]
    return at, out


def _running(smaller: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """The least (or greatest) of each ``width`` neighbours, by doubling."""
    span = 1
    n = len(x) - width + 1
    while 2 * span <= width:
        x = smaller(x[:-span], x[span:])
        span *= 2
    return smaller(x[:n], x[width - span:][:n])
