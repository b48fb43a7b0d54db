"""Hashes of many substrings at once, as numpy array operations.

A buffer's running sum of ``value(byte) * base**position`` gives the hash of any
substring from two entries of that sum. Hashes depend on the bytes alone, never on
where a string lies or which process computes them.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)  # odd, so they have inverses modulo 2**64
VALUES = [np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64) for seed in (11, 12)]


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int, kind: int, inverse: bool = False) -> np.ndarray:
    size = 1 << max(20, int(n).bit_length())
    return _powers(size, pow(BASES[kind], -1, 2**64) if inverse else BASES[kind])[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all of its 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Buffer:
    """Bytes whose substrings can be hashed. ``kind`` 0 and 1 are independent hashes."""

    def __init__(self, data: bytes, kinds: int = 1):
        self.data = np.frombuffer(data, np.uint8)
        n = len(self.data)
        self.sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(VALUES[k][self.data] * powers(n, k))]) if n else np.zeros(1, np.uint64) for k in range(kinds)]

    def hashes(self, start: np.ndarray, end: np.ndarray, kind: int = 0) -> np.ndarray:
        """Hash of data[start:end] for arrays of positions."""
        return mix((self.sums[kind][end] - self.sums[kind][start]) * powers(len(self.data) + 1, kind, True)[start])

    def rolling(self, width: int, kind: int = 0) -> np.ndarray:
        """Hash of the ``width`` bytes from every position on."""
        n = max(0, len(self.data) - width + 1)
        s = self.sums[kind]
        return mix((s[width : width + n] - s[:n]) * powers(len(self.data) + 1, kind, True)[:n])


class Words:
    """The words of several texts in one buffer, joined by single blanks.

    ``owner`` gives the text of each word; words are maximal runs without the six
    ASCII white-space characters, which is how ``bytes.split`` cuts.
    """

    def __init__(self, lists: list[list[bytes]], kinds: int = 1):
        self.counts = np.array([len(x) for x in lists], np.int64)
        self.owner = np.repeat(np.arange(len(lists)), self.counts)
        self.buffer = Buffer(b" ".join([w for x in lists for w in x]), kinds)
        n = int(self.counts.sum())
        gaps = np.flatnonzero(self.buffer.data == 32)
        self.start = np.concatenate([[0], gaps + 1])[:n].astype(np.int64)
        self.end = np.concatenate([gaps, [len(self.buffer.data)]])[:n].astype(np.int64)
        self.first = np.cumsum(self.counts) - self.counts  # index of each text's first word

    def windows(self, width: int, kind: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(index of the first word, hash) of every run of ``width`` words within one text."""
        n = len(self.owner) - width + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.owner[:n] == self.owner[width - 1 :])
        return at, self.buffer.hashes(self.start[at], self.end[at + width - 1], kind)
