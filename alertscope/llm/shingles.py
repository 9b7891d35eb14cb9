"""Word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

import numpy as np

#: White space that ends a word: space and the characters 9 to 13.
WORD_BREAKS = b" \t\n\v\f\r"

_generator = np.random.Generator(np.random.PCG64(20240229))
#: A random number for each byte, and the same with A-Z as a-z.
_EXACT = _generator.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CASE = _EXACT.copy()
_LOWER_CASE[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]
_PLACE = _generator.integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(WORD_BREAKS)] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            grown = []
            for values, base in ((self.up, _BASE), (self.down, pow(_BASE, -1, 2**64))):
                grown.append(np.concatenate([values, values * np.uint64(pow(base, len(values), 2**64))]))
            self.up, self.down = grown
        return self.up[:n], self.down[:n]


_powers = _Powers()


def byte_sums(data: np.ndarray, values: np.ndarray = _EXACT) -> tuple[np.ndarray, np.ndarray]:
    """Running sums for hashes of any stretch: that of [i, j) is (sums[j] - sums[i]) * down[i], then mixed."""
    up, down = _powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * up[:-1], out=sums[1:])
    return sums, down


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z as a-z, and how many words each text has."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    breaks = _BREAK[data]
    ends = np.flatnonzero(breaks[1:] & ~breaks[:-1]) + 1
    starts = np.flatnonzero(breaks[:-1] & ~breaks[1:]) + 1
    if not breaks[0]:
        starts = np.concatenate([[0], starts])
    sums, down = byte_sums(data, _LOWER_CASE)
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """For each text its distinct shingles of ``words`` words, sorted.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    hashes, counts = word_hashes(texts)
    joined = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(words):
        joined[: max(0, len(hashes) - k)] += hashes[k:] * _PLACE[k]
    joined = mix(joined)
    sets, at = [], 0
    for n in counts.tolist():
        if n >= words:
            sets.append(np.unique(joined[at : at + n - words + 1]))
        elif n:
            short = (hashes[at : at + n] * _PLACE[:n]).sum(dtype=np.uint64) + np.uint64(n)
            sets.append(mix(np.array([short], dtype=np.uint64)))
        else:
            sets.append(joined[:0])
        at += n
    return sets
