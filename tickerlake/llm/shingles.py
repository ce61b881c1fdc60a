"""Five-word shingles of whole texts as sets of 64-bit hashes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SHINGLE = 5
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# Number of each byte in word hashes, A-Z as a-z; 0 for white space.
VALUES = mix(np.arange(1, 257, dtype=np.uint64) * ODD)
VALUES[65:91] = VALUES[97:123]
VALUES[[32, 9, 10, 11, 12, 13]] = 0


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """ODD^i and its inverse modulo 2^64 for i below n."""
    inverse = np.uint64(pow(int(ODD), -1, 2**64))
    steps = np.empty((2, n), np.uint64)
    steps[:, 0] = 1
    steps[0, 1:], steps[1, 1:] = ODD, inverse
    return tuple(np.multiply.accumulate(steps, axis=1))


def word_hashes(texts: list[bytes], values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, text after text, and where each text's words begin and end.

    ``values`` has a number for each byte, 0 for white space. Word hashes are taken from running
    sums over all bytes, so no word is handled on its own.
    """
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    room = 1 << (len(data) - 1).bit_length()
    power, inverse = powers(room)
    value = values[data]
    inside = value != 0
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    sums = np.cumsum(value * power[: len(data)])
    words = mix((sums[ends - 1] - sums[starts - 1]) * inverse[starts])
    return words, np.searchsorted(starts, np.cumsum([1] + [len(t) + 1 for t in texts]))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of the run of ``length`` words that starts at each word; the last ones are of no use."""
    runs = words.copy()
    for i in range(1, length):
        runs[:-i] = runs[:-i] * ODD + words[i:]
    return mix(runs)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The distinct shingles of each text, as sorted hashes.

    A text of one to four words has one shingle, all its words; a text without words has none.
    """
    words, borders = word_hashes([t.encode() for t in texts], VALUES)
    runs = run_hashes(words, SHINGLE)  # shorter texts are hashed as a whole below
    sets = []
    for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
        if b - a >= SHINGLE:
            sets.append(np.unique(runs[a : b - SHINGLE + 1]))
        elif b > a:
            h = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for w in words[a:b]:
                    h = h * ODD + w
            sets.append(mix(np.array([h])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def set_hash(shingles: np.ndarray) -> int:
    """A signed 64-bit name for a set; equal sets share it."""
    total = np.array([np.add.reduce(mix(shingles ^ ODD)) + np.uint64(len(shingles))], np.uint64)
    return int(mix(total).view(np.int64)[0])
