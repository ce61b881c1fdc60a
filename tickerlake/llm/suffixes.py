"""Suffix arrays by induced sorting, and prefixes shared by neighbouring suffixes."""

from __future__ import annotations

import numpy as np

NONE = np.zeros(0, np.int64)


def _by_letter(text: np.ndarray, found: np.ndarray) -> list[np.ndarray]:
    """Positions split by their letters, their order kept."""
    order = found[np.argsort(text[found], kind="stable")]
    return np.split(order, np.searchsorted(text[order], np.arange(1, 256)))


def _fill(text: np.ndarray, first: np.ndarray, seeds: list[np.ndarray], wanted: np.ndarray, step: int) -> list[np.ndarray]:
    """The buckets of one kind of suffix, filled from those of the other kind.

    Buckets are visited upwards (step 1) or downwards (-1). All that is known of a bucket passes
    its predecessors on at once; those with the same letter form its next wave. The seeds of the
    other kind come last, as they stand on the far side of the bucket.
    """
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if len(first):
        waiting[text[first[0]]].append(first)
    full = [NONE] * 256
    for c in range(256)[::step]:
        parts, at, last = waiting[c], 0, False
        while not last:
            last = at == len(parts)
            wave = seeds[c][::step] if last else np.concatenate(parts[at:])
            at = len(parts)
            before = wave[wave > 0] - 1
            before = before[wanted[before]]
            before = before[np.argsort(text[before], kind="stable")]
            letters = text[before]
            for part in np.split(before, np.flatnonzero(letters[1:] != letters[:-1]) + 1):
                if len(part):
                    waiting[text[part[0]]].append(part)
        if parts:
            full[c] = np.concatenate(parts)
    return full


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes, from leftmost-smaller ones in their order."""
    larger = _fill(text, np.array([len(text) - 1]), _by_letter(text, leftmost), ~smaller, 1)
    rest = _fill(text, NONE, larger, smaller, -1)
    return np.concatenate([x for c in range(256) for x in (larger[c], rest[c][::-1])])


def eight_letters(text: np.ndarray) -> np.ndarray:
    """The eight letters from each position on as one number; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    words = np.zeros(len(text), np.uint64)
    for i in range(8):
        words |= padded[i : i + len(text)] << np.uint64(8 * i)
    return words


def shared_prefixes(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many of the first ``most`` letters from a and b on agree, in whole steps of eight."""
    shared = np.zeros(len(a), np.int64)
    going = np.arange(len(a))
    while len(going):
        done = shared[going]
        x, y = a[going] + done, b[going] + done
        inside = np.maximum(x, y) < len(words)
        x, y, going = x[inside], y[inside], going[inside]
        left = np.minimum(most[going] - shared[going], 8).astype(np.uint64)
        mask = np.where(left >= 8, ~np.uint64(0), (np.uint64(1) << (left % np.uint64(8) * np.uint64(8))) - np.uint64(1))
        same = (words[x] ^ words[y]) & mask == 0
        going, left = going[same], left[same]
        shared[going] += left.astype(np.int64)
        going = going[shared[going] < most[going]]
    return shared


def _rank_by_doubling(names: np.ndarray) -> np.ndarray:
    """The order of a string's suffixes over a large alphabet, ranking twice as many letters a round."""
    rank, reach = names.astype(np.int64), 1
    while True:
        later = np.zeros(len(rank), np.int64)
        later[:-reach] = rank[reach:] + 1
        key = rank * (len(rank) + 2) + later
        order = np.argsort(key)
        fresh = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank[order] = fresh
        if fresh[-1] == len(rank) - 1:
            return order
        reach *= 2


def suffix_array(text: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Positions of a byte string ordered by the suffixes that start there.

    Suffixes are classified as smaller or larger than the next one. The leftmost of each run of
    smaller ones are sorted by their substrings, these are named, the string of names is sorted,
    and all other suffixes follow by induction in linear time.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    step = np.flatnonzero(text[1:] != text[:-1])
    rises = np.concatenate([text[step + 1] > text[step], [False]])
    smaller = rises[np.searchsorted(step, np.arange(n))]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        marked = np.zeros(n, bool)
        marked[leftmost] = True
        order = _induce(text, smaller, leftmost)
        order = order[marked[order]]
        length = np.zeros(n, np.int64)
        length[leftmost] = np.diff(np.concatenate([leftmost, [n]])) + 1
        a, b = order[:-1], order[1:]
        same = (length[a] == length[b]) & (np.maximum(a, b) != leftmost[-1])
        same[same] = shared_prefixes(words, a[same], b[same], length[a[same]]) == length[a[same]]
        names = np.zeros(n, np.int64)
        names[order] = np.concatenate([[0], np.cumsum(~same)])
        if same.any():
            order = leftmost[_rank_by_doubling(names[leftmost])]
        leftmost = order
    return _induce(text, smaller, leftmost)
