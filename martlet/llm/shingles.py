"""Word shingles of a text as sets of 64-bit hashes, computed on whole arrays."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20_011)
# A fixed random number for each byte, and odd multipliers for the places in a shingle.
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
PLACE_VALUES = _random.integers(1, 2**62, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)

IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BYTE_VALUES[IS_SPACE] = 0
LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit numbers over all bits; one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, in order; words lie between ASCII white space, A-Z count as a-z."""
    data = np.frombuffer(text.encode("utf-8", "replace").translate(LOWER), dtype=np.uint8)
    space = IS_SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    within = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    powers = np.multiply.accumulate(np.full(int(within.max()) + 1, STEP))
    values = BYTE_VALUES[data[starts[0] :]] * powers[within]
    return mixed(np.add.reduceat(values, starts - starts[0]))


def shingle_set(text: str, words: int) -> np.ndarray:
    """The distinct shingles of ``words`` words, ascending.

    A text with fewer words has its whole word sequence as the only shingle, and
    a text without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    total = np.full(count, size, dtype=np.uint64) * STEP
    for place in range(size):
        total += hashes[place : place + count] * PLACE_VALUES[place]
    return np.unique(mixed(total))
