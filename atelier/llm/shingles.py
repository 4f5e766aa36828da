"""Word hashes, distinct word shingles and MinHash signatures of text columns, a batch at a time."""

from __future__ import annotations

import numpy as np

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Space, tab, line feed, vertical tab, form feed and carriage return.
_SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x = x * _MIX[0]
    x ^= x >> np.uint64(27)
    x *= _MIX[1]
    x ^= x >> np.uint64(31)
    return x


def words(data: np.ndarray, rows: np.ndarray, letters: np.ndarray = ~_SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word in ``data``, and the offsets of rows in the list of words.

    ``letters`` tells for each of the 256 bytes whether it can be in a word.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    # A word never runs on from one row into the next.
    edges = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(data))]
    begins[edges] |= inside[1:-1][edges]
    ends[edges - 1] |= inside[1:-1][edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, rows)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each word."""
    if not len(start):
        return np.empty(0, np.uint64)
    length = end - start
    powers = np.cumprod(np.full(int(length.max()), _BASE))
    first = np.cumsum(length) - length
    within = np.arange(int(length.sum())) - np.repeat(first, length)
    terms = (data[within + np.repeat(start, length)].astype(np.uint64) + np.uint64(1)) * powers[within]
    return mixed(np.add.reduceat(terms, first))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``data`` with A to Z in lower case; all other bytes stay."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def shingle_sets(data: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of the ``size``-word shingles of each row, and the offsets of rows.

    A row with fewer words has its whole sequence as its only shingle, one
    without words has none.
    """
    start, end, at = words(data, rows)
    hashes = word_hashes(data, start, end)
    count = np.diff(at)
    row = np.repeat(np.arange(len(count)), count)
    left = np.repeat(at[1:], count) - np.arange(len(hashes))
    total = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        follows = left > k
        total[follows] = mixed(total[follows] + hashes[np.flatnonzero(follows) + k] + np.uint64(k + 1))
    keep = (left >= size) | ((np.repeat(count, count) < size) & (left == np.repeat(count, count)))
    row, total = row[keep], total[keep]
    order = np.lexsort((total, row))
    row, total = row[order], total[order]
    fresh = np.ones(len(total), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (total[1:] != total[:-1])
    return total[fresh], np.searchsorted(row[fresh], np.arange(len(count) + 1))


def signatures(sets: np.ndarray, rows: np.ndarray, hashes: int, seed: int = 1) -> np.ndarray:
    """MinHash signature (rows, hashes) of non-empty sets; rows of empty sets are zero."""
    out = np.zeros((len(rows) - 1, hashes), np.uint32)
    some = np.flatnonzero(np.diff(rows))
    random = np.random.default_rng(seed)
    factors = random.integers(1, 1 << 63, hashes, np.uint64) * np.uint64(2) + np.uint64(1)
    offsets = random.integers(0, 1 << 63, hashes, np.uint64)
    # Few enough rows at a time for their sets to stay in the processor's cache.
    for part in np.split(some, np.flatnonzero(np.diff(rows[some] >> 15)) + 1) if len(some) else []:
        low, high = rows[part[0]], rows[part[-1] + 1]
        inner = rows[part] - low
        for k in range(hashes):
            out[part, k] = np.minimum.reduceat(sets[low:high] * factors[k] + offsets[k], inner) >> np.uint64(32)
    return out
