"""An FM-index over numbers: backward search on a wavelet matrix, for many patterns at once."""

from __future__ import annotations

import numpy as np


class BitRank:
    """Packed bits that count the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.ones = int(self.before[-1])

    def __call__(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class FMIndex:
    """Index of a text of numbers from 1 on, in which 0 separates passages.

    Suffixes are sorted by their first ``depth`` symbols, which is all that
    patterns of up to ``depth`` symbols need.
    """

    def __init__(self, text: np.ndarray, depth: int):
        rank, step = text.astype(np.int64), 1
        while step < depth:
            later = np.zeros_like(rank)
            later[:-step] = rank[step:]
            rank = np.unique(rank * (rank.max() + 1) + later, return_inverse=True)[1]
            step *= 2
        #: Text positions in the order of their suffixes.
        self.suffixes = np.argsort(rank, kind="stable")
        top = int(text.max()) if len(text) else 0
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top + 1))])
        last = text[self.suffixes - 1]
        self.levels = []
        for bit in range(max(1, top.bit_length()) - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, BitRank(ones), len(ones) - int(ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])
        self.begins = np.searchsorted(_reversed_bits(last, len(self.levels)), _reversed_bits(np.arange(top + 1), len(self.levels)))

    def count_before(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` comes before position ``at`` in the last column."""
        for bit, ones, zeros in self.levels:
            rank = ones(at)
            at = np.where(symbol >> bit & 1, zeros + rank, at - rank)
        return at - self.begins[symbol]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and one past the last suffix that begins with each row of ``patterns``."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.suffixes))
        for symbol in patterns.T[::-1]:
            low = self.smaller[symbol] + self.count_before(symbol, low)
            high = self.smaller[symbol] + self.count_before(symbol, high)
        return low, high


def _reversed_bits(values: np.ndarray, width: int) -> np.ndarray:
    """The order in which a wavelet matrix leaves its symbols: by their bits from the lowest up."""
    out = np.zeros_like(values)
    for bit in range(width):
        out |= (values >> bit & 1) << (width - 1 - bit)
    return out
