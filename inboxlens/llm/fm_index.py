"""A compressed full-text index over a sequence of symbols, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

# One suffix in so many keeps its position.
SAMPLE = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order, by doubling the compared length."""
    rank, length = symbols.astype(np.int64), 1
    while True:
        later = np.zeros_like(rank)
        later[:-length or None] = rank[length:] + 1
        key = rank * (int(later.max()) + 1) + later
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty_like(rank)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        length *= 2
        if length >= len(rank) or rank[order[-1]] == len(rank) - 1:
            return order


class FmIndex:
    """Burrows-Wheeler transform of the symbols in a wavelet tree, with sampled suffix positions.

    Symbols are whole numbers from 0. The tree is kept as one row of bits for
    each level, each with its running counts of ones.
    """

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols.astype(np.int64) + 1, 0)  # 0 marks the end
        order = suffix_order(text)
        last = text[order - 1]
        self.bits = max(1, int(text.max()).bit_length())
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1 << self.bits))])
        self.ones, self.zeros = [], []
        for level in reversed(range(self.bits)):
            bit = (last >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit, dtype=np.int32)]))
            self.zeros.append(len(last) - int(self.ones[-1][-1]))
            last = np.concatenate([last[bit == 0], last[bit == 1]])
        sampled = order % SAMPLE == 0
        self.samples = order[sampled]
        self.sampled = np.concatenate([[0], np.cumsum(sampled, dtype=np.int32)])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs in the transform before each place ``at``."""
        low = np.zeros_like(at)
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            bit = (symbol >> (self.bits - 1 - level)) & 1 == 1
            at = np.where(bit, zeros + ones[at], at - ones[at])
            low = np.where(bit, zeros + ones[low], low - ones[low])
        return at - low

    def symbol(self, at: np.ndarray) -> np.ndarray:
        """The transform's symbol at each place."""
        out = np.zeros_like(at)
        for ones, zeros in zip(self.ones, self.zeros):
            bit = ones[at + 1] - ones[at]
            at = np.where(bit == 1, zeros + ones[at], at - ones[at])
            out = out * 2 + bit
        return out

    def search(self, flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each phrase ``flat[start : start + length]`` the range of suffixes that begin with it."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), int(self.before[-1]))
        for step in range(int(lengths.max(initial=0))):
            live = np.flatnonzero((step < lengths) & (low < high))
            symbol = flat[starts[live] + lengths[live] - 1 - step] + 1
            known = symbol < len(self.before) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live] = self.before[symbol] + self.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.rank(symbol, high[live])
        return low, np.maximum(high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in ``rows``: step back to the next sampled one."""
        out = np.zeros(len(rows), np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            found = self.sampled[rows + 1] > self.sampled[rows]
            out[open_[found]] = self.samples[self.sampled[rows[found]]] + steps
            rows, open_, steps = rows[~found], open_[~found], steps + 1
            symbol = self.symbol(rows)
            rows = self.before[symbol] + self.rank(symbol, rows)
        return out
