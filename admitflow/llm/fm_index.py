"""A compressed full-text index over a sequence of symbols, searched for many patterns at once.

The index keeps the Burrows-Wheeler transform in a wavelet matrix: one packed bit vector per bit
of a symbol, with a running count per 64 bits. Backward search extends a match to the left with
two rank queries. `Repeats` uses it for matching statistics: the longest stretches of a text that
occur at least twice in what is indexed.
"""

import numpy as np


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by their first `depth` symbols or more."""
    order = np.argsort(symbols, kind="stable")
    rank, step = symbols.astype(np.int64), 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-step] = rank[step:] + 1
        keys = rank * (len(rank) + 2) + following
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
        step *= 2
        if step >= depth or step >= len(rank) or rank[order[-1]] == len(rank) - 1:
            return order


class WaveletMatrix:
    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for bit in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.r_[ones, np.zeros(64 + -len(ones) % 64, bool)], bitorder="little").view("<u8")
            before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)][:-1].astype(np.int32)
            self.levels.append((bit, packed, before, int((~ones).sum())))
            symbols = np.r_[symbols[~ones], symbols[ones]]

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Each symbol's place in the sorted sequence, counting from those before `at`."""
        for bit, packed, before, zeros in self.levels:
            word = at >> 6
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at


class FMIndex:
    """`symbols` are integers from 0 to `n_symbols` - 1. Matches up to `depth` symbols are exact."""

    def __init__(self, symbols: np.ndarray, n_symbols: int, depth: int):
        before = symbols[suffix_order(symbols, depth) - 1]
        self.size = len(symbols)
        self.matrix = WaveletMatrix(before, n_symbols)
        first = self.matrix.rank(np.arange(n_symbols), np.zeros(n_symbols, np.int64))
        self.shift = np.r_[0, np.cumsum(np.bincount(symbols, minlength=n_symbols))][:-1] - first

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix intervals of matches after one more symbol on their left."""
        both = self.matrix.rank(np.r_[symbol, symbol], np.r_[low, high]) + np.r_[self.shift[symbol], self.shift[symbol]]
        return both[: len(symbol)], both[len(symbol) :]


def repeats(texts: list[np.ndarray], window: int) -> list[list[tuple[int, int]]]:
    """For each text, the intervals of at least `window` symbols that occur twice or more among
    `texts`, itself included. Together they cover exactly the repeated windows.

    All texts are searched in step, each from its end: a match grows to the left while it occurs
    twice. Where it stops at i, no window over i up to the match's end repeats, so the search goes
    on with the window that starts at i."""
    lengths = np.array([len(t) for t in texts], np.int64)
    names, symbols = np.unique(np.concatenate(texts), return_inverse=True)
    ends = np.cumsum(lengths + 1) - 1
    joined = np.zeros(len(symbols) + len(texts), np.int64)
    is_symbol = np.ones(len(joined), bool)
    is_symbol[ends] = False
    joined[is_symbol] = symbols + 1
    index = FMIndex(joined, len(names) + 1, int(lengths.max()) + 1)
    starts, out = ends - lengths, [[] for _ in texts]
    lane = np.flatnonzero(lengths >= window)
    end = ends[lane].copy()
    at, low, high = end.copy(), np.zeros(len(lane), np.int64), np.full(len(lane), index.size)
    while len(lane):
        left = at > starts[lane]
        next_low, next_high = index.extend(joined[np.where(left, at - 1, at)], low, high)
        grows = left & (next_high - next_low >= 2)
        at, low, high = np.where(grows, at - 1, at), np.where(grows, next_low, low), np.where(grows, next_high, high)
        stopped = np.flatnonzero(~grows)
        for i in stopped[end[stopped] - at[stopped] >= window].tolist():
            out[lane[i]].append((int(at[i] - starts[lane[i]]), int(end[i] - starts[lane[i]])))
        end[stopped] = np.minimum(at[stopped] - 1 + window, end[stopped] - 1)
        at[stopped], low[stopped], high[stopped] = end[stopped], 0, index.size
        ended = ~grows & ((end - starts[lane] < window) | ~left)
        lane, end, at, low, high = (x[~ended] for x in (lane, end, at, low, high))
    return out
