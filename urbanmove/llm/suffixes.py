"""Suffix arrays over word numbers: sorting by prefix doubling, and binary search for many patterns at once."""

from __future__ import annotations

import numpy as np


def sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sort all suffixes of a text whose documents each end in a symbol of their own.

    Groups of suffixes that agree in h symbols are split by the ranks h symbols further on. Returns the suffixes in order
    and, for each step k, the rank of every suffix by its first 2^k symbols (the place of the first equal one).
    """
    size = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.empty(size, np.int64)
    new = np.r_[True, np.diff(symbols[order]) != 0]
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    steps, step = [rank.astype(np.int32)], 1
    while True:
        shared = np.r_[~new, False]
        active = order[shared[:-1] | shared[1:]]  # the suffixes whose group has others
        if not len(active):
            break
        key = rank[active] * (size + 1) + rank[active + step]
        by_key = np.argsort(key, kind="stable")
        order, key = active[by_key], key[by_key]
        group = rank[order]
        new = np.r_[True, np.diff(key) != 0]
        group_start = np.flatnonzero(np.r_[True, np.diff(group) != 0])
        within = np.arange(len(order)) - np.repeat(group_start, np.diff(np.r_[group_start, len(order)]))
        rank = rank.copy()
        rank[order] = (group + within)[np.flatnonzero(new)[np.cumsum(new) - 1]]
        steps.append(rank.astype(np.int32))
        step *= 2
    suffixes = np.empty(size, np.int64)
    suffixes[rank] = np.arange(size)
    return suffixes, steps


class PatternSearch:
    """Finds patterns in a suffix array by binary search, all patterns at once.

    `patterns` are the patterns' symbols one after the other, each pattern followed by -1; -1 also stands for symbols that the
    text lacks.
    """

    def __init__(self, symbols: np.ndarray, patterns: np.ndarray) -> None:
        self.suffixes, self.steps = sort_suffixes(symbols)
        ordered = symbols[self.suffixes]
        low, high = np.searchsorted(ordered, patterns), np.searchsorted(ordered, patterns, "right")
        # Per step: the rank that the next 2^k symbols have in the text, or -1 where they don't occur in it.
        self.names = [np.where(low < high, low, -1)]
        self._ends = [high]

    def _bound(self, low: np.ndarray, high: np.ndarray, offset: np.ndarray, step: int, name: np.ndarray) -> np.ndarray:
        """First suffix of each range whose part after `offset` symbols has at least the given rank."""
        low, high, rank = low.copy(), high.copy(), self.steps[step]
        while (open_ := low < high).any():
            middle = (low + high) >> 1
            less = open_ & (rank[self.suffixes[np.where(open_, middle, 0)] + np.where(open_, offset, 0)] < name)
            low = np.where(less, middle + 1, low)
            high = np.where(open_ & ~less, middle, high)
        return low

    def name_step(self, step: int) -> np.ndarray:
        """Ranks of the next 2^step symbols at every place of the patterns."""
        while len(self.names) <= step:
            last, width = self.names[-1], 1 << (len(self.names) - 1)
            rest = np.r_[last[width:], np.full(min(width, len(last)), -1)]
            found = np.flatnonzero((last >= 0) & (rest >= 0))
            low, high = self.extend(last[found], self._ends[-1][found], np.full(len(found), width), len(self.names) - 1, rest[found])
            name, end = np.full(len(last), -1), np.zeros(len(last), np.int64)
            name[found], end[found] = np.where(low < high, low, -1), high
            self.names.append(name)
            self._ends.append(end)
        return self.names[step]

    def extend(self, low: np.ndarray, high: np.ndarray, offset: np.ndarray, step: int, name: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Narrow ranges of suffixes to those that go on, after `offset` symbols, with the 2^step symbols of a rank."""
        step = min(step, len(self.steps) - 1)
        low = self._bound(low, high, offset, step, name)
        return low, self._bound(low, high, offset, step, name + 1)

    def find(self, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with the `length` symbols at each place of the patterns; empty if there is none."""
        low, high = np.zeros(len(places), np.int64), np.full(len(places), len(self.suffixes))
        offset = 0
        for step in range(length.bit_length() - 1, -1, -1):
            if length >> step & 1:
                name = self._name(step, places + offset)
                high = np.where(name >= 0, high, low)
                low, high = self.extend(low, high, np.full(len(places), offset), step, name)
                offset += 1 << step
        return low, high

    def _name(self, step: int, places: np.ndarray) -> np.ndarray:
        names = self.name_step(step)
        return np.where(places < len(names), names[np.minimum(places, len(names) - 1)], -1)

    def longest(self, places: np.ndarray, low: np.ndarray, high: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Longest match of the pattern at each place, given a range that matches `length` symbols: its length and a suffix."""
        low, high, length = low.copy(), high.copy(), length.copy()
        top = len(self.steps) - 1
        for step in range(top, -1, -1):
            going = np.arange(len(places))
            while len(going):  # beyond the text's own longest repeat, steps don't get wider
                name = self._name(step, places[going] + length[going])
                going, name = going[name >= 0], name[name >= 0]
                first, last = self.extend(low[going], high[going], length[going], step, name)
                more = first < last
                going = going[more]
                low[going], high[going] = first[more], last[more]
                length[going] += 1 << step
                if step < top:
                    break
        return length, self.suffixes[low]
