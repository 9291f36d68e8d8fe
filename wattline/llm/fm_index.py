"""A compressed full-text index over runs of words, searched backwards for many patterns at once.

The index keeps the words that stand before each suffix, in suffix order, as a
wavelet matrix: one packed bit plane for each bit of a word's number. A search
prepends one word at a time to a pattern and follows the range of suffixes that
begin with it. All patterns take each step together in numpy.
"""

from __future__ import annotations

import numpy as np


class _Bits:
    """A bit plane that counts its ones before any place."""

    def __init__(self, ones: np.ndarray):
        packed = np.packbits(ones, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(8 + -len(packed) % 8, np.uint8)]).view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]])
        self.zeros = len(ones) - int(ones.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class WaveletMatrix:
    """Counts how often a number occurs before a place of a sequence."""

    def __init__(self, values: np.ndarray, top: int):
        self.planes = []
        for bit in reversed(range(max(1, top.bit_length()))):
            ones = (values >> bit) & 1 == 1
            self.planes.append((bit, _Bits(ones)))
            values = np.concatenate([values[~ones], values[ones]])
        every = np.arange(top + 1)
        self.first = self._follow(every, np.zeros(top + 1, np.int64))

    def _follow(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, plane in self.planes:
            ones = plane.ones(at)
            at = np.where((value >> bit) & 1 == 1, plane.zeros + ones, at - ones)
        return at

    def count(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``value[i]`` occurs before place ``at[i]``."""
        return self._follow(value, at) - self.first[value]


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order; zeros end the runs of ``text``, and earlier ends come first.

    Suffixes are ordered by their first word, then their first two, four and so on.
    """
    ends = text == 0
    rank = text.astype(np.int64) + np.count_nonzero(ends)
    rank[ends] = np.arange(np.count_nonzero(ends))
    step = 1
    while True:
        after = np.zeros(len(text), np.int64)
        after[:-step] = rank[step:] + 1
        both = rank * (int(rank.max()) + 2) + after
        order = np.argsort(both, kind="stable")
        found = both[order]
        place = np.concatenate([[0], np.cumsum(found[1:] != found[:-1])])
        rank[order] = place
        if place[-1] == len(text) - 1:
            return order
        step *= 2


class FMIndex:
    """Ranges of suffixes that begin with a pattern, for a text of word numbers from 1 in runs that end with 0."""

    def __init__(self, text: np.ndarray):
        self.text, self.order = text, suffix_order(text)
        top = int(text.max())
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top + 1))])
        self.before = WaveletMatrix(text[self.order - 1], top)

    def ranges(self, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with the ``length`` words at each place of ``at``.

        A search stops as soon as only one suffix is left: the one that it came from.
        """
        word = self.text[at + length - 1]
        low, high = self.starts[word], self.starts[word + 1]
        going = np.flatnonzero(high - low > 1)
        for step in range(length - 2, -1, -1):
            word = self.text[at[going] + step]
            low[going] = self.starts[word] + self.before.count(word, low[going])
            high[going] = self.starts[word] + self.before.count(word, high[going])
            going = going[high[going] - low[going] > 1]
        return low, high
