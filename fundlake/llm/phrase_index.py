"""An FM-index over sequences of word numbers: counts and finds phrases by backward search.

The sequences are joined with a separator after each, their suffixes sorted, and the word
before each suffix is kept in a wavelet matrix, which counts any word up to any place in as
many steps as word numbers have bits. Searching a phrase from its last word to its first
narrows a range of suffixes; positions kept for every few suffixes give the places back."""

from __future__ import annotations

import numpy as np

#: One position in so many is kept; others are found by stepping back to it.
EVERY = 8


def sort_suffixes(words: np.ndarray) -> np.ndarray:
    """The order of all suffixes, separators (0) sorting first and by place, by doubling lengths."""
    stops = np.flatnonzero(words == 0)
    rank = words + len(stops)
    rank[stops] = np.arange(len(stops))
    order, step = np.argsort(rank, kind="stable"), 1
    while True:
        ranked = rank[order]
        new = np.empty_like(rank)
        new[order] = np.cumsum(np.append(0, ranked[1:] != ranked[:-1]))
        rank = new
        if rank[order[-1]] == len(words) - 1:
            return order
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        rank = rank * (len(words) + 1) + after
        order = np.argsort(rank, kind="stable")
        step *= 2


class WaveletMatrix:
    """Counts of numbers in prefixes of a sequence, one row of bits for each bit of the numbers."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.ones: list[np.ndarray] = []
        for bit in range(self.bits - 1, -1, -1):
            up = (values >> bit & 1).astype(bool)
            self.ones.append(np.append(0, np.cumsum(up, dtype=np.int32)).astype(np.int32))
            values = np.concatenate([values[~up], values[up]])

    def rank(self, value: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each value occurs before its end."""
        start = np.zeros_like(end)
        for level, ones in enumerate(self.ones):
            up = (value >> (self.bits - 1 - level) & 1).astype(bool)
            zeros = len(ones) - 1 - int(ones[-1])
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - start


class PhraseIndex:
    """Finds phrases of word numbers (1 and up) in a sequence whose parts end with a 0."""

    def __init__(self, words: np.ndarray):
        order = sort_suffixes(words)
        self.before = words[order - 1]
        self.counts = WaveletMatrix(self.before)
        self.begins = np.append(0, np.cumsum(np.bincount(words)))
        kept = (order % EVERY == 0) | (self.before == 0)  # steps back never cross a separator
        self.kept, self.position = kept, np.where(kept, order, -1)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase; row i of ``phrases`` holds the words of
        phrase i, of which the first ``lengths[i]`` count."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before))
        for back in range(1, int(lengths.max(initial=0)) + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            word = phrases[live, lengths[live] - back]
            known = word < len(self.begins) - 1
            live, word = live[known], word[known]
            low[live], high[live] = (self.begins[word] + self.counts.rank(word, x[live]) for x in (low, high))
            lost = (lengths >= back)
            lost[live] = False
            high[lost] = low[lost]
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Where each suffix begins in the sequence."""
        at, steps = suffixes.copy(), np.zeros_like(suffixes)
        while len(walk := np.flatnonzero(~self.kept[at])):
            word = self.before[at[walk]]
            at[walk] = self.begins[word] + self.counts.rank(word, at[walk])
            steps[walk] += 1
        return self.position[at] + steps

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence."""
        low, high = self.search(phrases, lengths)
        n = high - low
        suffixes = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        return np.repeat(np.arange(len(phrases)), n), self.locate(suffixes)
