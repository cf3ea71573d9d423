"""FM-index of a collection of word sequences: find and locate phrases.

The suffixes of all sequences are sorted; the words that stand before them, in that
order, are kept in a wavelet matrix, which answers how often a word occurs before any
place. A phrase is searched backwards, word by word, each step narrowing the range of
suffixes that begin with what was read so far. The positions of some suffixes are kept;
any other is found by stepping back to one of them.
"""

from __future__ import annotations

import numpy as np

CLOSE = 0  # closes each sequence; words are numbered from 1


def suffix_array(words: np.ndarray) -> np.ndarray:
    """All suffixes in order, by doubling the sorted length of those still tied.

    Each ``CLOSE`` is smaller than any word and than the ones after it, so no two
    suffixes are equal.
    """
    n, closed = len(words), words == CLOSE
    rank = np.where(closed, np.cumsum(closed) - 1, words + closed.sum())
    order = np.argsort(rank, kind="stable")
    by_rank, step = rank[order], 0
    slots = np.arange(n)
    while True:
        first = np.diff(by_rank, prepend=-1) != 0
        rank[order[slots]] = slots[first][np.cumsum(first) - 1]
        last = np.append(first[1:], True)
        slots = slots[~(first & last)]
        if not len(slots):
            return order
        step = max(1, 2 * step)
        tied = order[slots]
        by_rank = rank[tied] * n + rank[tied + step]
        sort = np.argsort(by_rank, kind="stable")
        order[slots], by_rank = tied[sort], by_rank[sort]


class FMIndex:
    """Phrases of a collection of sequences, each closed by ``CLOSE``."""

    def __init__(self, words: np.ndarray, sample: int = 8):
        order = suffix_array(words)
        self.size = len(words)
        before = words[order - 1]
        top = int(words.max(initial=1)) + 1
        self.levels = range(int(top).bit_length() - 1, -1, -1)
        self.zeros: list[np.ndarray] = []
        left = before
        for level in self.levels:
            ones = (left >> level & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~ones)]).astype(np.int32))
            left = np.concatenate([left[~ones], left[ones]])
        # Suffixes that begin with a smaller word, less the start of the word in the last level.
        numbers = np.arange(top + 1)
        smaller = np.cumsum(np.bincount(words, minlength=top + 1)) - np.bincount(words, minlength=top + 1)
        self.base = smaller - self._down(numbers, np.zeros_like(numbers))
        # Positions are kept at every few words from the start of their sequence.
        starts = np.flatnonzero(np.append(True, words[:-1] == CLOSE))
        from_start = order - starts[np.searchsorted(starts, order, side="right") - 1]
        self.kept = from_start % sample == 0
        self.kept_before = np.cumsum(self.kept) - self.kept
        self.positions = order[self.kept]

    def _down(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, zeros in zip(self.levels, self.zeros):
            before = zeros[at]
            at = np.where(words >> level & 1, zeros[-1] + at - before, before)
        return at

    def _step(self, at: np.ndarray) -> np.ndarray:
        """From each suffix to the one that begins a word earlier."""
        words, place = np.zeros_like(at), at
        for level, zeros in zip(self.levels, self.zeros):
            before = zeros[place]
            one = zeros[place + 1] == before
            words |= one.astype(words.dtype) << level
            place = np.where(one, zeros[-1] + place - before, before)
        return self.base[words] + place

    def ranges(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase (one a row), by backward search."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        found = np.arange(len(phrases))
        known = len(self.base) - 1
        for column in phrases.T[::-1]:
            word = column[found]
            found, word = found[word < known], word[word < known]
            a, b = (self.base[word] + self._down(word, side[found]) for side in (low, high))
            found, a, b = found[a < b], a[a < b], b[a < b]
            low[found], high[found] = a, b
        lost = np.ones(len(phrases), dtype=bool)
        lost[found] = False
        high[lost] = low[lost]
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Where each of these suffixes begins."""
        out = np.empty(len(suffixes), dtype=np.int64)
        left, at, steps = np.arange(len(suffixes)), suffixes, 0
        while len(left):
            here = self.kept[at]
            out[left[here]] = self.positions[self.kept_before[at[here]]] + steps
            left, at, steps = left[~here], self._step(at[~here]), steps + 1
        return out
