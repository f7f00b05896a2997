"""Compressed index of word passages, searched backwards over a wavelet matrix.

The index keeps the passages' words in the order of what follows them (the
Burrows-Wheeler order, to a fixed depth). Extending a search by the word before it is
two ranks; forgetting its last word is a look-up of the wider range that shares all
words but one. So a window slides through a text from its end to its beginning, one
step a word, and always knows where in the index its words occur.
"""

from __future__ import annotations

import numpy as np

from raintap.llm.wavelet import WaveletMatrix


class PassageIndex:
    """Index of passages given as one array of word hashes and the length of each passage.

    ``owners`` holds one comparable number a passage; ``earliest`` reports the smallest
    owner of the passages that contain a window of ``depth`` words (at least 2).
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray, owners: np.ndarray, depth: int):
        self.depth = depth
        self.lengths = lengths
        # A 0 closes each passage; words are numbered from 1.
        self.begins = np.cumsum(lengths + 1) - lengths - 1
        n = int((lengths + 1).sum())
        text = np.zeros(n, np.int64)
        inside = np.ones(n, bool)
        inside[self.begins + lengths] = False
        text[inside] = np.unique(words, return_inverse=True)[1] + 1
        self.text = text

        def shifted(rank: np.ndarray, by: int) -> np.ndarray:
            return np.r_[rank[by:], np.zeros(min(by, n), np.int64)]

        # Order positions by their next 1, 2, 4, ... words, up to ``depth``.
        rank, known = text, 1
        while known < depth:
            step = min(known, depth - known)
            before, width = rank, known
            rank = np.unique(rank * (n + 1) + shifted(rank, step), return_inverse=True)[1]
            known += step
        order = np.argsort(rank, kind="stable")
        shorter = before * (n + 1) + shifted(before, depth - 1 - width)

        def ranges(keys: np.ndarray) -> np.ndarray:
            return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])

        whole, wide = ranges(rank[order]), ranges(shorter[order])
        widths = np.diff(np.r_[wide, n])
        self.wide_start, self.wide_end = np.repeat(wide, widths), np.repeat(wide + widths, widths)
        owner = np.repeat(owners, lengths + 1)
        self.first_owner = np.repeat(np.minimum.reduceat(owner[order], whole), np.diff(np.r_[whole, n]))
        self.matrix = WaveletMatrix.of(text[order - 1].astype(np.uint32))
        symbols = np.arange(int(text.max()) + 1)
        smaller = np.searchsorted(np.sort(text), symbols)
        self.shift = smaller - self.matrix.follow(symbols, np.zeros_like(symbols))

    def before(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of ``word`` followed by what the range ``low:high`` stands for."""
        both = self.matrix.follow(np.r_[word, word], np.r_[low, high]) + np.tile(self.shift[word], 2)
        return both[:len(word)], both[len(word):]

    def earliest(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(passage, start, owner)`` of each window in the indexed passages: its smallest owner."""
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        live = np.flatnonzero(self.lengths >= self.depth)
        low, high = np.zeros(len(live), np.int64), np.full(len(live), len(self.text))
        matched = 0
        while len(live):
            at = self.lengths[live] - 1 - matched
            go = at >= 0
            live, low, high, at = live[go], low[go], high[go], at[go]
            low, high = self.before(self.text[self.begins[live] + at], low, high)
            matched += 1
            if matched >= self.depth:
                found.append((live, at, self.first_owner[low]))
                low, high = self.wide_start[low], self.wide_end[low]
        if not found:
            return (np.zeros(0, np.int64),) * 3
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))
