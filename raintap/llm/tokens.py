"""Token ids of whole texts from a word-level BPE vocabulary.

The vocabulary drops white space and lower-cases, so a text's ids are those of its words
in a row, and a word's ids are those of its letters and of the signs after them. Added
tokens, such as an end mark written out in a text, are pieces of their own. Each
worker process keeps the ids of the pieces it has met and sends only new ones through
the tokenizer.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from raintap.llm.words import SPACE, Texts

VOCABULARY = "word_bpe_49k.json"
END_ID = 2

# Slots for pieces in a worker's memory (12 bytes each); three quarters full, it starts afresh.
SLOTS = 1 << 21

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LETTER = _UPPER | ((_CODES >= 97) & (_CODES <= 122))
_SIGN = (_CODES < 128) & ~_LETTER & ~SPACE


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class Encoder:
    """Encodes columns of texts; every text is closed by ``end_id``."""

    def __init__(self, path: str, end_id: int = END_ID):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(map(re.escape, sorted(added, key=len, reverse=True))) or b"(?!)")
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        self.keys, self.slots = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int32)
        self.displaced: dict[int, int] = {}  # pieces whose slot another one took
        self.pool, self.begin, self.size = np.zeros(1 << 16, np.uint32), np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.used = 0

    def _pieces(self, texts: Texts) -> tuple[np.ndarray, ...]:
        """``(starts, ends, firsts, hashes, words)``: words cut after an ASCII letter that a sign follows.

        Added tokens are cut out whole.

        ``words`` are the numbers of the pieces that begin a word.
        """
        starts, ends, _ = texts.words()
        words = starts
        data = texts.data
        cuts = np.flatnonzero(_LETTER[data[:-1]] & _SIGN[data[1:]]) + 1
        spans = np.array([found.span() for found in self.added.finditer(data)], np.int64).reshape(-1, 2)
        if len(spans):
            within = np.searchsorted(texts.bounds, spans[:, 0], side="right") == np.searchsorted(texts.bounds, spans[:, 1])
            first, last = spans[within].T
            free = np.searchsorted(first, cuts, side="right") == np.searchsorted(last, cuts)
            cuts = np.concatenate((cuts[free], np.setdiff1d(first, starts), np.setdiff1d(last, ends)))
        marks = np.zeros(len(data) + 1, bool)
        marks[starts] = marks[cuts] = True
        starts = np.flatnonzero(marks)
        marks[:] = False
        marks[ends] = marks[cuts] = True
        ends = np.flatnonzero(marks)
        # Capitals of pure ASCII pieces are lower-cased here; others keep theirs until they are composed.
        lower = data.copy()
        capital = np.flatnonzero(_UPPER[data])
        wide = np.r_[0, np.cumsum(data >= 128)]
        piece = np.searchsorted(starts, capital, side="right") - 1
        capital = capital[wide[ends[piece]] == wide[starts[piece]]] if len(capital) else capital
        lower[capital] |= 32
        texts.data = lower
        return (starts, ends, np.searchsorted(starts, texts.bounds), texts.hashes(starts, ends),
                np.searchsorted(starts, words))

    def _learn(self, texts: Texts, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        data = texts.data.tobytes()
        words = [data[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        ids = np.fromiter((i for c in coded for i in c), np.uint32, int(sizes.sum()))
        if self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate((self.pool, np.zeros(len(self.pool) + len(ids), np.uint32)))
        self.pool[self.used:self.used + len(ids)] = ids
        numbers = np.arange(len(self.begin), len(self.begin) + len(sizes))
        self.begin = np.concatenate((self.begin, self.used + np.cumsum(sizes) - sizes))
        self.size = np.concatenate((self.size, sizes))
        self.used += len(ids)
        slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        free = self.slots[slot] == 0
        self.keys[slot[free]], self.slots[slot[free]] = hashes[free], numbers[free]
        out = self.keys[slot] != hashes
        self.displaced.update(zip(hashes[out].tolist(), numbers[out].tolist(), strict=True))

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each known piece, 0 for new ones."""
        slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        found = np.where(self.keys[slot] == hashes, self.slots[slot], 0)
        rest = np.flatnonzero(found == 0)
        found[rest] = [self.displaced.get(h, 0) for h in hashes[rest].tolist()]
        return found

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, bounds)``: text i has ids[bounds[i]:bounds[i+1]], its closing id included. NULL counts as empty."""
        return self.by_word(column)[:2]

    def by_word(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(ids, bounds, words)``: as above, and where each word's ids begin."""
        if len(self.begin) > 3 * SLOTS // 4:
            self._forget()
        texts = Texts(column)
        starts, ends, firsts, hashes, words = self._pieces(texts)
        number = self._find(hashes)
        new = np.flatnonzero(number == 0)
        if len(new):
            _, first = np.unique(hashes[new], return_index=True)
            self._learn(texts, *(x[new[first]] for x in (starts, ends, hashes)))
            number[new] = self._find(hashes[new])
        size = self.size[number]
        after = np.r_[0, np.cumsum(size)]
        ids = self.pool[np.repeat(self.begin[number] - after[:-1], size) + np.arange(after[-1])]
        stops = after[firsts]
        texts_before = np.searchsorted(firsts[1:], words, side="right")
        return (np.insert(ids, stops[1:], self.end_id), stops + np.arange(len(stops)), after[words] + texts_before)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """This worker process's encoder, kept from task to task."""
    return Encoder(path)
