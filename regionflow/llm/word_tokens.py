"""Fast token ids for tokenizers that never join text across white space."""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

#: White space that both Python and the tokenizers agree on; splitting at fewer places is always safe.
_SPACE = re.compile(r"[ \t\n\r]+")
_UNUSUAL_SPACE = re.compile("[\x1c-\x1f]")
#: Letters below U+0300 are never changed or joined by Unicode normalisation.
_PLAIN = re.compile("[a-zß-öø-ÿ]+")
_WORD_AND_STOP = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]+)")


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level tokenizers write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Rows(dict):
    """Row number of each known word; an unknown word gets its row when first asked for."""

    def __init__(self, add):
        super().__init__()
        self._add = add

    def __missing__(self, word: str) -> int:
        return self._add(word)


class WordTokenizer:
    """Token ids of whole texts, with every distinct word encoded once per worker.

    Works for tokenizers that lower-case, drop white space and encode each run
    of letters on its own; other words go through the full tokenizer. The memory
    is bounded: after ``max_words`` distinct words the cache starts afresh.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        self._full = Tokenizer.from_file(path)
        self._model = self._full.model
        self._letters = byte_letters()
        self._max_words = max_words
        self._reset()

    def _reset(self) -> None:
        self._rows = _Rows(self._add)
        self._starts = np.zeros(1 << 16, np.int64)
        self._sizes = np.zeros(1 << 16, np.int64)
        self._ids = np.zeros(1 << 18, np.uint32)
        self._used = 0

    def _word_ids(self, word: str) -> list[int]:
        lower = word.lower()
        if _PLAIN.fullmatch(lower):
            return [t.id for t in self._model.tokenize(lower.encode().decode("latin-1").translate(self._letters))]
        if m := _WORD_AND_STOP.fullmatch(word):
            return [*self._known(m[1]), *self._known(m[2])]
        return self._full.encode(word, add_special_tokens=False).ids

    def _known(self, word: str) -> list[int]:
        row = self._rows[word]
        return self._ids[self._starts[row]:self._starts[row] + self._sizes[row]].tolist()

    def _add(self, word: str) -> int:
        ids = self._word_ids(word)
        row = len(self._rows)
        if row == len(self._starts):
            self._starts, self._sizes = (np.concatenate([a, np.zeros_like(a)]) for a in (self._starts, self._sizes))
        while self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._used:self._used + len(ids)] = ids
        self._starts[row], self._sizes[row] = self._used, len(ids)
        self._used += len(ids)
        self._rows[word] = row
        return row

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text as unsigned 32-bit integers."""
        if len(self._rows) > self._max_words:
            self._reset()
        words = _SPACE.split(text) if _UNUSUAL_SPACE.search(text) else text.split()
        rows = np.fromiter(map(self._rows.__getitem__, words), np.int64, len(words))
        sizes = self._sizes[rows]
        total = int(sizes.sum())
        first = np.repeat(self._starts[rows] - np.cumsum(sizes) + sizes, sizes)
        return self._ids[first + np.arange(total)]
