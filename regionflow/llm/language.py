"""Language of every word and text by a linear-chain conditional random field.

Words are described by affixes, character n-grams and the word itself, hashed
into one weight table; transitions between languages are learned with them.
Forward-backward gives each word's language probabilities in its context, so a
text that switches languages is labelled word by word. The text's language is
the one with the largest share of its words.

The model is fitted on a bounded sample of labelled lines, mixed into sequences
that switch language. Predictions see nothing but the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionflow.llm.worker_cache import kept

_LETTERS = re.compile(r"[^\W\d_]+")
_WIDTH, _TABLE, _STRETCH = 16, 1 << 16, 64
#: Words whose scores a worker keeps, and how many words of text it labels at once. Small arrays keep its memory small.
_WORDS_KEPT, _WORDS_AT_ONCE = 200_000, 50_000
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages, hashed feature weights and transition scores."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(words: list[str]) -> np.ndarray:
    """Table rows of each word's features; row 0 stands for no feature.

    Words longer than 16 letters are described by their first and last eight.
    """
    short = [w if len(w) <= _WIDTH else w[:_WIDTH // 2] + w[-(_WIDTH // 2):] for w in words]
    codes = np.array(short, dtype=f"U{_WIDTH}").view(np.uint32).reshape(len(words), _WIDTH).astype(np.uint64)
    sizes = (codes > 0).sum(axis=1)
    at = np.arange(len(words))

    def rows(kind: int, *letters: np.ndarray) -> np.ndarray:
        key = np.full(letters[0].shape, kind + 1, np.uint64)
        for x in letters:
            key = (key ^ x) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        return np.where(letters[-1] > 0, 1 + key % np.uint64(_TABLE - 1), 0).astype(np.int32)

    last = [codes[at, np.maximum(sizes - i, 0)] * (sizes >= i) for i in (1, 2, 3)]
    found = [rows(n, *(codes[:, i] for i in range(n))) for n in (1, 2, 3)]
    found += [rows(10 + n, *last[:n]) for n in (1, 2, 3)]
    found.append(rows(20, codes.sum(axis=1), (codes * (np.arange(_WIDTH, dtype=np.uint64) + 1) ** 3).sum(axis=1)))
    grams = [rows(30 + n, *(codes[:, i:_WIDTH - n + 1 + i] for i in range(n))) for n in (2, 3)]
    return np.column_stack([*found, *grams])


def forward_backward(scores: np.ndarray, transitions: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities (sequence, place, label) and summed transition probabilities; ``there`` marks real words."""
    n, length, k = scores.shape
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    state = np.ones((n, k)) / k
    for t in range(length):
        state = emit[:, t] * (state @ move if t else 1)
        state /= state.sum(axis=1, keepdims=True)
        ahead[:, t] = state
    pairs = np.zeros((k, k))
    for t in range(length - 2, -1, -1):
        follow = emit[:, t + 1] * behind[:, t + 1]
        back = follow @ move.T
        both = ahead[:, t, :, None] * move * follow[:, None, :]
        both *= (there[:, t + 1] / both.sum(axis=(1, 2)))[:, None, None]
        pairs += both.sum(axis=0)
        behind[:, t] = np.where(there[:, t + 1, None], back / back.sum(axis=1, keepdims=True), 1)
    label = ahead * behind
    return label / label.sum(axis=2, keepdims=True), pairs


def fit(docs: DataFrame, sample_lines: int = 8000, rounds: int = 30, seed: int = 3) -> LanguageModel:
    """Fit on at most ``sample_lines`` lines of documents with a ``lang``; lines over 2000 characters come in parts.

    Documents and then lines are picked by a hash, so the same table gives the
    same model, and no more than a few times the sample is ever gathered.
    """
    rows = docs.count()
    picked = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, sample_lines / max(rows, 1)))
    lines = (docs.where("lang is not null and text is not null").where(picked)
             .select("lang", F.explode(F.regexp_extract_all("text", F.lit("[^\n]{20,2000}"), F.lit(0))).alias("line"))
             .orderBy(F.xxhash64("line"), "lang").limit(sample_lines).toPandas())
    languages = sorted(lines["lang"].unique())
    rng, stream, labels = np.random.default_rng(seed), [], []
    for i in rng.permutation(len(lines)):
        part = _LETTERS.findall(lines["line"][i].lower())[:int(rng.integers(8, 40))]
        stream += part
        labels += [languages.index(lines["lang"][i])] * len(part)
    k, n = len(languages), len(stream) // _STRETCH
    weights, transitions = np.zeros((_TABLE, max(k, 1))), np.zeros((max(k, 1), max(k, 1)))
    if k < 2 or not n:
        return LanguageModel(languages, weights.astype(np.float32), transitions)
    words, row = np.unique(np.array(stream[:n * _STRETCH], dtype=object), return_inverse=True)
    features = word_features(list(words))
    truth = np.array(labels[:n * _STRETCH]).reshape(n, _STRETCH)
    wanted = np.zeros((k, k))
    np.add.at(wanted, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
    square_w, square_t, there = np.full_like(weights, 1e-6), np.full((k, k), 1e-6), np.ones((n, _STRETCH), bool)
    for _ in range(rounds):
        scores = weights[features].sum(axis=1)[row].reshape(n, _STRETCH, k)
        found, pairs = forward_backward(scores, transitions, there)
        found[np.arange(n)[:, None], np.arange(_STRETCH), truth] -= 1
        slope = np.empty_like(weights)
        for j in range(k):
            by_word = np.bincount(row, found[:, :, j].ravel(), len(words))
            slope[:, j] = np.bincount(features.ravel(), np.repeat(by_word, features.shape[1]), _TABLE)
        slope = slope / n + 1e-5 * weights
        slope[0] = 0
        turn = (pairs - wanted) / n
        square_w += slope**2
        square_t += turn**2
        weights -= 0.3 * slope / np.sqrt(square_w)
        transitions -= 0.3 * turn / np.sqrt(square_t)
    return LanguageModel(languages, weights.astype(np.float32), transitions)


class _WordScores(dict):
    """Row of each word's scores; rows of words not seen before are computed together."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.fresh = model, []
        self.table = np.zeros((0, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        self.fresh.append(word)
        row = self[word] = len(self)
        return row

    def scores(self, rows: np.ndarray) -> np.ndarray:
        new = [np.concatenate([self.model.weights[word_features(self.fresh[i:i + 5000])].sum(axis=1)])
               for i in range(0, len(self.fresh), 5000)]
        self.table, self.fresh = np.concatenate([self.table, *new]), []
        found = self.table[rows]
        if len(self) > _WORDS_KEPT:
            self.clear()
            self.table = self.table[:0]
        return found


def word_probabilities(text: str, known: _WordScores) -> tuple[list[str], np.ndarray]:
    """The words of one text and the probability of each language for each word.

    Long texts are labelled in stretches of 64 words.
    """
    words = [w for w in _LETTERS.findall(text.lower()) if w.isalpha() or any(c.isalpha() for c in w)]
    rows = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    return words, _label([rows], known)[0]


def _label(texts: list[np.ndarray], known: _WordScores) -> list[np.ndarray]:
    sizes = np.array([len(x) for x in texts])
    scores = known.scores(np.concatenate(texts))
    padded = -(-sizes // _STRETCH) * _STRETCH
    place = np.arange(sizes.sum()) + np.repeat(np.cumsum(padded) - padded - np.cumsum(sizes) + sizes, sizes)
    k = scores.shape[1]
    grid, there = np.zeros((padded.sum(), k)), np.zeros(padded.sum(), bool)
    grid[place], there[place] = scores, True
    found = np.zeros_like(grid)
    grid, there = grid.reshape(-1, _STRETCH, k), there.reshape(-1, _STRETCH)
    for i in range(0, len(grid), 1000):
        label, _ = forward_backward(grid[i:i + 1000], known.model.transitions, there[i:i + 1000])
        found[i * _STRETCH:i * _STRETCH + label.shape[0] * _STRETCH] = label.reshape(-1, k)
    return np.split(found[place], np.cumsum(sizes)[:-1])


def language_of(model: LanguageModel, text: Column) -> Column:
    """Struct (lang, score) of a text: its main language and that language's share of the words.

    A text that is null or has no letter gets ``und`` and 0, as every text does
    if the model has seen no labelled line.
    """
    name = f"{id(model)}-{np.random.default_rng().integers(1 << 62)}"

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = kept(name, lambda: _WordScores(model))
        for batch in batches:
            lang, score = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            at, texts, held = [], [], 0
            for i, text in enumerate(batch):
                words = _LETTERS.findall(text.lower()) if text and model.languages else []
                words = [w for w in words if w.isalpha() or any(c.isalpha() for c in w)]
                if words:
                    at.append(i)
                    texts.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
                    held += len(words)
                if texts and (held > _WORDS_AT_ONCE or i == len(batch) - 1):
                    for j, found in zip(at, _label(texts, known)):
                        share = found.mean(axis=0)
                        lang[j], score[j] = model.languages[int(share.argmax())], min(1.0, float(share.max()))
                    at, texts, held = [], [], 0
            yield pd.DataFrame({"lang": lang, "score": score})

    return predict.asNondeterministic()(text)


def predicted_languages(docs: DataFrame, training: Column, sample_lines: int = 8000) -> DataFrame:
    """Learn from the rows where ``training`` holds and add ``language`` (lang, score) to all rows."""
    return docs.withColumn("language", language_of(fit(docs.where(training), sample_lines), F.col("text")))
