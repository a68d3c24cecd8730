"""Toxicity of texts by a string-kernel support vector machine.

Two words are alike when they share letters in the same order, with gaps
allowed: every run of three letters within six places counts, less the wider it
is spread. So ``id.iot`` and ``idxiot`` stay close to the word they hide.
Nyström landmarks, words that mark toxic texts and some common ones, turn the
kernel into a short vector, and a linear machine is trained on it. Labels belong
to whole texts, so in each round the text's most toxic word so far stands for it.

As the machine is linear in the landmarks, it folds into one weight per letter
triple, and a word is scored by looking its triples up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WIDTH, _TABLE, _REACH, _DECAY = 14, 1 << 16, 5, 0.7
_TRIPLES = np.array([t for t in combinations(range(_WIDTH), 3) if t[2] - t[0] <= _REACH])
_SPREAD = _DECAY ** (_TRIPLES[:, 2] - _TRIPLES[:, 0] - 2.0)
_NOISE = re.compile(r"[\W_]+")
# Letters with signs between them. Every start that fits is a match, so no part of a text is read twice.
_SPELLED = re.compile(r"(?<!\S)(?:\w[ .*-]++){3,}+(?:\w(?!\S))?")
_NO_SEPARATORS = str.maketrans("", "", " .*-")
_UP_TO_BLANK = re.compile(r".*\w(?=\s|$)", re.S)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each hashed letter triple, and the curve from a text's highest word score to a probability."""

    weights: np.ndarray
    slope: float
    offset: float


def _joined(spelled: re.Match) -> str:
    """The letters of a spelled-out word of four letters or more, up to the last one before a blank."""
    run = spelled[0]
    word = _UP_TO_BLANK.match(run)
    if word is None or len(word[0].translate(_NO_SEPARATORS)) < 4:
        return run
    return _NOISE.sub("", word[0]) + run[word.end():]


def text_words(text: str | None) -> list[str]:
    """Lower-case words without signs; letters spelled one by one are joined; long words come in overlapping parts."""
    text = _SPELLED.sub(_joined, (text or "").lower())
    words = []
    for word in text.split():
        word = word if word.isalnum() else _NOISE.sub("", word)
        if len(word) <= _WIDTH - 2:
            words.append(f"^{word}$")
        else:
            word = f"^{word}$"
            words += [word[i:i + _WIDTH] for i in range(0, len(word) - _WIDTH // 2, _WIDTH // 2)]
    return words


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of each word's letter triples and their weights, scaled to length one."""
    codes = np.array(words, dtype=f"U{_WIDTH}").view(np.uint32).reshape(len(words), _WIDTH).astype(np.uint64)
    a, b, c = (codes[:, _TRIPLES[:, i]] for i in range(3))
    key = ((a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xC2B2AE3D27D4EB4F) + c) * np.uint64(0x9E3779B97F4A7C15)
    weight = np.where(c > 0, _SPREAD, 0.0)
    return (key >> np.uint64(48)).astype(np.int32), weight / np.maximum(np.sqrt((weight**2).sum(axis=1)), 1e-9)[:, None]


def fit(docs: DataFrame, marks: DataFrame, texts: int = 3000, landmarks: int = 160, rounds: int = 4) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``marks`` (doc_id, toxic) labels.

    At most ``texts`` documents of each label are used, picked by a hash of their
    ids before any text is read, and of each text up to 20,000 characters.
    """
    picked = [marks.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(texts) for label in (1, 0)]
    sample = (docs.select("doc_id", F.substring("text", 1, 20_000).alias("text")).where("text is not null")
              .join(F.broadcast(picked[0].union(picked[1])), "doc_id"))
    bags, labels = [], []
    for row in sorted(sample.collect(), key=lambda r: (r["doc_id"], r["toxic"])):
        if words := sorted(set(text_words(row["text"]))):
            bags.append(words)
            labels.append(row["toxic"])
    truth = np.array(labels)
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(_TABLE, np.float32), 0.0, 4.0 if 1 in labels else -4.0)
    vocabulary, row = np.unique(np.array([w for b in bags for w in b], dtype=object), return_inverse=True)
    ends = np.cumsum([len(b) for b in bags])
    starts = ends - [len(b) for b in bags]
    toxic = np.bincount(row, np.repeat(truth, ends - starts), len(vocabulary))
    seen = np.bincount(row, minlength=len(vocabulary))
    lean = toxic / truth.sum() - (seen - toxic) / (len(truth) - truth.sum())
    score = lean / np.sqrt(seen / len(truth) + 1e-3)
    chosen = np.unique(np.concatenate([np.argsort(-score)[:landmarks * 3 // 4], np.argsort(-seen)[:landmarks // 4]]))
    at, weight = triples(list(vocabulary[chosen]))
    table = np.zeros((len(chosen), _TABLE))
    np.add.at(table, (np.arange(len(chosen))[:, None], at), weight)
    values, vectors = np.linalg.eigh(table @ table.T)
    good = values > 1e-4 * values.max()
    basis = (vectors[:, good] / np.sqrt(values[good])).T @ table

    def scores(of: np.ndarray) -> np.ndarray:
        return np.concatenate([(of[x] * y).sum(axis=1) for x, y in
                               (triples(list(vocabulary[i:i + 20_000])) for i in range(0, len(vocabulary), 20_000))])

    sign = np.where(truth == 1, 1.0, -1.0)
    for _ in range(rounds):
        best = [s + int(np.argmax(score[row[s:e]])) for s, e in zip(starts, ends)]
        at, weight = triples(list(vocabulary[row[best]]))
        points = np.stack([(basis[j][at] * weight).sum(axis=1) for j in range(len(basis))], axis=1)
        plane, bias = np.zeros(points.shape[1]), 0.0
        share = np.where(truth == 1, 0.5 / truth.sum(), 0.5 / (len(truth) - truth.sum()))
        for step in range(1, 1500):
            wrong = sign * (points @ plane + bias) < 1
            pull = (sign * share * wrong)
            rate = 4 / np.sqrt(step)
            plane += rate * (pull @ points - 1e-3 * plane)
            bias += rate * pull.sum()
        score = scores(plane @ basis)
    top = np.array([score[row[s:e]].max() for s, e in zip(starts, ends)])
    slope, offset = 1.0, bias
    for _ in range(3000):
        miss = truth - 1 / (1 + np.exp(-np.clip(slope * top + offset, -30, 30)))
        slope += 2 * (miss * top).mean()
        offset += 2 * miss.mean()
    return ToxicityModel((plane @ basis).astype(np.float32), float(slope), float(offset))


class _WordScores(dict):
    """Score of each word seen by this worker; new ones are scored together."""

    def add(self, words: list[str], weights: np.ndarray) -> None:
        if len(self) > 1_000_000:
            self.clear()
        new = list({w for w in words if w not in self})
        for i in range(0, len(new), 5000):
            at, weight = triples(new[i:i + 5000])
            self.update(zip(new[i:i + 5000], (weights[at] * weight).sum(axis=1).tolist()))


def toxicity_of(model: ToxicityModel, text: Column) -> Column:
    """Probability from 0 to 1 that a text is toxic; a text without words gets the lowest."""

    @F.pandas_udf("double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _WordScores()
        for batch in batches:
            top = np.zeros(len(batch))
            for i, text in enumerate(batch):
                words = text_words(text)
                try:
                    top[i] = max(map(known.__getitem__, words), default=-9.0)
                except KeyError:
                    known.add(words, model.weights)
                    top[i] = max((known[w] for w in words if w in known), default=-9.0)
            yield pd.Series(1 / (1 + np.exp(-np.clip(model.slope * top + model.offset, -30, 30))))

    return predict(text)
