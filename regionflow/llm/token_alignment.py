"""Align the tokens of two tokenizers by the bytes that they cover.

Both tokenizers cut a text's bytes into tokens. The tokens of a batch of texts form
two sparse incidence matrices, tokens by bytes. The row products A·Bᵀ give each pair
of tokens that overlap with the number of bytes they share. Where an A token and a B
token end on the same byte, a group of tokens is complete; a second pair of incidence
matrices, tokens by groups, gives the pairs that share a group.

Two tokens that end together are suffixes of one another. So there are at most as many
different id pairs as the two vocabularies have bytes and byte tokens, however large the
corpus is, and the table of pair counts is small enough to send to every task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regionflow.llm.staging import staged
from regionflow.llm.word_tokens import byte_letters

#: How byte-level BPE cuts a text before it merges bytes.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_BLANK = re.compile(r"\s{10000}")
_CUT = re.compile(r"(?<=[^ ▁]) (?=[^\s▁])")
_UNUSUAL = re.compile(r"^ | (?:\s|▁|$)|▁")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


class Csr(NamedTuple):
    """A sparse matrix by rows: where each row's entries begin, then their columns and values."""

    begins: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def incidence(owner: np.ndarray) -> tuple[Csr, Csr]:
    """Owners by entries, and entries by owners, where entry ``k`` belongs to ``owner[k]`` (ascending)."""
    ones, owners = np.ones(len(owner), np.int64), int(owner[-1]) + 1 if len(owner) else 0
    return (Csr(np.searchsorted(owner, np.arange(owners + 1)), np.arange(len(owner)), ones),
            Csr(np.arange(len(owner) + 1), owner, ones))


def row_products(a: Csr, b: Csr, most: int = 4_000_000) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The entries (row, column, value) of a·b, by Gustavson's method, for a few rows at a time.

    Each row of the product is the sum of those rows of ``b`` that the row of ``a``
    names. About ``most`` terms are summed up at once; only a longer single row goes beyond.
    """
    rows = len(a.begins) - 1
    width = (b.begins[1:] - b.begins[:-1])[a.columns]
    terms = np.append(0, np.cumsum(width))[a.begins]
    at = 0
    while at < rows:
        to = max(at + 1, int(np.searchsorted(terms, terms[at] + most, side="right")) - 1)
        entries = slice(a.begins[at], a.begins[to])
        size = width[entries]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        source = np.repeat(b.begins[a.columns[entries]], size) + within
        row = np.repeat(np.repeat(np.arange(at, to), np.diff(a.begins[at:to + 1])), size)
        column, value = b.columns[source], b.values[source] * np.repeat(a.values[entries], size)
        if len(row):
            if np.any((row[1:] == row[:-1]) & (column[1:] < column[:-1])):
                order = np.lexsort((column, row))
                row, column, value = row[order], column[order], value[order]
            fresh = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (column[1:] != column[:-1])))
            yield row[fresh], column[fresh], np.add.reduceat(value, fresh)
        at = to


class BytePairs:
    """A byte-level BPE tokenizer and the bytes of its tokens."""

    def __init__(self, path: str):
        self._full = Tokenizer.from_file(path)
        self._full.encode_special_tokens = True
        letters = {letter: byte for byte, letter in byte_letters().items()}
        special = {t.content for t in self._full.get_added_tokens_decoder().values()}
        vocabulary = self._full.get_vocab(with_added_tokens=True)
        self.pieces = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            if token not in special:
                self.pieces[i] = bytes(letters[x] for x in token)
        ranks = {piece: i for i, piece in enumerate(self.pieces) if piece}
        self._fast = tiktoken.Encoding("byte-pairs", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Ids of the text. The fast encoder can't take thousands of blanks in a row; the full one does."""
        if _LONG_BLANK.search(text):
            return self._full.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


class Pieces:
    """A sentence-piece tokenizer, which puts a space before the text, and the bytes of its tokens."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = []
        for i in range(self._model.get_piece_size()):
            piece = self._model.id_to_piece(i)
            byte = _BYTE_PIECE.fullmatch(piece)
            if re.search("[^▁]▁", piece):
                raise ValueError(f"texts can't be cut at blanks: token {i} of {path} goes on after one")
            self.pieces.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())

    def encode(self, text: str) -> list[int]:
        """Ids of the text."""
        return self._model.encode(text)


_LOADED: dict[tuple, tuple] = {}


def _tokenizers(*paths: str) -> tuple[BytePairs, Pieces, np.ndarray, np.ndarray]:
    if paths not in _LOADED:
        a, b = BytePairs(paths[0]), Pieces(paths[1])
        _LOADED[paths] = a, b, np.array([len(x) for x in a.pieces]), np.array([len(x) for x in b.pieces])
    return _LOADED[paths]


#: Each id, followed by the sign that comes after it in a text of groups.
_SIGNED: list[str] = []


def _group_texts(ids: list[np.ndarray], groups: list[np.ndarray], tokens: np.ndarray) -> list[str]:
    """For each text, the ids of its groups, as in ``5,6|7;8|9,10``; ``tokens`` counts its tokens of both kinds."""
    top = max((int(x.max()) for x in ids if len(x)), default=0)
    _SIGNED.extend(f"{i}{sign}" for i in range(len(_SIGNED) // 3, top + 1) for sign in ",|;")
    ended = [np.append(g[1:] != g[:-1], True)[:len(g)] for g in groups]
    order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
    signed = np.concatenate([3 * ids[0] + ended[0], 3 * ids[1] + 2 * ended[1]])[order]
    parts = list(map(_SIGNED.__getitem__, signed.tolist()))
    ends = np.cumsum(tokens).tolist()
    return ["".join(parts[start:end])[:-1] for start, end in zip([0, *ends], ends)]


class _Aligned(NamedTuple):
    """How the tokens of each of several texts fit together; ``links`` of all texts follow one another."""

    known: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    groups: list[str]
    n_links: np.ndarray
    links: np.ndarray
    n_overlaps: np.ndarray
    n_shared: np.ndarray


def _encoded(texts: list[str], byte_pairs: str, pieces: str) -> tuple[np.ndarray, list, list]:
    """For each text with a space before it: whether both tokenizers keep its bytes, and their ids and numbers of ids.

    Texts that neither begin nor end with white space are encoded many at a time.
    """
    a, b, *piece_sizes = _tokenizers(byte_pairs, pieces)
    known = np.zeros(len(texts), bool)
    ids, counts = ([], []), ([], [])
    alone = np.flatnonzero([x.strip() != x or not x or "▁" in x for x in texts])
    cuts = np.unique(np.concatenate([np.arange(0, len(texts), 2000), alone, alone + 1, [len(texts)]])).astype(int).tolist()
    ahead = list(zip(cuts, cuts[1:]))[::-1]
    while ahead:
        start, end = ahead.pop()
        text = " " + " ".join(texts[start:end])
        both, raw = (a.encode(text), b.encode(text[1:])), text.encode()
        if b"".join(map(a.pieces.__getitem__, both[0])) == raw == b"".join(map(b.pieces.__getitem__, both[1])):
            known[start:end] = True
        elif end - start > 1:
            ahead += [(i, i + 1) for i in reversed(range(start, end))]
            continue
        else:
            both = [], []
        ends = np.cumsum([len(x.encode()) + 1 for x in texts[start:end]])
        for k in (0, 1):
            own = np.array(both[k], np.int64)
            ids[k].append(own)
            counts[k].append(np.diff(np.searchsorted(np.cumsum(piece_sizes[k][own]), ends, side="right"), prepend=0))
    return known, *([np.concatenate([np.zeros(0, np.int64), *x]) for x in y] for y in (ids, counts))


def _align(texts: list[str], byte_pairs: str, pieces: str) -> _Aligned:
    """Align texts, each with a space before it, by products of incidence matrices."""
    n, piece_sizes = len(texts), _tokenizers(byte_pairs, pieces)[2:]
    known, ids, counts = _encoded(texts, byte_pairs, pieces)
    sizes = [piece_sizes[k][ids[k]] for k in (0, 1)]
    ends = [np.cumsum(x) for x in sizes]
    text_of = np.repeat(np.arange(n), counts[0])

    by_byte = [incidence(np.repeat(np.arange(len(x)), x)) for x in sizes]
    overlaps, last = np.zeros(n, np.int64), [[np.zeros(0, np.int64)] for _ in (0, 1)]
    for i, j, _ in row_products(by_byte[0][0], by_byte[1][1]):
        overlaps += np.bincount(text_of[i], minlength=n)
        together = ends[0][i] == ends[1][j]
        last[0].append(i[together])
        last[1].append(j[together])
    last = [np.concatenate(x) for x in last]

    groups = [np.searchsorted(last[k], np.arange(len(ids[k]))) for k in (0, 1)]
    by_group = [incidence(x) for x in groups]
    shared = np.zeros(n, np.int64)
    for i, _, _ in row_products(by_group[0][1], by_group[1][0]):
        shared += np.bincount(text_of[i], minlength=n)
    return _Aligned(known, *counts, _group_texts(ids, groups, counts[0] + counts[1]), np.bincount(text_of[last[0]], minlength=n),
                    (ids[0][last[0]] << 32) | ids[1][last[1]], overlaps, shared)


def units(text: str) -> list[str]:
    """Cut a text at the blanks where both kinds of tokenizer always begin a new token.

    These are single blanks before a sign that isn't white space. A text that holds
    the sign for blanks inside pieces is cut around it.
    """
    return _CUT.split(text) if _UNUSUAL.search(text) else text.split(" ")


def aligned(docs: DataFrame, byte_pairs: str, pieces: str, batch_chars: int = 2_000_000) -> DataFrame:
    """Tokenise each text twice and tell how the tokens fit together.

    In place of ``text`` the result has ``n_a`` and ``n_b`` (tokens of a space and the
    text), ``groups`` (the ids of both tokenizers between common token ends, as in
    ``5,6|7;8|9,10``), ``links`` (the tokens that end together; a pair is written as its
    first id times 2^32 plus its second), ``n_overlaps`` (pairs that share a byte) and
    ``n_shared`` (pairs that share a group). Other columns stay, but those of these
    names are replaced.

    ``byte_pairs`` and ``pieces`` are the files of a byte-level BPE and of a
    sentence-piece model, at the same path on every machine. Strings that look like
    special tokens are plain text. Texts that are null or empty, or that a tokenizer
    changes (such as by its normalisation), have no tokens. About ``batch_chars`` are
    worked on at once; only a single longer text goes beyond. Of the words between
    blanks, each different one is aligned once for them.
    """
    added = {"n_a": "long", "n_b": "long", "groups": "string", "links": "array<long>", "n_overlaps": "long", "n_shared": "long"}
    docs = docs.drop(*added)

    def align(texts: list) -> list[pa.Array]:
        number: dict[str, int] = {}
        codes = [[number.setdefault(x, len(number)) for x in units(text)] if text else [] for text in texts]
        found = _align(list(number), byte_pairs, pieces)
        codes = [own if found.known[own].all() else [] for own in codes]
        flat = np.fromiter(chain.from_iterable(codes), np.int64)
        ends = np.cumsum([len(x) for x in codes])

        def total(values: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(values[flat]))[np.append(0, ends)])

        groups = [";".join(map(found.groups.__getitem__, own)) for own in codes]
        width = found.n_links[flat]
        source = np.repeat((np.cumsum(found.n_links) - found.n_links)[flat] - np.cumsum(width) + width, width) + np.arange(width.sum())
        offsets = np.append(0, np.cumsum(total(found.n_links))).astype(np.int32)
        links = pa.ListArray.from_arrays(offsets, pa.array(found.links[source]))
        return [pa.array(total(found.n_a)), pa.array(total(found.n_b)), pa.array(groups, pa.string()), links,
                pa.array(total(found.n_overlaps)), pa.array(total(found.n_shared))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            rest = batch.select([name for name in batch.schema.names if name != "text"])
            slices = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)) // batch_chars
            cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(texts)]
            for start, end in zip(cuts, cuts[1:]):
                columns = [*rest.slice(start, end - start).columns, *align(texts[start:end].to_pylist())]
                yield pa.RecordBatch.from_arrays(columns, [*rest.schema.names, *added])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return docs.mapInArrow(run, ", ".join([*kept, *(f"{n} {t}" for n, t in added.items())]))


def with_link_support(aligned_docs: DataFrame) -> DataFrame:
    """Replace ``links`` by how common they are in the whole corpus: ``n_best`` and ``count_sum``.

    An id pair's count is the number of links that hold it. ``n_best`` are the links
    whose count is the highest of their second id, ``count_sum`` adds up the counts of
    all. A text without links has zeros. Repeated rows stay rows of their own. The
    table of pair counts is broadcast; the vocabularies bound its size.
    """
    held = staged(aligned_docs.drop("n_best", "count_sum", "link_row").withColumn("link_row", F.monotonically_increasing_id()), "aligned-tokens")
    links = held.select("link_row", F.explode("links").alias("link"))
    counts = staged(links.groupBy("link").agg(F.count("*").alias("count")).withColumn("b", F.expr("link & 4294967295")), "link-counts")
    best = counts.groupBy("b").agg(F.max("count").alias("highest"))
    known = counts.join(best, "b").select("link", "count", (F.col("count") == F.col("highest")).alias("best"))
    support = (links.join(F.broadcast(known), "link").groupBy("link_row")
               .agg(F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum")))
    return held.drop("links").join(support, "link_row", "left").drop("link_row").na.fill(0, ["n_best", "count_sum"])
