"""Passages that occur more than once in a corpus, found by fixed-block anchors.

Every text is cut into non-overlapping reference blocks of half a window. A window
that is repeated anywhere holds one whole block of its text, so that block must be
met again by the rolling window of some text. Only there are hits extended, word
by word to both sides, to whole windows that occur elsewhere; those that touch
join up to maximal repeats.

Texts are dealt into parts of a few megabytes, and word runs into buckets by their
hash. A part sends each run to its bucket twice at most, however often it has it,
and gets back which of its runs are found again. So a passage in a third of all
texts costs a bucket two entries for each part, copies are never paired, and no
run is dropped or capped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.llm.staging import staged

_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
_SIGN = np.random.default_rng(5).integers(0, 2**63, 256, np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(29))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Words:
    """The words of several texts: where each begins and ends in their joined bytes, and whose it is."""

    def __init__(self, texts: pa.ChunkedArray):
        column = pa.chunked_array([c.cast(pa.large_string()) for c in texts.chunks], pa.large_string()).fill_null("")
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
        column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = column.buffers()[2]
        self.bytes = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.zeros(0, np.uint8)
        self.text_ends = ends[1:] - ends[0]
        word = ~_BLANK[self.bytes]
        fresh = np.ones(len(word) + 1, bool)
        fresh[1:] = ~np.append(word, False)[:-1]
        fresh[np.append(0, self.text_ends)] = True
        self.starts = np.flatnonzero(word & fresh[:-1])
        self.ends = np.flatnonzero(word & (fresh[1:] | ~np.append(word[1:], False))) + 1
        self.text = np.searchsorted(self.text_ends, self.starts, side="right")
        self.count = np.bincount(self.text, minlength=len(self.text_ends))
        self.first = np.cumsum(self.count) - self.count

    def hashes(self, slice_bytes: int = 1 << 20) -> np.ndarray:
        """A 64-bit hash of each word, taken over slices of the bytes."""
        found = [np.zeros(0, np.uint64)]
        at = 0
        while at < len(self.starts):
            to = max(at + 1, int(np.searchsorted(self.ends, self.starts[at] + slice_bytes, side="right")))
            start, end = self.starts[at:to], self.ends[at:to]
            length = end - start
            within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            signs = _SIGN[self.bytes[np.repeat(start, length) + within]] * _powers(_FACTOR, int(length.max()))[within]
            found.append(_mixed(np.add.reduceat(signs, np.cumsum(length) - length) + length.astype(np.uint64)))
            at = to
        return np.concatenate(found)

    def runs(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``width`` words that lies within one text."""
        n = len(hashes)
        if n < width:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.append(np.uint64(0), np.cumsum(hashes * _powers(_FACTOR, n), dtype=np.uint64))
        run = _mixed((total[width:] - total[:n - width + 1]) * _powers(_INVERSE, n - width + 1))
        first = np.flatnonzero(self.text[width - 1:] == self.text[:n - width + 1])
        return first, run[first]


def _dealt(runs: np.ndarray, buckets: int, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each run, and the bits by which it is known there."""
    low = runs & np.uint64(0xFFFFFFFF)
    return (low % np.uint64(buckets)).astype(np.int64), (runs >> np.uint64(32)).astype(kind) if kind is np.uint32 else runs


def _is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is among the sorted ``known`` ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


_SENT = "part long, bucket long, found binary, asked binary"


def _letters(part: int, runs: np.ndarray, asked: np.ndarray, buckets: int, kind: type) -> pa.Table:
    """One row for each bucket: the part's runs, two of a kind at most, and those it asks about."""
    bucket, known = _dealt(runs, buckets, kind)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = []
    for b in range(buckets):
        at = order[cuts[b]:cuts[b + 1]]
        if len(at):
            own = np.sort(known[at])
            third = np.zeros(len(own), bool)
            third[2:] = own[2:] == own[:-2]
            rows.append((part, b, own[~third].tobytes(), np.unique(known[at][asked[at]]).tobytes()))
    columns = list(zip(*rows)) or [[]] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                    ["part", "bucket", "found", "asked"])


def _found_again(sent: DataFrame, kind: type) -> DataFrame:
    """For each part and bucket, the runs asked about that occur twice or more in all parts together."""

    def answer(rows: pa.Table) -> pa.Table:
        runs = np.sort(np.concatenate([np.frombuffer(x, kind) for x in rows["found"].to_pylist()]))
        again = runs[1:][runs[1:] == runs[:-1]]
        replies = []
        for asked in rows["asked"].to_pylist():
            asked = np.frombuffer(asked, kind)
            replies.append(asked[_is_in(asked, again)].tobytes())
        out = pa.table([rows["part"], rows["bucket"], pa.array(replies, pa.binary())], ["part", "bucket", "again"])
        return out.filter(pa.array([len(x) > 0 for x in replies], pa.bool_()))

    return sent.groupBy("bucket").applyInArrow(answer, "part long, bucket long, again binary")


def _known_again(runs: np.ndarray, replies: pa.Table, buckets: int, kind: type) -> np.ndarray:
    """Which runs of a part the replies name."""
    bucket, known = _dealt(runs, buckets, kind)
    out = np.zeros(len(runs), bool)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b, again in zip(replies["bucket"].to_pylist(), replies["again"].to_pylist()):
        at = order[cuts[b]:cuts[b + 1]]
        out[at] = _is_in(known[at], np.frombuffer(again, kind))
    return out


def without_repeats(docs: DataFrame, window: int = 35, part_bytes: int = 4_000_000, bucket_bytes: int = 24_000_000) -> DataFrame:
    """Remove passages that repeat: doc_id, n_words, n_removed, spans and kept_text of each document.

    A word goes if it lies in a run of ``window`` words that also starts anywhere
    else, in the same document or another. Words are separated by ASCII white space
    and compared unchanged. ``spans`` lists the maximal removed stretches by their
    first word (from 0) and the word after them; ``kept_text`` holds the other words,
    joined by one space. All runs are judged on the texts as given, so no copy of a
    repeated passage stays.

    A null or empty text has no words and an empty ``kept_text``. Repeated rows and
    ids are documents of their own, so copies of a row remove each other. Further
    columns are not read. An empty table gives an empty result.

    A task holds a part of about ``part_bytes`` of text or the runs of about
    ``bucket_bytes``; only a single longer text goes beyond. Texts are read three
    times, so write ``docs`` to a table first if it is costly or may change.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, buckets = size // part_bytes + 1, size // bucket_bytes + 1
    half = (window + 1) // 2
    block = max(half, 1)
    key = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("part")).groupBy("part")

    def send_blocks(rows: pa.Table) -> pa.Table:
        words = Words(rows["text"])
        first, runs = words.runs(words.hashes(), block)
        anchors = (first - words.first[words.text[first]]) % block == 0
        return _letters(rows["part"][0].as_py(), runs, anchors, buckets, np.uint32)

    def extend(rows: pa.Table, replies: pa.Table) -> pa.Table:
        words = Words(rows["text"]) if len(rows) else None
        if not len(replies) or words is None:
            return _letters(0, np.zeros(0, np.uint64), np.zeros(0, bool), buckets, np.uint64)
        hashes = words.hashes()
        first, runs = words.runs(hashes, block)
        anchors = (first - words.first[words.text[first]]) % block == 0
        hit = np.zeros(len(hashes), bool)
        hit[first[anchors][_known_again(runs[anchors], replies, buckets, np.uint32)]] = True
        hits = np.append(0, np.cumsum(hit))
        first, runs = words.runs(hashes, window)
        near = hits[first + window - block + 1] > hits[first]
        return _letters(replies["part"][0].as_py(), runs[near], np.ones(near.sum(), bool), buckets, np.uint64)

    def cut(rows: pa.Table, replies: pa.Table) -> pa.Table:
        words = Words(rows["text"])
        gone = np.zeros(len(words.starts) + 1, np.int64)
        if len(replies):
            first, runs = words.runs(words.hashes(), window)
            again = first[_known_again(runs, replies, buckets, np.uint64)]
            np.add.at(gone, again, 1)
            np.add.at(gone, again + window, -1)
        return _kept(rows["doc_id"], words, np.cumsum(gone)[:-1] > 0)

    blocks = staged(_found_again(texts.applyInArrow(send_blocks, _SENT), np.uint32), "repeated-blocks")
    windows = _found_again(texts.cogroup(blocks.groupBy("part")).applyInArrow(extend, _SENT), np.uint64)
    windows = staged(windows, "repeated-windows")
    schema = f"doc_id {key}, n_words long, n_removed long, spans array<struct<first:long,end:long>>, kept_text string"
    return texts.cogroup(windows.groupBy("part")).applyInArrow(cut, schema)


def _kept(ids: pa.ChunkedArray, words: Words, gone: np.ndarray) -> pa.Table:
    """The result rows: counts, removed stretches, and the kept words joined by one space."""
    n = len(words.count)
    edge = np.ones(len(gone) + 1, bool)
    edge[1:-1] = (gone[1:] != gone[:-1]) | (words.text[1:] != words.text[:-1])
    begins = np.flatnonzero(edge[:-1] & gone)
    ends = np.flatnonzero(edge[1:] & gone) + 1
    owner = words.text[begins]
    spans = pa.StructArray.from_arrays([pa.array(begins - words.first[owner]), pa.array(ends - words.first[owner])], ["first", "end"])
    offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=n))).astype(np.int32)

    kept = np.flatnonzero(~gone)
    last = np.append(words.text[kept][1:] != words.text[kept][:-1], True)[:len(kept)]
    steps = np.zeros(len(words.bytes) + 2, np.int8)
    steps[words.starts[kept]] += 1
    steps[words.ends[kept] + ~last] -= 1
    taken = np.cumsum(steps[:-2], dtype=np.int8) > 0
    signs = np.where(_BLANK[words.bytes], np.uint8(32), words.bytes)[taken]
    text_ends = np.append(0, np.append(0, np.cumsum(taken))[words.text_ends]).astype(np.int64)
    texts = pa.LargeStringArray.from_buffers(n, pa.py_buffer(text_ends), pa.py_buffer(signs))
    removed = np.bincount(words.text[gone], minlength=n)
    columns = [ids.combine_chunks(), pa.array(words.count), pa.array(removed), pa.ListArray.from_arrays(offsets, spans), texts.cast(pa.string())]
    return pa.table(columns, ["doc_id", "n_words", "n_removed", "spans", "kept_text"])
