"""Pack tokenised documents into sequences of a fixed length.

The plan follows linear grouping: pieces over an eighth of a sequence are
sorted, cut into groups of equal cardinality and rounded up to their group's
longest piece, so that few sizes remain. A linear programme over sequence
configurations of those sizes says how often to use each configuration. Real
pieces then take the places of the rounded ones, and everything left, the small
pieces above all, goes best-fit into the room that remains.

Planning needs only how many pieces have each length, at most ``capacity``
numbers, so it runs on those counts. Spark tokenises, numbers the pieces within
their length and looks each one's place up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionflow.llm.staging import staged
from regionflow.llm.word_tokens import WordTokenizer
from regionflow.llm.worker_cache import kept

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                 with_ids: bool = False) -> DataFrame:
    """Token ids of each document plus ``end_id``, cut every ``capacity`` tokens.

    A null text counts as empty and yields one piece that holds only ``end_id``.
    ``with_ids`` adds the ids themselves. ``task`` and ``nth`` number the pieces
    of one length within the task that made them; stage the result before using them.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, task = _tokenizer(tokenizer_path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(tokenizer.encode(text or ""), np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    row = (doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), task, int(seen[len(part)]))
                    rows.append((*row, part.astype(np.int64).tolist()) if with_ids else row)
                    seen[len(part)] += 1
            yield pd.DataFrame(rows, columns=names)

    schema = f"{PIECES}, task int, nth long" + ", ids array<long>" * with_ids
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"] + ["ids"] * with_ids
    return docs.select("doc_id", "text").mapInPandas(cut, schema)


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, kept with its cache for the worker's next tasks."""
    return kept(("tokenizer", path), lambda: WordTokenizer(path))


def configurations(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[int, np.ndarray]]:
    """How often to use which configuration, as (times, places of each size).

    Solves the covering programme by column generation: the best new
    configuration at the current prices comes from a knapsack over the sizes.
    Times are rounded down; what they leave uncovered is packed best-fit later.
    """
    k = len(sizes)
    columns = np.diag([capacity // s for s in sizes]).astype(float)
    wanted = np.asarray(demand, float)
    for _ in range(40 * k):
        inverse = np.linalg.inv(columns)
        times, prices = inverse @ wanted, inverse.sum(axis=0)
        best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(1, capacity + 1):
            best[room] = best[room - 1]
            for i, s in enumerate(sizes):
                if s <= room and best[room - s] + prices[i] > best[room] + 1e-12:
                    best[room], last[room] = best[room - s] + prices[i], i
        if best[capacity] <= 1 + 1e-6:
            break
        new, room = np.zeros(k), capacity
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                new[last[room]] += 1
                room -= sizes[last[room]]
        direction = inverse @ new
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.where(direction > 1e-9, times / direction, np.inf)
        columns[:, int(np.argmin(ratio))] = new
    times = np.linalg.solve(columns, wanted)
    return [(int(t + 1e-6), columns[:, j].astype(int)) for j, t in enumerate(times) if t >= 1]


def plan(counts: np.ndarray, capacity: int, groups: int = 16) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    Returns rows (length, first, pieces, sequence, per, offset): of the pieces
    of that length, number ``first + i`` goes to ``sequence + i // per`` at
    ``offset + (i % per) * length``. The number of rows follows the number of
    different lengths, not the number of pieces.
    """
    left, taken = counts.astype(np.int64).copy(), np.zeros(capacity + 1, np.int64)
    places: list[tuple[int, int, int, int, int, int]] = []
    open_by_room: dict[int, list[tuple[int, int]]] = {}
    sequences = 0

    def put(length: int, pieces: int, sequence: int, per: int, offset: int) -> None:
        places.append((length, int(taken[length]), pieces, sequence, per, offset))
        taken[length] += pieces
        left[length] -= pieces

    large = [n for n in range(capacity - 1, capacity // 8, -1) if left[n]]
    total = int(left[large].sum()) if large else 0
    members: list[list[int]] = []
    share, inside = max(1, -(-total // groups)), 0
    for n in large:
        if not members or inside >= share:
            members.append([])
            inside = 0
        members[-1].append(n)
        inside += int(left[n])
    chosen = configurations([m[0] for m in members], [int(left[m].sum()) for m in members], capacity) if members else []
    for times, config in chosen:
        while times:
            heads = [(g, int(a)) for g, a in enumerate(config) if a]
            lengths = {g: next((n for n in members[g] if left[n]), None) for g, _ in heads}
            if None in lengths.values():
                break
            run = min(times, *(int(left[lengths[g]]) // a for g, a in heads))
            offset, short = 0, run == 0
            run = max(run, 1)
            for g, a in heads:
                if not short:
                    put(lengths[g], run * a, sequences, a, offset)
                    offset += a * lengths[g]
                    continue
                for _ in range(a):
                    if (n := next((n for n in members[g] if left[n]), None)) is not None:
                        put(n, 1, sequences, 1, offset)
                        offset += n
            open_by_room.setdefault(capacity - offset, []).append((sequences, run))
            sequences += run
            times -= run

    for n in range(capacity, 0, -1):
        room = n
        while left[n]:
            while room <= capacity and not open_by_room.get(room):
                room += 1
            if room > capacity:
                per = capacity // n
                run = max(1, int(left[n]) // per)
                first, used = sequences, 0
                sequences += run
            else:
                first, run = open_by_room[room].pop()
                per, used = room // n, capacity - room
            per = min(per, int(left[n]))
            full = min(run, int(left[n]) // per)
            if full < run:
                open_by_room.setdefault(capacity - used, []).append((first + full, run - full))
            put(n, full * per, first, per, used)
            rest = capacity - used - per * n
            open_by_room.setdefault(rest, []).append((first, full))
            room = n
    return np.array(places, np.int64).reshape(-1, 6)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to staged pieces of ``token_pieces``.

    Pieces are numbered within their length from the counts of each task, so
    a length that many pieces share is never gathered in one task.
    """
    by_task = pieces.groupBy("length", "task").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row["length"]] = row["n"]
    table = plan(counts, capacity)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    width = int(counts.max()) + 1
    edges = table[:, 0] * width + table[:, 1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            number = batch.pop("number").to_numpy()
            at = np.searchsorted(edges, batch["length"].to_numpy() * width + number, side="right") - 1
            length, first, _, sequence, per, offset = table[at].T
            nth = number - first
            yield batch.assign(sequence_id=sequence + nth // per, offset=offset + nth % per * length)

    kept = [c for c in pieces.columns if c not in ("task", "nth")]
    numbered = pieces.join(firsts, ["length", "task"]).select(*kept, (F.col("first") + F.col("nth")).alias("number"))
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in pieces.select(*kept).schema]
    return numbered.mapInPandas(place, ", ".join([*fields, "sequence_id long", "offset long"]))


def packed_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                     with_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack all ``docs``; one row per piece with its sequence and place there.

    Other columns of ``docs`` are ignored. Repeated rows are packed as often as
    they occur; an empty table gives an empty result.
    """
    return pack(staged(token_pieces(docs, tokenizer_path, capacity, end_id, with_ids), "token-pieces"), capacity)
