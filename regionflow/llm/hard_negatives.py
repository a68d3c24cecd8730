"""Hard negatives for anchor vectors, with bounds passed down a spanning tree of anchors.

For each anchor the best rows of its own label are its positives. A hard negative is
a row of another label that scores nearly as high as a positive, but not higher.

The anchors of a block are joined by a minimum spanning tree. For a row x, the scores
at two anchors differ by their distance times the length of x at most. So what is
known about x at the parent bounds its score at the child, and only rows whose bounds
overlap the scores wanted are scored again. The better the anchors cluster, the fewer
rows that is; among unrelated anchors nearly every row is scored.

Anchors are a stated query set: blocks of a bounded number go to all tasks, one after
the other, and every block meets all rows. A task keeps the few best rows for each
anchor, so neither a frequent label nor a frequent vector gathers anywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionflow.llm.staging import staged


def matrix(vectors: pd.Series, width: int | None = None) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones are filled with zeros, and what lies beyond ``width`` is cut."""
    sizes = {len(v) for v in vectors}
    width = max(sizes, default=0) if width is None else width
    if sizes == {width}:
        return np.stack(vectors).astype(float)
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:min(len(v), width)] = v[:width]
    return out


class AnchorTree:
    """Anchors joined by a minimum spanning tree, listed from the root down."""

    def __init__(self, ids: np.ndarray, labels: list, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        n = len(ids)
        squares = (vectors * vectors).sum(1)
        nearest, parent, free = np.full(n, np.inf), np.full(n, -1), np.ones(n, bool)
        at, children = 0, [[] for _ in range(n)]
        for _ in range(n):
            free[at] = False
            if parent[at] >= 0:
                children[parent[at]].append(at)
            away = squares + squares[at] - 2 * (vectors @ vectors[at])
            closer = free & (away < nearest)
            nearest[closer], parent[closer] = away[closer], at
            at = int(np.argmin(np.where(free, nearest, np.inf)))
        self.parent = parent
        self.edge = np.array([np.linalg.norm(vectors[i] - vectors[max(parent[i], 0)]) for i in range(n)])
        self.order, self.last = [], np.full(n, -1)
        ahead = [0]
        while ahead:
            i = ahead.pop()
            self.order.append(i)
            ahead += children[i]
            if children[i]:
                self.last[children[i][0]] = i

    def scored(self, rows: np.ndarray, wanted: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(anchor, numbers of rows, their scores) for the rows that ``wanted(anchor, low, high)`` picks by their bounds."""
        length = np.sqrt((rows * rows).sum(1)) * (1 + 1e-9) + 1e-9
        known = {}
        for i in self.order:
            if self.parent[i] < 0:
                high = length * np.linalg.norm(self.vectors[i])
                low = -high
            else:
                low, high = known[self.parent[i]]
                low, high = low - self.edge[i] * length, high + self.edge[i] * length
            if self.last[i] >= 0:
                del known[self.last[i]]
            at = np.flatnonzero(wanted(i, low, high))
            scores = (rows if len(at) == len(rows) else rows[at]) @ self.vectors[i]
            low[at] = high[at] = scores
            known[i] = low, high
            yield i, at, scores


def _first(ids: np.ndarray, scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` highest scores, ties by smaller id."""
    if len(ids) > 4 * n:
        enough = scores >= np.partition(scores, len(scores) - n)[len(scores) - n]
        ids, scores = ids[enough], scores[enough]
    best = np.lexsort((ids, -scores))[:n]
    return ids[best], scores[best]


def _best(rows: DataFrame, tree: AnchorTree, windows: list[list[tuple]], same: bool, n: int) -> DataFrame:
    """The first ``n`` rows for each anchor and window of scores (slot, low, high), of the anchor's label or of others."""
    sent = rows.sparkSession.sparkContext.broadcast((tree, windows))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, windows = sent.value
        none = np.zeros(0, np.int64), np.zeros(0)
        best = {(i, w[0]): none for i, found in enumerate(windows) for w in found}
        for batch in batches:
            ids = batch["id"].to_numpy()
            fits = {label: (batch["label"] == label).to_numpy() == same for label in set(tree.labels)}

            def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                out = np.zeros(len(ids), bool)
                for slot, least, most in windows[i]:
                    have = best[i, slot][1]
                    out |= (low <= most) & (high >= (max(least, have[-1]) if len(have) == n else least))
                return out & fits[tree.labels[i]] & (ids != tree.ids[i])

            for i, at, scores in tree.scored(matrix(batch["vector"], tree.vectors.shape[1]), wanted):
                for slot, least, most in windows[i]:
                    inside = (scores >= least) & (scores <= most)
                    if inside.any():
                        have = best[i, slot]
                        best[i, slot] = _first(np.append(have[0], ids[at][inside]), np.append(have[1], scores[inside]), n)
        out = [(tree.ids[i], slot, x, s) for (i, slot), found in best.items() for x, s in zip(*found)]
        yield pd.DataFrame(out, columns=["anchor_id", "slot", "id", "score"])

    found = rows.mapInPandas(search, "anchor_id long, slot int, id long, score long")
    nth = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", nth).where(F.col("rank") <= n)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80,
                   high: int = 100, block: int = 4096) -> DataFrame:
    """Negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``rows`` has a long ``id``, a ``label`` and a ``vector`` of whole numbers. A score is
    the inner product with the anchor; higher ones come first, ties by smaller id.
    The positives of an anchor are its first ``positives`` other rows of the same
    label. For each, the first ``negatives`` rows of other labels follow that score
    ``low`` to ``high`` percent of the positive.

    Rows without id or label, and vectors that are null or have a null or non-finite
    component, take no part. Missing components of shorter vectors count as zero.
    Rows that repeat an id are candidates of their own, but never of an anchor with
    that id; a repeated anchor is searched once. Other columns are not read. Without
    anchors the result is empty. Scores are exact up to 2^53.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    clean = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    anchors = clean.where(is_anchor).select("id", "label", "vector").dropDuplicates(["id"])
    clean = clean.select("id", "label", "vector")
    blocks = -(-anchors.count() // block)
    anchors = staged(anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1)))), "anchors")
    results = [rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                     "positive_score long, negative_score long")]
    for b in range(blocks):
        own = anchors.where(F.col("block") == b).toPandas()
        if own.empty:
            continue
        tree = AnchorTree(own["id"].to_numpy(), own["label"].tolist(), matrix(own["vector"]))
        near = _best(clean, tree, [[(0, -np.inf, np.inf)]] * len(own), True, positives).toPandas()
        number = {x: i for i, x in enumerate(tree.ids)}
        windows: list[list[tuple]] = [[] for _ in tree.ids]
        for x in near.itertuples():
            if x.score >= 0:
                windows[number[x.anchor_id]].append((x.rank, -(-low * x.score // 100), high * x.score // 100))
        found = _best(clean, tree, windows, False, negatives)
        given = rows.sparkSession.createDataFrame(
            near[["anchor_id", "rank", "id", "score"]], "anchor_id long, slot int, positive_id long, positive_score long")
        results.append(found.join(given, ["anchor_id", "slot"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return reduce(DataFrame.unionByName, results)
