"""Cut a table into shards of equal bytes by histogram sort.

The key range is probed, not sampled: tasks count the exact bytes between
candidate boundaries, the Spark driver narrows each boundary's bracket to where
its target lies, and the next probes look only there. When all boundaries meet
the tolerance, rows move once. Rows that share a key are told apart by a row
number, so a key with a third of all rows is cut as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionflow.llm.staging import staged


def splitters(rows: DataFrame, column: str, targets: np.ndarray, tolerance: float,
              probes: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries of an integer column and the exact ``size`` of the rows below each, nearest under its target."""
    ends = rows.agg(F.min(column), F.max(column)).first()
    low, high = (np.full(len(targets), int(x), object) for x in (ends[0], ends[1] + 1))
    below = np.zeros(len(targets))
    while True:
        open_ = [i for i in range(len(targets)) if high[i] - low[i] > 1 and targets[i] - below[i] > tolerance]
        if not open_:
            return np.array(low.tolist(), np.int64), below
        tried = np.array(sorted({low[i] + (high[i] - low[i]) * k // probes for i in open_ for k in range(probes)}
                                | {high[i] for i in open_ if high[i] <= ends[1]}), np.int64)

        def count(batches: Iterator[pd.DataFrame], tried=tried) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(tried) + 1)
            for batch in batches:
                at = np.searchsorted(tried, batch[column].to_numpy(), side="right")
                total += np.bincount(at, batch["size"].to_numpy(), len(total))
            yield pd.DataFrame({"part": np.flatnonzero(total), "bytes": total[total > 0].astype(np.int64)})

        counted = rows.select(column, "size").mapInPandas(count, "part long, bytes long").groupBy("part").sum("bytes")
        sums = np.zeros(len(tried) + 1)
        for part, size in counted.collect():
            sums[part] = size
        under = np.cumsum(sums)[:-1]
        for i in open_:
            k = int(np.searchsorted(under, targets[i], side="right")) - 1
            if k >= 0 and tried[k] >= low[i]:
                low[i], below[i] = int(tried[k]), under[k]
            if k + 1 < len(tried):
                high[i] = min(high[i], int(tried[k + 1]))


def equal_byte_shards(rows: DataFrame, key: str, shards: int = 24, cells: int = 8,
                      tolerance: float = 0.001) -> DataFrame:
    """Add ``shard`` and ``slot`` (place in the shard, from 0) to rows with a long ``key`` and a positive ``size``.

    Shards follow the key's order; null keys come first. Every shard is numbered
    in ``cells`` parts, so no task holds a whole one. An empty table stays empty.
    """
    held = staged(rows.drop("shard", "slot").withColumn("_key", F.coalesce(key, F.lit(-(1 << 62))))
                  .withColumn("_row", F.monotonically_increasing_id()), "sized-rows")
    total = held.agg(F.sum("size")).first()[0]
    parts = shards * cells
    edges: list[tuple[int, int]] = []
    if total:
        targets = total * np.arange(1, parts) / parts
        slack = tolerance * total / shards
        keys, below = splitters(held, "_key", targets, slack)
        first = np.full(parts - 1, -1, np.int64)
        short = [int(k) for k in np.unique(keys[targets - below > slack])]
        shared = held.where(F.col("_key").isin(short)).groupBy("_key").count().where("count > 1")
        for k, _ in shared.collect():
            at = np.flatnonzero((keys == k) & (targets - below > slack))
            first[at] = splitters(held.where(F.col("_key") == k), "_row", targets[at] - below[at], slack)[0]
        edges = sorted(zip(keys.tolist(), first.tolist()))
    edge_keys = np.array([k for k, _ in edges], np.int64)

    @F.pandas_udf("int")
    def cell(keys: pd.Series, numbers: pd.Series) -> pd.Series:
        k, n = keys.to_numpy(), numbers.to_numpy()
        found = np.searchsorted(edge_keys, k, side="right")
        for at, (edge, number) in enumerate(edges):
            if number >= 0:
                found -= (k == edge) & (n < number)
        return pd.Series(found)

    placed = staged(held.withColumn("_cell", cell("_key", "_row")), "shard-cells")
    counts = placed.groupBy("_cell").agg(F.count("*").alias("n")).withColumn("_shard", F.expr(f"_cell div {cells}"))
    before = Window.partitionBy("_shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    nth = F.row_number().over(Window.partitionBy("_cell").orderBy("_key", "_row"))
    return (placed.withColumn("_nth", nth).join(F.broadcast(counts), "_cell")
            .withColumn("shard", F.expr(f"cast(_cell div {cells} as int)"))
            .withColumn("slot", (F.col("_before") + F.col("_nth") - 1).cast("long"))
            .drop("_key", "_row", "_cell", "_before", "_nth"))
