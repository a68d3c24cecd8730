"""Hard negatives against a full sort of all scores. All vectors are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from regionflow.llm.hard_negatives import AnchorTree, hard_negatives

DDL = "id long, label int, vector array<double>, score long"


def sorted_out(rows, anchors, positives=5, negatives=5):
    """Every anchor's negatives by sorting all rows."""
    rows = [r for r in rows if None not in r[:3] and None not in r[2] and np.isfinite(r[2]).all()]
    width = max(len(r[2]) for r in rows)
    full = np.array([list(r[2]) + [0] * (width - len(r[2])) for r in rows])
    out = set()
    for i, (anchor, label, *_) in enumerate(rows):
        if anchor in anchors:
            scores = (full @ full[i]).astype(int).tolist()
            ranked = sorted((k for k in range(len(rows)) if rows[k][0] != anchor), key=lambda k: (-scores[k], rows[k][0]))
            for p in [k for k in ranked if rows[k][1] == label][:positives]:
                near = [k for k in ranked if rows[k][1] != label and 80 * scores[p] <= 100 * scores[k] <= 100 * scores[p]]
                out |= {(anchor, rows[p][0], n, rows[k][0], scores[p], scores[k]) for n, k in enumerate(near[:negatives], 1)}
    return out


def made_up_rows():
    pick = random.Random(2)
    centres = [[pick.randrange(-60, 60) for _ in range(6)] for _ in range(5)]
    rows = [(i, pick.randrange(3), [float(x + pick.randrange(-9, 10)) for x in pick.choice(centres)], 0) for i in range(400)]
    rows += [(400 + i, i % 3, [50.0, 1.0, 0.0, 0.0, 0.0, 3.0], 0) for i in range(60)]  # ties
    rows += [(500, None, [1.0] * 6, 0), (None, 1, [1.0] * 6, 0), (501, 1, None, 0), (502, 1, [1.0, None], 0),
             (503, 2, [float("nan")] * 6, 0), (504, 2, [float("inf")] * 6, 0), (505, 1, [], 0), (510, 2, [90.0, 7.0], 0)]
    return rows


@pytest.mark.parametrize("block", [4096, 7])
def test_negatives_equal_a_full_sort(spark, block):
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, DDL)
    found = hard_negatives(frame, F.col("id") % 10 == 0, block=block).collect()
    assert len(found) > 100
    assert {tuple(r) for r in found} == sorted_out(rows, set(range(0, 1000, 10))) and len(set(found)) == len(found)


def test_repeated_anchors_are_searched_once_and_no_anchor_gives_no_rows(spark):
    frame = spark.createDataFrame([(1, 0, [9.0, 1.0], 0), (1, 0, [9.0, 1.0], 0), (2, 0, [8.0, 1.0], 0), (3, 1, [7.0, 1.0], 0)], DDL)
    assert [tuple(r) for r in hard_negatives(frame, F.col("id") == 1).collect()] == [(1, 2, 1, 3, 73, 64)]
    assert hard_negatives(frame, F.col("id") == 7).collect() == []
    assert hard_negatives(frame.limit(0), F.col("id") == 1).collect() == []


def test_bounds_hold_and_spare_rows_far_from_clustered_anchors():
    pick = np.random.default_rng(1)
    centres = pick.integers(-100, 100, (4, 16))
    anchors = (np.repeat(centres, 10, 0) + pick.integers(-2, 3, (40, 16))).astype(float)
    rows = (centres[pick.integers(0, 4, 3000)] + pick.integers(-2, 3, (3000, 16))).astype(float)
    tree, scored = AnchorTree(np.arange(40), [0] * 40, anchors), 0

    def wanted(i, low, high):
        exact = rows @ anchors[i]
        assert (low <= exact + 1e-6).all() and (exact <= high + 1e-6).all()
        return high >= 0.9 * (anchors[i] @ anchors[i])

    for _, at, _ in tree.scored(rows, wanted):
        scored += len(at)
    assert scored < 0.5 * 40 * 3000
