"""Token totals after many batches against plain counting in Python."""

from __future__ import annotations

import random
from collections import Counter

from regionflow.llm import token_totals

COUNTS = "doc_id long, source string, lang string, tokenizer string, tokens long"


def _totals(spark, store):
    return {tuple(r) for r in token_totals.totals(spark, store).collect()}


def test_totals_follow_inserts_revisions_and_deletes(spark, tmp_path):
    draw, store, held = random.Random(4), str(tmp_path / "totals"), {}
    for batch in range(4):
        gone = draw.sample(range(30), 6) if batch else []
        rows = {(i, v): (draw.choice(["web", "books", None]), draw.choice(["en", None]), v, draw.randrange(9))
                for i in [None, *draw.sample(range(30), 12)] for v in ("v1", "v2")}
        held = {k: v for k, v in held.items() if k[0] not in gone} | rows
        counts = spark.createDataFrame([(i, *row) for (i, _), row in rows.items()], COUNTS)
        deleted = spark.createDataFrame([(i,) for i in gone], "doc_id long")
        for _ in range(2):
            token_totals.commit(counts, store, batch, deleted)
        documents, tokens = Counter(row[:3] for row in held.values()), Counter()
        for row in held.values():
            tokens[row[:3]] += row[3]
        assert _totals(spark, store) == {(*group, n, tokens[group]) for group, n in documents.items()}


def test_an_old_batch_again_changes_nothing(spark, tmp_path):
    store = str(tmp_path / "totals")
    first = spark.createDataFrame([(1, "a", "en", "v1", 10), (1, "a", "en", "v1", 10)], COUNTS)
    token_totals.commit(first, store, 1)
    token_totals.commit(spark.createDataFrame([(1, "a", "en", "v1", 4)], COUNTS), store, 2)
    token_totals.commit(first, store, 1)
    assert _totals(spark, store) == {("a", "en", "v1", 1, 4)}


def test_an_empty_batch_has_no_totals(spark, tmp_path):
    store = str(tmp_path / "totals")
    assert _totals(spark, store) == set()
    token_totals.commit(spark.createDataFrame([], COUNTS), store, 1)
    assert _totals(spark, store) == set()
