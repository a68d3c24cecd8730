"""Repeated passages against a count of all word windows. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from regionflow.llm.repeated_passages import without_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(rows, window):
    """(id, words, removed words, kept text) by counting every window of every text."""
    texts = [WORD.findall(text or "") for _, text in rows]
    seen = Counter(tuple(t[i:i + window]) for t in texts for i in range(len(t) - window + 1))
    out = []
    for (doc_id, _), words in zip(rows, texts):
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def made_up_rows():
    pick = random.Random(4)
    passages = [" ".join(pick.choice(["ab", "c", "é", "中文", "dd."]) for _ in range(70)) for _ in range(3)]
    rows = []
    for i in range(60):
        text = " ".join(pick.choice([f"x{pick.randrange(60)}", "é", ""]) for _ in range(pick.randrange(90)))
        if i % 4:
            text += " \n\t" + passages[i % 3][pick.randrange(60):] + "\x0b " + text[:40]
        rows.append((i if i % 9 else None, text))
    return rows + [(1, None), (2, ""), (3, " \n "), (4, "a " * 200), (5, "one"), (5, "one"), (6, rows[1][1]), (6, rows[1][1])]


@pytest.mark.parametrize("window, part_bytes", [(35, 4_000_000), (35, 2000), (6, 1500), (2, 1000), (1, 3000)])
def test_removed_words_equal_a_count_of_all_windows(spark, window, part_bytes):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, part int, kept_text string")
    found = without_repeats(docs, window, part_bytes, 2 * part_bytes).collect()
    got = [(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found]
    assert sorted(got, key=repr) == sorted(counted(rows, window), key=repr)
    assert all(r.n_removed == sum(s.end - s.first for s in r.spans) for r in found)


def test_spans_are_whole_stretches_and_a_long_text_is_read_to_its_end(spark):
    passage = " ".join(f"p{i}" for i in range(50))
    long_text = " ".join(f"w{i}" for i in range(300_000)) + " " + passage
    docs = spark.createDataFrame([(1, long_text), (2, "start " + passage + " end")], "doc_id long, text string")
    found = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert [tuple(s) for s in found[1].spans] == [(300_000, 300_050)]
    assert [tuple(s) for s in found[2].spans] == [(1, 51)] and found[2].kept_text == "start end"


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
