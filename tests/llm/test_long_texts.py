"""Models learn from long lines and texts, and long texts take no more than their share of time. Texts are made up."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from regionflow.llm import language, toxicity


def test_languages_are_learned_from_documents_of_one_long_line(spark):
    pick = random.Random(1)
    words = {"xx": ["lorem", "ipsum", "dolor", "amet"], "yy": ["zażółć", "gęślą", "jaźń", "kość"]}
    rows = [(i, " ".join(pick.choice(words[lang]) for _ in range(900)), lang) for i, lang in enumerate(["xx", "yy"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.predicted_languages(docs, F.lit(True)).select("lang", F.col("language.lang").alias("found")).collect()
    assert all(r.lang == r.found for r in found)


def test_spelled_words_are_joined_in_linear_time():
    assert toxicity.text_words("you a.b. c - d so a b c") == ["^you$", "^abcd$", "^so$", "^a$", "^b$", "^c$"]
    assert toxicity.text_words("an i d i o t here") == ["^an$", "^idiot$", "^here$"]
    took = []
    for n in (50_000, 200_000):
        start = time.perf_counter()
        toxicity.text_words("a. " * n)
        took.append(time.perf_counter() - start)
    assert took[1] < 12 * took[0] + 0.5


def test_toxicity_is_learned_from_very_long_texts(spark):
    pick = random.Random(2)
    plain = ["tree", "house", "river", "stone", "cloud", "bread"]
    rows = [(i, " ".join(pick.choice(plain + (["grumblewort"] * 2 if i % 2 else [])) for _ in range(5000))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    model = toxicity.fit(docs, marks)
    scores = {r.doc_id % 2: r.s for r in docs.select("doc_id", toxicity.toxicity_of(model, F.col("text")).alias("s")).collect()}
    assert scores[1] > 0.7 > 0.3 > scores[0]
