"""The corpus pipeline and its stages on small tables with odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from regionflow.llm import personal_data

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the and of river stone garden window paper morning winter bread table road field light voice hand door".split()


def _text(seed: int, words: int = 80) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], DOCS)


def test_rows_that_share_an_id_are_told_apart(spark):
    docs = _docs(spark, [(1, _text(1)), (2, _text(1)), (2, _text(2)), (2, _text(2)), (None, _text(3)), (None, _text(4)), (5, None)])
    left = [r.text for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([_text(1), _text(2), _text(3), _text(4), None], key=str)


def test_stages_keep_columns_with_clashing_names(spark):
    docs = _docs(spark, [(i, _text(i)) for i in range(12)])
    for name in ("language", "_learned", "key", "row", "count"):
        docs = docs.withColumn(name, F.lit("own"))
    for stage in (corpus_pipeline.with_language, corpus_pipeline.without_near_copies, corpus_pipeline.without_personal_data):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        assert out.where("language = 'own' and _learned = 'own' and key = 'own' and row = 'own'").count() == 12


def test_named_secrets_are_masked(spark):
    # The keys and passwords are made up for the test.
    docs = _docs(spark, [(1, 'set api_key = "sk_AbCdEfGhIjKlMnOpQrStUvWxYz" first'), (2, "password: hunterTwoSecret! it is"),
                         (3, "token = getAccessToken() and password: required"), (4, "see https://example.com/someLongPath")])
    out = {r.doc_id: r.text for r in personal_data.masked(docs).collect()}
    assert out[1] == 'set api_key = "<id>" first' and out[2] == "password: <id> it is"
    assert out[3] == "token = getAccessToken() and password: required" and out[4].endswith("someLongPath")


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")
def test_pipeline_from_documents_to_sequences(spark, tmp_path):
    leak = _text(99, 30)
    rows = [(i, _text(i)) for i in range(10)]
    rows += [(20, _text(3)), (21, f"{_text(50)} {leak}"), (22, None), (23, "12 34"), (24, f"{_text(51)} write to ann@mail.example.com")]
    _docs(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    kept = set(out.doc_id)
    assert len(kept & {3, 20}) == 1 and kept - {3, 20} == {*range(10), 24} - {3}
    assert (out.length > 80).all() and out.groupby("sequence_id").length.sum().max() <= 4096
