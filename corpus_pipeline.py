"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. It is written
as Parquet and read again as the next stage's input, so a failed run loses one
stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionflow.llm import decontamination, language, near_duplicates, packing, personal_data
from regionflow.llm.staging import staged
from regionflow.sources.tables import read_table


def with_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose main language covers at least three tenths of their words."""
    rows = docs.select(F.struct("*").alias("row"), "text", "lang")
    found = language.predicted_languages(rows, F.lit(True))
    return found.where((F.col("language.lang") != language.UNKNOWN) & (F.col("language.score") >= 0.3)).select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, which share four fifths of their five-word runs or more.

    Twelve bands find a pair at exactly four fifths with probability 0.9996. Rows
    are told apart by id and text, so different texts may share an id or have none.
    One row stays of several with the same id and text.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text", F.struct("*").alias("row"))
    keyed = rows.select(F.col("key").alias("doc_id"), "text")
    gone = near_duplicates.near_duplicates(keyed, threshold=80, words=5, bands=12).where("not kept")
    repeated = rows.groupBy("key").count().where("count > 1").select("key")
    left = rows.join(gone.select(F.col("doc_id").alias("key")), "key", "left_anti")
    once = left.join(repeated, "key", "left_anti").select("row.*")
    return once.union(left.join(repeated, "key", "left_semi").select("row.*").dropDuplicates(["doc_id", "text"]))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat ten words or more of a benchmark item."""
    found = decontamination.contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data in the texts and bring n_chars up to date."""
    out = personal_data.masked(docs)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise and pack what is left into sequences of 4096 tokens."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", with_language),
    ("near copies", without_near_copies),
    ("benchmark text", without_benchmark_text),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
