"""Jobs over the corpus tables: each applies one operator to a whole table.

Every job takes ``(spark, tables_dir)`` and returns one row per document or page
with ids, counts and digests, so that results of different runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionflow.llm import (decontamination, hard_negatives, language, line_cleaning, near_duplicates, packing,
                            page_text, personal_data, repeated_passages, sharding, token_alignment, toxicity)
from regionflow.sources.tables import read_table


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; one row per piece."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    return packing.packed_documents(docs, os.path.join(folder, "word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near copies among all documents; one row per document with its group and whether it is kept."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat benchmark passages, and a digest of the items found."""
    found = decontamination.contamination(read_table(spark, tables_dir, "documents"),
                                          read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def line_cleaned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of each document and the verdict of line-by-line cleaning."""
    cleaned = line_cleaning.clean_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          "base_failed", "kept", "loss")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from the four fifths that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language.predicted_languages(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the rules' spans, and all spans."""
    found = personal_data.personal_data(read_table(spark, tables_dir, "documents"))
    by_rule = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    learned = F.transform("learned", lambda s: F.concat_ws(":", F.lit("id"), s["start"], s["end"]))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(F.array_join(by_rule, ","), 256).alias("base_sha256"),
                        F.array_join(F.concat(by_rule, learned), ",").alias("spans"))


def equal_byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 24 shards of nearly equal bytes, in the order of their ids."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    rows = read_table(spark, tables_dir, "documents").select("doc_id", size.alias("size"), crc.alias("text_crc32"))
    return sharding.equal_byte_shards(rows, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled two thirds that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    marks = read_table(spark, tables_dir, "labels").where(~held_out)
    score = toxicity.toxicity_of(toxicity.fit(docs, marks), F.col("text"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each page, without its site's template."""
    found = page_text.main_text(read_table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def token_alignment_by_document(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers' tokens of each document fit together, and how common their links are in the corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = token_alignment.aligned(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    counts = found.select("doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), "links",
                          digest.alias("groups_sha256"), "n_overlaps", "n_shared")
    return token_alignment.with_link_support(counts).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256",
        "n_overlaps", "n_shared")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in passages of 35 words or more found elsewhere too, and a digest of the rest."""
    found = repeated_passages.without_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, scored on components in steps of 1/256.

    Every seventh row carries the next label, so that some near neighbours differ in it.
    """
    def steps(x: Column) -> Column:
        x = x.cast("double")
        return F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(256 * x))

    rows = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.transform("embedding", steps).alias("vector"),
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"))
    return hard_negatives.hard_negatives(rows, F.col("id") % 100 == 0)
