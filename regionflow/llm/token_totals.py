"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch inserts, revises or deletes documents. Against the counts on record it
becomes signed rows: minus what a document had, plus what it has now. The same
write adds the batch's sums by group, so totals come from these few stored sums
and never from the documents. A batch on record adds nothing when it is committed
again, and one that stopped half way left nothing on record.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionflow.llm.packing import _tokenizer
from regionflow.llm.staging import staged

GROUP = ["source", "lang", "tokenizer"]
_STORE = ("doc_id long, source string, lang string, tokenizer string, tokens long, documents long, "
          "level string, batch long")


def counted(docs: DataFrame, tokenizer_path: str, version: str) -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens) of each document; a null text has no tokens."""

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            yield pd.Series([len(tokenizer.encode(text)) if text else 0 for text in batch], dtype="int64")

    return docs.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), tokens("text").alias("tokens"))


def _on_record(spark: SparkSession, store: str, level: str) -> DataFrame:
    """The stored rows of one level: ``documents`` or ``totals``."""
    try:
        rows = spark.read.schema(_STORE).parquet(store)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        rows = spark.createDataFrame([], _STORE)
    return rows.where(F.col("level") == level)


def commit(counts: DataFrame, store: str, batch: int, deleted: DataFrame | None = None) -> None:
    """Record batch number ``batch``: new or revised ``counts`` and the ``deleted`` doc_ids.

    A revised document takes the place of all rows with its id and tokenizer
    version; rows without an id count as one document's. A document that is both
    deleted and counted in a batch stays with its new count. Documents that did
    not change leave no trace. Batches are committed one at a time.
    """
    spark = counts.sparkSession
    if not _on_record(spark, store, "totals").where(F.col("batch") == batch).isEmpty():
        return
    record = _on_record(spark, store, "documents")
    fields = ["doc_id", *GROUP, "tokens"]
    now = counts.select(*fields, F.lit(1).cast("long").alias("documents"))
    held = record.groupBy(*fields).agg(F.sum("documents").alias("documents")).where("documents <> 0")
    revised = now.select(F.col("doc_id").alias("id"), F.col("tokenizer").alias("version")).distinct()
    gone = F.col("doc_id").eqNullSafe(F.col("id"))
    replaced = held.join(revised, gone & F.col("tokenizer").eqNullSafe(F.col("version")), "left_semi")
    if deleted is not None:
        dropped = held.join(deleted.select(F.col("doc_id").alias("id")).distinct(), gone, "left_semi")
        replaced = replaced.union(dropped).distinct()
    signed = (replaced.withColumn("documents", -F.col("documents")).union(now).groupBy(*fields)
              .agg(F.sum("documents").alias("documents")).where("documents <> 0"))
    signed = staged(signed, "token-changes")
    sums = signed.groupBy(*GROUP).agg(F.sum(F.col("tokens") * F.col("documents")).alias("tokens"),
                                      F.sum("documents").alias("documents"))
    # An empty sum marks the batch as recorded even if nothing changed.
    mark = spark.range(1).selectExpr("0L as tokens", "0L as documents", "'totals' as level")
    rows = (signed.withColumn("level", F.lit("documents"))
            .unionByName(sums.withColumn("level", F.lit("totals")), allowMissingColumns=True)
            .unionByName(mark, allowMissingColumns=True))
    rows.withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("level", "batch").parquet(store)


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens on record by source, language and tokenizer version, from the stored sums alone."""
    sums = _on_record(spark, store, "totals").groupBy(*GROUP).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents <> 0")
