"""Find benchmark passages in training documents with a positional index.

Every document word is a posting of a term: document, position and the words
around it. Benchmark items are cut into windows of consecutive words. The
window's rarest term, by its count over all documents, picks the postings to
look at; the window's start there follows from the term's offset, and the other
terms must stand at their own offsets from that start, the second rarest first.

Postings meet the windows through a broadcast table, in blocks of bounded size
when the benchmark is large, so documents are never shuffled and a phrase that
many documents share needs no special care.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionflow.llm.staging import staged

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything in ASCII but digits and letters parts words.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Windows of one broadcast block take at most this many bytes of text.
BLOCK_BYTES = 32_000_000


def words_of(text: Column) -> Column:
    """Array of the words of a text, in their own case; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN_WORDS), "")


def lowered(text: Column) -> Column:
    """A to Z in lower case, other letters as they are; pure ASCII takes the quick way."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def benchmark_windows(benchmark: DataFrame, width: int = 10) -> DataFrame:
    """(item_id, phrase, n_terms): each run of ``width`` words of an item; a shorter item is one window."""
    items = benchmark.select("item_id", words_of(lowered(F.col("text"))).alias("words")).where("size(words) > 0")
    starts = F.explode(F.expr(f"sequence(1, greatest(1, size(words) - {width - 1}))"))
    runs = items.select("item_id", "words", starts.alias("at")).withColumn("run", F.slice("words", F.col("at"), width))
    return runs.select("item_id", F.array_join("run", " ").alias("phrase"), F.size("run").alias("n_terms")).distinct()


def _blocks(table: DataFrame, text: str) -> list[DataFrame]:
    """The table in parts of about ``BLOCK_BYTES`` each, small enough to broadcast."""
    size = table.agg(F.sum(F.octet_length(text) + 100)).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    return [table.where(F.pmod(F.hash(text), F.lit(blocks)) == i) for i in range(blocks)]


def probes(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Each window with its two rarest terms and their offsets.

    Terms are counted over all documents; windows with a term that no document
    has can't occur and are left out.
    """
    phrases = windows.select("phrase", "n_terms").distinct()
    terms = phrases.select("phrase", "n_terms", F.posexplode(F.split("phrase", " ")).alias("offset", "term"))
    vocabulary = staged(terms.select("term").distinct(), "benchmark-terms")
    postings = docs.select(F.explode(words_of(F.col("text"))).alias("word")).select(lowered(F.col("word")).alias("term"))
    counts = reduce(DataFrame.union, [postings.join(F.broadcast(part), "term", "left_semi").groupBy("term").count()
                                      for part in _blocks(vocabulary, "term")])
    ranked = (terms.join(counts, "term").groupBy("phrase", "n_terms")
              .agg(F.sort_array(F.collect_list(F.struct("count", "offset", "term"))).alias("by_count"))
              .where("size(by_count) = n_terms"))
    first, second = F.col("by_count")[0], F.get("by_count", F.least(F.lit(1), F.col("n_terms") - 1))
    return ranked.select("phrase", "n_terms", first["term"].alias("term"), first["offset"].alias("offset"),
                         second["term"].alias("next_term"), second["offset"].alias("next_offset"))


def window_hits(docs: DataFrame, rarest: DataFrame, reach: int | None = None) -> DataFrame:
    """(doc_id, start, n_terms, phrase) of every window found; ``rarest`` is a staged result of ``probes``.

    Without ``reach`` the window's words must stand in their order without gaps.
    With it, all of them must lie within ``reach`` words of the rarest one, in
    any order; ``start`` is then the first word of that neighbourhood.
    """
    postings = (docs.select("doc_id", words_of(F.col("text")).alias("words"))
                .select("doc_id", "words", F.posexplode("words").alias("at", "word"))
                .select("doc_id", "words", "at", lowered(F.col("word")).alias("term")))
    found = []
    for part in _blocks(rarest, "phrase"):
        met = postings.join(F.broadcast(part), "term")
        if reach is None:
            start = F.col("at") - F.col("offset")
            met = (met.withColumn("start", start).where("start >= 0 and start + n_terms <= size(words)")
                   .where(lowered(F.get("words", F.col("start") + F.col("next_offset"))) == F.col("next_term"))
                   .where(lowered(F.array_join(F.slice("words", F.greatest(F.lit(1), F.col("start") + 1), F.col("n_terms")), " "))
                          == F.col("phrase")))
        else:
            met = met.withColumn("start", F.greatest(F.lit(0), F.col("at") - reach))
            near = F.slice("words", F.col("start") + 1, F.col("at") - F.col("start") + reach + 1)
            near = F.split(lowered(F.array_join(near, " ")), " ")
            met = met.where(F.size(F.array_except(F.split("phrase", " "), near)) == 0)
        found.append(met.select("doc_id", "start", "n_terms", "phrase"))
    return reduce(DataFrame.union, found)


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Per document: its words, how many lie in benchmark windows, and the items found.

    A null or empty text has no words and is clean; so is everything when the
    benchmark is empty. Rows that share a doc_id share what was found in them.
    """
    windows = staged(benchmark_windows(benchmark, width), "benchmark-windows")
    hits = staged(window_hits(docs, staged(probes(docs, windows), "probes")), "window-hits")
    spans = F.collect_set(F.struct("start", "n_terms"))
    covered = F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["start"] + s["n_terms"] - 1)))
    hit = hits.groupBy("doc_id").agg(F.size(F.array_distinct(covered)).cast("long").alias("n_hit"))
    items = (hits.select("doc_id", "phrase").distinct().join(windows, "phrase")
             .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    none = F.array().cast("array<string>")
    return (docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
            .join(hit.join(items, "doc_id", "left"), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", none).alias("items"))
            .withColumn("contaminated", F.col("n_hit") > 0))
