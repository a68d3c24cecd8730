"""Near-duplicate documents by MinHash with tensored banding.

Each document gets two small collections of band hashes. A table key is a pair
of one band from each collection, so ``m`` + ``m`` bands give ``m * m`` tables
and the number of minhashes grows only with the square root of the tables.
Documents that share a key are candidates, and every link is confirmed on the
full shingle sets.

Documents with equal sets are one class from the start. Shingles that only one
candidate has can't be shared, which rules out most pairs by their counts alone,
such as documents that have one long passage in common. Within a bucket every
document is compared with one pivot first. Only where the bucket's documents are
not in one component after that are pairs across components compared as well, if
their parity sketches leave a link possible. A sketch notes for each of 512 parts
of the hash space whether it holds an odd number of the document's shingles. Each
shingle that only one of two documents has changes one part, so sets differ by at
least as much as their sketches, and no link is lost. No bucket is capped.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.llm.staging import staged
from regionflow.llm.worker_cache import kept

_WORD = re.compile(r"[^ \t-\r]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_ODD = [np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


class _WordHashes(dict):
    """64-bit hash of the words seen by this worker, 200,000 at most."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that their order looks random."""
    x = (x ^ (x >> np.uint64(31))) * _ODD[0]
    x = (x ^ (x >> np.uint64(29))) * _ODD[1]
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, words: int = 3) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one run, an empty one has none."""
    found = _WORD.findall((text or "").translate(_LOWER))
    if not found:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(kept("word hashes", _WordHashes).__getitem__, found), np.uint64, len(found))
    width = min(words, len(each))
    runs = np.full(len(each) - width + 1, width, np.uint64)
    for i in range(width):
        runs = _mix(runs * _ODD[2] + each[i:len(each) - width + 1 + i])
    return np.unique(runs)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """512 bits as eight integers: whether each part of the hash space holds an odd number of shingles."""
    counts = np.bincount((shingles >> np.uint64(55)).astype(np.int64), minlength=512)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame, bands: int = 9, rows: int = 3, words: int = 3) -> DataFrame:
    """Set size, set digest and the two collections of band hashes of each document."""
    factors = np.random.default_rng(7).integers(1, 2**63, 2 * bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(text, words)
                least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
                for i in range(0, len(shingles), 5000):
                    np.minimum(least, (shingles[i:i + 5000, None] * factors).min(axis=0), out=least)
                band = np.zeros(2 * bands, np.uint64)
                for column in least.reshape(2 * bands, rows).T:
                    band = _mix(band * _ODD[2] + column)
                band = band.view(np.int64)
                digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                out.append((doc_id, len(shingles), digest, band[:bands], band[bands:]))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "set_digest", "left", "right"])

    schema = "doc_id long, n_shingles long, set_digest binary, left array<long>, right array<long>"
    return docs.select("doc_id", "text").mapInPandas(sign, schema)


def full_sets(docs: DataFrame, wanted: DataFrame, words: int = 3) -> DataFrame:
    """Shingle set and parity sketch of each wanted document, and how many of its shingles no other wanted one has."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(text, words) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [x.view(np.int64) for x in found],
                                "parity": [parity_sketch(x) for x in found]})

    texts = docs.select("doc_id", "text").join(wanted, "doc_id").dropDuplicates(["doc_id"])
    found = staged(texts.mapInPandas(sets, "doc_id long, shingles array<long>, parity array<long>"), "shingle-sets")
    single = (found.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
              .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")).where("n = 1"))
    alone = single.groupBy("doc_id").agg(F.count("*").alias("alone"))
    return found.join(alone, "doc_id", "left").select(
        "doc_id", "shingles", "parity", F.size("shingles").cast("long").alias("size"), F.coalesce("alone", F.lit(0)).alias("alone"))


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """How many shingles each pair (a, b) shares, counted on the full sets."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shared = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(batch["x"], batch["y"])]
            yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "shared": shared,
                                "either": batch["x"].map(len) + batch["y"].map(len) - shared})

    wanted = pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
    wanted = wanted.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
    return wanted.select("a", "b", "x", "y").mapInPandas(compare, "a long, b long, shared long, either long")


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) of every linked document; a component is named by its smallest id.

    Alternates between tying each document's larger neighbours and its smaller
    neighbours to the smallest one it knows, until nothing changes. The links
    stay distributed; only their number and a checksum come to the Spark driver.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        tied = edges.join(least, "a")
        edges = staged(tied.select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(tied.select("a", F.col("m").alias("b"))).where("a <> b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("doc_id"), F.col("b").alias("component_id")).distinct()
    return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id")).union(roots)


def _pairs(left: DataFrame, right: DataFrame, condition: str) -> DataFrame:
    """Distinct pairs of documents that share a key and meet the condition."""
    met = left.alias("a").join(right.alias("b"), F.expr(f"a.key = b.key and {condition}"))
    return met.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, threshold: int = 85, words: int = 3, bands: int = 9, rows: int = 3) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and whether it is the one kept.

    Documents without words are linked with nothing. A document without an id
    can't be linked: its component is null and it is kept. Repeated ids count as
    one document in links. With the default bands a pair at exactly the
    threshold is found with probability 0.9996, closer ones more surely.
    """
    signed = staged(signatures(docs, bands, rows, words), "signatures")
    classes = (signed.where("doc_id is not null and n_shingles > 0").groupBy("set_digest")
               .agg(F.min(F.struct("doc_id", "left", "right")).alias("first")))
    keys = (classes.select("first.*").select("doc_id", "right", F.posexplode("left").alias("i", "l"))
            .select("doc_id", "i", "l", F.posexplode("right").alias("j", "r"))
            .select("doc_id", F.xxhash64("i", "j", "l", "r").alias("key")))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = staged(keys.join(shared.select("key"), "key"), "buckets")
    sets = staged(full_sets(docs, buckets.select("doc_id").distinct(), words), "full-sets")
    sizes = sets.select("doc_id", "size", "alone").where(f"100 * (size - alone) >= {threshold} * size")
    members = staged(buckets.join(sizes, "doc_id"), "members")

    pivots = (members.groupBy("key").agg(F.min(F.struct("alone", "doc_id", "size")).alias("p"))
              .select("key", "p.*"))
    tested = staged(compared(_pairs(pivots, members, "a.doc_id <> b.doc_id"), sets), "compared")
    linked = f"100 * shared >= {threshold} * either"
    links = tested.where(linked).select("a", "b")
    tied = staged(components(links), "components")
    member = (members.join(tied, "doc_id", "left")
              .withColumn("component", F.coalesce("component_id", "doc_id")).drop("component_id"))
    split = (member.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.min(F.struct("alone", "doc_id", "component")).alias("pivot"))
             .where("low <> high").select("key", F.col("pivot.component").alias("main")))
    apart = staged(member.join(split, "key").join(sets.select("doc_id", "parity"), "doc_id"), "open-buckets")
    least_difference = " + ".join(f"bit_count(a.parity[{i}] ^ b.parity[{i}])" for i in range(8))
    differ = (f"a.component <> b.component and (b.component = b.main or a.doc_id < b.doc_id) and "
              f"{100 + threshold} * greatest(a.alone + b.alone, {least_difference}) <= {100 - threshold} * (a.size + b.size)")
    found = staged(compared(_pairs(apart.where("component <> main"), apart, differ), sets).where(linked).select("a", "b"), "confirmed")
    if not found.isEmpty():
        tied = staged(components(links.union(found)), "components")

    named = (classes.select("set_digest", F.col("first.doc_id").alias("doc_id")).join(tied, "doc_id", "left")
             .select("set_digest", F.coalesce("component_id", "doc_id").alias("component_id")))
    out = signed.select("doc_id", "n_shingles", "set_digest").join(named, "set_digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (out.select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
