"""Find and mask personal data, with rules first and learned contexts after.

Rules find e-mail addresses, IP addresses, card and phone numbers. These seeds,
and labels such as "token =", make the first contexts trusted: the one or two words
and the signs right before a value. Tokens that look like identifiers but match no
rule are personal data behind a trusted context, such as account numbers and access
keys. What is found so makes further contexts trusted, until no more are found.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.llm.staging import staged

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "A-Za-z0-9._%+-"
_ADDRESS = rf"[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL, _EMAIL_HERE = re.compile(rf"(?<![{_LOCAL}]){_ADDRESS}"), re.compile(_ADDRESS)
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_TOKEN = re.compile(r"[A-Za-z0-9_/+=.:@-]{8,}")
_STEP = re.compile(r"[^\W\d_]++(?![\W_])|\d++|([^\W\d_]*+[\W_]++)")
_SIGNS = re.compile(r"[\W_]*$")
_RUNS = re.compile(r"[A-Za-z]+|[0-9]+")
_LABEL = (r"^(token|secret|password|passwd|passwort|contraseña|credential|(api|access|private|secret)[ _-]?key)s?"
          r"[\"'\s]*[:=]")
_VALUE = re.compile(r"""[:=][ \t]*["']?([^\s"'<>,;()\[\]{}]{8,}+)""")
_SECRET_NAME = re.compile(r"(token|secret|passw|contraseña|credential|key)[a-z]*[\"'\s]*$", re.IGNORECASE)
_SLOTS = 1 << 23
_SPANS = "array<struct<kind string, start long, end long>>"
_LIKE = "array<struct<start long, end long, patterns array<string>, value string>>"


def _luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points of every match of the rules, by kind and then by place."""
    found, at = [], 0
    while "@" in text and (m := _EMAIL_HERE.match(text, at) or _EMAIL.search(text, at)):
        found.append(("email", *m.span()))
        at = m.end()
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for kind, pattern, least, most in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = "".join(_DIGIT.findall(m[0])) if kind == "phone" or len(m[0]) < 1000 else ""
            if least <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                found.append((kind, *m.span()))
    return found


def _context(*steps: str) -> str:
    return "".join(step[-30:].lower() for step in steps)


def _patterns(text: str, start: int) -> list[str]:
    """The word and signs right before a place, and the same with one more word; none without a word."""
    steps = _STEP.findall(text[max(0, start - 80):start])[-2:]
    if not steps or not steps[-1][:1].isalpha():
        return []
    return [_context(steps[-1])] + ([_context(*steps)] if steps[0][:1].isalpha() and len(steps) > 1 else [])


def _form(text: str, start: int, value: str) -> list[str]:
    """The signs before a token with its shape; plain numbers have no shape of their own."""
    runs = _RUNS.findall(value)
    if all(run.isdigit() for run in runs):
        return []
    shape = _RUNS.sub(lambda m: f"{'9' if m[0].isdigit() else 'a'}{len(m[0])}", value) if len(runs) <= 5 else f"mixed{len(value)}"
    return [f"{_SIGNS.search(text[max(0, start - 10):start])[0]}\0{shape}"]


def like_identifiers(text: str, known: list[tuple[str, int, int]]) -> list[tuple[int, int, list[str], str]]:
    """Tokens that no rule matched, each with its patterns and a digest of it.

    They have five digits or more, or follow the name of a secret and mix digits or
    capitals into small letters, as passwords and keys do.
    """
    taken, found, i = sorted((s, e) for _, s, e in known), [], 0
    for m in _TOKEN.finditer(text) if _DIGIT.search(text) else ():
        while i < len(taken) and taken[i][1] <= m.start():
            i += 1
        if len(_DIGIT.findall(m[0])) >= 5 and not (i < len(taken) and taken[i][0] < m.end()):
            found.append((*m.span(), _patterns(text, m.start()) + _form(text, m.start(), m[0]), _digest(m[0])))
    taken, i = sorted([*taken, *(x[:2] for x in found)]), 0
    for m in _VALUE.finditer(text):
        start, end = m.span(1)
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if (not (i < len(taken) and taken[i][0] < end) and text[end:end + 1] != "(" and _is_mixed(m[1])
                and _SECRET_NAME.search(text[max(0, m.start() - 30):m.start()])):
            found.append((start, end, _patterns(text, start), _digest(m[1])))
    return found


def _is_mixed(value: str) -> bool:
    return bool(_DIGIT.search(value) or ("." not in value and re.search("[a-z][A-Z]", value)))


def _digest(value: str) -> str:
    return hashlib.blake2b(value.encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def scanned(docs: DataFrame) -> DataFrame:
    """Per document the spans of the rules, the seeds with their patterns and the tokens to judge."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text or ""
                spans = rule_spans(text)
                seeds = [(s, e, _patterns(text, s), _digest(text[s:e])) for _, s, e in spans]
                rows.append((doc_id, spans, seeds, like_identifiers(text, spans)))
            yield pd.DataFrame(rows, columns=["doc_id", "spans", "seeds", "others"])

    return docs.select("doc_id", "text").mapInPandas(
        scan, f"doc_id long, spans {_SPANS}, seeds {_LIKE}, others {_LIKE}")


def occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, places): how often the words of each pattern stand before anything at all.

    The wanted patterns reach the workers as one bit each in a map of fixed size,
    so a few other patterns may be counted as well.
    """
    slot = F.crc32(F.col("pattern").cast("binary")) % _SLOTS
    parts = (patterns.select(slot.alias("slot")).groupBy(F.expr("slot div 32768").alias("part"))
             .agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits")).collect())
    wanted = np.zeros((_SLOTS // 32768, 4096), np.uint8)
    for part in parts:
        wanted[part.part] = np.frombuffer(part.bits, np.uint8)
    bits = wanted.tobytes()

    def is_wanted(name: str) -> bool:
        at = zlib.crc32(name.encode("utf-8", "surrogatepass")) % _SLOTS
        return bool(bits[at >> 3] >> (at & 7) & 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, kept, last = Counter(), Counter(), {}

        def sift() -> None:
            for (before, step), n in seen.items():
                kept[_context(step)] += n
                if before[:1].isalpha() and is_wanted(name := _context(before, step)):
                    kept[name] += n
            seen.clear()
            if len(last) > 200_000:
                last.clear()

        for batch in batches:
            for text in batch["text"]:
                steps = _STEP.findall(text or "")
                for step in set(steps).difference(last):
                    last[step] = step[:1].isalpha() and is_wanted(_context(step))
                # A pattern of two words is wanted only if its last word is.
                seen.update(compress(zip(["", *steps], steps), map(last.__getitem__, steps)))
                if max(len(seen), len(last)) > 200_000:
                    sift()
            sift()
            yield pd.DataFrame({"pattern": pd.Series(list(kept), dtype=object), "places": pd.Series(list(kept.values()), dtype="int64")})
            kept.clear()

    return (docs.select("text").mapInPandas(count, "pattern string, places long")
            .groupBy("pattern").agg(F.sum("places").alias("places")))


def trusted_patterns(docs: DataFrame, found: DataFrame, least: float = 0.2, support: int = 3) -> DataFrame:
    """Patterns that lead to personal data, from the graph of patterns and the values behind them.

    A pattern needs ``support`` different known values, and they must be a share of
    ``least`` of all that stands behind it, ordinary words included. Values behind
    a trusted pattern are known in the next round, and rounds go on while patterns
    are added. Labels of secrets are trusted from the start.
    """
    def links(column: str, known: bool) -> DataFrame:
        return (found.select(F.explode(column).alias("x"))
                .select(F.explode("x.patterns").alias("pattern"), "x.value", F.lit(known).alias("known")))

    graph = staged(links("seeds", True).union(links("others", False)).groupBy("pattern", "value")
                   .agg(F.max("known").alias("known"), F.count("*").alias("n")), "pattern-graph")
    able = staged(graph.groupBy("pattern").agg(F.count("*").alias("n_values"), F.sum("n").alias("n"))
                  .where(F.col("n_values") >= support), "patterns")
    plain = F.greatest(F.coalesce("places", F.lit(0)) - F.col("n"), F.lit(0))
    behind = staged(able.join(occurrences(docs, able), "pattern", "left")
                    .select("pattern", (F.col("n_values") + plain + 1).alias("behind")), "pattern-places")
    trusted, before = staged(graph.where(F.col("pattern").rlike(_LABEL)).select("pattern").distinct(), "trusted"), -1
    while (n := trusted.count()) > before:
        before = n
        known = (graph.join(trusted, "pattern", "left_semi").select("value")
                 .union(graph.where("known").select("value")).distinct())
        backed = (graph.join(known, "value", "left_semi").groupBy("pattern").agg(F.count("*").alias("backing"))
                  .where(F.col("backing") >= support).join(behind, "pattern")
                  .where(F.col("backing") >= least * F.col("behind")))
        trusted = staged(trusted.union(backed.select("pattern")).distinct(), "trusted")
    return trusted


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans, learned): matches of the rules, and spans that only the learned patterns find.

    A null text counts as empty and has neither. Rows that share a doc_id are
    judged one by one.
    """
    found = staged(scanned(docs).withColumn("row", F.monotonically_increasing_id()), "personal-data")
    others = (found.select("row", F.explode("others").alias("x"))
              .select("row", "x.start", "x.end", "x.value", F.explode("x.patterns").alias("pattern")))
    learned = (others.join(trusted_patterns(docs, found), "pattern", "left_semi").groupBy("row")
               .agg(F.sort_array(F.collect_set(F.struct("start", "end", "value"))).alias("learned")))
    empty = F.array().cast("array<struct<start: bigint, end: bigint, value: string>>")
    return (found.select("row", "doc_id", "spans").join(learned, "row", "left")
            .select("doc_id", "spans", F.coalesce("learned", empty).alias("learned")))


def masked(docs: DataFrame) -> DataFrame:
    """The documents with each piece of personal data replaced by its kind in angle brackets; columns stay as they are."""
    learned = (personal_data(docs).where("size(learned) > 0 and doc_id is not null").groupBy("doc_id")
               .agg(F.array_distinct(F.flatten(F.collect_list("learned"))).alias("_learned")))

    @F.pandas_udf("string")
    def mask(texts: pd.Series, learned: pd.Series) -> pd.Series:
        return pd.Series([_masked(t, x) for t, x in zip(texts, learned)], dtype=object)

    rows = docs.select("doc_id", "text", F.struct("*").alias("row")).join(learned, "doc_id", "left")
    return rows.select(*[mask("text", "_learned").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def _masked(text: str | None, learned) -> str | None:
    if not text:
        return text
    spans = [(s, e, kind) for kind, s, e in rule_spans(text)]
    for x in learned if learned is not None else ():
        if _digest(text[x["start"]:x["end"]]) == x["value"]:
            spans.append((x["start"], x["end"], "id"))
    if not spans:
        return text
    out, at = [], 0
    for start, end, kind in sorted(spans):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])
