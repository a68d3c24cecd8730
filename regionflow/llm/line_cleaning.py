"""Clean documents line by line, then judge them by what is left.

Each line is tested for missing end punctuation, navigation, symbols, shouting
and boilerplate. Failing lines go, and a document that loses more than half of
its characters is rejected. Counts over whole texts come first and reject very
short and very repetitive documents. All of it is column expressions within one
row, so the job needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACES = r"[ \t-\r]+"
_SYMBOLS = "#*$%&|<>"
_END_OF_SENTENCE = r"""[.!?…:;。！？؟۔।]["'”’»」）)\]]*\s*$"""
#: Phrases of notices that sites repeat on every page.
_BOILERPLATE = (r"(?i)all rights reserved|licensed under|terms of (use|service)|privacy policy|cookie policy"
                r"|we use cookies|enable javascript|click here|subscribe to our|share this")


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def words_of(text: Column) -> Column:
    """Array of the white-space separated words of a text; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SPACES), "")


def with_repeated_words(rows: DataFrame, words: str = "_words") -> DataFrame:
    """Add n_repeat_words: how many words lie in a run of three words that occurs at least twice.

    The runs are sorted by hash with their places, so that equal ones become
    neighbours. Each step is a column of its own, as a lambda function would
    otherwise compute the whole array again for every element.
    """
    runs = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                   F.lit(1), F.greatest(F.lit(0), F.size(words) - 2))
    rows = rows.withColumn("_runs", runs)
    placed = F.sort_array(F.transform("_runs", lambda r, i: F.struct(r.alias("run"), i.alias("at"))))
    any_twice = F.size(F.array_distinct("_runs")) < F.size("_runs")
    rows = rows.withColumn("_placed", F.when(any_twice, placed))
    again = F.filter("_placed", lambda p, i: (F.get("_placed", i - 1)["run"] == p["run"])
                     | (F.get("_placed", i + 1)["run"] == p["run"]))
    covered = F.array_distinct(F.flatten(F.transform(again, lambda p: F.sequence(p["at"], p["at"] + 2))))
    counted = F.when(F.col("_placed").isNotNull(), F.size(covered)).otherwise(0).cast("long")
    return rows.withColumn("n_repeat_words", counted).drop("_runs", "_placed")


def line_passes(line: Column, paragraph: int = 200) -> Column:
    """Whether a line reads like prose: a finished sentence or a long paragraph that is no menu, noise, shouting or notice.

    A line of more than ``paragraph`` characters needs no end punctuation: menus and
    titles are shorter, and long paragraphs are often cut off in mid-sentence.
    """
    return ((line.rlike(_END_OF_SENTENCE) | (F.length(line) > paragraph))
            & (F.length(line) - F.length(_without(line, "|»›•")) < 3)
            & ((F.length(line) - F.length(_without(line, _SYMBOLS))) * 10 <= F.length(line))
            & ~((F.upper(line) == line) & (F.lower(line) != line) & (F.length(line) > 20))
            & ~line.rlike(_BOILERPLATE))


def clean_lines(docs: DataFrame, max_loss: float = 0.5, paragraph: int = 200) -> DataFrame:
    """Counts, verdict and cleaned text of each document.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, clean_text, loss (share of characters removed) and kept. A null
    text counts as empty and fails. Other columns pass through; the added ones
    replace columns of the same name.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text",
             "loss", "kept")
    rows = docs.drop(*added, "_words", "_lines", "_runs", "_placed").select(
        "*", words_of(F.col("text")).alias("_words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]")).alias("_lines"))
    counted = with_repeated_words(rows).select(
        "*", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, _SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.array_join(F.filter("_lines", lambda line: line_passes(line, paragraph)), "\n").alias("clean_text"))
    total = F.length(F.array_join("_lines", "\n"))
    judged = counted.select(
        "*", ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        F.when(total > 0, 1 - F.length("clean_text") / total).otherwise(F.lit(0.0)).alias("loss"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("loss") <= max_loss)).drop("_words", "_lines")
