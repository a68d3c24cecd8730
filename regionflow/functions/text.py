"""Text clean-up expressions for place names and raw CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"

# Columns of a raw CSV line that are read; further ones are ignored.
MAX_FIELDS = 64


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: str | Column) -> Column:
    """Remove blanks (spaces) at both ends; other characters are kept."""
    return F.trim(_as_col(c))


def strip_line(c: str | Column, drop_bom: Column | bool = False) -> Column:
    """A raw CSV line without trailing carriage returns and, optionally, a leading BOM."""
    line = F.regexp_replace(_as_col(c), "\r+$", "")
    if drop_bom is False:
        return line
    no_bom = F.regexp_replace(line, "^" + BOM, "")
    if drop_bom is True:
        return no_bom
    return F.when(drop_bom, no_bom).otherwise(line)


def header_key(c: str | Column) -> Column:
    """Normalise a CSV header name: lower case, without '/', ' ' and '_'."""
    return F.regexp_replace(F.lower(_as_col(c)), "[/ _]", "")


def split_list(c: str | Column, sep: str = ",") -> Column:
    """A separated list in one text field to an array of trimmed, non-empty names."""
    parts = F.transform(F.split(_as_col(c), sep), lambda x: F.trim(x))
    return F.filter(parts, lambda x: x != "")


def csv_fields(c: str | Column) -> Column:
    """A CSV line's first ``MAX_FIELDS`` fields as an array, unquoted; missing and bare empty ones are NULL.

    The parsed line is passed on as a lambda's argument, so it is parsed once, not for every field.
    """
    names = [f"c{i}" for i in range(MAX_FIELDS)]
    options = {"quote": '"', "escape": '"', "maxColumns": "1000000"}
    parsed = F.from_csv(_as_col(c), ", ".join(f"{n} string" for n in names), options)
    return F.get(F.transform(F.array(parsed), lambda line: F.array(*[line[n] for n in names])), 0)


def csv_field_count(c: str | Column) -> Column:
    """How many fields a CSV line has: one more than its commas outside double quotes."""
    bare = F.regexp_replace(_as_col(c), '"[^"]*+"', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1
