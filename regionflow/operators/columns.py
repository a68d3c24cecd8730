"""Column-level operators: drop, rename, reconcile, select, filter and recode.

All of them build a single projection or filter, so Catalyst fuses any chain
of them into one step and prunes unused columns at the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove named columns; a name that does not exist is an error.

    Spark's own ``drop`` ignores unknown names, which hides a drifted feed.
    """
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing columns: {missing}")
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by mapping in one projection; names not present are ignored.

    Each column is renamed at most once (``a->b`` and ``b->c`` do not chain).
    """
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])


def harmonize_columns(df: DataFrame, synonyms: Mapping[str, Sequence[str]],
                      types: Mapping[str, str] | None = None) -> DataFrame:
    """Merge synonymous source columns into one target column each.

    ``synonyms`` maps a target name to its source names in priority order; the
    first non-NULL present source wins. A target with no source present is a
    typed NULL (``types`` gives the type, string by default). Sources are
    dropped; other columns keep their place.
    """
    types = types or {}
    sources = {s for names in synonyms.values() for s in names}
    out = [F.col(f"`{c}`") for c in df.columns if c not in sources and c not in synonyms]
    for target, names in synonyms.items():
        present = [F.col(f"`{n}`") for n in names if n in df.columns]
        if not present:
            value = F.lit(None).cast(types.get(target, "string"))
        elif len(present) == 1:
            value = present[0]
        else:
            value = F.coalesce(*present)
        out.append(value.alias(target))
    return df.select(*out)


def select_columns(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Choose and order columns."""
    return df.select(*cols)


def filter_equals(df: DataFrame, col: str, value: Any) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly (NULL never matches)."""
    return df.where(F.col(col) == F.lit(value))


def slice_location(df: DataFrame, col: str, value: Any) -> DataFrame:
    """Rows of one place, without the now constant key column."""
    return filter_equals(df, col, value).drop(col)


def add_constant_column(df: DataFrame, name: str, value: Any) -> DataFrame:
    """Add (or replace) a column holding one value."""
    return df.withColumns({name: F.lit(value)})


def conditional_update(df: DataFrame, col: str, condition: Column, value: Any) -> DataFrame:
    """Overwrite ``col`` with ``value`` where ``condition`` holds."""
    v = value if isinstance(value, Column) else F.lit(value)
    return df.withColumn(col, F.when(condition, v).otherwise(F.col(col)))


def recode_aliases(df: DataFrame, col: str, aliases: Mapping[str, str]) -> DataFrame:
    """Rewrite exact matches of old names to their new names, in one pass.

    Each old name has exactly one target; a target is never mapped again. The
    map becomes a literal ``map`` expression, so no join or shuffle is needed
    however large the table.
    """
    if not aliases:
        return df
    pairs = []
    for old, new in aliases.items():
        pairs += [F.lit(old), F.lit(new)]
    lookup = F.create_map(*pairs)
    recoded = F.coalesce(F.try_element_at(lookup, F.col(col)), F.col(col))
    return df.withColumn(col, F.when(F.col(col).isNull(), F.col(col)).otherwise(recoded))
