"""Joins, aggregates, set operations and ordering over feeds and lookups.

No join forces a strategy: Spark broadcasts a side whose size it knows to be
small, before the run or once adaptive execution has measured it, and shuffles
otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _key_match(on: Mapping[str, str], left: str = "f", right: str = "d") -> Column:
    """``left.k1 = right.v1 AND ...`` for the aliased fact and dimension."""
    cond = None
    for lcol, rcol in on.items():
        c = F.col(f"{left}.{lcol}") == F.col(f"{right}.{rcol}")
        cond = c if cond is None else cond & c
    return cond


def enrich_inner(fact: DataFrame, dim: DataFrame, on: Mapping[str, str],
                 dim_columns: Sequence[str]) -> DataFrame:
    """Add ``dim_columns`` by exact key match; unmatched facts are dropped.

    ``on`` maps fact columns to dimension columns (names may differ). A key
    repeated in the dimension multiplies the fact row, as a SQL join does.
    """
    d = dim.select(*dict.fromkeys([*on.values(), *dim_columns]))
    f = fact.alias("f")
    dd = d.alias("d")
    return f.join(dd, _key_match(on), "inner").select("f.*", *[F.col(f"d.{c}").alias(c) for c in dim_columns])


def lookup_left(fact: DataFrame, dim: DataFrame, on: Mapping[str, str],
                dim_columns: Sequence[str], default: str | None = None,
                first_by: str | None = None) -> DataFrame:
    """Attach ``dim_columns`` to every fact row; a miss gives NULL or ``default``.

    With ``first_by``, a key repeated in the lookup yields the row with the
    smallest ``first_by`` value, so each fact row stays one row.
    """
    keys = list(on.values())
    d = dim
    if first_by is not None:
        d = d.groupBy(*keys).agg(
            F.min_by(F.struct(*dim_columns), F.col(first_by)).alias("_pick")
        ).select(*keys, *[F.col("_pick." + c).alias(c) for c in dim_columns])
    d = d.select(*keys, *dim_columns)
    f = fact.alias("f")
    dd = d.alias("d")
    out_cols = [
        (F.coalesce(F.col(f"d.{c}"), F.lit(default)) if default is not None else F.col(f"d.{c}")).alias(c)
        for c in dim_columns
    ]
    return f.join(dd, _key_match(on), "left").select("f.*", *out_cols)


def unmatched_rows(fact: DataFrame, dim: DataFrame, on: Mapping[str, str]) -> DataFrame:
    """Fact rows that find no dimension row (a left anti join)."""
    d = dim.select(*on.values()).distinct().alias("d")
    return fact.alias("f").join(d, _key_match(on), "left_anti")


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Every row whose ``ts`` equals its key's largest ``ts``; all ties stay.

    Rows with a NULL key or NULL time never qualify, as in the join form
    ``t JOIN (SELECT k, max(ts) m FROM t GROUP BY k) ON k = k AND ts = m``.
    The per-key maxima are a partial/final hash aggregate (skew-safe: a hot
    key is pre-aggregated per partition) joined back on (key, ts); that side
    has one row per key, so adaptive execution broadcasts it at run time.
    """
    clean = df.dropna(subset=[*keys, ts])
    maxima = clean.groupBy(*keys).agg(F.max(ts).alias(ts))
    return clean.join(maxima, [*keys, ts], "left_semi")


def group_max(df: DataFrame, keys: Sequence[str], col: str, alias: str | None = None) -> DataFrame:
    """The largest ``col`` per key."""
    return df.groupBy(*keys).agg(F.max(col).alias(alias or col))


def wide_group_sum(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Sum many value columns per key in one pass; an all-NULL group gives 0.

    One aggregate over all columns keeps the plan a single partial/final
    aggregate however many columns there are. The expressions are handed to
    Spark as one map and one list of SQL texts, so building the plan costs
    two calls into the JVM rather than several per column.
    """
    summed = df.groupBy(*keys).agg({c: "sum" for c in value_cols})
    return summed.selectExpr(*[f"`{k}`" for k in keys],
                             *[f"coalesce(`sum({c})`, 0) AS `{c}`" for c in value_cols])


def distinct_keys(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of a column (order is not kept)."""
    return df.select(col).distinct()


def row_count(df: DataFrame) -> int:
    """Number of rows of a table, as one scalar."""
    return df.agg(F.count(F.lit(1)).alias("n")).first()["n"]


def string_concat_agg(df: DataFrame, keys: Sequence[str], cols: str | Sequence[str], order_by: str,
                      sep: str = "") -> DataFrame:
    """Join all non-NULL values of each of ``cols`` per key into one text, in ``order_by`` order."""
    names = [cols] if isinstance(cols, str) else cols
    texts = [F.expr(f"listagg(`{c}`, '{sep}') WITHIN GROUP (ORDER BY `{order_by}`)").alias(c) for c in names]
    return df.groupBy(*keys).agg(*texts)


def sort_by_key(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Order rows ascending; use as the final step, since stored tables keep no order."""
    return df.orderBy(*cols)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames aligned by column name; a column one frame lacks is NULL there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def except_keys(a: DataFrame, b: DataFrame, a_col: str, b_col: str | None = None) -> DataFrame:
    """Distinct values of ``a_col`` in ``a`` absent from ``b`` (set difference)."""
    return a.select(a_col).subtract(b.select(F.col(b_col or a_col).alias(a_col)))
