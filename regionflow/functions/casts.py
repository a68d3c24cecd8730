"""Typed conversion of text and loosely typed numbers, without failing jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A count in a raw report: digits, optionally followed by ".0" (a float round trip).
COUNT_PATTERN = r"^[0-9]+(\.0)?$"
# A plain decimal number with optional sign and exponent.
DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(c: str | Column) -> Column:
    """Count text to BIGINT: ``123`` and ``123.0`` convert, anything else is NULL."""
    text = _as_col(c)
    return F.when(text.rlike(COUNT_PATTERN),
                  F.regexp_replace(text, r"\.0$", "").try_cast("bigint"))


def parse_double(c: str | Column) -> Column:
    """Decimal text to DOUBLE; anything but a plain number is NULL."""
    text = _as_col(c)
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


def whole_number(c: str | Column) -> Column:
    """A DOUBLE holding a whole number to BIGINT; fractions and NULL give NULL."""
    v = _as_col(c)
    return F.when(v == F.floor(v), v.try_cast("bigint"))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert the named columns to the given Spark SQL types, NULL on failure.

    Text counts written as ``3.0`` are accepted for integer targets (they go
    through ``parse_count``); other casts use ``try_cast``. Columns not named
    keep their place and type.
    """
    integer_types = {"bigint", "long", "int", "integer", "smallint", "tinyint"}
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    exprs = []
    for name in df.columns:
        t = types.get(name)
        if t is None:
            exprs.append(F.col(name))
        elif t in integer_types and name in string_cols:
            exprs.append(parse_count(F.col(name)).try_cast(t).alias(name))
        elif t in integer_types and df.schema[name].dataType.simpleString() in ("double", "float"):
            exprs.append(whole_number(F.col(name)).try_cast(t).alias(name))
        else:
            exprs.append(F.col(name).try_cast(t).alias(name))
    return df.select(*exprs)
