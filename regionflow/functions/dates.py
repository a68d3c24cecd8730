"""Date and timestamp parsing as Spark column expressions.

All parsers are lenient in the ANSI sense: text that does not fit gives NULL
instead of failing the job. ``strict=True`` turns a miss into an error, for
loads that must not continue on bad input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three layouts of the "Last Update" field in raw daily report files.
REPORT_TIMESTAMP_FORMATS = ("M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-ddTHH:mm:ss")

_SLASH_TS = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"
_ISO_TS = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"

_DATE_PATTERNS = {
    "yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}$",
    "dd/MM/yyyy": r"^\d{2}/\d{2}/\d{4}$",
    "d/M/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$",
    "M/d/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$",
    "MM-dd-yyyy": r"^\d{2}-\d{2}-\d{4}$",
}


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, formats: Sequence[str] = ("yyyy-MM-dd",),
               strict: bool = False) -> Column:
    """Text to DATE, trying ``formats`` in order; the first that fits wins.

    Each format is also checked against the whole text, so a trailing time or
    other junk never half-parses. Unparseable text gives NULL, or raises when
    ``strict``.
    """
    text = _as_col(c)
    tries = []
    for fmt in formats:
        parsed = F.try_to_date(text, fmt)
        pattern = _DATE_PATTERNS.get(fmt)
        if pattern is not None:
            parsed = F.when(text.rlike(pattern), parsed)
        tries.append(parsed)
    out = F.coalesce(*tries) if len(tries) > 1 else tries[0]
    if strict:
        out = F.when(text.isNull() | out.isNotNull(), out).otherwise(
            F.raise_error(F.concat(F.lit("unparseable date: "), text)))
    return out


def format_date(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Render a date or timestamp as text, ISO date by default (time dropped)."""
    return F.date_format(_as_col(c), fmt)


def file_day(source_file: str | Column) -> Column:
    """The report day named by a daily report file, ``[folder/]MM-dd-yyyy[...].csv``.

    The file's base name starts with the day; a name that does not gives NULL.
    """
    base = F.substring_index(_as_col(source_file), "/", -1)
    return F.try_to_date(F.substring(base, 1, 10), "MM-dd-yyyy")


def parse_report_timestamp(c: str | Column) -> Column:
    """A raw "Last Update" text to TIMESTAMP_NTZ.

    Accepts exactly ``M/d/yyyy H:mm``, ``yyyy-MM-dd HH:mm:ss`` and
    ``yyyy-MM-ddTHH:mm:ss``; anything else, including impossible dates, gives
    NULL. The slash layout is rewritten to ISO order first (one- or two-digit
    fields are valid in Spark's timestamp cast), so every branch is a plain
    cast that never depends on the session time zone.
    """
    text = _as_col(c)
    slash_iso = F.regexp_replace(text, _SLASH_TS, "$3-$1-$2 $4:$5:00")
    return (
        F.when(text.rlike(_SLASH_TS), slash_iso.try_cast("timestamp_ntz"))
        .when(text.rlike(_ISO_TS), text.try_cast("timestamp_ntz"))
    )


def monday_of(c: str | Column) -> Column:
    """The Monday that starts the calendar week (Monday to Sunday) of a date."""
    return F.date_trunc("week", _as_col(c)).cast("date")
