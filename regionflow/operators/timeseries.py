"""Cumulative series per place: reported totals, raw daily change, gap filling, smoothing.

Every window here is partitioned by the series key (a place, or a place and
vaccine), so one task holds one series of at most one row per calendar day,
whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reported_totals(df: DataFrame, keys: Sequence[str], date: str, total: str) -> DataFrame:
    """The reported total per key and date: the largest non-NULL value of that date.

    Dates whose rows are all NULL are unreported and give no row.
    """
    return (df.groupBy(*keys, date).agg(F.max(total).alias(total))
            .where(F.col(total).isNotNull()))


def daily_change_raw(df: DataFrame, keys: Sequence[str], date: str, total: str,
                     out: str = "daily_change_raw") -> DataFrame:
    """Change in a cumulative total, only between two consecutive reported days.

    The first day, and any day after a gap, gets NULL; negative changes stay.
    """
    rep = reported_totals(df, keys, date, total)
    w = Window.partitionBy(*keys).orderBy(date)
    return rep.withColumn(
        out, F.when(F.date_diff(F.col(date), F.lag(date).over(w)) == 1,
                    F.col(total) - F.lag(total).over(w)))


def interpolate_daily(df: DataFrame, keys: Sequence[str], date: str, total: str) -> DataFrame:
    """Every calendar day from a key's first to its last reported day, gaps filled linearly.

    Each reported day carries its successor (``lead``) and expands into the
    days up to it, so no calendar spine or global date table is built. A day
    ``d`` between reported days ``a < d < b`` gets
    ``total(a) + (total(b) - total(a)) * (d - a) / (b - a)``. Output columns:
    keys, date, total (double) and ``reported``.
    """
    rep = reported_totals(df, keys, date, total)
    w = Window.partitionBy(*keys).orderBy(date)
    spans = rep.select(*keys, F.col(date).alias("_a"), F.col(total).alias("_ta"),
                       F.lead(date).over(w).alias("_b"), F.lead(total).over(w).alias("_tb"))
    last = F.coalesce(F.date_sub(F.col("_b"), 1), F.col("_a"))
    days = spans.select(*keys, "_a", "_ta", "_b", "_tb",
                        F.explode(F.sequence(F.col("_a"), last, F.expr("INTERVAL 1 DAY"))).alias(date))
    step = F.date_diff(F.col(date), F.col("_a"))
    span = F.date_diff(F.col("_b"), F.col("_a"))
    filled = F.when(step == 0, F.col("_ta").cast("double")).otherwise(
        F.col("_ta").cast("double") + (F.col("_tb") - F.col("_ta")).cast("double") * step / span)
    return days.select(*keys, F.col(date), filled.alias(total), (step == 0).alias("reported"))


def smoothed_daily(df: DataFrame, keys: Sequence[str], date: str, total: str,
                   days: int = 7, out: str = "daily_smoothed") -> DataFrame:
    """Trailing ``days``-day mean of the daily change of the gap-filled series.

    The change of the first day is NULL; the mean uses the non-NULL changes
    within the window (fewer than ``days`` at the start). No rounding.
    """
    filled = interpolate_daily(df, keys, date, total)
    w = Window.partitionBy(*keys).orderBy(date)
    change = filled.withColumn("_chg", F.col(total) - F.lag(total).over(w))
    frame = Window.partitionBy(*keys).orderBy(F.unix_date(F.col(date))).rangeBetween(-(days - 1), 0)
    return change.select(*keys, date, F.avg("_chg").over(frame).alias(out))


def downward_revisions(df: DataFrame, keys: Sequence[str], date: str, total: str) -> DataFrame:
    """Reported days whose total fell below the previous reported day's.

    Columns: keys, date, total, previous_date, previous_total, drop.
    """
    rep = reported_totals(df, keys, date, total)
    w = Window.partitionBy(*keys).orderBy(date)
    prev = rep.select(*keys, date, total, F.lag(date).over(w).alias("previous_date"),
                      F.lag(total).over(w).alias("previous_total"))
    return prev.where(F.col(total) < F.col("previous_total")).withColumn(
        "drop", F.col("previous_total") - F.col(total))
