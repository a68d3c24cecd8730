"""Derived vaccination and case metrics: per capita, dose counts, shares, lists, reshaping."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionflow.functions.text import split_list


def per_capita(df: DataFrame, value: str, population: str, scale: float = 100.0,
               out: str | None = None) -> DataFrame:
    """``value`` per ``scale`` people; NULL when the population is 0 or NULL."""
    rate = F.try_divide(F.col(value).cast("double") * float(scale), F.col(population).cast("double"))
    return df.withColumn(out or f"{value}_per_{int(scale)}", rate)


def dose_counts(doses: DataFrame, keys: Sequence[str], person: str = "person_id",
                record: str = "dose_id", required: str = "doses_required") -> DataFrame:
    """Doses given, people with a dose and people fully vaccinated, per key.

    Records repeated with the same ``record`` id count once. A person is fully
    vaccinated in a group when their record count there reaches their largest
    ``required``. Rows are hash-partitioned once on (keys, person); that
    partitioning already clusters both the per-record de-duplication and the
    per-person count, so the distinct count needs no shuffle of its own. The
    person key spreads a place holding a third of all doses over all tasks,
    and the outer per-place aggregate is pre-aggregated per partition.
    """
    per_person = doses.repartition(*keys, person).groupBy(*keys, person).agg(
        F.count_distinct(record).alias("_n"), F.max(required).alias("_req"))
    return per_person.groupBy(*keys).agg(
        F.sum("_n").alias("total_doses"),
        F.count(F.lit(1)).alias("people_vaccinated"),
        F.count_if(F.col("_n") >= F.col("_req")).alias("people_fully_vaccinated"))


def share_doses_used(df: DataFrame, administered: str, distributed: str,
                     out: str = "share_doses_used") -> DataFrame:
    """Doses administered over doses shipped; NULL when nothing was shipped."""
    return df.withColumn(out, F.try_divide(F.col(administered).cast("double"),
                                           F.col(distributed).cast("double")))


SPECIAL_PREFIX = "OWID_"


def flag_special_locations(df: DataFrame, code: str = "iso_code", out: str = "is_special") -> DataFrame:
    """Flag aggregate and sub-national rows by their ``OWID_`` code prefix; nothing is dropped."""
    return df.withColumn(out, F.startswith(F.col(code), F.lit(SPECIAL_PREFIX)))


def sorted_name_set(values: Column) -> Column:
    """Aggregate: the distinct trimmed, non-empty names, sorted by code point."""
    names = F.collect_set(F.nullif(F.trim(values), F.lit("")))
    return F.array_sort(names)


def vaccine_list(df: DataFrame, key: str = "location", date: str = "date",
                 vaccine: str = "vaccine") -> DataFrame:
    """Per place: the vaccines used so far (sorted, distinct) and the last report date.

    The set per place is bounded by the number of vaccine names, not by rows.
    """
    return df.groupBy(key).agg(sorted_name_set(F.col(vaccine)).alias("vaccines"),
                               F.max(date).alias("last_observation_date"))


def listed_names(c: str | Column) -> Column:
    """A comma-separated list field to a sorted array of distinct trimmed names."""
    col = F.col(c) if isinstance(c, str) else c
    return F.array_sort(F.array_distinct(split_list(col)))


def day_columns(columns: Sequence[str], prefix: str = "d_") -> list[str]:
    """The wide series' day columns (``d_yyyy_mm_dd``), in column order."""
    return [c for c in columns if c.startswith(prefix) and _day_of(c, prefix) is not None]


def _day_of(name: str, prefix: str = "d_") -> dt.date | None:
    try:
        return dt.datetime.strptime(name[len(prefix):], "%Y_%m_%d").date()
    except ValueError:
        return None


def wide_to_reports(wide: DataFrame, keys: Sequence[str], value: str = "confirmed",
                    prefix: str = "d_") -> DataFrame:
    """Unpivot one column per day into one row per key and day; NULL cells give no row.

    Each wide row becomes one array of its day values, exploded with its
    position in place (no shuffle); the position indexes a literal array of
    the days' dates. This keeps the generated code small however many day
    columns there are, unlike one projection or struct per day; both arrays
    are built from one SQL text each, so the plan is made in a few JVM calls.
    """
    days = day_columns(wide.columns, prefix)
    dates = F.expr("array(" + ", ".join(f"DATE'{_day_of(d, prefix)}'" for d in days) + ")")
    cells = F.expr("posexplode(array(" + ", ".join(f"`{d}`" for d in days) + f")) AS (_pos, `{value}`)")
    long = wide.select(*keys, cells).where(F.col(value).isNotNull())
    return long.select(*keys, F.element_at(dates, F.col("_pos") + 1).alias("date"), value)


def reports_to_wide(reports: DataFrame, keys: Sequence[str], date: str, value: str,
                    days: Sequence[dt.date], prefix: str = "d_") -> DataFrame:
    """Pivot long daily rows into one column per given day (``d_yyyy_mm_dd``).

    The day list is passed explicitly, so Spark skips the distinct-value
    discovery job and the column set is stable across runs.
    """
    labels = {d: f"{prefix}{d:%Y_%m_%d}" for d in days}
    wide = reports.groupBy(*keys).pivot(date, list(days)).agg(F.sum(value))
    return wide.selectExpr(*[f"`{k}`" for k in keys],
                           *[f"`{d.isoformat()}` AS `{labels[d]}`" for d in days])
