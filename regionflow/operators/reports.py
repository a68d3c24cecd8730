"""Resolving raw daily case reports into one report per area and day.

Raw case feeds repeat rows, publish revised figures for the same area and
day, and sometimes carry a country name with a stray trailing blank. Every
case query starts from the same resolution rule:

* an *area* is (country_region with end blanks trimmed, province_state,
  admin2); a NULL province is a value of its own;
* the *report day* is the ``MM-dd-yyyy`` date in the file name;
* the area's report for a day is the row with the largest ``last_update``,
  then the largest confirmed, deaths, recovered and active (NULL lowest).

The choice is a single ``max`` over a struct whose field order is exactly the
tie-break order, because Spark orders structs field by field with NULL lowest.
``max`` is associative, so Spark pre-aggregates on the map side before the
shuffle: a country holding a third of all rows still sends only one partial
row per area and day and per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionflow.functions.dates import file_day
from regionflow.functions.text import trim_blanks

AREA_KEYS = ("country_region", "province_state", "admin2")
FIGURES = ("confirmed", "deaths", "recovered", "active")
REPORT_COLUMNS = ("last_update",) + FIGURES


def area_rows(case_reports: DataFrame) -> DataFrame:
    """Raw rows keyed by area and report day, with only the columns reports need."""
    return case_reports.select(
        trim_blanks("country_region").alias("country_region"),
        F.col("province_state"),
        F.col("admin2"),
        file_day("source_file").alias("report_date"),
        *[F.col(c) for c in REPORT_COLUMNS],
    )


def _best(*cols: str):
    return F.max(F.struct(*[F.col(c) for c in cols])).alias("best")


def area_daily_reports(case_reports: DataFrame) -> DataFrame:
    """One resolved report per area and report day.

    Columns: country_region, province_state, admin2, report_date, last_update,
    confirmed, deaths, recovered, active.
    """
    rows = area_rows(case_reports)
    keys = list(AREA_KEYS) + ["report_date"]
    return rows.groupBy(*keys).agg(_best(*REPORT_COLUMNS)).select(
        *keys, *[F.col("best." + c).alias(c) for c in REPORT_COLUMNS])


def latest_area_reports(case_reports: DataFrame) -> DataFrame:
    """Each area's report on its largest report day.

    Putting the day first in the struct makes one aggregation pick the latest
    day and, within it, the winning report: no join back, no window.
    """
    rows = area_rows(case_reports)
    cols = ("report_date",) + REPORT_COLUMNS
    return rows.groupBy(*AREA_KEYS).agg(_best(*cols)).select(
        *AREA_KEYS, *[F.col("best." + c).alias(c) for c in cols])


def daily_sums(reports: DataFrame, keys: Sequence[str], values: Sequence[str],
               date_col: str = "report_date") -> DataFrame:
    """Sum report figures per ``keys`` and day; NULL figures are skipped."""
    return reports.groupBy(*keys, date_col).agg(*[F.sum(v).alias(v) for v in values])


def change_from_previous_day(df: DataFrame, keys: Sequence[str], date_col: str,
                             value: str, out: str) -> DataFrame:
    """``value`` minus its value on the previous calendar day of the same key.

    NULL when the previous calendar day has no row. The window is partitioned
    by the series key, so each task holds one series (at most one row per
    day), never a whole table.
    """
    w = Window.partitionBy(*keys).orderBy(date_col)
    prev_date = F.lag(date_col).over(w)
    prev_value = F.lag(value).over(w)
    return df.withColumn(
        out, F.when(F.date_diff(F.col(date_col), prev_date) == 1, F.col(value) - prev_value))


def country_daily_confirmed(case_reports: DataFrame) -> DataFrame:
    """Country confirmed per report day, with day-over-day new cases.

    Only days where the country's sum is not NULL have a row.
    """
    reports = area_daily_reports(case_reports)
    daily = daily_sums(reports, ["country_region"], ["confirmed"]).where(
        F.col("confirmed").isNotNull())
    return change_from_previous_day(daily, ["country_region"], "report_date",
                                    "confirmed", "new_cases")
