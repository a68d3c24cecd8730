"""Keeping a current case table up to date by merging batches of daily reports.

The current table holds one resolved report per area and report day and is
stored partitioned by ``report_date``. A batch only rewrites the report days
it touches: their stored rows and the batch rows are merged with the same
struct maximum that resolves reports, which is idempotent (merging a batch
twice changes nothing) and order-free (late batches for old days are fine).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionflow.functions.dates import file_day
from regionflow.operators.reports import AREA_KEYS, REPORT_COLUMNS, area_daily_reports
from regionflow.session import run_folder
from regionflow.sinks.tables import upsert_by_partition
from regionflow.sources.tables import read_table

CURRENT_COLUMNS = (*AREA_KEYS, "report_date", *REPORT_COLUMNS)


def merge_reports(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Resolve stored and incoming reports of the same area and day to one row."""
    rows = new if old is None else old.unionByName(new)
    keys = [*AREA_KEYS, "report_date"]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*REPORT_COLUMNS)).alias("b"))
    return best.select(*keys, *[F.col("b." + c).alias(c) for c in REPORT_COLUMNS])


def upsert_case_reports(batch: DataFrame, table_path: str) -> DataFrame:
    """Merge a batch of raw case report rows into the current table at ``table_path``."""
    resolved = area_daily_reports(batch).select(*CURRENT_COLUMNS)
    return upsert_by_partition(resolved, table_path, "report_date", merge_reports)


def day_batches(first: dt.date, last: dt.date, days_per_batch: int) -> list[tuple[dt.date, dt.date]]:
    """Consecutive day ranges covering ``first`` to ``last``."""
    out, start = [], first
    while start <= last:
        end = min(last, start + dt.timedelta(days=days_per_batch - 1))
        out.append((start, end))
        start = end + dt.timedelta(days=1)
    return out


def case_report_upsert(spark: SparkSession, tables_dir: str, days_per_batch: int = 280,
                       target_dir: str | None = None) -> DataFrame:
    """Merge the case feed into a persistent current table, batch by batch of report days.

    Batches are ranges of report days, newest first so later batches bring
    older days; the last batch is then merged a second time to show that a
    rerun changes nothing. Returns the current table.
    """
    cases = read_table(spark, tables_dir, "case_reports")
    day = file_day("source_file")
    bounds = cases.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    folder = target_dir or run_folder(spark, "case_report_upsert")
    path = os.path.join(folder, "current_cases")
    if bounds["lo"] is None:
        return spark.createDataFrame([], area_daily_reports(cases).select(*CURRENT_COLUMNS).schema)
    batches = list(reversed(day_batches(bounds["lo"], bounds["hi"], days_per_batch)))
    for lo, hi in batches + batches[-1:]:
        upsert_case_reports(cases.where(day.between(F.lit(lo), F.lit(hi))), path)
    return spark.read.parquet(path).select(*CURRENT_COLUMNS)
