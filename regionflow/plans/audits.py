"""Data-quality audits of the case feeds: copies, revisions, stale times, drift, reconciliation.

Audits report what a loader would otherwise hide; none of them changes data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionflow.functions.dates import file_day
from regionflow.functions.text import trim_blanks
from regionflow.operators.metrics import wide_to_reports
from regionflow.operators.reports import AREA_KEYS, area_daily_reports
from regionflow.sources.tables import read_table


def duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case rows occurring more than once (all columns equal, NULL equal to NULL), with copies."""
    cr = read_table(spark, tables_dir, "case_reports")
    return cr.groupBy(*cr.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def _keyed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    cr = read_table(spark, tables_dir, "case_reports")
    return cr.select(trim_blanks("country_region").alias("country_region"), "province_state", "admin2",
                     file_day("source_file").alias("report_date"), "last_update",
                     "confirmed", "deaths", "recovered", "active")


def report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area report days with more than one distinct set of figures.

    Two aggregation levels (distinct figure sets, then per area and day)
    rather than a distinct count, so each level is pre-aggregated map-side.
    """
    keys = [*AREA_KEYS, "report_date"]
    versions = _keyed_rows(spark, tables_dir).select(
        *keys, "confirmed", "deaths", "recovered", "active").distinct()
    return versions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("confirmed").alias("min_confirmed"),
        F.max("confirmed").alias("max_confirmed")).where(F.col("versions") >= 2)


def stale_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports whose update time is not later than the area's latest time on earlier days.

    A running maximum over a range frame that ends one day before the row's
    report day; the window holds one area's distinct (day, time) pairs.
    """
    rows = _keyed_rows(spark, tables_dir).where(F.col("last_update").isNotNull()).select(
        *AREA_KEYS, "report_date", "last_update").distinct()
    w = (Window.partitionBy(*AREA_KEYS).orderBy(F.unix_date("report_date"))
         .rangeBetween(Window.unboundedPreceding, -1))
    prev = rows.withColumn("previous_last_update", F.max("last_update").over(w))
    return prev.where(F.col("last_update") <= F.col("previous_last_update"))


def reports_wide_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area days where the daily report's confirmed count differs from the wide series cell.

    The wide series is unpivoted in place and joined on the area keys
    (NULL-safe) and the day, so both sides shuffle on the same keys once.
    """
    reports = area_daily_reports(read_table(spark, tables_dir, "case_reports")).where(
        F.col("confirmed").isNotNull())
    wide = read_table(spark, tables_dir, "confirmed_wide")
    cells = wide_to_reports(wide, list(AREA_KEYS), value="wide_confirmed")
    r, c = reports.alias("r"), cells.alias("c")
    cond = ((F.col("r.country_region") == F.col("c.country_region"))
            & F.col("r.province_state").eqNullSafe(F.col("c.province_state"))
            & (F.col("r.admin2") == F.col("c.admin2"))
            & (F.col("r.report_date") == F.col("c.date")))
    joined = r.join(c, cond, "inner").where(F.col("r.confirmed") != F.col("c.wide_confirmed"))
    return joined.select("r.country_region", "r.province_state", "r.admin2", "r.report_date",
                         F.col("r.confirmed").alias("report_confirmed"),
                         F.col("c.wide_confirmed").alias("wide_confirmed"),
                         (F.col("r.confirmed") - F.col("c.wide_confirmed")).alias("difference"))


def column_drift_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report file: which synonymous test and fatality columns are filled, and conflicts."""
    us = read_table(spark, tables_dir, "us_reports")
    old_t, new_t = F.col("people_tested").isNotNull(), F.col("total_test_results").isNotNull()
    return us.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(old_t).alias("old_tests"),
        F.count_if(new_t).alias("new_tests"),
        F.count_if(old_t & new_t).alias("both_tests"),
        F.count_if(old_t & new_t & (F.col("people_tested") != F.col("total_test_results")))
        .alias("conflicting_tests"),
        F.count_if(F.col("mortality_rate").isNotNull()).alias("old_ratio"),
        F.count_if(F.col("case_fatality_ratio").isNotNull()).alias("new_ratio"))


def us_area_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hot country's reports, one per county, state and day, tests reconciled.

    The chosen row has the largest last_update, then confirmed, then tests
    (NULL lowest), again as one struct maximum.
    """
    us = read_table(spark, tables_dir, "us_reports")
    rows = us.select("admin2", "province_state", file_day("source_file").alias("report_date"),
                     "last_update", "confirmed",
                     F.coalesce("total_test_results", "people_tested").alias("tests"),
                     "deaths", "people_hospitalized")
    best = rows.groupBy("admin2", "province_state", "report_date").agg(
        F.max(F.struct("last_update", "confirmed", "tests", "deaths", "people_hospitalized")).alias("b"))
    return best.select("admin2", "province_state", "report_date", "b.*")


def us_state_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily state totals of cases, deaths, tests and hospitalisations for the hot country."""
    return us_area_daily(spark, tables_dir).groupBy("province_state", "report_date").agg(
        F.count(F.lit(1)).alias("areas"), F.sum("confirmed").alias("confirmed"),
        F.sum("deaths").alias("deaths"), F.sum("tests").alias("tests"),
        F.sum("people_hospitalized").alias("people_hospitalized"))


def test_positivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day test positivity per province: new cases over new tests across a week.

    The value seven days earlier is read with a range frame of exactly that
    day, so a missing day gives NULL instead of a shifted comparison.
    """
    daily = us_area_daily(spark, tables_dir).groupBy("province_state", "report_date").agg(
        F.sum("confirmed").alias("confirmed"), F.sum("tests").alias("tests"))
    w = Window.partitionBy("province_state").orderBy(F.unix_date("report_date")).rangeBetween(-7, -7)
    prior = daily.select("*", F.count(F.lit(1)).over(w).alias("_has"),
                         F.max("confirmed").over(w).alias("_c7"), F.max("tests").over(w).alias("_t7"))
    denom = F.col("tests") - F.col("_t7")
    pos = F.when((F.col("_has") > 0) & (denom > 0),
                 (F.col("confirmed") - F.col("_c7")).cast("double") / denom.cast("double"))
    return prior.select("province_state", "report_date", "confirmed", "tests", pos.alias("positivity_7d"))


def area_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of report days missing inside an area's reporting span.

    Each area's distinct report days are ordered; a gap is every stretch of
    calendar days between two consecutive report days. One row per gap:
    gap_start, gap_end and missing_days. The window holds one area's days.
    """
    days = _keyed_rows(spark, tables_dir).select(*AREA_KEYS, "report_date").distinct()
    w = Window.partitionBy(*AREA_KEYS).orderBy("report_date")
    nxt = days.withColumn("_next", F.lead("report_date").over(w))
    gaps = nxt.where(F.date_diff("_next", "report_date") > 1)
    return gaps.select(*AREA_KEYS, F.date_add("report_date", 1).alias("gap_start"),
                       F.date_sub("_next", 1).alias("gap_end"),
                       (F.date_diff("_next", "report_date") - 1).cast("int").alias("missing_days"))
