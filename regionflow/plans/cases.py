"""Case-report jobs: daily series, latest totals, roll-ups and rankings.

Each job takes the session and the folder holding the feed tables, and
returns a DataFrame; nothing is collected to the Spark driver except, where a
parameter is left to default, one scalar (such as the latest report day).
All of them start from the per-area report rule in
``regionflow.operators.reports``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionflow.functions.dates import file_day, monday_of
from regionflow.operators.relational import lookup_left
from regionflow.operators.reports import (
    AREA_KEYS,
    area_daily_reports,
    change_from_previous_day,
    country_daily_confirmed,
    daily_sums,
    latest_area_reports,
)
from regionflow.sources.tables import read_table


def _cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_reports")


def area_daily_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean report per area and report day (repeats and revisions resolved)."""
    return area_daily_reports(_cases(spark, tables_dir))


def country_daily_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country confirmed per report day and new cases since the previous calendar day."""
    return country_daily_confirmed(_cases(spark, tables_dir)).select(
        "country_region", "report_date", "confirmed", "new_cases")


def country_new_cases_smoothed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day mean of a country's daily new cases.

    The window frame is a range of days (not rows), so a missing report day
    shortens the average instead of stretching it.
    """
    daily = country_daily_confirmed(_cases(spark, tables_dir))
    w = (Window.partitionBy("country_region")
         .orderBy(F.unix_date("report_date")).rangeBetween(-6, 0))
    return daily.select("country_region", "report_date",
                        F.avg("new_cases").over(w).alias("new_cases_7d"))


def province_daily_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province confirmed per report day and new cases since the previous calendar day."""
    reports = area_daily_reports(_cases(spark, tables_dir)).where(
        F.col("province_state").isNotNull())
    daily = daily_sums(reports, ["country_region", "province_state"], ["confirmed"])
    out = change_from_previous_day(daily, ["country_region", "province_state"],
                                   "report_date", "confirmed", "new_cases")
    return out.select("country_region", "province_state", "report_date", "confirmed", "new_cases")


def _country_latest_totals(case_reports: DataFrame) -> DataFrame:
    latest = latest_area_reports(case_reports)
    return latest.groupBy("country_region").agg(
        F.sum("confirmed").alias("confirmed"), F.sum("deaths").alias("deaths"))


def case_fatality_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest deaths over latest confirmed cases per country, in percent."""
    totals = _country_latest_totals(_cases(spark, tables_dir))
    return totals.select(
        "country_region", "confirmed", "deaths",
        F.try_divide(F.col("deaths").cast("double") * 100.0,
                     F.col("confirmed").cast("double")).alias("case_fatality_pct"))


def _per_100k(value: str) -> F.Column:
    return F.try_divide(F.col(value).cast("double") * 100000.0,
                        F.col("population").cast("double"))


def cases_per_capita_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest confirmed cases and deaths per province per 100,000 residents."""
    latest = latest_area_reports(_cases(spark, tables_dir)).where(
        F.col("province_state").isNotNull())
    prov = latest.groupBy("country_region", "province_state").agg(
        F.sum("confirmed").alias("confirmed"), F.sum("deaths").alias("deaths"))
    codes = read_table(spark, tables_dir, "place_codes").select(
        "country_region", "province_state", "population")
    joined = prov.join(codes, ["country_region", "province_state"], "inner")
    return joined.select("country_region", "province_state", "confirmed", "deaths", "population",
                         _per_100k("confirmed").alias("cases_per_100k"),
                         _per_100k("deaths").alias("deaths_per_100k"))


def region_latest_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest country totals rolled up to the lookup's world regions.

    A country missing from the lookup falls into a NULL region of its own; a
    name listed twice takes the region of its smallest ``idx``.
    """
    totals = _country_latest_totals(_cases(spark, tables_dir))
    flags = read_table(spark, tables_dir, "country_flags")
    with_region = lookup_left(totals, flags, {"country_region": "country_name"}, ["region"],
                              first_by="idx")
    return with_region.groupBy("region").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("confirmed").alias("confirmed"),
        F.sum("deaths").alias("deaths"))


def latest_totals_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest confirmed and deaths per province, per country and for the world.

    One ``ROLLUP`` aggregation computes all three levels in a single pass;
    ``grouping_id`` tells the levels apart, so an area without a province is
    counted in its country and the world but never forms a province row.
    """
    latest = latest_area_reports(_cases(spark, tables_dir))
    rolled = latest.rollup("country_region", "province_state").agg(
        F.grouping_id().alias("gid"),
        F.sum("confirmed").alias("confirmed"),
        F.sum("deaths").alias("deaths"),
        F.count(F.lit(1)).alias("areas"))
    level = (F.when(F.col("gid") == 0, "province")
             .when(F.col("gid") == 1, "country").otherwise("world"))
    return (rolled.where((F.col("gid") != 0) | F.col("province_state").isNotNull())
            .select(level.alias("level"), "country_region", "province_state",
                    "confirmed", "deaths", "areas"))


def latest_report_day(case_reports: DataFrame) -> dt.date:
    """The largest report day in a case feed (one scalar)."""
    return case_reports.agg(F.max(file_day("source_file"))).first()[0]


def top_new_cases_countries(spark: SparkSession, tables_dir: str,
                            end_day: dt.date | str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` countries with the most new cases in the 7 days ending ``end_day``.

    ``end_day`` defaults to the feed's latest report day. The final
    ``orderBy().limit(k)`` plans as a per-partition top-k merged once, so no
    full sort of the countries happens.
    """
    cases = _cases(spark, tables_dir)
    if end_day is None:
        end_day = latest_report_day(cases)
    end = F.lit(end_day).cast("date")
    # The first day's change needs the day before it; older reports are left out before they are resolved.
    recent = cases.where(file_day("source_file").between(F.date_sub(end, 7), end))
    window = country_daily_confirmed(recent).where(F.col("report_date") >= F.date_sub(end, 6))
    sums = window.groupBy("country_region").agg(
        F.sum("new_cases").alias("new_cases_7d")).where(F.col("new_cases_7d").isNotNull())
    top = sums.orderBy(F.col("new_cases_7d").desc(), F.col("country_region").asc()).limit(k)
    w = Window.orderBy(F.col("new_cases_7d").desc(), F.col("country_region").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "country_region", "new_cases_7d")


def weekly_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases per country and Monday-to-Sunday week, with the days counted."""
    daily = country_daily_confirmed(_cases(spark, tables_dir)).where(F.col("new_cases").isNotNull())
    return daily.groupBy("country_region", monday_of("report_date").alias("week_start")).agg(
        F.sum("new_cases").alias("new_cases"), F.count(F.lit(1)).alias("days"))


def first_case_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's first report day with at least one confirmed case."""
    reports = area_daily_reports(_cases(spark, tables_dir)).where(F.col("confirmed") > 0)
    first = reports.groupBy(*AREA_KEYS).agg(
        F.min(F.struct("report_date", "confirmed")).alias("f"))
    return first.select(*AREA_KEYS, F.col("f.report_date").alias("first_case_date"),
                        F.col("f.confirmed").alias("first_confirmed"))


def cumulative_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report days on which an area's cumulative confirmed fell below its previous report."""
    reports = area_daily_reports(_cases(spark, tables_dir)).where(F.col("confirmed").isNotNull())
    w = Window.partitionBy(*AREA_KEYS).orderBy("report_date")
    prev = reports.withColumn("previous_confirmed", F.lag("confirmed").over(w))
    return prev.where(F.col("confirmed") < F.col("previous_confirmed")).select(
        *AREA_KEYS, "report_date", "confirmed", "previous_confirmed",
        (F.col("previous_confirmed") - F.col("confirmed")).alias("drop"))


def approx_new_case_quantiles(spark: SparkSession, tables_dir: str,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each country's daily new cases.

    ``percentile_approx`` keeps a bounded sketch per country, merged across
    partitions; its rank error is at most n / ``accuracy``.
    """
    daily = country_daily_confirmed(_cases(spark, tables_dir)).where(F.col("new_cases").isNotNull())
    return daily.groupBy("country_region").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("new_cases", 0.5, accuracy).alias("p50"),
        F.percentile_approx("new_cases", 0.9, accuracy).alias("p90"))


def cases_with_vaccinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's cumulative cases next to its vaccination counts on the same day.

    Vaccination rows are first reduced to one row per location and date (the
    largest non-NULL figures), so repeats never multiply the join.
    """
    reports = area_daily_reports(_cases(spark, tables_dir))
    vacc = read_table(spark, tables_dir, "vaccinations").groupBy("location", "date").agg(
        F.max("total_vaccinations").alias("total_vaccinations"),
        F.max("people_vaccinated").alias("people_vaccinated"),
        F.max("people_fully_vaccinated").alias("people_fully_vaccinated"))
    joined = reports.join(vacc, (reports["admin2"] == vacc["location"])
                          & (reports["report_date"] == vacc["date"]), "inner")
    return joined.select(*AREA_KEYS, F.col("date"), "confirmed", "deaths",
                         "total_vaccinations", "people_vaccinated", "people_fully_vaccinated")


def count_identity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows where confirmed differs from deaths + recovered + active."""
    cr = _cases(spark, tables_dir)
    parts = F.col("deaths") + F.col("recovered") + F.col("active")
    return cr.where(F.col("confirmed").isNotNull() & F.col("deaths").isNotNull()
                    & F.col("recovered").isNotNull() & F.col("active").isNotNull()
                    & (F.col("confirmed") != parts)).select(
        "source_file", "combined_key", "confirmed", "deaths", "recovered", "active",
        (F.col("confirmed") - parts).alias("difference"))


def new_cases_forecast(spark: SparkSession, tables_dir: str, horizon: int = 14,
                       window_days: int = 7) -> DataFrame:
    """Forecast each country's daily new cases for the ``horizon`` days after its last report.

    A level-and-trend projection per country: the level is the mean of the
    non-NULL new cases over the last ``window_days`` calendar days ending at
    the country's last report day; the trend is that mean minus the mean of
    the ``window_days`` before it, per day. Day ``h`` ahead is forecast as
    ``level + trend * h``, floored at 0 (a count cannot fall below zero).
    Countries without new cases in the last window get no forecast.

    Everything is one aggregation per country over its own daily rows; the
    horizon is expanded with ``sequence``, so no Python runs per row.
    """
    daily = country_daily_confirmed(_cases(spark, tables_dir))
    last = daily.groupBy("country_region").agg(F.max("report_date").alias("_last"))
    lagged = daily.join(last, "country_region").withColumn(
        "_age", F.date_diff(F.col("_last"), F.col("report_date")))
    stats = lagged.groupBy("country_region", "_last").agg(
        F.avg(F.when(F.col("_age") < window_days, F.col("new_cases"))).alias("level"),
        F.avg(F.when((F.col("_age") >= window_days) & (F.col("_age") < 2 * window_days),
                     F.col("new_cases"))).alias("_prior"))
    trend = F.coalesce((F.col("level") - F.col("_prior")) / float(window_days), F.lit(0.0))
    ahead = stats.where(F.col("level").isNotNull()).select(
        "country_region", "_last", "level", trend.alias("trend"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    value = F.greatest(F.lit(0.0), F.col("level") + F.col("trend") * F.col("horizon"))
    return ahead.select("country_region",
                        F.date_add(F.col("_last"), F.col("horizon")).alias("forecast_date"),
                        F.col("horizon").cast("int").alias("horizon"),
                        value.alias("new_cases_forecast"))


def province_new_cases_smoothed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day mean of a province's daily new cases.

    Province confirmed per report day sums its areas' resolved reports;
    new cases are the change from the previous calendar day (NULL without
    it); the mean takes the non-NULL values of the day and the six calendar
    days before it. One row per province and report day with reports.
    """
    reports = area_daily_reports(_cases(spark, tables_dir)).where(F.col("province_state").isNotNull())
    keys = ["country_region", "province_state"]
    daily = change_from_previous_day(daily_sums(reports, keys, ["confirmed"]), keys,
                                      "report_date", "confirmed", "new_cases")
    w = Window.partitionBy(*keys).orderBy(F.unix_date("report_date")).rangeBetween(-6, 0)
    return daily.select(*keys, "report_date", F.avg("new_cases").over(w).alias("new_cases_7d"))


def region_daily_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily new cases per world region of the country lookup.

    A region's new cases on a day sum its countries' non-NULL daily new
    cases (each against the country's previous calendar day), so a country
    missing a day does not show up as a fall; ``countries`` counts the
    countries that contributed. Countries without a lookup row form a NULL
    region; a name listed twice takes its smallest ``idx``.
    """
    daily = country_daily_confirmed(_cases(spark, tables_dir)).where(F.col("new_cases").isNotNull())
    flags = read_table(spark, tables_dir, "country_flags")
    with_region = lookup_left(daily, flags, {"country_region": "country_name"}, ["region"], first_by="idx")
    return with_region.groupBy("region", "report_date").agg(
        F.sum("new_cases").alias("new_cases"), F.count(F.lit(1)).alias("countries"))
