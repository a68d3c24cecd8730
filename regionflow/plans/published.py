"""Jobs over published feeds: the merged cases-and-vaccinations feed and the restated case series."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionflow.functions.text import trim_blanks
from regionflow.operators.metrics import wide_to_reports
from regionflow.operators.reports import AREA_KEYS, REPORT_COLUMNS, area_rows
from regionflow.session import run_folder
from regionflow.sinks.tables import table_replace_as
from regionflow.sources.tables import read_table

CONTINENT_TOTALS = ("total_cases", "total_deaths", "total_vaccinations", "people_fully_vaccinated")
DATED_MEASURES = ("total_cases", "total_deaths", "total_tests", "people_vaccinated", "people_fully_vaccinated")


def location_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's newest known figure of every dashboard measure, with its date.

    Measures are reported on different days, so each one has its own latest
    date. All of them come from one pre-aggregated pass over the feed.
    """
    measures = (*DATED_MEASURES, "population")
    newest = read_table(spark, tables_dir, "merged_feed").groupBy("location").agg(
        *[F.max(F.when(F.col(m).isNotNull(), F.struct("date", m))).alias(m) for m in measures])
    dated = [c for m in DATED_MEASURES for c in (F.col(f"{m}.{m}").alias(m), F.col(f"{m}.date").alias(f"{m}_date"))]
    return newest.select("location", *dated, F.col("population.population").alias("population")).withColumn(
        "fully_vaccinated_per_hundred",
        F.try_divide(F.lit(100.0) * F.col("people_fully_vaccinated"), F.col("population").cast("double")))


def continent_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative cases, deaths and doses per continent and day, and for the world (continent NULL).

    A location counts with its newest figure so far. Instead of repeating that
    figure on every later day, each location gives its changes; they are summed
    per continent and day, and added up over the calendar afterwards.
    """
    feed = read_table(spark, tables_dir, "merged_feed").where("continent is not null and date is not null")
    daily = feed.groupBy("continent", "location", "date").agg(*[F.max(m).alias(m) for m in CONTINENT_TOTALS])
    earlier = Window.partitionBy("continent", "location").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    changes = daily.select("continent", "date", *[
        (F.col(m) - F.coalesce(F.last(m, ignorenulls=True).over(earlier), F.lit(0))).alias(m) for m in CONTINENT_TOTALS])
    summed = changes.groupingSets([["continent", "date"], ["date"]], "continent", "date").agg(
        *[F.sum(m).alias(m) for m in CONTINENT_TOTALS])

    span = feed.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    first, last = span.first() or (None, None)
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    calendar = summed.select("continent").distinct().select("continent", days.alias("date"))
    so_far = Window.partitionBy("continent").orderBy("date")
    every_day = calendar.alias("c").join(
        summed.alias("s"), F.expr("c.continent <=> s.continent and c.date = s.date"), "left")
    return every_day.select("c.continent", "c.date", *[F.col(f"s.{m}") for m in CONTINENT_TOTALS]).select(
        "continent", "date", *[F.sum(m).over(so_far).alias(m) for m in CONTINENT_TOTALS])


def restated_case_history(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Best case history per area and day: the restated series where it has a figure, daily reports elsewhere.

    The history is written as a table of its own; the raw reports stay as they
    are. Both sources go through one aggregation instead of a join, so an area
    with very many repeated reports is reduced before the shuffle.
    """
    keys = [*AREA_KEYS, "report_date"]
    reports = area_rows(read_table(spark, tables_dir, "case_reports")).where("report_date is not null").select(
        *keys, F.struct(*REPORT_COLUMNS).alias("report"))
    series = wide_to_reports(read_table(spark, tables_dir, "confirmed_wide"), AREA_KEYS, "restated").select(
        trim_blanks("country_region").alias("country_region"), "province_state", "admin2",
        F.col("date").alias("report_date"), F.col("restated").alias("series"))
    both = reports.unionByName(series, allowMissingColumns=True).groupBy(*keys).agg(
        F.max("report").alias("report"), F.max("series").alias("series"))
    history = both.select(*keys, F.coalesce("series", "report.confirmed").alias("confirmed"),
                          "report.deaths", "report.recovered",
                          (F.col("series") != F.col("report.confirmed")).alias("restated"))
    return table_replace_as(history, os.path.join(target_dir or run_folder(spark, "restated_case_history"), "history"))
