"""The dashboard table of one country: newest cases, deaths and doses per state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionflow.functions.casts import whole_number
from regionflow.functions.dates import file_day, parse_date
from regionflow.functions.text import trim_blanks
from regionflow.sinks.tables import name_tables, warehouse_copy
from regionflow.sources.tables import read_table


def country_of_feed(codes: DataFrame, feed: DataFrame) -> str | None:
    """The country whose provinces include the most states of the vaccination feed; ties go to the first by name."""
    states = feed.select(trim_blanks("state").alias("province_state")).distinct()
    row = (codes.join(states.withColumn("state", F.col("province_state")), "province_state", "left")
           .groupBy("country_region").agg(F.count_distinct("state").alias("n"))
           .orderBy(F.desc("n"), "country_region").first())
    return row and row["country_region"]


def newest_area_cases(reports: DataFrame, country: str | None) -> DataFrame:
    """Newest figures of each area of a country; of several reports on its last day the newest and largest counts."""
    figures = F.struct(file_day("source_file").alias("day"), "last_update", "confirmed", "deaths", "recovered", "active")
    newest = (reports.where(trim_blanks("country_region") == F.lit(country)).groupBy("province_state", "admin2")
              .agg(F.max(figures).alias("newest")))
    return newest.select("province_state", "admin2", "newest.*")


def newest_district_doses(feed: DataFrame) -> DataFrame:
    """First and second doses of each district on the last day it reported."""
    by_day = (feed.groupBy(trim_blanks("state").alias("province_state"), "district",
                           parse_date("updated_on", ("dd/MM/yyyy",)).alias("day"))
              .agg(F.max(whole_number("first_dose_administered")).alias("first_doses"),
                   F.max(whole_number("second_dose_administered")).alias("second_doses")))
    newest = by_day.groupBy("province_state", "district").agg(
        F.max(F.struct("day", "first_doses", "second_doses")).alias("newest"))
    return newest.select("province_state", "district", "newest.*")


def state_dashboard_refresh(spark: SparkSession, tables_dir: str, country: str | None = None,
                            prefix: str = "dashboard") -> DataFrame:
    """Refresh a country's dashboard: one row per coded state, with nulls where it has no facts.

    Three named tables are replaced in full: ``<prefix>_cases`` per area,
    ``<prefix>_doses`` per district and ``<prefix>_states``, which is returned.
    They change only after all three are written.
    """
    codes, feed = read_table(spark, tables_dir, "place_codes"), read_table(spark, tables_dir, "state_vaccine_feed")
    country = country or country_of_feed(codes, feed)
    folders = {
        f"{prefix}_cases": warehouse_copy(newest_area_cases(read_table(spark, tables_dir, "case_reports"), country), f"{prefix}_cases"),
        f"{prefix}_doses": warehouse_copy(newest_district_doses(feed), f"{prefix}_doses")}
    cases, doses = (spark.read.parquet(path) for path in folders.values())
    states = (codes.where(F.col("country_region") == F.lit(country)).select("province_state", "code", "population")
              .join(cases.groupBy("province_state").agg(F.sum("confirmed").alias("confirmed"), F.sum("deaths").alias("deaths")),
                    "province_state", "left")
              .join(doses.groupBy("province_state").agg(F.sum("first_doses").alias("first_doses"),
                                                        F.sum("second_doses").alias("second_doses")), "province_state", "left"))
    folders[f"{prefix}_states"] = warehouse_copy(states, f"{prefix}_states")
    name_tables(spark, folders)
    return spark.table(f"{prefix}_states")
