"""Load jobs: raw files and feeds into typed tables, refreshed or appended.

Every job writes its tables under a fresh run folder inside the shared
checkpoint folder (``regionflow.session.run_folder``) unless the caller
passes ``target_dir``; inputs and outputs therefore never share a folder, and
a rerun never duplicates rows of an earlier run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionflow.functions.casts import whole_number
from regionflow.functions.dates import file_day, parse_date
from regionflow.operators.columns import drop_columns, harmonize_columns, rename_columns
from regionflow.operators.relational import enrich_inner, latest_per_key, sort_by_key, union_by_name
from regionflow.session import run_folder
from regionflow.sinks.tables import (
    name_tables,
    replace_tables,
    table_append,
    table_refresh,
    table_replace_as,
    warehouse_copy,
)
from regionflow.sources.report_lines import (
    accepted_case_rows,
    classify_lines,
    folder_lines,
    header_layouts,
    line_accounting,
    rejected_lines,
)
from regionflow.sources.tables import read_table

REPORT_LINES_DDL = "file_name string, line_no bigint, line string"


def _folder(spark: SparkSession, job: str, target_dir: str | None) -> str:
    return target_dir or run_folder(spark, job)


def read_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw report lines, read with their explicit schema."""
    lines = spark.read.schema(REPORT_LINES_DDL).parquet(os.path.join(tables_dir, "report_lines.parquet"))
    return lines


def load_report_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Parse raw lines, replace ``folder``/report_lines in full and return the case table in it.

    Every line is parsed and written once, in a partition for its kind: accepted lines
    are the case table, rejected ones stand beside it with their reasons.
    """
    stored = replace_tables(folder, {"report_lines": classify_lines(lines)}, partition_by=["kind"])["report_lines"]
    return accepted_case_rows(stored)


def global_daily_cases_load(spark: SparkSession, tables_dir: str,
                            target_dir: str | None = None) -> DataFrame:
    """Load every raw daily report file into one typed case table.

    Ragged lines are accepted, lines with an unconvertible field are kept
    apart in a rejects table with file, line number and reason, and the case
    table is replaced in full.
    """
    folder = _folder(spark, "global_daily_cases_load", target_dir)
    return load_report_lines(read_report_lines(spark, tables_dir), folder)


def report_folder_load(spark: SparkSession, landing: str, table: str = "case_report_lines") -> DataFrame:
    """Load a folder of daily report files, plain and gzipped, into the named ``table``.

    Columns are bound by each file's own header. Rejected lines go to
    ``<table>_rejects`` with file, line number and reason. Both tables are
    replaced in full once all files are loaded, so a failed load changes neither.
    """
    folder = run_folder(spark, "report_folder_load")
    classified = replace_tables(folder, {"report_lines": classify_lines(folder_lines(spark, landing))})["report_lines"]
    name_tables(spark, {table: warehouse_copy(accepted_case_rows(classified), table),
                        f"{table}_rejects": warehouse_copy(rejected_lines(classified), f"{table}_rejects")})
    return spark.table(table)


def latest_report_file(lines: DataFrame) -> str | None:
    """The file name of the latest report day (one scalar), ties by name."""
    row = lines.where(F.col("line_no") == 1).agg(
        F.max(F.struct(file_day("file_name"), F.col("file_name"))).alias("m")).first()
    return None if row["m"] is None else row["m"]["file_name"]


def single_report_refresh(spark: SparkSession, tables_dir: str, file_name: str | None = None,
                          target_dir: str | None = None) -> DataFrame:
    """Replace the case table by the accepted lines of one report file.

    ``file_name`` defaults to the latest day's file. A file that does not
    exist leaves the table empty. The equality filter on ``file_name`` is
    pushed into the Parquet scan.
    """
    lines = read_report_lines(spark, tables_dir)
    if file_name is None:
        file_name = latest_report_file(lines)
    folder = _folder(spark, "single_report_refresh", target_dir)
    chosen = lines.where(F.col("file_name") == F.lit(file_name))
    return load_report_lines(chosen, folder)


# Daily report files of the first half of 2021, the default landing pattern.
DEFAULT_FILE_PATTERN = r".*0[1-6]-[0-9]{2}-2021[^/]*\.csv"


def pattern_report_load(spark: SparkSession, tables_dir: str,
                        pattern: str = DEFAULT_FILE_PATTERN,
                        target_dir: str | None = None) -> DataFrame:
    """Load only the report files whose whole name matches ``pattern``."""
    lines = read_report_lines(spark, tables_dir)
    chosen = lines.where(F.col("file_name").rlike(f"^(?:{pattern})$"))
    folder = _folder(spark, "pattern_report_load", target_dir)
    return load_report_lines(chosen, folder)


def report_rejects_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file: all lines, header lines, blank lines, accepted and rejected."""
    return line_accounting(classify_lines(read_report_lines(spark, tables_dir)))


def header_layouts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file: header text, column count, byte-order mark, CRLF and data lines."""
    return header_layouts(read_report_lines(spark, tables_dir))


# Upper-case target columns of the hot country's case table, in table order.
US_CASE_COLUMNS = (
    "PROVINCE_STATE", "COUNTRY_REGION", "LAST_UPDATE", "LAT", "LONG_", "CONFIRMED", "DEATHS",
    "RECOVERED", "ACTIVE", "INCIDENT_RATE", "TOTAL_TEST_RESULTS", "PEOPLE_HOSPITALIZED",
    "CASE_FATALITY_RATIO", "TESTING_RATE", "HOSPITALIZATION_RATE",
)

# Synonymous source columns: the first non-NULL of each list, in order, wins.
US_SYNONYMS = {
    "total_test_results": ("total_test_results", "people_tested"),
    "case_fatality_ratio": ("case_fatality_ratio", "mortality_rate"),
}


def us_cases_table(reports: DataFrame) -> DataFrame:
    """The hot country's reports with synonyms reconciled and upper-case names."""
    harmonized = harmonize_columns(reports, US_SYNONYMS)
    renamed = rename_columns(harmonized, {c.lower(): c for c in US_CASE_COLUMNS})
    return renamed.select(*US_CASE_COLUMNS)


def us_daily_cases_load(spark: SparkSession, tables_dir: str,
                        target_dir: str | None = None) -> DataFrame:
    """Load the hot country's daily reports into the upper-case case table (full refresh)."""
    folder = _folder(spark, "us_daily_cases_load", target_dir)
    table = us_cases_table(read_table(spark, tables_dir, "us_reports"))
    return table_replace_as(table, os.path.join(folder, "us_cases"))


LOCATION_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")


def vaccine_locations_table(locations: DataFrame) -> DataFrame:
    """Location metadata with ``last_observation_date`` read as a date."""
    return locations.withColumn(
        "last_observation_date", parse_date("last_observation_date", LOCATION_DATE_FORMATS))


def vaccine_locations_load(spark: SparkSession, tables_dir: str,
                           target_dir: str | None = None) -> DataFrame:
    """Append location metadata, dates normalised, to the collection table."""
    folder = _folder(spark, "vaccine_locations_load", target_dir)
    path = os.path.join(folder, "locations")
    table = vaccine_locations_table(read_table(spark, tables_dir, "vaccine_locations"))
    return table_append(table, path, load=tables_dir)


VACCINATION_FEEDS = ("vaccinations", "doses_by_vaccine", "doses_by_age")


def vaccination_feeds_load(spark: SparkSession, tables_dir: str,
                           target_dir: str | None = None) -> DataFrame:
    """Append each vaccination feed unchanged to its own table; report rows loaded.

    Each feed's table keeps the feed's schema. ``rows`` counts the rows that
    the tables hold. Loading the same folder again adds nothing.
    """
    folder = _folder(spark, "vaccination_feeds_load", target_dir)
    counts = []
    for feed in VACCINATION_FEEDS:
        rows = table_append(read_table(spark, tables_dir, feed), os.path.join(folder, feed), load=tables_dir)
        counts.append(rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(feed).alias("feed"), "rows"))
    return union_by_name(counts)


COMBINED_COLUMNS = ("location", "date", "vaccine", "total_vaccinations", "people_vaccinated",
                    "people_fully_vaccinated")


def combine_vaccination_feeds(frames: list[DataFrame]) -> DataFrame:
    """Stack feeds by column name and keep the combined columns, upper-cased."""
    stacked = union_by_name(frames)
    for c in COMBINED_COLUMNS:
        if c not in stacked.columns:
            stacked = stacked.withColumn(c, F.lit(None))
    return stacked.select(*[F.col(c).alias(c.upper()) for c in COMBINED_COLUMNS])


def country_vaccinations_combine(spark: SparkSession, tables_dir: str,
                                 target_dir: str | None = None) -> DataFrame:
    """Combine the per-location feeds into one upper-case table, replaced in full."""
    folder = _folder(spark, "country_vaccinations_combine", target_dir)
    combined = combine_vaccination_feeds([read_table(spark, tables_dir, "vaccinations"),
                                          read_table(spark, tables_dir, "doses_by_vaccine")])
    return table_replace_as(combined, os.path.join(folder, "global_countries"))


def focus_country(spark: SparkSession, tables_dir: str) -> str | None:
    """The country of ``place_codes`` that names the most states of the state feed.

    A bounded scalar: distinct feed states (few) matched to the fixed code
    table, counted per country.
    """
    states = read_table(spark, tables_dir, "state_vaccine_feed").select(
        F.col("state").alias("province_state")).distinct()
    codes = read_table(spark, tables_dir, "place_codes").select("province_state", "country_region")
    row = (states.join(codes, "province_state").groupBy("country_region").count()
           .orderBy(F.col("count").desc(), "country_region").first())
    return None if row is None else row["country_region"]


def largest_coded_country(spark: SparkSession, tables_dir: str) -> str | None:
    """The country with the most rows in ``place_codes`` (ties by name)."""
    row = (read_table(spark, tables_dir, "place_codes").groupBy("country_region").count()
           .orderBy(F.col("count").desc(), "country_region").first())
    return None if row is None else row["country_region"]


def latest_state_snapshot(spark: SparkSession, tables_dir: str, country: str | None = None,
                          target_dir: str | None = None) -> DataFrame:
    """One country's newest figures per province, with code and population.

    Steps, each written as a table: the country's rows (filter pushed into
    the scan), the latest rows per province (every tie kept), and the serving
    table joined to the place codes. Returned sorted by province.
    """
    cases = read_table(spark, tables_dir, "case_reports")
    if country is None:
        country = largest_coded_country(spark, tables_dir)
    folder = _folder(spark, "latest_state_snapshot", target_dir)
    filtered = table_replace_as(
        cases.where(F.col("country_region") == F.lit(country)).select(
            "province_state", "country_region", "last_update", "deaths", "recovered", "active",
            "confirmed"),
        os.path.join(folder, "country_cases"))
    latest = table_replace_as(latest_per_key(filtered, ["province_state"], "last_update"),
                              os.path.join(folder, "latest_per_province"))
    codes = read_table(spark, tables_dir, "place_codes")
    served = enrich_inner(latest, codes, {"province_state": "province_state",
                                          "country_region": "country_region"},
                          ["code", "population"])
    serving = table_replace_as(
        served.select("province_state", "last_update", "deaths", "recovered", "active", "confirmed",
                      "code", "population"),
        os.path.join(folder, "superset"))
    return sort_by_key(serving, "province_state")


# Columns of the state vaccination feed that the serving table leaves out.
STATE_FEED_DROPPED = ("transgender_individuals_vaccinated", "total_sputnik_v_administered", "aefi",
                      "age_18_45_years", "age_45_60_years", "age_60_plus_years")

STATE_FEED_COUNTS = (
    "total_doses_administered", "total_sessions_conducted", "total_sites",
    "first_dose_administered", "second_dose_administered", "male_individuals_vaccinated",
    "female_individuals_vaccinated", "total_covaxin_administered",
    "total_covishield_administered", "total_individuals_vaccinated",
)


def clean_state_feed(feed: DataFrame) -> DataFrame:
    """Drop the six unused columns, read ``updated_on`` as dd/MM/yyyy, counts as BIGINT."""
    kept = drop_columns(feed, STATE_FEED_DROPPED)
    return kept.select(
        parse_date("updated_on", ("dd/MM/yyyy",)).alias("updated_on"),
        "state", "district",
        *[whole_number(c).alias(c) for c in STATE_FEED_COUNTS])


def state_vaccine_table(spark: SparkSession, tables_dir: str, country: str | None = None,
                        target_dir: str | None = None) -> DataFrame:
    """Clean and reload the state feed, then serve it joined to state codes and population."""
    if country is None:
        country = focus_country(spark, tables_dir)
    folder = _folder(spark, "state_vaccine_table", target_dir)
    loaded = table_refresh(clean_state_feed(read_table(spark, tables_dir, "state_vaccine_feed")),
                           os.path.join(folder, "state_vaccines"))
    codes = read_table(spark, tables_dir, "place_codes").where(F.col("country_region") == F.lit(country))
    served = enrich_inner(loaded, codes, {"state": "province_state"}, ["code", "population"])
    return table_replace_as(served, os.path.join(folder, "state_vaccine_superset"))


def location_vaccine_table(spark: SparkSession, tables_dir: str,
                           target_dir: str | None = None) -> DataFrame:
    """Reload the vaccination series, then serve it joined to location metadata."""
    folder = _folder(spark, "location_vaccine_table", target_dir)
    series = read_table(spark, tables_dir, "vaccinations").select(
        "location", "date", "total_vaccinations", "people_vaccinated", "people_fully_vaccinated",
        "total_distributed")
    loaded = table_refresh(series, os.path.join(folder, "vaccinations"))
    meta = read_table(spark, tables_dir, "vaccine_locations")
    served = enrich_inner(loaded, meta, {"location": "location"}, ["iso_code", "vaccines", "source_name"])
    return table_replace_as(served, os.path.join(folder, "vaccine_superset"))
