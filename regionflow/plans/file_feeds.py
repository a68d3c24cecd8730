"""Feeds that arrive as folders of CSV files with drifting headers, loaded into tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from regionflow.session import run_folder
from regionflow.sinks.load_history import append_new_files
from regionflow.sinks.tables import table_replace_as
from regionflow.sources.headed_files import HeadedFiles

# Columns of the hot country's case table, each with the names that its files have given it over time.
US_FILE_COLUMNS = {
    "PROVINCE_STATE": ("string", ["province_state"]),
    "COUNTRY_REGION": ("string", ["country_region"]),
    "LAST_UPDATE": ("timestamp_ntz", ["last_update"]),
    "LAT": ("double", ["lat"]),
    "LONG_": ("double", ["long_"]),
    "CONFIRMED": ("bigint", ["confirmed"]),
    "DEATHS": ("bigint", ["deaths"]),
    "RECOVERED": ("bigint", ["recovered"]),
    "ACTIVE": ("bigint", ["active"]),
    "INCIDENT_RATE": ("double", ["incident_rate"]),
    "TOTAL_TEST_RESULTS": ("bigint", ["total_test_results", "people_tested"]),
    "PEOPLE_HOSPITALIZED": ("bigint", ["people_hospitalized"]),
    "CASE_FATALITY_RATIO": ("double", ["case_fatality_ratio", "mortality_rate"]),
    "TESTING_RATE": ("double", ["testing_rate"]),
    "HOSPITALIZATION_RATE": ("double", ["hospitalization_rate"]),
}

COUNTRY_FILE_COLUMNS = {
    "LOCATION": ("string", ["location"]),
    "DATE": ("date", ["date"]),
    "VACCINE": ("string", ["vaccine"]),
    "SOURCE_URL": ("string", ["source_url"]),
    "TOTAL_VACCINATIONS": ("bigint", ["total_vaccinations"]),
    "PEOPLE_VACCINATED": ("bigint", ["people_vaccinated"]),
    "PEOPLE_FULLY_VACCINATED": ("bigint", ["people_fully_vaccinated"]),
}

VACCINATION_FILE_COLUMNS = {
    name: (kind, [name]) for name, kind in (
        ("location", "string"), ("iso_code", "string"), ("date", "date"), ("total_vaccinations", "bigint"),
        ("people_vaccinated", "bigint"), ("people_fully_vaccinated", "bigint"), ("total_distributed", "bigint"))
}


def us_report_files_load(spark: SparkSession, landing: str, target_dir: str | None = None) -> DataFrame:
    """Load the hot country's daily report files into its upper-case case table, replaced in full.

    Tests and fatality go by two names each. They are resolved in every file's header,
    and within a row the newer name counts first.
    """
    folder = target_dir or run_folder(spark, "us_report_files_load")
    return table_replace_as(HeadedFiles(spark, landing).select(US_FILE_COLUMNS), os.path.join(folder, "us_cases"))


def country_files_combine(spark: SparkSession, landing: str, target_dir: str | None = None) -> DataFrame:
    """Stack vaccination files, one per location and with differing columns, into one upper-case table, replaced in full."""
    folder = target_dir or run_folder(spark, "country_files_combine")
    return table_replace_as(HeadedFiles(spark, landing).select(COUNTRY_FILE_COLUMNS), os.path.join(folder, "global_countries"))


def vaccination_files_append(spark: SparkSession, landing: str, target_dir: str) -> DataFrame:
    """Append the vaccination files that no earlier load took, and return the whole table.

    The load history in ``target_dir`` outlives the session, so offering the same files
    again adds nothing.
    """
    return append_new_files(spark, landing, target_dir, VACCINATION_FILE_COLUMNS)
