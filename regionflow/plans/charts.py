"""Chart feeds: wide roll-ups, lookup checks, name recoding and per-location extracts."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionflow.functions.dates import file_day
from regionflow.operators.columns import recode_aliases as recode
from regionflow.operators.metrics import day_columns
from regionflow.operators.metrics import reports_to_wide as pivot_days
from regionflow.operators.metrics import wide_to_reports as unpivot_days
from regionflow.operators.reports import country_daily_confirmed
from regionflow.operators.relational import lookup_left, string_concat_agg, unmatched_rows, wide_group_sum
from regionflow.session import run_folder
from regionflow.sinks.files import csv_export, split_export
from regionflow.sources.csv import csv_scan
from regionflow.sources.tables import read_table

def country_wide_totals(spark: SparkSession, tables_dir: str, miss_default: str | None = None,
                        target_dir: str | None = None, join_repeats: str | None = None) -> DataFrame:
    """Chart table: one row per country, one column per day, then region and flag image.

    Provinces are summed per day in one partial/final aggregate over the
    ``d_yyyy_mm_dd`` columns only, so identifier columns such as ``uid`` and
    ``code3`` are never summed (an all-NULL group gives 0); the lookup is a checked broadcast
    left join. A country missing from the lookup gets NULL region and image,
    or ``miss_default`` when given. Of a country that the lookup holds twice the first
    row counts; with ``join_repeats`` its texts are joined by that sign instead. The
    table is also written as CSV.
    """
    wide = read_table(spark, tables_dir, "confirmed_wide")
    days = day_columns(wide.columns)
    totals = wide_group_sum(wide, ["country_region"], days)
    flags = read_table(spark, tables_dir, "country_flags")
    if join_repeats is not None:
        joined = string_concat_agg(flags, ["country_name"], ["region", "image_url"], "idx", join_repeats)
        flags = joined.withColumn("idx", F.lit(0))
    out = lookup_left(totals, flags, {"country_region": "country_name"}, ["region", "image_url"],
                      default=miss_default, first_by="idx")
    folder = target_dir or run_folder(spark, "country_wide_totals")
    return _write_wide(out, os.path.join(folder, "country_wide_totals_csv"))


def state_wide_totals(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """County rows summed to their province per day, over the day columns only."""
    wide = read_table(spark, tables_dir, "confirmed_wide")
    out = wide_group_sum(wide.where(F.col("province_state").isNotNull()),
                         ["country_region", "province_state"], day_columns(wide.columns))
    folder = target_dir or run_folder(spark, "state_wide_totals")
    return _write_wide(out, os.path.join(folder, "state_wide_totals_csv"))


def _write_wide(df: DataFrame, path: str) -> DataFrame:
    """Write a chart table as CSV and return it read back, so callers do not recompute it."""
    csv_export(df, path)
    return csv_scan(df.sparkSession, path, df.schema)


def country_lookup_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries of the wide series without an exact lookup row, with their area counts."""
    wide = read_table(spark, tables_dir, "confirmed_wide")
    counts = wide.groupBy("country_region").agg(F.count(F.lit(1)).alias("areas"))
    flags = read_table(spark, tables_dir, "country_flags")
    return unmatched_rows(counts, flags, {"country_region": "country_name"})


def lookup_name_key(c: F.Column) -> F.Column:
    """A lookup name reduced for matching: no control characters, no leading
    ``The ``, no trailing ``, qualifier`` such as ``, Rep.``."""
    no_ctrl = F.regexp_replace(c, "[\\x{0080}-\\x{009F}\\x{0000}-\\x{001F}]", "")
    no_the = F.regexp_replace(no_ctrl, "^The ", "")
    return F.trim(F.regexp_replace(no_the, ",[^,]*$", ""))


def derive_aliases(lookup_names: DataFrame, feed_names: DataFrame) -> dict[str, str]:
    """Alias map from lookup spellings to feed spellings, by ``lookup_name_key``.

    Only names without an exact counterpart on either side are paired, and
    only when the pairing is unique, so every old name has one target. The
    map has at most one entry per country and is the only thing collected.
    """
    lk = lookup_names.select(F.col("name").alias("old")).distinct()
    fd = feed_names.select(F.col("name").alias("new")).distinct()
    old_only = lk.join(fd, lk["old"] == fd["new"], "left_anti")
    new_only = fd.join(lk, fd["new"] == lk["old"], "left_anti")
    pairs = old_only.join(new_only, lookup_name_key(F.col("old")) == F.col("new"))
    unique = pairs.groupBy("old").agg(F.count(F.lit(1)).alias("n"), F.min("new").alias("new")).where("n = 1")
    return {r["old"]: r["new"] for r in unique.collect()}


def recode_aliases(spark: SparkSession, tables_dir: str,
                   aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Rewrite lookup country names to the case feeds' spelling by an alias map.

    Without an explicit map, one is derived from the lookup and the wide
    series' country names (``derive_aliases``).
    """
    flags = read_table(spark, tables_dir, "country_flags")
    if aliases is None:
        feed = read_table(spark, tables_dir, "confirmed_wide").select(F.col("country_region").alias("name"))
        aliases = derive_aliases(flags.select(F.col("country_name").alias("name")), feed)
    return recode(flags, "country_name", aliases).select("idx", "country_name", "region", "image_url")


def wide_to_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide cumulative series back as long rows, one per area and reported day."""
    wide = read_table(spark, tables_dir, "confirmed_wide")
    return unpivot_days(wide, ["uid", "country_region", "province_state", "admin2"])


# Columns of the merged feed that charts need, in the extracts' order.
EXTRACT_DDL = (
    "location string, date date, total_cases bigint, new_cases bigint, new_cases_smoothed double, total_deaths bigint, "
    "new_deaths bigint, new_deaths_smoothed double, new_tests bigint, total_tests bigint, positive_rate double, "
    "tests_per_case double, total_vaccinations bigint, people_vaccinated bigint, people_fully_vaccinated bigint, "
    "new_vaccinations bigint")
EXTRACT_COLUMNS = tuple(column.split()[0] for column in EXTRACT_DDL.split(", "))


def cases_vaccine_extracts(spark: SparkSession, tables_dir: str,
                           locations: Sequence[str] | DataFrame | None = None,
                           target_dir: str | None = None) -> DataFrame:
    """Prune the merged cases-and-vaccinations feed to its chart columns and write one CSV extract per location.

    The pruned feed is written as CSV with a header; the extracts are one
    partitioned write of the chosen locations, so each location's file lacks
    the location column (it moves into the folder name). ``locations``
    defaults to every location of the feed; a name without rows
    gives an empty extract. Returns the extracts read back, with
    ``extract`` naming the location.
    """
    folder = target_dir or run_folder(spark, "cases_vaccine_extracts")
    pruned_path = os.path.join(folder, "pruned_csv")
    csv_export(read_table(spark, tables_dir, "merged_feed").select(*EXTRACT_COLUMNS), pruned_path)
    written = csv_scan(spark, pruned_path, EXTRACT_DDL)
    if locations is None:
        chosen = written.select("location")
    elif isinstance(locations, DataFrame):
        chosen = locations.select(F.col(locations.columns[0]).alias("location"))
    else:
        chosen = spark.createDataFrame([(x,) for x in locations], "location string")
    extracts_path = os.path.join(folder, "extracts")
    split_export(written, "location", chosen, extracts_path)
    back = csv_scan(spark, extracts_path, EXTRACT_DDL, partitioned=True)
    return back.select(F.col("location").alias("extract"), *EXTRACT_COLUMNS[1:])


def reports_to_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country daily confirmed as a wide series: one row per country, one column per report day.

    The day list (bounded by the calendar, not by rows) comes from the file names
    alone and is passed to the pivot, so the column set is explicit and stable.
    """
    cases = read_table(spark, tables_dir, "case_reports")
    files = cases.where("confirmed is not null").select("source_file").distinct()
    days = sorted(r[0] for r in files.select(file_day("source_file")).distinct().collect() if r[0])
    return pivot_days(country_daily_confirmed(cases), ["country_region"], "report_date", "confirmed", days)
