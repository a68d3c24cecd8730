"""Append landed CSV files to a table and remember them, so that no file is loaded twice.

``<target>/rows`` holds the table in one partition per load, ``<target>/history`` one row
per file with its load and row count. A load writes its rows first and its history last,
as a single file, and only loads with a history count. So a load that stops halfway is
neither seen nor lost: the next one takes the same files again and replaces what it left.
One load runs at a time.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionflow.sources.headed_files import HeadedFiles, file_name, landed_files, plain_path

HISTORY_DDL = "source_file string, rows long, load_no int"


def load_history(spark: SparkSession, target: str) -> DataFrame:
    """All files loaded so far: source_file, rows and load_no."""
    try:
        return spark.read.schema(HISTORY_DDL).parquet(os.path.join(target, "history"))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], HISTORY_DDL)


def append_new_files(spark: SparkSession, landing: str, target: str,
                     columns: Mapping[str, tuple[str, Sequence[str]]]) -> DataFrame:
    """Load the files of ``landing`` that no earlier load took, each by its own header, and return the table.

    Files are known by their names without ``.gz``. ``columns`` are those of ``HeadedFiles.select``. The table
    has source_file and load_no besides. Only the paths of new files come to the Spark driver.
    """
    history = load_history(spark, target)
    last = history.agg(F.max("load_no")).first()[0] or 0
    fresh = [r["path"] for r in landed_files(spark, landing).join(history, "source_file", "left_anti").collect()]
    rows_path = os.path.join(target, "rows")
    if fresh:
        name = F.url_decode(F.replace(file_name("file_path"), F.lit("+"), F.lit("%2B")))
        files = HeadedFiles(spark, [plain_path(p) for p in fresh])
        own = os.path.join(rows_path, f"load_no={last + 1}")
        (files.select(columns, file_path=True).select(name.alias("source_file"), *columns)
         .write.mode("overwrite").parquet(own))
        names = spark.createDataFrame([(p,) for p in fresh], "path string").select(file_name("path").alias("source_file"))
        counts = names.join(spark.read.parquet(own).groupBy("source_file").agg(F.count("*").alias("rows")), "source_file", "left")
        (counts.select("source_file", F.coalesce("rows", F.lit(0)).alias("rows")).coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(target, "history", f"load_no={last + 1}")))
        last += 1
    table = "source_file string, " + ", ".join(f"`{c}` {kind}" for c, (kind, _) in columns.items()) + ", load_no int"
    if not last:
        return spark.createDataFrame([], table)
    return spark.read.schema(table).parquet(rows_path).where(F.col("load_no") <= last)
