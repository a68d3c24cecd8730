"""Reading stored tables (Parquet files or catalog tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Columns are selected and filters pushed into the Parquet scan by Catalyst
    later, so callers never need to prune by hand.
    """
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a table by catalog name (``schema.table``) or by path.

    Anything containing a path separator is read as Parquet; anything else is
    looked up in the session catalog.
    """
    if "/" in name or name.endswith(".parquet"):
        return spark.read.parquet(name)
    return spark.table(name)
