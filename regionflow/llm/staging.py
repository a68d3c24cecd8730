"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from regionflow.session import run_folder


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder under ``spark.checkpoint.dir`` and read it back.

    What follows starts from the written files, so a lost executor costs a
    reread instead of a recomputation, and values that depend on how a task
    saw its rows (partition numbers, local counters) stay as first written.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
