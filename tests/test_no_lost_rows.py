"""Loads, streams and table writes keep their rows when files are late, values are bad or a run stops."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from regionflow.sinks.files import split_export
from regionflow.sinks.tables import current_table, table_refresh, upsert_by_partition
from regionflow.sources.csv import csv_skip_bad_rows
from regionflow.streaming import file_loads


def test_failed_refresh_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "t")
    table_refresh(spark.range(3), path)
    with pytest.raises(Exception):
        table_refresh(spark.range(3).select(F.raise_error(F.lit("bad value")).cast("long").alias("id")), path)
    assert current_table(spark, path).count() == 3


def test_upsert_keeps_rows_without_a_day(spark, tmp_path):
    path, day = str(tmp_path / "t"), dt.date(2021, 1, 1)
    union = lambda old, new: new if old is None else old.unionByName(new).distinct()
    for rows in ([(1, None), (2, day)], [(3, None)]):
        upsert_by_partition(spark.createDataFrame(rows, "v long, day date"), path, "day", union)
    assert {(r.v, r.day) for r in spark.read.parquet(path).collect()} == {(1, None), (2, day), (3, None)}


def test_chosen_value_without_rows_gets_a_header(spark, tmp_path):
    path = str(tmp_path / "split")
    df = spark.createDataFrame([("A", 1)], "location string, n long")
    split_export(df, "location", spark.createDataFrame([("A",), ("no: where",)], "location string"), path)
    folder = os.path.join(path, "location=no%3A where")
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert [open(os.path.join(folder, f), encoding="utf-8").read().strip() for f in files] == ["n"]


def test_oversized_count_rejects_its_row_only(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,n\nx,5\ny,3000000000\n")
    good, bad = csv_skip_bad_rows(spark, str(tmp_path), "name string, n int")
    assert [tuple(r) for r in good.collect()] == [("x", 5)] and [r.reason for r in bad.collect()] == ["bad n"]


def test_late_file_with_an_old_time_is_loaded(spark, tmp_path):
    landing, target, progress = (str(tmp_path / n) for n in ("landing", "target", "progress"))
    os.makedirs(landing)
    for name, age in (("new.csv", 0), ("late.csv", 10 * 86400)):
        file = os.path.join(landing, name)
        with open(file, "w", encoding="utf-8") as out:
            out.write(f"name\n{name}\n")
        os.utime(file, (os.stat(file).st_mtime - age,) * 2)
        loaded = file_loads.incremental_file_load(spark, landing, "name string", target, progress)
    assert {r.name for r in loaded.collect()} == {"new.csv", "late.csv"}
