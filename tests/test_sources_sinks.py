"""Readers and writers round-tripped through files written here, dirty rows included."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regionflow.sinks.files import csv_export, gzip_landing, split_export
from regionflow.sinks.tables import (
    current_table,
    replace_tables,
    table_append,
    table_refresh,
    table_replace_as,
    upsert_by_partition,
)
from regionflow.sources import csv
from regionflow.sources.headed_files import HeadedFiles
from regionflow.streaming import file_loads


def _write(folder: str, name: str, text: str, encoding: str = "utf-8") -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)
    return path


def test_quoted_field_with_comma_and_doubled_quote(spark):
    folder = tempfile.mkdtemp()
    # a made-up line with a quoted comma and doubled quotes
    path = _write(folder, "q.csv", 'k,n\n"a ""b"", c",1\n')
    row = csv.csv_quoted_load(spark, path, "k string, n long").first()
    assert row["k"] == 'a "b", c' and row["n"] == 1


def test_bom_and_crlf(spark):
    folder = tempfile.mkdtemp()
    # a made-up file that starts with a byte-order mark and uses CRLF endings
    path = _write(folder, "b.csv", "\ufeffname,v\r\nx,1\r\n")
    df = csv.csv_bom_scan(spark, path)
    assert df.columns == ["name", "v"]
    assert [tuple(r) for r in df.collect()] == [("x", "1")]


def test_skip_bad_rows_strict_and_ragged(spark):
    folder = tempfile.mkdtemp()
    # made-up rows: one good, one short, one long, one with text in a count, one float-written count
    path = _write(folder, "r.csv", "k,a,b\nok,1,2\nshort,1\nlong,1,2,3\nbad,x,2\nfl,3.0,2\n\n")
    schema = "k string, a long, b long"
    ok, rejected = csv.csv_skip_bad_rows(spark, path, schema)
    assert sorted(r["k"] for r in ok.collect()) == ["fl", "ok"]
    assert sorted(r["line"] for r in rejected.collect()) == ["bad,x,2", "long,1,2,3", "short,1"]
    ok_r, rej_r = csv.csv_skip_bad_rows(spark, path, schema, ragged=True)
    assert sorted(r["k"] for r in ok_r.collect()) == ["fl", "long", "ok", "short"]
    assert [r["line"] for r in rej_r.collect()] == ["bad,x,2"]
    # the same rows whichever columns are selected
    assert ok.select("k").count() == 2 and ok.count() == 2


def test_union_by_header_matches_by_name(spark):
    folder = tempfile.mkdtemp()
    _write(folder, "one.csv", "k,a,b\nk1,1,2\n")
    _write(folder, "two.csv", "k,b,c\nk2,3,4\n")
    df = HeadedFiles(spark, folder).select()
    assert sorted(df.columns) == ["a", "b", "c", "k"]
    got = sorted((r["k"], r["a"], r["b"], r["c"]) for r in df.collect())
    assert got == [("k1", "1", "2", None), ("k2", None, "3", "4")]


def test_csv_export_round_trip_and_split(spark):
    folder = tempfile.mkdtemp()
    rows = [("A", dt.date(2021, 1, 1), 5), ("B, x", dt.date(2021, 1, 2), None), ("A", dt.date(2021, 1, 3), 7)]
    df = spark.createDataFrame(rows, "location string, date date, n long")
    csv_export(df, os.path.join(folder, "all"))
    back = csv.csv_scan(spark, os.path.join(folder, "all"), "location string, date date, n long")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda r: (r[0], r[1]))
    chosen = spark.createDataFrame([("A",), ("missing",)], "location string")
    split_export(df, "location", chosen, os.path.join(folder, "split"))
    parts = os.listdir(os.path.join(folder, "split"))
    assert "location=A" in parts and not any("B" in p for p in parts)
    one = [f for f in os.listdir(os.path.join(folder, "split", "location=A")) if f.endswith(".csv")]
    with open(os.path.join(folder, "split", "location=A", one[0]), encoding="utf-8") as f:
        assert f.readline().strip() == "date,n"


def test_refresh_twice_holds_one_copy(spark):
    folder = tempfile.mkdtemp()
    df = spark.createDataFrame([(1,), (2,)], "v long")
    table_refresh(df, os.path.join(folder, "t"))
    out = table_refresh(df, os.path.join(folder, "t"))
    assert sorted(r["v"] for r in out.collect()) == [1, 2]


def test_upsert_is_idempotent_and_keeps_other_partitions(spark):
    folder = tempfile.mkdtemp()
    path = os.path.join(folder, "cur")

    def merge(old, new):
        rows = new if old is None else old.unionByName(new)
        return rows.groupBy("k", "d").agg({"v": "max"}).withColumnRenamed("max(v)", "v")

    first = spark.createDataFrame([("a", 1, 5), ("b", 2, 6)], "k string, d int, v long")
    upsert_by_partition(first, path, "d", merge)
    again = spark.createDataFrame([("a", 1, 9)], "k string, d int, v long")
    upsert_by_partition(again, path, "d", merge)
    out = upsert_by_partition(again, path, "d", merge)
    assert sorted((r["k"], r["d"], r["v"]) for r in out.collect()) == [("a", 1, 9), ("b", 2, 6)]


def _land(folder: str, name: str, rows: list[tuple]) -> None:
    os.makedirs(folder, exist_ok=True)
    table = pa.table({"file_name": [r[0] for r in rows], "line_no": [r[1] for r in rows],
                      "line": [r[2] for r in rows]})
    pq.write_table(table, os.path.join(folder, name))


def test_incremental_load_takes_each_file_once(spark):
    root = tempfile.mkdtemp()
    landing, target, ckpt = (os.path.join(root, x) for x in ("landing", "target", "ckpt"))
    # made-up report files: one line with an unconvertible count, a BOM and CRLF in the second file
    header = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"
    day1 = [("d/01-01-2021.csv", 1, header), ("d/01-01-2021.csv", 2, "P,C,1/2/2021 3:00,5,0,1"),
            ("d/01-01-2021.csv", 3, "P,C,1/2/2021 3:00,n/a,0,1")]
    day2 = [("d/01-02-2021.csv", 1, "\ufeff" + header + "\r"),
            ("d/01-02-2021.csv", 2, "Q,C,2021-01-03 04:00:00,7,1,2\r"), ("d/01-02-2021.csv", 3, "")]
    _land(landing, "part-1.parquet", day1)
    first = file_loads.incremental_report_load(spark, landing, target, ckpt)
    assert first.count() == 1
    _land(landing, "part-2.parquet", day2)
    file_loads.incremental_report_load(spark, landing, target, ckpt)
    _land(landing, "part-1.parquet", day1 + [("d/01-01-2021.csv", 4, "R,C,1/2/2021 3:00,1,0,0")])
    final = file_loads.incremental_report_load(spark, landing, target, ckpt)
    got = sorted((r["source_file"], r["line_no"], r["province_state"], r["confirmed"]) for r in final.collect())
    assert got == [("d/01-01-2021.csv", 2, "P", 5), ("d/01-02-2021.csv", 2, "Q", 7)]


def test_incremental_csv_load_restarts_without_duplicates(spark):
    root = tempfile.mkdtemp()
    landing, target, ckpt = (os.path.join(root, x) for x in ("landing", "target", "ckpt"))
    os.makedirs(landing)
    _write(landing, "a.csv", 'location,n\n"X, y",1\nZ,2\n')
    schema = "location string, n long"
    assert file_loads.incremental_file_load(spark, landing, schema, target, ckpt).count() == 2
    assert file_loads.incremental_file_load(spark, landing, schema, target, ckpt).count() == 2
    _write(landing, "b.csv", "location,n\nW,3\n")
    out = file_loads.incremental_file_load(spark, landing, schema, target, ckpt)
    assert sorted((r["location"], r["n"]) for r in out.collect()) == [("W", 3), ("X, y", 1), ("Z", 2)]


def test_refresh_with_missing_column_leaves_table_intact(spark):
    folder = tempfile.mkdtemp()
    path = os.path.join(folder, "t")
    schema = StructType.fromDDL("k string, v long")
    table_refresh(spark.createDataFrame([("a", 1)], schema), path, schema)
    with pytest.raises(ValueError):
        table_refresh(spark.createDataFrame([("b",)], "k string"), path, schema)
    assert [tuple(r) for r in current_table(spark, path).collect()] == [("a", 1)]


def test_positional_load_binds_by_position_without_quotes(spark):
    folder = tempfile.mkdtemp()
    path = _write(folder, "p.csv", "whatever,names\nx,1\n\"y\",2\n")
    rows = sorted(tuple(r) for r in csv.csv_positional_load(spark, path, "k string, n long").collect())
    assert rows == [('"y"', 2), ("x", 1)]


def test_glob_scan_reads_matching_files_only(spark):
    folder = tempfile.mkdtemp()
    _write(folder, "a-1.csv", "k,n\na,1\n")
    _write(folder, "a-2.csv", "k,n\nb,2\n")
    _write(folder, "other.csv", "k,n\nc,3\n")
    df = csv.csv_glob_scan(spark, os.path.join(folder, "a-*.csv"), "k string, n long")
    assert sorted(r["k"] for r in df.collect()) == ["a", "b"]


def test_gzip_landing_and_pattern_scan(spark):
    folder = tempfile.mkdtemp()
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    gzip_landing(df, os.path.join(folder, "land"))
    assert any(f.endswith(".csv.gz") for f in os.listdir(os.path.join(folder, "land")))
    back = csv.csv_gzip_pattern_scan(spark, os.path.join(folder, "land"), r"part-.*\.csv\.gz", "k string, n long")
    assert sorted(tuple(r) for r in back.collect()) == [("a", 1), ("b", 2)]
    none = csv.csv_gzip_pattern_scan(spark, os.path.join(folder, "land"), r"nothing-.*", "k string, n long")
    assert none.count() == 0


def test_replace_changes_rows_and_columns(spark):
    path = os.path.join(tempfile.mkdtemp(), "smoke")
    table_replace_as(spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string"), path)
    replaced = table_replace_as(spark.createDataFrame([("x",)], "other string"), path)
    assert replaced.columns == ["other"] and [tuple(r) for r in current_table(spark, path).collect()] == [("x",)]


def test_tables_switch_together_or_not_at_all(spark):
    folder = tempfile.mkdtemp()
    replace_tables(folder, {"a": spark.range(2), "b": spark.range(3)})
    broken = spark.range(9).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception):
        replace_tables(folder, {"a": spark.range(5), "b": broken})
    assert [current_table(spark, os.path.join(folder, t)).count() for t in "ab"] == [2, 3]
    doubled = current_table(spark, os.path.join(folder, "a"))
    replace_tables(folder, {"a": doubled.union(doubled)})  # reads the table that it replaces
    assert [current_table(spark, os.path.join(folder, t)).count() for t in "ab"] == [4, 3]
    with pytest.raises(FileNotFoundError):
        current_table(spark, os.path.join(folder, "c"))


def test_repeated_append_adds_nothing(spark):
    path = os.path.join(tempfile.mkdtemp(), "t")
    for load in ("may", "june", "may"):
        out = table_append(spark.range(3), path, load)
    assert out.columns == ["id"] and out.count() == 6


CASE_COLUMNS = ("source_file", "fips", "admin2", "province_state", "country_region", "last_update", "lat",
                "long_", "confirmed", "deaths", "recovered", "active", "combined_key", "incident_rate",
                "case_fatality_ratio")


def _land_cases(folder: str, name: str, rows: list[tuple]) -> None:
    os.makedirs(folder, exist_ok=True)
    cols = {c: [r[i] for r in rows] for i, c in enumerate(CASE_COLUMNS)}
    types = {"last_update": pa.timestamp("us"), "lat": pa.float64(), "long_": pa.float64(),
             "confirmed": pa.int64(), "deaths": pa.int64(), "recovered": pa.int64(), "active": pa.int64(),
             "incident_rate": pa.float64(), "case_fatality_ratio": pa.float64()}
    table = pa.table({c: pa.array(v, type=types.get(c, pa.string())) for c, v in cols.items()})
    pq.write_table(table, os.path.join(folder, name))


def _case(day: str, country: str, admin2: str, hour: int, confirmed: int, deaths: int = 0) -> tuple:
    ts = dt.datetime.strptime(day, "%m-%d-%Y") + dt.timedelta(days=1, hours=hour)
    return (f"{day}.csv", None, admin2, None, country, ts, None, None, confirmed, deaths, None, None,
            f"{admin2}, {country}", None, None)


def test_streamed_snapshot_and_totals_take_late_rows(spark):
    # made-up case rows arriving out of order: the newest day first, then an old day late
    root = tempfile.mkdtemp()
    landing = os.path.join(root, "landing")
    first = [_case("01-02-2021", "C", "x", 1, 20), _case("01-02-2021", "C ", "y", 1, 5, 1)]
    late = [_case("01-01-2021", "C", "x", 1, 99), _case("01-02-2021", "C", "x", 3, 21),
            _case("01-01-2021", "D", "z", 1, 7)]
    _land_cases(os.path.join(landing, "a"), "part-a.parquet", first)
    snap_args = (os.path.join(root, "snap"), os.path.join(root, "snap_ckpt"))
    tot_args = (os.path.join(root, "tot"), os.path.join(root, "tot_ckpt"))
    pattern = os.path.join(landing, "*")
    file_loads.streaming_latest_snapshot(spark, pattern, *snap_args)
    file_loads.streaming_country_totals(spark, pattern, *tot_args)
    _land_cases(os.path.join(landing, "b"), "part-b.parquet", late)
    for _ in range(2):
        snap = file_loads.streaming_latest_snapshot(spark, pattern, *snap_args)
        totals = file_loads.streaming_country_totals(spark, pattern, *tot_args)
    got = {(r["country_region"], r["admin2"]): (r["report_date"], r["confirmed"]) for r in snap.collect()}
    assert got == {("C", "x"): (dt.date(2021, 1, 2), 21), ("C", "y"): (dt.date(2021, 1, 2), 5),
                   ("D", "z"): (dt.date(2021, 1, 1), 7)}
    tot = {(r["country_region"], r["report_date"]): (r["areas"], r["confirmed"], r["deaths"])
           for r in totals.collect()}
    assert tot == {("C", dt.date(2021, 1, 2)): (2, 26, 1), ("C", dt.date(2021, 1, 1)): (1, 99, 0),
                   ("D", dt.date(2021, 1, 1)): (1, 7, 0)}
