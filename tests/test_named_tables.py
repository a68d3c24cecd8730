"""Folders of report files and the dashboard: named tables, replaced in full or left as they were."""

from __future__ import annotations

import gzip

import pytest

from regionflow.plans import sql_statement
from regionflow.plans.dashboard import state_dashboard_refresh
from regionflow.plans.loads import report_folder_load
from tests.conftest import assert_same_rows


def test_dashboard_matches_sql_and_replaces_its_tables(spark, scale_dir, scale_duck):
    for _ in range(2):
        states = state_dashboard_refresh(spark, scale_dir, prefix="dashboard_test")
        assert_same_rows(states, scale_duck.sql(sql_statement("state_dashboard_refresh")))
    assert spark.table("dashboard_test_states").count() == states.count()


# Report files made up for this test: three headers, a byte-order mark, CRLF endings and bad counts.
FILES = {
    "03-01-2020.csv": "\ufeffProvince/State,Country/Region,Last Update,Confirmed,Deaths,Recovered\r\n"
                      "North,Aland,3/1/2020 9:05,5,1,0\r\n\r\n\"South, Lower\",Aland,2020-03-01T10:00:00,x,0,0\r\n",
    "04-01-2020.csv.gz": "FIPS,Admin2,Province_State,Country_Region,Last_Update,Confirmed\n"
                         "1,Mid,North,Aland,2020-04-01 23:00:00,7.0,extra\n1,Low,North\n",
    "late files/05+01-2020.csv": "Country_Region,Confirmed\nAland,99999999999999999999\nAland,8\n",
}


def _land(folder):
    for name, text in FILES.items():
        data = text.encode()
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(gzip.compress(data) if name.endswith(".gz") else data)


def test_folder_of_plain_and_gzipped_files(spark, tmp_path):
    _land(tmp_path)
    rows = report_folder_load(spark, str(tmp_path), "folder_test").select(
        "source_file", "line_no", "province_state", "confirmed").collect()
    assert sorted(map(tuple, rows), key=str) == [
        ("03-01-2020.csv", 2, "North", 5), ("04-01-2020.csv", 2, "North", 7),
        ("04-01-2020.csv", 3, "North", None), ("late files/05+01-2020.csv", 3, None, 8)]
    rejects = {(r["file_name"], r["line_no"]): r["reason"] for r in spark.table("folder_test_rejects").collect()}
    assert set(rejects) == {("03-01-2020.csv", 4), ("late files/05+01-2020.csv", 2)}
    assert all("confirmed" in reason for reason in rejects.values())


def test_line_numbers_go_on_across_the_parts_of_a_file(spark, tmp_path):
    (tmp_path / "06-01-2020.csv").write_text("Country_Region,Confirmed\n" + "".join(f"Aland,{i}\n" for i in range(2, 3000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = report_folder_load(spark, str(tmp_path), "parts_test")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows.count() == 2998 and rows.where("line_no <> confirmed").count() == 0


def test_failed_load_leaves_the_table(spark, tmp_path):
    _land(tmp_path)
    before = report_folder_load(spark, str(tmp_path), "kept_test").count()
    (tmp_path / "07-01-2020.csv.gz").write_bytes(b"\x1f\x8b\x08 not a gzip file")
    with pytest.raises(Exception):
        report_folder_load(spark, str(tmp_path), "kept_test")
    assert spark.table("kept_test").count() == before
