"""Folders of CSV files with headers of their own. All files are made up for the test."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pandas as pd
import pytest

from regionflow.plans import charts, file_feeds, sql_statement, vaccines
from regionflow.sinks import load_history
from regionflow.sources.headed_files import HeadedFiles
from regionflow.streaming import file_loads
from tests.conftest import assert_same_rows


def land(folder, files: dict[str, str]) -> None:
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        data = text.encode()
        with open(os.path.join(folder, name), "wb") as out:
            out.write(gzip.compress(data) if name.endswith(".gz") else data)


def test_values_stay_as_they_are(spark, tmp_path):
    land(tmp_path, {"a [1].csv": '\ufeffK,"N",x\n"a ""q"", z",1, s \n"line\nbreak",,\n', "b.csv": 'n,k\n2,b\n"",""\n3,"\\"\n',
                    "c.csv.gz": 'k,Other,K\nc,"  ",twice\n', "empty.csv": "", "header.csv": "k,n\n"})
    found = HeadedFiles(spark, str(tmp_path)).select({"K": ("string", ["k"]), "N": ("bigint", ["N", "other_n"]), "Other": ("string", ["OTHER"])})
    assert found.dtypes == [("K", "string"), ("N", "bigint"), ("Other", "string")]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(
        [('a "q", z', 1, None), ("line\nbreak", None, None), ("b", 2, None), (None, None, None), ("\\", 3, None), ("c", None, "  ")], key=repr)


def test_synonyms_fill_one_column(spark, tmp_path):
    land(tmp_path / "in", {"old.csv": "Province_State,People_Tested,Mortality_Rate\nX,5,1.5\n",
                           "new.csv": "Total_Test_Results,Province_State\n7,X\n", "both.csv": "people_tested,total_test_results\n1,2\n3,\n"})
    for _ in range(2):
        rows = file_feeds.us_report_files_load(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(r.TOTAL_TEST_RESULTS for r in rows.collect()) == [2, 3, 5, 7]
    assert [r.CASE_FATALITY_RATIO for r in rows.collect() if r.TOTAL_TEST_RESULTS == 5] == [1.5]


def test_only_distinct_headers_come_to_the_driver(spark, tmp_path):
    land(tmp_path, {f"{i}.csv": ("k,a\n1,2\n" if i % 2 else "b,k\n2,1\n") for i in range(600)})
    files = HeadedFiles(spark, str(tmp_path), line_breaks=False)
    assert set(files.layouts) == {"k,a", "b,k"}
    assert [tuple(r) for r in files.select().groupBy("k", "a", "b").count().orderBy("a").collect()] == [("1", None, "2", 300), ("1", "2", None, 300)]


def test_a_stream_takes_each_file_once_by_its_own_header(spark, tmp_path):
    args = str(tmp_path / "in"), "location string, n long, extra string", str(tmp_path / "out"), str(tmp_path / "progress")
    land(tmp_path / "in", {"a.csv": 'location,n\n"X, y",1\n', "b.csv.gz": "n,location\n2,Z\n"})
    file_loads.incremental_file_load(spark, *args)
    land(tmp_path / "in", {"c.csv": "Extra,N,unknown\ne,3,u\n"})
    for _ in range(2):
        rows = file_loads.incremental_file_load(spark, *args).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([("X, y", 1, None), ("Z", 2, None), (None, 3, "e")], key=repr)


def test_a_stopped_load_is_repeated_without_loss_or_repeats(spark, tmp_path, monkeypatch):
    landing, target = str(tmp_path / "in"), str(tmp_path / "out")
    land(landing, {"1.csv": "location,date\nA,2021-01-01\nA,2021-01-01\n", "none.csv": "location,date\n"})
    assert file_feeds.vaccination_files_append(spark, landing, target).count() == 2
    land(landing, {"2.csv": "location,date\nB,2021-02-01\n", "1.csv.gz": "location,date\nagain,2021-01-01\n"})
    with monkeypatch.context() as patch:  # the session ends after the rows are written, before the history is
        patch.setattr(spark.__class__, "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            file_feeds.vaccination_files_append(spark, landing, target)
    for _ in range(2):
        rows = file_feeds.vaccination_files_append(spark, landing, target).collect()
    assert sorted((r.source_file, r.load_no, r.location, r.date) for r in rows) == [
        ("1.csv", 1, "A", dt.date(2021, 1, 1)), ("1.csv", 1, "A", dt.date(2021, 1, 1)), ("2.csv", 2, "B", dt.date(2021, 2, 1))]
    history = load_history.load_history(spark, target).collect()
    assert sorted(map(tuple, history)) == [("1.csv", 2, 1), ("2.csv", 1, 2), ("none.csv", 0, 1)]


def test_extracts_equal_the_feed_read_with_pandas(spark, scale_dir, tmp_path):
    feed = pd.read_parquet(f"{scale_dir}/merged_feed.parquet")
    name = feed["location"].iloc[0]
    out = charts.cases_vaccine_extracts(spark, scale_dir, [name, "no, such: place"], str(tmp_path))
    own = feed[feed["location"] == name]
    assert len(out.columns) == 16 and out.count() == len(own)
    got = out.toPandas()
    for column in out.columns[2:]:
        assert sorted(got[column].dropna().astype(float)) == sorted(own[column].dropna().astype(float))
    empty = [os.path.join(d, f) for d, _, files in os.walk(tmp_path / "extracts") if "such" in d for f in files if f.endswith(".csv")]
    assert [open(f, encoding="utf-8").read().strip() for f in empty] == [",".join(out.columns[1:])]


@pytest.mark.parametrize("job", [vaccines.dose_register_series, vaccines.vaccination_series_publish])
def test_published_series_match_their_sql(spark, scale_dir, scale_duck, job):
    assert_same_rows(job(spark, scale_dir), scale_duck.sql(sql_statement(job.__name__)))


def test_people_counts_of_a_register(spark, tmp_path):
    day = [dt.date(2021, 1, d) for d in range(1, 6)]
    rows = [(1, 7, "L", day[0], 2), (1, 7, "L", day[0], 2), (2, 7, "L", day[2], 2), (3, 8, "L", day[2], 2), (4, 9, "L", day[2], 2),
            (5, 1, None, day[1], 1), (6, 1, None, day[3], 3)]
    spark.createDataFrame(rows, "dose_id long, person_id long, location string, administered_on date, doses_required int").write.parquet(
        str(tmp_path / "dose_records.parquet"))
    got = sorted(map(tuple, vaccines.dose_register_series(spark, str(tmp_path)).collect()), key=repr)
    assert got == sorted([("L", day[0], 1, 1, 0), ("L", day[1], 1, 1, 0), ("L", day[2], 4, 3, 1),
                          (None, day[1], 1, 1, 1), (None, day[2], 1, 1, 1), (None, day[3], 2, 1, 0)], key=repr)


def test_texts_of_a_country_held_twice_are_joined(spark, tmp_path):
    spark.createDataFrame([("A", 5), ("B", 1)], "country_region string, d_2020_01_22 long").write.parquet(str(tmp_path / "confirmed_wide.parquet"))
    flags = [(2, "A", "South", "s.png"), (1, "A", "North", None), (3, "B", "East", "e.png")]
    spark.createDataFrame(flags, "idx long, country_name string, region string, image_url string").write.parquet(str(tmp_path / "country_flags.parquet"))
    joined = charts.country_wide_totals(spark, str(tmp_path), join_repeats=" / ").collect()
    assert sorted(map(tuple, joined)) == [("A", 5, "North / South", "s.png"), ("B", 1, "East", "e.png")]
    first = charts.country_wide_totals(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, first)) == [("A", 5, "North", None), ("B", 1, "East", "e.png")]
