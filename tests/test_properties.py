"""Laws the jobs must keep, and the report rule against a brute force on generated rows."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regionflow.functions.text import MAX_FIELDS, csv_field_count, csv_fields
from regionflow.operators import relational
from regionflow.operators.reports import area_daily_reports
from regionflow.plans import cases, loads
from tests.conftest import data_dir


def test_every_raw_line_is_accounted_for(spark):
    for scale in ("sf0.01", "odd"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
        for r in loads.report_rejects_by_file(spark, folder).collect():
            assert r["lines"] == r["header_lines"] + r["blank_lines"] + r["accepted"] + r["rejected"]


def test_world_row_is_sum_of_countries(spark):
    rows = cases.latest_totals_rollup(spark, data_dir("sf0.01")).collect()
    world = [r for r in rows if r["level"] == "world"]
    countries = [r for r in rows if r["level"] == "country"]
    assert len(world) == 1
    assert world[0]["confirmed"] == sum(r["confirmed"] or 0 for r in countries)
    assert world[0]["areas"] == sum(r["areas"] for r in countries)


def _key(v):
    return (v is not None, v if v is not None else 0)


def _brute(rows):
    best = {}
    for f, country, prov, admin2, ts, *figs in rows:
        key = (country.strip(" "), prov, admin2, dt.datetime.strptime(f[:10], "%m-%d-%Y").date())
        order = tuple(_key(v) for v in (ts, *figs))
        if key not in best or order > best[key][0]:
            best[key] = (order, (ts, *figs))
    return {k: v[1] for k, v in best.items()}


small_int = st.one_of(st.none(), st.integers(min_value=0, max_value=3))
row = st.tuples(
    st.sampled_from(["01-01-2021.csv", "01-02-2021.csv"]),
    st.sampled_from(["A", "A ", "B"]),
    st.sampled_from([None, "p"]),
    st.sampled_from(["x", "y"]),
    st.one_of(st.none(), st.sampled_from([dt.datetime(2021, 1, 2, 1), dt.datetime(2021, 1, 2, 2)])),
    small_int, small_int, small_int, small_int,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=12))
def test_area_report_rule_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "source_file string, country_region string, province_state string, "
                                     "admin2 string, last_update timestamp_ntz, confirmed long, deaths long, "
                                     "recovered long, active long")
    got = {(r["country_region"], r["province_state"], r["admin2"], r["report_date"]):
           (r["last_update"], r["confirmed"], r["deaths"], r["recovered"], r["active"])
           for r in area_daily_reports(df).collect()}
    assert got == _brute(rows)


names = st.sampled_from(["a", "b", "c", "a ", "", None])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(facts=st.lists(st.tuples(names, st.integers(0, 9)), min_size=1, max_size=10),
       dims=st.sets(st.sampled_from(["a", "b", "x", ""]), max_size=3))
def test_inner_and_unmatched_split_the_facts(spark, facts, dims):
    fact = spark.createDataFrame(facts, "state string, v int")
    dim = spark.createDataFrame([(d, d.upper()) for d in dims] or [("zz", "ZZ")], "province_state string, code string")
    matched = relational.enrich_inner(fact, dim, {"state": "province_state"}, ["code"])
    missed = relational.unmatched_rows(fact, dim, {"state": "province_state"})
    got = sorted([(r["state"], r["v"]) for r in matched.collect()] + [(r["state"], r["v"]) for r in missed.collect()],
                 key=str)
    assert got == sorted(facts, key=str)


field_text = st.text(alphabet=st.sampled_from(list('ab ,"x1')), max_size=6)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.lists(field_text, min_size=1, max_size=5), min_size=1, max_size=8))
def test_line_fields_round_trip_through_csv_writer(spark, lines):
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\n")
    texts = []
    for fields in lines:
        buf.seek(0)
        buf.truncate()
        writer.writerow(fields)
        texts.append(buf.getvalue().rstrip("\n"))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    parsed = df.select("i", csv_fields("t").alias("f"), csv_field_count("t").alias("n")).collect()
    for r in parsed:
        fields, got = lines[r["i"]], [x or "" for x in r["f"] or [""]]
        assert got[:len(fields)] == fields and not any(got[len(fields):]) and r["n"] == len(fields), (texts[r["i"]], got, fields)


def test_time_grows_in_line_with_the_fields(spark):
    line = ",".join(f'"{i},x"' for i in range(200_000))
    found = spark.createDataFrame([(line,)], "t string").select(csv_fields("t").alias("f"), csv_field_count("t").alias("n")).first()
    assert found["n"] == 200_000 and found["f"] == [f"{i},x" for i in range(MAX_FIELDS)]
