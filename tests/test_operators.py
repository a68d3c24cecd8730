"""Operator edge cases on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest

from regionflow.functions.casts import cast_columns
from regionflow.functions.dates import format_date, parse_date, parse_report_timestamp
from regionflow.operators import columns, metrics, relational, timeseries
from regionflow.operators.reports import area_daily_reports, latest_area_reports


def test_latest_per_key_keeps_ties_and_drops_null_keys(spark):
    df = spark.createDataFrame(
        [("a", 1, 10), ("a", 2, 20), ("a", 2, 21), (None, 3, 5), ("b", None, 7)],
        "k string, t int, v int")
    got = sorted(tuple(r) for r in relational.latest_per_key(df, ["k"], "t").collect())
    assert got == [("a", 2, 20), ("a", 2, 21)]


def test_drop_columns_rejects_unknown_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert columns.drop_columns(df, ["a"]).columns == ["b"]
    with pytest.raises(ValueError):
        columns.drop_columns(df, ["nope"])


@pytest.mark.parametrize("rows, want", [
    ([(5, None)], 5),
    ([(None, 7)], 7),
    ([(5, 7)], 7),
    ([(None, None)], None),
])
def test_harmonize_prefers_new_name_unless_null(spark, rows, want):
    df = spark.createDataFrame(rows, "People_Tested int, Total_Test_Results int")
    out = columns.harmonize_columns(df, {"tests": ("Total_Test_Results", "People_Tested")})
    assert out.columns == ["tests"]
    assert out.first()["tests"] == want


def test_harmonize_with_one_or_no_source(spark):
    df = spark.createDataFrame([(3, "x")], "People_Tested int, k string")
    out = columns.harmonize_columns(df, {"tests": ("Total_Test_Results", "People_Tested"),
                                         "ratio": ("Case_Fatality_Ratio", "Mortality_Rate")},
                                    types={"ratio": "double"})
    row = out.first()
    assert row["tests"] == 3 and row["ratio"] is None and row["k"] == "x"
    assert dict(out.dtypes)["ratio"] == "double"


def test_parse_date_formats_in_order_and_strict(spark):
    df = spark.createDataFrame([("01/02/2021",), ("junk",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_date("s", ("d/M/yyyy",))).collect()]
    assert got == [dt.date(2021, 2, 1), None, None]
    with pytest.raises(Exception):
        df.select(parse_date("s", ("d/M/yyyy",), strict=True)).collect()


def test_report_timestamp_layouts(spark):
    df = spark.createDataFrame(
        [("1/22/2020 17:05",), ("2020-03-23 04:38:48",), ("2020-03-23T04:38:48",),
         ("2/30/2020 1:00",), ("2020-03-23",), ("x",)], "s string")
    got = [r[0] for r in df.select(parse_report_timestamp("s")).collect()]
    assert got == [dt.datetime(2020, 1, 22, 17, 5), dt.datetime(2020, 3, 23, 4, 38, 48),
                   dt.datetime(2020, 3, 23, 4, 38, 48), None, None, None]


def test_wide_group_sum_skips_nulls_and_gives_zero(spark):
    df = spark.createDataFrame([("A", 1), ("A", None), ("A", 2), ("B", None)], "c string, d_1 int")
    got = {r["c"]: r["d_1"] for r in relational.wide_group_sum(df, ["c"], ["d_1"]).collect()}
    assert got == {"A": 3, "B": 0}


def test_joins_drop_keep_and_report_misses(spark):
    fact = spark.createDataFrame([("x", 1), ("y", 2)], "state string, v int")
    dim = spark.createDataFrame([("x", "X1", 10)], "province_state string, code string, population long")
    inner = relational.enrich_inner(fact, dim, {"state": "province_state"}, ["code"]).collect()
    assert [(r["state"], r["code"]) for r in inner] == [("x", "X1")]
    left = sorted((r["state"], r["code"]) for r in relational.lookup_left(
        fact, dim, {"state": "province_state"}, ["code"], default="0").collect())
    assert left == [("x", "X1"), ("y", "0")]
    miss = [r["state"] for r in relational.unmatched_rows(fact, dim, {"state": "province_state"}).collect()]
    assert miss == ["y"]


def test_per_capita_population_zero_is_null(spark):
    df = spark.createDataFrame([(50, 0), (50, None), (50, 1000)], "v long, population long")
    got = [r["v_per_100"] for r in metrics.per_capita(df, "v", "population").collect()]
    assert got == [None, None, 5.0]


SERIES = [0, 10, None, None, 40, None, 100, 110, 180]


@pytest.fixture
def series(spark):
    start = dt.date(2021, 1, 1)
    rows = [("L", start + dt.timedelta(days=i), v) for i, v in enumerate(SERIES) if v is not None]
    rows.append(("L", start + dt.timedelta(days=2), None))  # a row without a total: unreported
    rows.append(("L", start + dt.timedelta(days=1), 10))    # an exact repeat
    return spark.createDataFrame(rows, "location string, date date, total long")


def _by_day(rows, col):
    return [r[col] for r in sorted(rows, key=lambda r: r["date"])]


def test_daily_change_raw_example(series):
    out = timeseries.daily_change_raw(series, ["location"], "date", "total").collect()
    # reported days 0, 1, 4, 6, 7, 8: a change only on days 1, 7 and 8
    assert _by_day(out, "daily_change_raw") == [None, 10, None, None, 10, 70]


def test_interpolate_daily_example(series):
    out = timeseries.interpolate_daily(series, ["location"], "date", "total").collect()
    assert _by_day(out, "total") == [0, 10, 20, 30, 40, 70, 100, 110, 180]
    assert _by_day(out, "reported") == [True, True, False, False, True, False, True, True, True]


def test_smoothed_daily_example(series):
    out = timeseries.smoothed_daily(series, ["location"], "date", "total").collect()
    got = [None if v is None else round(v, 4) for v in _by_day(out, "daily_smoothed")]
    assert got == [None, 10, 10, 10, 10, 14, 16.6667, 15.7143, 24.2857]


def test_dose_counts_example(spark):
    rows = [(1, 1, "L", 2), (2, 1, "L", 2), (3, 2, "L", 2), (4, 3, "L", 2), (4, 3, "L", 2)]
    df = spark.createDataFrame(rows, "dose_id long, person_id long, location string, doses_required int")
    r = metrics.dose_counts(df, ["location"]).first()
    assert (r["total_doses"], r["people_vaccinated"], r["people_fully_vaccinated"]) == (4, 3, 1)


def test_recode_is_one_pass(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "n string")
    out = [r["n"] for r in columns.recode_aliases(df, "n", {"a": "b", "b": "c"}).collect()]
    assert out == ["b", "c", "c", None]


def test_area_reports_pick_newest_then_largest(spark):
    ts = dt.datetime(2021, 1, 2, 3, 0)
    # made-up reports: a country with a trailing blank, a revision, and a row without update time
    rows = [
        ("01-01-2021.csv", "A ", None, "x", ts, 5, 1, None, None),
        ("01-01-2021.csv", "A", None, "x", ts, 7, None, None, None),
        ("01-01-2021.csv", "A", None, "x", None, 99, 9, 9, 9),
        ("01-02-2021.csv", "A", None, "x", ts, 8, 1, 1, 1),
    ]
    df = spark.createDataFrame(rows, "source_file string, country_region string, province_state string, "
                                     "admin2 string, last_update timestamp_ntz, confirmed long, "
                                     "deaths long, recovered long, active long")
    daily = {r["report_date"]: r["confirmed"] for r in area_daily_reports(df).collect()}
    assert daily == {dt.date(2021, 1, 1): 7, dt.date(2021, 1, 2): 8}
    latest = latest_area_reports(df).collect()
    assert len(latest) == 1 and latest[0]["confirmed"] == 8


def test_wide_round_trip(spark):
    rows = [(1, "A", 3, None), (2, "B", None, 5)]
    wide = spark.createDataFrame(rows, "uid long, c string, d_2021_01_01 long, d_2021_01_02 long")
    long = metrics.wide_to_reports(wide, ["uid", "c"])
    assert sorted(tuple(r) for r in long.collect()) == [
        (1, "A", dt.date(2021, 1, 1), 3), (2, "B", dt.date(2021, 1, 2), 5)]
    days = [dt.date(2021, 1, 1), dt.date(2021, 1, 2)]
    back = metrics.reports_to_wide(long, ["uid", "c"], "date", "confirmed", days)
    assert back.columns == ["uid", "c", "d_2021_01_01", "d_2021_01_02"]
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_vaccine_list_sorted_distinct(spark):
    rows = [("L", dt.date(2021, 1, 1), " b"), ("L", dt.date(2021, 1, 3), "a"),
            ("L", dt.date(2021, 1, 2), ""), ("L", dt.date(2021, 1, 2), None), ("L", dt.date(2021, 1, 2), "b")]
    df = spark.createDataFrame(rows, "location string, date date, vaccine string")
    r = metrics.vaccine_list(df).first()
    assert r["vaccines"] == ["a", "b"] and r["last_observation_date"] == dt.date(2021, 1, 3)


def test_flag_special_locations(spark):
    df = spark.createDataFrame([("w", "OWID_WRL"), ("k", "OWID_KOS"), ("x", "XYZ"), ("n", None),
                                ("l", "owid_x")], "location string, iso_code string")
    got = {r["location"]: r["is_special"] for r in metrics.flag_special_locations(df).collect()}
    assert got == {"w": True, "k": True, "x": False, "n": None, "l": False}


def test_union_by_name_fills_missing(spark):
    a = spark.createDataFrame([("k1", 1, 2)], "k string, a int, b int")
    b = spark.createDataFrame([("k2", 3, 4)], "k string, b int, c int")
    out = relational.union_by_name([a, b])
    assert out.columns == ["k", "a", "b", "c"]
    assert sorted(tuple(r) for r in out.collect()) == [("k1", 1, 2, None), ("k2", None, 3, 4)]


def test_simple_column_operators(spark):
    df = spark.createDataFrame([("IN", "a", 1), ("US", "b", 2), (None, "c", 3)], "location string, k string, v int")
    assert [r["k"] for r in columns.filter_equals(df, "location", "IN").collect()] == ["a"]
    sliced = columns.slice_location(df, "location", "US")
    assert sliced.columns == ["k", "v"] and sliced.count() == 1
    added = columns.add_constant_column(df, "region", "")
    assert {r["region"] for r in added.collect()} == {""}
    updated = columns.conditional_update(df, "v", df["k"] == "a", 0)
    assert sorted(r["v"] for r in updated.collect()) == [0, 2, 3]
    assert columns.select_columns(df, "v", "k").columns == ["v", "k"]
    renamed = columns.rename_columns(df, {"k": "K", "v": "k"})
    assert renamed.columns == ["location", "K", "k"]


def test_relational_helpers(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z")], "k string, t int, s string")
    assert sorted(tuple(r) for r in relational.group_max(df, ["k"], "t").collect()) == [("a", 3), ("b", 2)]
    assert sorted(r["k"] for r in relational.distinct_keys(df, "k").collect()) == ["a", "b"]
    assert relational.row_count(df) == 3
    cat = {r["k"]: r["s"] for r in relational.string_concat_agg(df, ["k"], "s", "t").collect()}
    assert cat == {"a": "xy", "b": "z"}
    dim = spark.createDataFrame([("a",)], "name string")
    assert [r["k"] for r in relational.except_keys(df, dim, "k", "name").collect()] == ["b"]
    ordered = [r["t"] for r in relational.sort_by_key(df, "t").collect()]
    assert ordered == [1, 2, 3]


def test_format_date_and_cast_columns(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 3, 4, 5, 6), "3.0", "3.5", 2.0, "x")],
                               "ts timestamp_ntz, a string, b string, c double, d string")
    assert df.select(format_date("ts")).first()[0] == "2021-03-04"
    out = cast_columns(df, {"a": "bigint", "b": "bigint", "c": "bigint", "d": "double"}).first()
    assert (out["a"], out["b"], out["c"], out["d"]) == (3, None, 2, None)
