"""Jobs without a plain SQL statement, checked by brute force or by their accuracy bound."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from regionflow.operators.metrics import day_columns
from regionflow.operators.metrics import wide_to_reports as unpivot
from regionflow.plans import cases, charts, sql_statement, vaccines


def test_approx_distinct_within_five_percent(spark, duck, sf001):
    got = {r["location"]: r["people_vaccinated_approx"]
           for r in vaccines.approx_distinct_vaccinated(spark, sf001).collect()}
    exact = dict(duck.sql("SELECT location, count(DISTINCT person_id) FROM dose_records GROUP BY location").fetchall())
    assert set(got) == set(exact)
    for loc, n in exact.items():
        assert abs(got[loc] - n) <= 0.05 * n, (loc, got[loc], n)


def test_approx_quantiles_rank_bound(spark, duck, sf001):
    daily = duck.sql(sql_statement("country_daily_new_cases")).df()
    daily = daily[daily["new_cases"].notna()]
    got = {r["country_region"]: r for r in cases.approx_new_case_quantiles(spark, sf001).collect()}
    assert set(got) == set(daily["country_region"])
    for country, group in daily.groupby("country_region"):
        values = np.sort(group["new_cases"].astype("int64").to_numpy())
        n = len(values)
        row = got[country]
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            lo = np.searchsorted(values, row[col], side="left") + 1
            hi = np.searchsorted(values, row[col], side="right")
            assert lo <= hi, f"{col} of {country} is not one of the values"
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi


def test_forecast_matches_brute_force(spark, duck, sf001):
    daily = duck.sql(sql_statement("country_daily_new_cases")).df()
    want = {}
    for country, g in daily.groupby("country_region"):
        last = g["report_date"].max()
        age = (last - g["report_date"]).dt.days
        recent = g.loc[(age < 7) & g["new_cases"].notna(), "new_cases"]
        prior = g.loc[(age >= 7) & (age < 14) & g["new_cases"].notna(), "new_cases"]
        if recent.empty:
            continue
        level = recent.mean()
        trend = (level - prior.mean()) / 7 if not prior.empty else 0.0
        for h in range(1, 15):
            want[(country, (last + pd.Timedelta(days=h)).date(), h)] = max(0.0, level + trend * h)
    got = {(r["country_region"], r["forecast_date"], r["horizon"]): r["new_cases_forecast"]
           for r in cases.new_cases_forecast(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-9), k


def _wide_brute(duck, keys):
    wide = duck.sql("SELECT * FROM confirmed_wide").df()
    days = day_columns(list(wide.columns))
    if "province_state" in keys:
        wide = wide[wide["province_state"].notna()]
    return wide.groupby(keys, dropna=False)[days].sum(min_count=0), days


def test_country_wide_totals_brute_force(spark, duck, sf001):
    brute, days = _wide_brute(duck, ["country_region"])
    flags = duck.sql("SELECT country_name, arg_min(region, idx) AS region, arg_min(image_url, idx) AS image_url "
                     "FROM country_flags GROUP BY country_name").df().set_index("country_name")
    got = {r["country_region"]: r for r in charts.country_wide_totals(spark, sf001).collect()}
    assert set(got) == set(brute.index)
    for country, sums in brute.iterrows():
        row = got[country]
        assert [row[d] for d in days] == [int(v) for v in sums.tolist()]
        region = flags["region"].get(country)
        assert row["region"] == (None if region is None or pd.isna(region) else region)


def test_state_wide_totals_brute_force(spark, duck, sf001):
    brute, days = _wide_brute(duck, ["country_region", "province_state"])
    got = {(r["country_region"], r["province_state"]): r for r in charts.state_wide_totals(spark, sf001).collect()}
    assert set(got) == set(brute.index)
    for key, sums in brute.iterrows():
        assert [got[key][d] for d in days] == [int(v) for v in sums.tolist()]


def test_recode_aliases_explicit_map(spark, sf001):
    flags = spark.read.parquet(f"{sf001}/country_flags.parquet")
    first = flags.orderBy("idx").first()
    out = charts.recode_aliases(spark, sf001, {first["country_name"]: "Renamed", "No Such Name": "X"})
    rows = {r["idx"]: r for r in out.collect()}
    assert len(rows) == flags.count()
    assert rows[first["idx"]]["country_name"] == "Renamed"
    others = {r["idx"]: r["country_name"] for r in flags.collect() if r["idx"] != first["idx"]}
    assert all(rows[i]["country_name"] == n for i, n in others.items())


def test_recode_aliases_default_map_only_fixes_misses(spark, sf001):
    flags = {r["idx"]: r["country_name"] for r in spark.read.parquet(f"{sf001}/country_flags.parquet").collect()}
    feed = {r[0] for r in spark.read.parquet(f"{sf001}/confirmed_wide.parquet").select("country_region").distinct().collect()}
    out = {r["idx"]: r["country_name"] for r in charts.recode_aliases(spark, sf001).collect()}
    for idx, old in flags.items():
        if out[idx] != old:
            assert old not in feed and out[idx] in feed


def test_reports_to_wide_round_trip(spark, duck, sf001):
    wide = charts.reports_to_wide(spark, sf001)
    back = {(r["country_region"], r["date"]): r["confirmed"]
            for r in unpivot(wide, ["country_region"]).collect()}
    want = {(c, d): v for c, d, v, _ in duck.sql(sql_statement("country_daily_new_cases")).fetchall()}
    assert back == want
