"""Physical plan properties of the read-only jobs: JVM-only, and no funnel into one task."""

from __future__ import annotations

import contextlib
import io

import pytest

from regionflow.plans import audits, cases, charts, loads, published, vaccines

READ_ONLY_JOBS = {
    **{n: getattr(cases, n) for n in (
        "country_daily_new_cases", "country_new_cases_smoothed", "province_daily_new_cases",
        "province_new_cases_smoothed", "case_fatality_by_country", "cases_per_capita_by_state",
        "region_latest_totals", "region_daily_new_cases", "latest_totals_rollup",
        "weekly_new_cases", "first_case_dates", "cumulative_corrections", "approx_new_case_quantiles",
        "cases_with_vaccinations", "count_identity_check", "new_cases_forecast",
        "top_new_cases_countries")},
    "area_daily_reports": cases.area_daily_reports_job,
    **{n: getattr(audits, n) for n in (
        "duplicate_reports", "report_revisions", "stale_reports", "reports_wide_reconcile",
        "column_drift_audit", "us_state_daily_totals", "test_positivity", "area_reporting_gaps")},
    **{n: getattr(loads, n) for n in ("report_rejects_by_file", "header_layouts_by_file")},
    **{n: getattr(vaccines, n) for n in (
        "daily_change_raw", "interpolate_daily", "smoothed_daily", "vaccination_corrections",
        "share_doses_used", "latest_vaccinations_per_location", "vaccine_list", "vaccine_list_mismatch",
        "data_freshness", "vaccine_totals_latest", "vaccine_mix_latest", "age_coverage_latest",
        "dose_counts", "approx_distinct_vaccinated", "dose_interval_by_vaccine", "doses_without_first",
        "per_capita", "state_daily_doses", "district_daily_doses", "state_gender_split", "state_vaccine_coverage",
        "state_code_misses", "state_doses_per_million", "dose_completion_by_location")},
    **{n: getattr(published, n) for n in ("location_scorecard", "continent_daily_totals")},
    **{n: getattr(charts, n) for n in ("country_lookup_misses", "wide_to_reports")},
}

# Top-k reports gather their k rows into one task on purpose (the limit is the feature).
TOP_K_JOBS = {"top_new_cases_countries"}

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(READ_ONLY_JOBS))
def test_plan_stays_in_the_jvm_and_spread_out(spark, sf001, name):
    plan = _plan(READ_ONLY_JOBS[name](spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    if name in TOP_K_JOBS:
        assert "TakeOrderedAndProject" in plan or "GlobalLimit" in plan
    else:
        assert "SinglePartition" not in plan, plan


def test_top_countries_resolve_only_the_days_they_need(spark, sf001):
    plan = cases.top_new_cases_countries(spark, sf001, "2021-03-07")._jdf.queryExecution().optimizedPlan().toString()
    first_filter = next(line for line in reversed(plan.splitlines()) if "Filter" in line)
    assert "source_file" in first_filter, plan
