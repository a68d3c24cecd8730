"""The command-line entry point lists jobs and runs one into a Parquet folder."""

from __future__ import annotations

import os
import tempfile

from regionflow.__main__ import jobs, main


def test_job_list_holds_jobs_only():
    names = jobs()
    assert {"weekly_new_cases", "area_daily_reports", "global_daily_cases_load"} <= set(names)
    assert "focus_country" not in names and "latest_report_day" not in names


def test_run_one_job(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(), "out")
    assert main(["country_lookup_misses", sf001, out]) == 0
    assert spark.read.parquet(out).columns == ["country_region", "areas"]
    assert main(["no_such_job", sf001, out]) == 2
