"""Physical plans: shuffles, pushdown, pruning and no Python in the row path."""

from __future__ import annotations

import os

from windward.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_readings_are_shuffled_once_and_never_gathered_by_day(spark, sf001):
    validated = jobs.validated_readings(spark, sf001)
    validated.collect()
    final = _plan(validated).split("Initial Plan")[0]
    assert "Window" not in final and "ReusedExchange" in final


def test_no_python_in_any_batch_job(spark, sf001):
    names = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))]
    skip = {"DataFrame", "SparkSession", "F", "bounds", "all_hold", "turbine_day_completeness", "missing_daily_files"}
    checked = 0
    for name in names:
        if name in skip or getattr(getattr(jobs, name), "__module__", "") != jobs.__name__:
            continue
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        checked += 1
    assert checked > 30


def test_jobs_scan_only_the_columns_they_use(spark, sf001):
    scans = [x for x in _plan(jobs.late_files(spark, sf001)).splitlines() if "FileScan" in x]
    assert scans and all("declared_rows" not in x for x in scans)
