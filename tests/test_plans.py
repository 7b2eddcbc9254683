"""Physical plans: built-in expressions only, and no whole-table window in one task."""

from __future__ import annotations

import os
import re

import pytest

from pulsewatch.plans import ed_jobs, service_jobs

BATCH_JOBS = [
    (ed_jobs, "scored_visits"),
    (ed_jobs, "visit_monitoring_series"),
    (ed_jobs, "alert_periods"),
    (ed_jobs, "visit_assessment_by_hospital"),
    (ed_jobs, "kpi_cards_by_hospital"),
    (ed_jobs, "visit_quality_report"),
    (ed_jobs, "wait_satisfaction_trend"),
    (service_jobs, "service_rolling_signals"),
    (service_jobs, "service_assessment_by_service"),
    (service_jobs, "metrics_quality_report"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _data(root):
    path = os.path.join(root, "sf0.001")
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


@pytest.mark.parametrize("module,name", BATCH_JOBS)
def test_no_python_evaluation(spark, data_root, module, name):
    plan = _plan(getattr(module, name)(spark, _data(data_root)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, f"{name} runs Python: {node}"


def test_rolling_windows_are_partitioned_by_block(spark, data_root):
    plan = _plan(ed_jobs.scored_visits(spark, _data(data_root)))
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows, "expected a window operator"
    for line in windows:
        assert "_blk" in line, f"window without a block key: {line.strip()[:200]}"


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(ed_jobs.wait_profile_by_hospital(spark, _data(data_root)))
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read and all("chief_complaint" not in r and "triage_min" not in r for r in read), read
    plan = _plan(service_jobs.service_assessment(spark, _data(data_root)))
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read and all("host" not in r and "received_at" not in r for r in read), read
