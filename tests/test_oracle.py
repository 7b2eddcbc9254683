"""Every batch job against its reference SQL in DuckDB, on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from pulsewatch.plans import ed_jobs, ed_sql, patient_flow, patient_flow_sql, service_jobs, service_sql
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

ED = [
    "scored_visits", "visit_assessment", "parse_visit_time", "visit_time_order", "rolling_wait_std",
    "anomalous_visits", "anomaly_reasons", "visit_monitoring_series", "latest_snapshot", "current_status",
    "severity_band", "anomaly_severity", "state_severity", "alert_timeline", "kpi_table", "alert_spans",
    "tiered_alert_spans", "alert_periods", "timeline_sample", "wait_satisfaction_profile",
    "wait_profile_by_hospital", "wait_satisfaction_trend", "visit_drift_by_hospital",
    "visit_assessment_by_hospital", "visit_series_by_hospital", "latest_status_by_hospital",
    "kpi_cards_by_hospital", "alert_periods_by_hospital", "hospital_alert_ranking", "state_overview",
    "region_assessment", "hospital_daily_assessment", "visit_quality_report", "assessment_sink", "series_sink",
    "visit_monitoring_run", "visit_scan", "visit_merge",
]
SERVICE = [
    "service_assessment", "service_assessment_extended", "service_assessment_by_service",
    "service_assessment_by_host", "service_assessment_daily", "service_signals", "service_anomalies",
    "service_anomaly_reasons", "service_throughput", "service_drift", "service_rolling_signals",
    "metrics_quality_report", "metrics_scan", "metrics_interval_merge", "run_counts", "host_reporting_gaps", "host_failure_state",
    "service_request_drops", "service_rolling_assessment", "edge_origin_context", "service_monitoring_run",
    "service_incidents",
]
FLOW = ["alert_impact_by_hospital", "patients_waiting_peak", "left_unseen_curve", "return_visit_episodes", "alert_limit_review"]
DATASETS = ["sf0.001", "odd"]


def _dir(root, name):
    path = os.path.join(root, name) if name != "odd" else os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if name == "odd" and not os.path.isdir(path):
        path = os.path.join(root, "odd")
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", ED)
def test_ed_job_matches_sql(spark, data_root, dataset, name):
    data_dir = _dir(data_root, dataset)
    got = rows_of_spark(getattr(ed_jobs, name)(spark, data_dir))
    want = rows_of_duck(duck(data_dir), getattr(ed_sql, name.upper() + "_SQL"))
    assert_same_rows(got, want, rel=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", SERVICE)
def test_service_job_matches_sql(spark, data_root, dataset, name):
    data_dir = _dir(data_root, dataset)
    got = rows_of_spark(getattr(service_jobs, name)(spark, data_dir))
    want = rows_of_duck(duck(data_dir), getattr(service_sql, name.upper() + "_SQL"))
    assert_same_rows(got, want, rel=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", FLOW)
def test_patient_flow_job_matches_sql(spark, data_root, dataset, name):
    data_dir = _dir(data_root, dataset)
    got = rows_of_spark(getattr(patient_flow, name)(spark, data_dir))
    want = rows_of_duck(duck(data_dir), getattr(patient_flow_sql, name.upper() + "_SQL"))
    assert got
    assert_same_rows(got, want, rel=1e-9, abs_tol=1e-6)
