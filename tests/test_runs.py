"""Written outputs of whole runs, incremental refreshes and live lateness handling."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pulsewatch.plans import ed_jobs, service_jobs
from pulsewatch.session import new_run_dir
from pulsewatch.sources.tables import SnapshotTable
from pulsewatch.sources.text_tables import read_csv
from pulsewatch.streaming import live
from tests.oracle import assert_same_rows, rows_of_spark


def _data(root):
    path = os.path.join(root, "sf0.001")
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


def test_monitoring_run_writes_every_output(spark, data_root):
    data_dir = _data(data_root)
    out = new_run_dir(spark, "test-run")
    assessment = ed_jobs.visit_monitoring_run(spark, data_dir, out)
    assert_same_rows(rows_of_spark(assessment), rows_of_spark(ed_jobs.visit_assessment(spark, data_dir)))
    expected = {
        "assessment": ed_jobs.visit_assessment(spark, data_dir),
        "series": ed_jobs.visit_monitoring_series(spark, data_dir),
        "wait_profile": ed_jobs.wait_satisfaction_profile(spark, data_dir),
        "kpi_table": ed_jobs.kpi_table(spark, data_dir),
        "alert_periods": ed_jobs.alert_periods(spark, data_dir),
        "timeline_sample": ed_jobs.timeline_sample(spark, data_dir),
    }
    for name, want in expected.items():
        got = read_csv(spark, f"{out}/{name}", want.schema)
        assert_same_rows(rows_of_spark(got), rows_of_spark(want), rel=0, abs_tol=0)


def test_service_run_writes_every_output(spark, data_root):
    data_dir = _data(data_root)
    out = new_run_dir(spark, "test-service-run")
    for _ in range(2):  # a second run replaces the outputs of the first
        service_jobs.service_monitoring_run(spark, data_dir, out)
    for name in ("service_signals", "service_anomaly_reasons", "service_rolling_assessment", "service_drift"):
        want = getattr(service_jobs, name)(spark, data_dir)
        assert_same_rows(rows_of_spark(SnapshotTable(spark, f"{out}/{name}").read()), rows_of_spark(want))
    want = service_jobs.service_assessment_by_service(spark, data_dir)
    assert_same_rows(rows_of_spark(read_csv(spark, f"{out}/service_assessment_by_service", want.schema)), rows_of_spark(want))


def test_service_run_without_samples(spark, data_root, tmp_path):
    metrics = spark.read.parquet(os.path.join(_data(data_root), "service_metrics.parquet"))
    metrics.limit(0).write.parquet(str(tmp_path / "service_metrics.parquet"))
    assert service_jobs.service_monitoring_run(spark, str(tmp_path)).count() == 0


def test_daily_refresh_matches_a_full_run(spark, data_root):
    visits = spark.read.parquet(os.path.join(_data(data_root), "ed_visits.parquet"))
    cut = visits.agg(F.percentile_approx("ingested_at", 0.7)).first()[0]
    first, later = visits.filter(F.col("ingested_at") <= cut), visits.filter(F.col("ingested_at") > cut)
    table = ed_jobs.hospital_days_table(spark, new_run_dir(spark, "test-daily"))
    ed_jobs.refresh_hospital_days(first, first, table)
    ed_jobs.refresh_hospital_days(visits, later, table)
    full = ed_jobs.daily_assessment_rows(visits)
    assert_same_rows(rows_of_spark(table.read()), rows_of_spark(full))


def test_live_windows_drop_late_samples_and_copies(spark, tmp_path):
    # Made-up samples: two in time for the 10:00 window, one copy, one arriving too late.
    t = dt.datetime(2025, 7, 1, 10, 1)
    rows = [
        (1, "Svc ", "h1", t, 10, 1, 100, t + dt.timedelta(minutes=1)),
        (2, "svc", "h2", t, 10, 0, 900, t + dt.timedelta(minutes=14)),
        (2, "svc", "h2", t, 10, 0, 900, t + dt.timedelta(minutes=14)),
        (3, "svc", "h3", t, 10, 5, 100, t + dt.timedelta(minutes=20)),
        (4, "svc", "h1", t + dt.timedelta(hours=5), 10, 0, 100, t + dt.timedelta(hours=5, minutes=1)),
    ]
    source, run = str(tmp_path / "source"), new_run_dir(spark, "test-live-windows")
    spark.createDataFrame(rows, live.METRICS_STREAM_SCHEMA).coalesce(1).write.parquet(source)
    queries = live.start_service_windows(spark, source, f"{run}/out", f"{run}/late", f"{run}/ck")
    for q in queries:
        q.awaitTermination()
    windows = spark.read.parquet(f"{run}/out").collect()
    assert len(windows) == 1
    w = windows[0]
    assert (w["service"], w["window_start"], w["samples"]) == ("svc", dt.datetime(2025, 7, 1, 10, 0), 2)
    assert w["avg_latency_ms"] == pytest.approx(50.0) and w["system_state"] == "DEGRADED"
    late = {r["service"]: r["late_samples"] for r in SnapshotTable(spark, f"{run}/late").read().collect()}
    assert late == {"svc": 1}




def test_series_is_written_in_time_order(spark, data_root):
    from pulsewatch.sources.text_tables import read_csv_in_order

    data_dir = _data(data_root)
    out = new_run_dir(spark, "test-series-written")
    series = ed_jobs.visit_monitoring_series_written(spark, data_dir, out)
    back = read_csv_in_order(spark, out, series.schema).orderBy("row_pos").collect()
    ordered = series.orderBy("visit_datetime", "visit_id").collect()
    assert [r["row_pos"] for r in back] == list(range(len(ordered)))
    assert [tuple(r)[1:] for r in back] == [tuple(r) for r in ordered]
