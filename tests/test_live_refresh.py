"""Per-batch refresh of row-frame outputs equals recomputing everything at the end."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulsewatch.plans import visits as V
from pulsewatch.session import new_run_dir
from pulsewatch.streaming import live
from tests.oracle import assert_same_rows, rows_of_spark

COLUMNS = (
    "visit_id long, hospital_id long, patient_id long, visit_date string, urgency string, outcome string, "
    "wait_min long, satisfaction long, nurse_ratio long, triage_min long, chief_complaint string, "
    "ingested_at timestamp_ntz"
)
T0 = dt.datetime(2025, 7, 1)


def _visit(i, hospital, hours, ingested_hours, wait=None, visit_date=None):
    when = T0 + dt.timedelta(hours=hours)
    text = when.strftime("%Y-%m-%d %H:%M:%S") if visit_date is None else visit_date
    w = (60 + (i * 37) % 120) if wait is None else wait
    return (i, hospital, i, text, "Low", "Discharged", w, 1 + i % 5, 1 + i % 6, 5, None, T0 + dt.timedelta(hours=ingested_hours))


def test_tail_refresh_matches_full_recompute(spark):
    # Made-up visits for two hospitals, one every hour, delivered in two batches.
    first = [_visit(i, 1 + i % 2, i, i + 1) for i in range(200)]
    second = [_visit(i, 1 + i % 2, i, i + 1) for i in range(200, 260)]
    second.append(_visit(1000, 1, 150.5, 270, wait=400))  # late record inside hospital 1's history
    second.append(_visit(1001, 2, 0, 271, visit_date="N/A"))  # unreadable time: sorts first
    moved = list(_visit(151, 2, 151, 272, wait=5))  # later version moves visit 151 to hospital 2
    second.append(tuple(moved))
    run = new_run_dir(spark, "test-tail")
    refresh = live.visit_series_refresh(spark, f"{run}/curated", f"{run}/out")
    refresh(spark.createDataFrame(first, COLUMNS), 0)
    refresh(spark.createDataFrame(second, COLUMNS), 1)
    curated = refresh.curated.read()
    assert curated.filter(F.col("visit_id") == 151).first()["hospital_id"] == 2
    by = ("hospital_id",)
    want = V.series_output(V.monitoring_series(V.score_visits(curated, by=by), by=by), by)
    assert_same_rows(rows_of_spark(refresh.output.read().select(*want.columns)), rows_of_spark(want))

    alerts = live.visit_alerts_refresh(spark, f"{run}/curated-alerts", f"{run}/alerts")
    alerts(spark.createDataFrame(first, COLUMNS), 0)
    alerts(spark.createDataFrame(second, COLUMNS), 1)
    scored = V.score_visits(curated, by=by).df
    want = scored.filter(F.col("anomaly_count") > 0).select(
        "visit_id", "hospital_id", "visit_datetime", "anomaly_count", "system_state_row"
    )
    assert_same_rows(rows_of_spark(alerts.output.read().select(*want.columns)), rows_of_spark(want))


def test_batch_stopped_before_its_output_is_replayed_whole(spark, monkeypatch):
    """A visit moves to the other hospital; the run stops after the merge and repeats the batch."""
    first = spark.createDataFrame([_visit(i, 1 + i % 2, i, i + 1) for i in range(60)], COLUMNS)
    second = spark.createDataFrame([_visit(21, 1, 21, 100, wait=5)], COLUMNS)  # was in hospital 2
    run = new_run_dir(spark, "test-replay")
    refresh = live.visit_series_refresh(spark, f"{run}/curated", f"{run}/out")
    refresh(first, 0)

    def stop(*_args, **_kwargs):
        raise InterruptedError

    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(refresh.output, "commit", stop)
        refresh(second, 1)
    refresh = live.visit_series_refresh(spark, f"{run}/curated", f"{run}/out")
    refresh(second, 1)
    want = refresh.derive(refresh.curated.read())
    assert_same_rows(rows_of_spark(refresh.output.read().select(*want.columns)), rows_of_spark(want))


def test_moved_visit_changes_the_status_of_both_hospitals(spark):
    run = new_run_dir(spark, "test-status")
    refresh = live.hospital_status_refresh(spark, f"{run}/curated", f"{run}/out")
    refresh(spark.createDataFrame([_visit(i, 1 + i % 2, i, i + 1) for i in range(60)], COLUMNS), 0)
    refresh(spark.createDataFrame([_visit(59, 1, 59, 100)], COLUMNS), 1)  # was the latest of hospital 2
    rows = refresh.output.read().select("hospital_id", "visit_id").collect()
    assert {r["hospital_id"]: r["visit_id"] for r in rows} == {1: 59, 2: 57}


def test_files_that_arrive_together_update_the_status_in_one_batch(spark, tmp_path):
    source, batches = str(tmp_path / "in"), []
    refresh = live.hospital_status_refresh(spark, str(tmp_path / "curated"), str(tmp_path / "out"))

    def noted(batch, batch_id):
        batches.append(batch_id)
        refresh(batch, batch_id)

    visits = spark.createDataFrame([_visit(i, 1 + i % 2, i, i + 1) for i in range(60)], COLUMNS)
    visits.repartition(3).write.parquet(source)
    live.start_refresh(live.visit_stream(spark, source), noted, str(tmp_path / "checkpoint")).awaitTermination()
    assert batches == [0]
    assert {r["hospital_id"]: r["visit_id"] for r in refresh.output.read().collect()} == {1: 58, 2: 59}


def _check_untouched_weeks(spark, refresh_of, first, second, columns):
    """Of eleven weeks the second batch changes two or three; the result equals deriving all of them."""
    run = new_run_dir(spark, "test-weeks")
    refresh = refresh_of(spark, f"{run}/curated", f"{run}/out")
    refresh(spark.createDataFrame(first, columns), 0)
    before = set(refresh.weekly.folders())
    refresh(spark.createDataFrame(second, columns), 1)
    assert len(before & set(refresh.weekly.folders())) >= 8
    want = refresh.derive(refresh.curated.read())
    assert_same_rows(rows_of_spark(refresh.weekly.read().select(*want.columns)), rows_of_spark(want))


@pytest.mark.parametrize("refresh_of", [live.hospital_status_refresh, live.visit_alerts_refresh, live.visit_series_refresh])
def test_new_and_undated_visits_leave_other_weeks_as_they_are(spark, refresh_of):
    # Made-up visits with long waits, one every two hours.
    first = [_visit(i, 1, 2 * i, 2 * i + 1, wait=300 + i % 7) for i in range(880)]
    second = [_visit(880, 1, 1760, 1761, wait=9), _visit(881, 1, 0, 1762, wait=9, visit_date="N/A")]
    _check_untouched_weeks(spark, refresh_of, first, second, COLUMNS)


def test_new_and_late_samples_leave_other_weeks_as_they_are(spark):
    # Made-up samples of one host, one every two hours.
    def sample(i, hours):
        when = T0 + dt.timedelta(hours=hours)
        return (i, "search-api", "host-1", when, 100, i % 9, 3000 + i, T0 + dt.timedelta(hours=2 * i + 1))

    columns = (
        "sample_id long, service string, host string, observed_at timestamp_ntz, requests long, errors long, "
        "total_latency_ms long, received_at timestamp_ntz"
    )
    first = [sample(i, 2 * i) for i in range(880)]
    _check_untouched_weeks(spark, live.host_signals_refresh, first, [sample(880, 1760), sample(881, 5)], columns)
