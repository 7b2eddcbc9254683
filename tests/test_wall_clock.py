"""Results that must not depend on the session time zone, and late deliveries, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulsewatch.functions.timeparse import hour_start, utc_instant, utc_wall_clock
from pulsewatch.plans import ed_jobs
from pulsewatch.streaming import live

SAMPLE = "sample_id long, service string, host string, observed_at timestamp_ntz, requests long, errors long, total_latency_ms long, received_at timestamp_ntz"


@pytest.mark.parametrize("clock", ["2025-03-09 02:30:15.5", "2025-11-02 01:30:00", "2025-11-02 05:30:00", "2025-11-02 06:30:00"])
def test_clock_changes_do_not_move_hours(spark, clock):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = F.lit(clock).cast("timestamp_ntz")
        row = spark.range(1).select(hour_start(t), utc_wall_clock(utc_instant(t)), F.unix_micros(utc_instant(t))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = dt.datetime.fromisoformat(clock)
    assert row[0] == want.replace(minute=0, second=0, microsecond=0) and row[1] == want
    assert row[2] == int(want.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_instant_reads_its_clock_once(spark):
    """Filters repeat the expression behind a column, so each further use would parse a text again."""
    plan = spark.range(1).select(F.lit(None).cast("timestamp_ntz").alias("shown")).select(utc_instant(F.col("shown")).alias("at"))
    assert plan._jdf.queryExecution().logical().expressions().mkString().count("shown") == 1


def test_daily_verdicts_count_samples_that_arrive_last(spark, tmp_path):
    """The newer half is delivered first; after a restart the older half still counts."""
    day = dt.datetime(2025, 7, 1)
    rows = [(i, "auth", "h", day + dt.timedelta(hours=i), 10, i % 2, 100, day + dt.timedelta(hours=i, minutes=1)) for i in range(48)]
    source, table = str(tmp_path / "in"), str(tmp_path / "table")
    for part in (rows[24:], rows[:24] + rows[30:31]):
        spark.createDataFrame(part, SAMPLE).coalesce(1).write.mode("append").parquet(source)
        live.start_service_daily(spark, source, table, str(tmp_path / "checkpoint")).awaitTermination()
    found = live.service_days_table(spark, table).read().orderBy("obs_day").collect()
    assert [(r["samples"], r["avg_error_rate"], r["system_state"]) for r in found] == [(24, pytest.approx(0.05), "STABLE")] * 2


def test_alert_minutes_are_cut_at_midnight(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    periods = ed_jobs.alert_periods_by_hospital(spark, data_dir).filter("tier = 'wait'").collect()
    want: dict = {}
    for p in periods:
        at = p["period_start"]
        while at < p["period_end"]:
            stop = min(p["period_end"], dt.datetime.combine(at.date() + dt.timedelta(days=1), dt.time()))
            key = (p["hospital_id"], at.date())
            want[key] = want.get(key, 0.0) + (stop - at).total_seconds() / 60
            at = stop
    found = {(r["hospital_id"], r["alert_day"]): r["alert_minutes"] for r in ed_jobs.visit_alert_periods_daily(spark, data_dir).collect()}
    assert {k: pytest.approx(v) for k, v in want.items()} == {k: v for k, v in found.items() if v}
    assert max(found.values()) <= 1440
