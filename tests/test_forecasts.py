"""Forecasts against the simplest rival, and what they must not depend on."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from pulsewatch.plans import forecasts
from tests.oracle import duck

PARSED = "SELECT DISTINCT visit_id, hospital_id, outcome, try_cast(trim(visit_date) AS TIMESTAMP) AS t FROM ed_visits WHERE regexp_matches(trim(visit_date), '^[0-9]{4}-')"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_arrivals_are_forecast_better_than_by_the_week_before(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    got = {(r[0], r[1]): r[2] for r in forecasts.arrival_forecast(spark, data_dir).collect()}
    start = forecasts.FORECAST_START
    came: dict = {}
    for hospital, hour, n in duck(data_dir).execute(f"SELECT hospital_id, date_trunc('hour', t), count(*) FROM ({PARSED}) WHERE t IS NOT NULL GROUP BY ALL").fetchall():
        came[hospital, hour] = n
    hospitals = {h for h, hour in came if hour < start}
    hours = [start + dt.timedelta(hours=i) for i in range(168)]
    assert got.keys() == {(h, hour) for h in hospitals for hour in hours}
    real = {k: came.get(k, 0) for k in got}
    before = {(h, hour): came.get((h, hour - dt.timedelta(days=7)), 0) for h, hour in got}
    error = lambda guess: sum((guess[k] - real[k]) ** 2 for k in got)
    assert error(got) < error(before)
    assert min(got.values()) >= 0 and abs(sum(got.values()) / sum(real.values()) - 1) < 1 / 3


def test_risk_of_leaving_beats_the_plain_share(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    risk = {r["visit_id"]: r["risk"] for r in forecasts.left_unseen_risk(spark, data_dir).collect()}
    rows = duck(data_dir).execute(f"SELECT visit_id, outcome = 'Left Without Being Seen', t >= TIMESTAMP '2025-10-01', outcome IS NULL FROM ({PARSED}) WHERE t IS NOT NULL").fetchall()
    assert risk.keys() == {v for v, _, later, _ in rows if later}
    learned = [left for _, left, later, unknown in rows if not later and not unknown]
    share = sum(learned) / len(learned)
    judged = [(risk[v], left) for v, left, later, unknown in rows if later and not unknown]
    loss = lambda pairs: -sum(math.log(p if left else 1 - p) for p, left in pairs)
    assert len(judged) > 5000 and loss(judged) < 0.98 * loss([(share, left) for _, left in judged])


def _write(spark, folder, rows) -> str:
    """Made-up visits: (visit_id, visit_date, outcome, triage_min)."""
    visits = spark.createDataFrame(rows, "visit_id long, visit_date string, outcome string, triage_min long")
    rest = {"hospital_id": F.lit(1).cast("long"), "urgency": F.lit(None).cast("string"), "nurse_ratio": F.lit(None).cast("long")}
    visits.withColumns(rest).write.parquet(f"{folder}/ed_visits.parquet")
    return str(folder)


def test_missing_values_and_few_visits(spark, tmp_path):
    left = "Left Without Being Seen"
    old = [(i, "2025-09-01 10:00:00", left if i % 3 == 0 else "Admitted", None if i % 5 == 0 else i) for i in range(30)]
    new = [(100, "2025-10-01 00:00:00", None, None), (101, "2025-11-01", left, 5), (102, "N/A", left, 5)]
    got = {r[0]: r[2] for r in forecasts.left_unseen_risk(spark, _write(spark, tmp_path / "a", old + new)).collect()}
    assert got.keys() == {100, 101} and all(0 <= x <= 1 for x in got.values())
    nobody = [(i, d, "Admitted", t) for i, d, _, t in old]
    assert [r[2] for r in forecasts.left_unseen_risk(spark, _write(spark, tmp_path / "b", nobody + new[:1])).collect()] == [0.0]
    unlearned = _write(spark, tmp_path / "c", new)
    assert forecasts.left_unseen_risk(spark, unlearned).collect() == []
    hours = forecasts.arrival_forecast(spark, unlearned, dt.datetime(2025, 10, 1, 1)).collect()
    assert len(hours) == 168 and sum(r["expected_visits"] for r in hours) == pytest.approx(1)
    assert forecasts.arrival_forecast(spark, unlearned, dt.datetime(2025, 1, 1)).collect() == []
