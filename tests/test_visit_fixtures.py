"""The visit monitor on made-up series that reach every verdict branch and edge."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pulsewatch.plans import visits as V

from tests.helpers import LWBS, make_visits

CASES = {
    "healthy": (12, None, 3, (0, 0), "STABLE"),
    "one_rule": (12, lambda i: {"wait_min": 130}, 3, (1, 1), "WARNING"),
    "two_rules": (12, lambda i: {"wait_min": 130, "satisfaction": 2}, 3, (2, 2), "CRITICAL"),
    "disjoint": (
        250,
        lambda i: {"wait_min": 200 if i < 100 else 120, "nurse_ratio": 3 if i < 150 else 1},
        241,
        (0, 1),
        "CRITICAL",
    ),
    "too_short": (
        9,
        lambda i: {"wait_min": 300, "satisfaction": 1, "nurse_ratio": 1, "outcome": LWBS},
        0,
        (None, None),
        "STABLE",
    ),
    "null_samples": (12, lambda i: {"wait_min": None if i in (2, 3) else 130}, 1, (1, 1), "WARNING"),
    "on_threshold": (
        50,
        lambda i: {
            "wait_min": 120,
            "satisfaction": 2 + i % 2,
            "nurse_ratio": 3,
            "outcome": LWBS if i >= 46 else "Discharged",
        },
        41,
        (0, 1),
        "STABLE",
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_verdict_branches(spark, name):
    n, change, scored_rows, (lo, hi), verdict = CASES[name]
    scored = V.score_visits(make_visits(spark, n, change)).df
    stats = scored.agg(
        F.count("anomaly_count").alias("scored"), F.min("anomaly_count").alias("lo"), F.max("anomaly_count").alias("hi")
    ).first()
    assert (stats["scored"], stats["lo"], stats["hi"]) == (scored_rows, lo, hi)
    assert V.summarize_visits(scored).first()["system_state"] == verdict


def test_on_threshold_last_row_counts_zero(spark):
    change = CASES["on_threshold"][1]
    scored = V.score_visits(make_visits(spark, 50, change)).df
    last = scored.filter(F.col("visit_id") == 49).first()
    assert last["anomaly_count"] == 0


def _incident(i):
    if 30 <= i < 80:
        return {"wait_min": 200, "satisfaction": 1, "nurse_ratio": 2, "outcome": LWBS if i % 5 == 0 else "Discharged"}
    return {}


@pytest.fixture(scope="module")
def incident(spark):
    return make_visits(spark, 140, _incident)


def test_incident_rolling_values(spark, incident):
    scored = {r["visit_id"]: r for r in V.score_visits(incident, with_std=True).df.collect()}
    expected = {
        9: (60.0, 0.0, 4.0, 0.0, 4.0, 0),
        49: (116.0, 69.282032, 2.8, 0.08, 3.2, 0),
        50: (118.8, 69.799713, 2.74, 0.1, 3.16, 1),
        51: (121.6, 70.199715, 2.68, 0.1, 3.12, 2),
        54: (130.0, 70.710678, 2.5, 0.1, 3.0, 2),
        55: (132.8, 70.654087, 2.44, 0.12, 2.96, 4),
        79: (200.0, 0.0, 1.0, 0.2, 2.0, 4),
        139: (60.0, 0.0, 4.0, 0.0, 4.0, 0),
    }
    assert scored[8]["rolling_avg_wait_time"] is None and scored[8]["anomaly_count"] is None
    for i, (wait, std, sat, lwbs, nurse, count) in expected.items():
        r = scored[i]
        assert r[V.WAIT] == pytest.approx(wait, abs=1e-9)
        assert r[V.WAIT_STD] == pytest.approx(std, abs=1e-6)
        assert r[V.SATISFACTION] == pytest.approx(sat, abs=1e-9)
        assert r[V.LWBS_RATE] == pytest.approx(lwbs, abs=1e-9)
        assert r[V.NURSE] == pytest.approx(nurse, abs=1e-9)
        assert r["anomaly_count"] == count
    dist = {}
    for r in scored.values():
        dist[r["anomaly_count"]] = dist.get(r["anomaly_count"], 0) + 1
    assert dist == {None: 9, 0: 69, 1: 8, 2: 5, 4: 49}


def test_incident_assessment(spark, incident):
    row = V.summarize_visits(V.score_visits(incident).df).first()
    expected = [110.0, 2.928571, 3.285714, 0.071429, 0.357143, 114.154836, 2.839539, 0.077722, 3.226359]
    for col, value in zip(V.ASSESSMENT_COLUMNS, expected):
        assert round(row[col], 6) == pytest.approx(value, abs=1e-9), col
    assert row["max_anomaly_count"] == 4
    assert row["avg_anomaly_count"] == pytest.approx(214 / 131)
    assert row["system_state"] == "CRITICAL"


def test_incident_dashboard(spark, incident):
    series = V.monitoring_series(V.score_visits(incident))
    assert series.df.count() == 131
    latest = V.latest_series_row(series).first()
    assert latest["visit_id"] == 139 and V.row_state(F.col("anomaly_count")) is not None
    periods = {r["tier"]: (r["first_visit_id"], r["last_visit_id"], r["spans"]) for r in V.periods(series).collect()}
    assert periods == {
        "wait": (51, 107, 57),
        "satisfaction_warning": (50, 108, 59),
        "satisfaction_critical": (55, 103, 49),
    }
    ends = {r["tier"]: r["period_end"].hour + 24 * (r["period_end"].day - 1) for r in V.periods(series).collect()}
    assert ends == {"wait": 108, "satisfaction_warning": 109, "satisfaction_critical": 104}
    positions = [r["row_pos"] for r in V.timeline(series).orderBy("row_pos").collect()]
    assert positions == list(range(0, 129, 16))
    profile = {r["wait_time_bin"]: r["avg_patient_satisfaction"] for r in V.wait_profile(incident).collect()}
    assert profile == {60: 4.0, 200: 1.0}


def test_incident_current_status_is_stable(spark, incident):
    series = V.monitoring_series(V.score_visits(incident))
    latest = V.latest_series_row(series)
    state = latest.select(V.row_state(F.col("anomaly_count")).alias("s")).first()["s"]
    assert state == "STABLE"


def test_short_input_gives_empty_dashboard(spark):
    visits = make_visits(spark, 9, lambda i: {"wait_min": 300})
    series = V.monitoring_series(V.score_visits(visits))
    assert series.df.count() == 0
    assert V.latest_series_row(series).count() == 0
    assert V.kpi_cards(V.latest_series_row(series)).count() == 0
    assert V.periods(series).count() == 0
    assert V.timeline(series).count() == 0
    assert V.summarize_visits(V.score_visits(visits).df).first()["system_state"] == "STABLE"
