"""Carried values, running sums and patient-flow jobs on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsewatch.operators.sequence import carry, next_values, running_sum, runs, sequence_rows
from pulsewatch.plans import patient_flow
from pulsewatch.sources.tables import SnapshotTable
from tests.oracle import assert_same_rows, duck, rows_of_spark


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(-9, 9)), min_size=1, max_size=60), block=st.integers(1, 9))
def test_values_are_carried_across_blocks(spark, values, block):
    df = spark.createDataFrame(list(enumerate(values)), "id long, v long")
    seq = next_values(sequence_rows(df, ["id"], block_rows=block), ["id"])
    seq = carry(carry(seq, {"before": F.col("v")}), {"after": F.col("v")}, backward=True)
    seq = runs(running_sum(seq, "v", "total"), F.coalesce(F.col("v") > 0, F.lit(False)), ["id"])
    for r in seq.df.collect():
        i = r["id"]
        assert r["before"] == next((v for v in reversed(values[:i]) if v is not None), None)
        assert r["after"] == next((v for v in values[i + 1 :] if v is not None), None)
        assert r["total"] == sum(v or 0 for v in values[: i + 1])
        assert r["_first"]["id"] == max((k + 1 for k in range(i) if (values[k] or 0) > 0), default=0)


def _plain_levels(values: list[float]) -> list[int]:
    n = len(values)
    penalty = 3 * math.log(n) * sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2 if n > 1 else 0
    found = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = [values[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            total = sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts) + penalty * len(parts)
            found.append((round(total, 6), len(parts), [0, *cuts]))
    return min(found)[2]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from([10, 11, 12.5, 40, 90]), min_size=1, max_size=9))
def test_levels_are_the_cheapest_cut(values):
    assert patient_flow.level_starts(np.array(values, float)) == _plain_levels(values)


def test_levels_cover_every_day_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = patient_flow.wait_change_points(spark, data_dir).collect()
    days = duck(data_dir).execute(
        "SELECT hospital_id, count(DISTINCT substr(trim(visit_date), 1, 10)) FROM ed_visits WHERE wait_min IS NOT NULL "
        "AND try_cast(replace(trim(visit_date), 'T', ' ') AS TIMESTAMP) IS NOT NULL AND regexp_matches(trim(visit_date), '^[0-9]{4}-') GROUP BY 1"
    ).fetchall()
    total: dict[int, int] = {}
    for r in rows:
        total[r["hospital_id"]] = total.get(r["hospital_id"], 0) + r["days"]
    assert total == dict(days)


def _write(spark, folder, visits) -> str:
    """Made-up visits: (visit_id, hospital_id, patient_id, visit_date, outcome, wait_min)."""
    rows = spark.createDataFrame(visits, "visit_id long, hospital_id long, patient_id long, visit_date string, outcome string, wait_min long")
    rest = {"urgency": F.lit("Low"), "satisfaction": F.lit(3).cast("long"), "nurse_ratio": F.lit(4).cast("long")}
    rows.withColumns(rest).write.parquet(f"{folder}/ed_visits.parquet")
    return str(folder)


def test_waiting_over_midnight_and_at_the_same_moment(spark, tmp_path):
    rows = [
        (1, 1, 1, "2025-07-01 23:50:30", None, 20), (2, 1, 2, "2025-07-02 00:10:30", None, 5), (3, 1, 3, "2025-07-03 23:00:00", None, 60),
        (4, 1, 4, "2025-07-02 00:12:00", None, 1), (5, 2, 5, "2025-07-02 10:00:00", None, 2000), (6, 2, 6, "N/A", None, 5),
    ]
    got = {(r[0], str(r[1])): tuple(r)[2:] for r in patient_flow.patients_waiting_peak(spark, _write(spark, tmp_path / "a", rows)).collect()}
    assert got == {
        (1, "2025-07-01"): (1, dt.datetime(2025, 7, 1, 23, 50, 30), 9.5), (1, "2025-07-02"): (2, dt.datetime(2025, 7, 2, 0, 12), 16.5),
        (1, "2025-07-03"): (1, dt.datetime(2025, 7, 3, 23, 0), 60.0),
    }


def test_exactly_72_hours_is_a_return(spark, tmp_path):
    left = "Left Without Being Seen"
    rows = [
        (1, 7, 1, "2025-07-01 10:00:00", left, 5), (2, 8, 1, "2025-07-04 10:00:00", None, 5), (3, 8, 1, "2025-07-07 10:00:01", left, 5),
        (4, 8, 2, "2025-07-07 11:00:00", "Admitted", 5), (5, 8, 2, "2025-07-07 12:00:00", left, 5),
    ]
    got = sorted(tuple(r) for r in patient_flow.return_visit_episodes(spark, _write(spark, tmp_path / "b", rows)).collect())
    day = lambda d, h: dt.datetime(2025, 7, d, h)
    assert got == [(1, 1, 7, day(1, 10), day(4, 10), 2, 2, True), (2, 4, 8, day(7, 11), day(7, 12), 2, 1, False)]


def test_run_writes_what_the_single_jobs_return(spark, data_root, tmp_path):
    data_dir, out = os.path.join(data_root, "odd"), str(tmp_path / "run")
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(data_root, "sf0.001")
    for _ in range(2):
        rows = {r["hospital_id"]: r for r in patient_flow.patient_flow_run(spark, data_dir, out).collect()}
    for job in ("patients_waiting_peak", "return_visit_episodes", "left_unseen_curve", "wait_change_points", "alert_impact_by_hospital"):
        written = SnapshotTable(spark, f"{out}/{job}").read()
        assert_same_rows(rows_of_spark(written), rows_of_spark(getattr(patient_flow, job)(spark, data_dir)))
    want = duck(data_dir).execute(
        "SELECT hospital_id, count(DISTINCT visit_id), count(DISTINCT visit_id) FILTER (WHERE outcome = 'Left Without Being Seen') FROM ed_visits GROUP BY 1"
    ).fetchall()
    assert {h: (r["visits"], r["left_unseen"]) for h, r in rows.items()} == {h: (n, left) for h, n, left in want}
    assert sum(r["return_episodes"] for r in rows.values()) == patient_flow.return_visit_episodes(spark, data_dir).count()


def test_run_keeps_only_the_columns_its_jobs_read(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(patient_flow, "new_run_dir", lambda _spark, job: str(tmp_path / job))
    patient_flow.patient_flow_run(spark, os.path.join(data_root, "sf0.001"))
    kept = spark.read.parquet(str(tmp_path / "patient_flow_visits" / "ed_visits.parquet"))
    assert "chief_complaint" not in kept.columns and kept.count() == kept.select("visit_id").distinct().count()
