"""Sketch-based queries stay within their stated error against exact answers."""

from __future__ import annotations

import math
import os

import pytest

from pulsewatch.plans import ed_jobs, service_jobs
from tests.oracle import duck


def _data(root):
    path = os.path.join(root, "sf0.01")
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


def _rank_ok(values, v, q):
    """v is a value of the sorted list whose rank range can reach ceil(q n) within 0.01 n."""
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    target = math.ceil(q * n)
    return hi >= lo and lo <= target + 0.01 * n and hi >= target - 0.01 * n


def test_wait_quantiles_within_rank_error(spark, data_root):
    data_dir = _data(data_root)
    con = duck(data_dir)
    waits = {}
    for h, w in con.execute("SELECT hospital_id, wait_min FROM (SELECT DISTINCT * FROM ed_visits) WHERE wait_min IS NOT NULL").fetchall():
        waits.setdefault(h, []).append(w)
    rows = ed_jobs.wait_quantiles_approx(spark, data_dir).collect()
    assert len(rows) == len(waits)
    for r in rows:
        vals = sorted(waits[r["hospital_id"]])
        assert r["visits"] == len(vals)
        for col, q in (("p50_wait", 0.5), ("p90_wait", 0.9), ("p99_wait", 0.99)):
            assert _rank_ok(vals, r[col], q), (r["hospital_id"], col, r[col])


def test_latency_quantiles_within_rank_error(spark, data_root):
    data_dir = _data(data_root)
    con = duck(data_dir)
    lat = {}
    sql = """SELECT lower(regexp_replace(service, '^\\s+|\\s+$', '', 'g')), total_latency_ms::DOUBLE / requests
             FROM (SELECT DISTINCT * FROM service_metrics) WHERE requests > 0 AND total_latency_ms IS NOT NULL"""
    for s, v in con.execute(sql).fetchall():
        lat.setdefault(s, []).append(v)
    rows = service_jobs.latency_quantiles_approx(spark, data_dir).collect()
    assert len(rows) == len(lat)
    for r in rows:
        vals = sorted(lat[r["service"]])
        assert r["samples"] == len(vals)
        for col, q in (("p50_latency_ms", 0.5), ("p95_latency_ms", 0.95), ("p99_latency_ms", 0.99)):
            assert _rank_ok(vals, r[col], q), (r["service"], col, r[col])


def test_distinct_patients_within_error(spark, data_root):
    data_dir = _data(data_root)
    sql = r"""
      WITH p AS (
        SELECT *, CASE WHEN regexp_full_match(regexp_replace(visit_date, '^\s+|\s+$', '', 'g'),
            '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
          THEN try_cast(regexp_replace(visit_date, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END AS t
        FROM (SELECT DISTINCT * FROM ed_visits))
      SELECT hospital_id, CAST(t AS DATE), count(*), count(DISTINCT patient_id) FROM p WHERE t IS NOT NULL GROUP BY 1, 2"""
    exact = {(h, d): (n, p) for h, d, n, p in duck(data_dir).execute(sql).fetchall()}
    rows = ed_jobs.distinct_patients_approx(spark, data_dir).collect()
    assert len(rows) == len(exact)
    within_10 = 0
    for r in rows:
        n, p = exact[(r["hospital_id"], r["visit_day"])]
        assert r["visits"] == n
        assert r["patients"] > 0
        err = abs(r["patients"] - p) / p
        assert err <= 0.25
        within_10 += err <= 0.10
    assert within_10 >= 0.95 * len(rows)
