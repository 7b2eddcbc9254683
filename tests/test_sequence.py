"""The distributed row frames equal a plain single-task window for any layout."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulsewatch.operators.alerts import alert_spans
from pulsewatch.operators.sequence import POS, RollingSpec, number_rows, prefix_counts, rolling, sequence_rows

ROWS = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(min_value=0, max_value=30)),  # hour offset; NULL times and ties
        st.one_of(st.none(), st.integers(min_value=-5, max_value=300)),  # value
        st.integers(min_value=1, max_value=3),  # group
    ),
    min_size=0,
    max_size=120,
)


def _frame(spark, rows):
    base = dt.datetime(2025, 1, 1)
    data = [
        (i, None if t is None else base + dt.timedelta(hours=t), v, g) for i, (t, v, g) in enumerate(rows)
    ]
    return spark.createDataFrame(data, "id long, ts timestamp_ntz, v long, g long")


def _plain(df, size, min_samples, by=()):
    w = Window.partitionBy(*by).orderBy(F.col("ts").asc_nulls_first(), "id").rowsBetween(-(size - 1), 0)
    return {
        r["id"]: r["m"]
        for r in df.select("id", F.when(F.count("v").over(w) >= min_samples, F.avg("v").over(w)).alias("m")).collect()
    }


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, size=st.integers(min_value=2, max_value=12), block=st.integers(min_value=0, max_value=20))
def test_rolling_equals_plain_window(spark, rows, size, block):
    df = _frame(spark, rows)
    min_samples = max(1, size // 3)
    block_rows = size - 1 + block
    for by in ((), ("g",)):
        seq = sequence_rows(df, [*by, "ts", "id"], lookback=size - 1, block_rows=max(block_rows, 1))
        got = {r["id"]: r["m"] for r in rolling(seq, [RollingSpec("m", "v")], by=by, size=size, min_samples=min_samples).df.collect()}
        want = _plain(df, size, min_samples, by)
        assert got.keys() == want.keys()
        for k in want:
            assert (got[k] is None and want[k] is None) or abs(got[k] - want[k]) < 1e-9


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_positions_are_dense_and_ordered(spark, rows):
    df = _frame(spark, rows).repartition(3)
    numbered, n = number_rows(df, ["ts", "id"])
    got = [(r["id"], r[POS]) for r in numbered.orderBy(POS).collect()]
    want = [r["id"] for r in _frame(spark, rows).orderBy(F.col("ts").asc_nulls_first(), "id").collect()]
    assert n == len(rows)
    assert [p for _, p in got] == list(range(len(rows)))
    assert [i for i, _ in got] == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, block=st.integers(min_value=1, max_value=7))
def test_prefix_counts_and_next_row_cross_blocks(spark, rows, block):
    df = _frame(spark, rows)
    seq = sequence_rows(df, ["ts", "id"], block_rows=block)
    flag = F.coalesce(F.col("v") > 100, F.lit(False))
    counted = {r["id"]: r["c"] for r in prefix_counts(seq, {"c": flag}).df.collect()}
    ordered = _frame(spark, rows).orderBy(F.col("ts").asc_nulls_first(), "id").collect()
    running = 0
    for r in ordered:
        assert counted[r["id"]] == running
        running += int(r["v"] is not None and r["v"] > 100)
    spans = {r["id"]: r["span_end"] for r in alert_spans(seq, {"t": flag}, "ts", "id").collect()}
    for a, b in zip(ordered, ordered[1:]):
        if a["v"] is not None and a["v"] > 100:
            assert spans[a["id"]] == b["ts"]
    if ordered:
        assert ordered[-1]["id"] not in spans


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, block=st.integers(min_value=1, max_value=6), grouped=st.booleans())
def test_alert_periods_equal_plain_runs(spark, rows, block, grouped):
    from pulsewatch.operators.alerts import alert_periods

    by = ("g",) if grouped else ()
    df = _frame(spark, rows)
    seq = sequence_rows(df, [*by, "ts", "id"], block_rows=block)
    tiers = {"hi": F.col("v") > 100, "lo": F.col("v") < 50}
    got = sorted(
        (r["g"] if grouped else 0, r["tier"], r["first_visit_id"], r["last_visit_id"], r["period_start"], r["period_end"], r["spans"])
        for r in alert_periods(seq, tiers, "ts", "id", by).collect()
    )
    ordered = [r for r in _frame(spark, rows).collect()]
    key = (lambda r: (r["g"], r["ts"] is not None, r["ts"] or dt.datetime.min, r["id"])) if grouped else (
        lambda r: (r["ts"] is not None, r["ts"] or dt.datetime.min, r["id"])
    )
    ordered.sort(key=key)
    want = []
    for tier, test in (("hi", lambda v: v is not None and v > 100), ("lo", lambda v: v is not None and v < 50)):
        run = None
        for a, b in zip(ordered, ordered[1:] + [None]):
            span = test(a["v"]) and b is not None and (not grouped or b["g"] == a["g"])
            if span:
                if run is None:
                    run = [a["g"] if grouped else 0, tier, a["id"], a["id"], a["ts"], b["ts"], 0]
                run[3], run[5], run[6] = a["id"], b["ts"], run[6] + 1
            if not span and run is not None:
                want.append(tuple(run))
                run = None
        if run is not None:
            want.append(tuple(run))
    assert got == sorted(want)
