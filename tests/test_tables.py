"""Snapshot tables, keyed merges, upserts, text sinks and schema-checked scans."""

from __future__ import annotations

import datetime as dt
import math
import uuid

import pytest
from pyspark.sql import functions as F

from pulsewatch.session import new_run_dir
from pulsewatch.sources.merge import merge_latest, upsert
from pulsewatch.sources.scans import METRICS_SCHEMA, SchemaMismatch, checked_select, scan_metrics
from pulsewatch.sources.tables import SnapshotTable
from pulsewatch.sources.text_tables import read_csv, read_csv_in_order, write_csv, write_ordered_csv

T0 = dt.datetime(2025, 7, 1, 8, 0, 0, 123456)


def test_csv_round_trip_keeps_every_bit(spark):
    out = new_run_dir(spark, "test-csv")
    df = spark.createDataFrame(
        [(0.1 + 0.2, math.nan, math.inf, -math.inf, None, 1.0e-4, 7, "STABLE", T0)],
        "a double, b double, c double, d double, e double, f double, n long, s string, t timestamp_ntz",
    )
    write_csv(df, out, single_file=True)
    write_csv(df, out, single_file=True)  # replaces the first output
    back = read_csv(spark, out, df.schema).collect()
    assert len(back) == 1
    r = back[0]
    assert r["a"] == 0.1 + 0.2 and math.isnan(r["b"]) and r["c"] == math.inf and r["d"] == -math.inf
    assert r["e"] is None and r["f"] == 1.0e-4 and r["n"] == 7 and r["s"] == "STABLE" and r["t"] == T0


def test_ordered_csv_reads_back_in_order(spark):
    out = new_run_dir(spark, "test-series")
    df = spark.range(500).select((F.col("id") * 7 % 500).alias("k")).repartition(5)
    write_ordered_csv(df, out, ["k"])
    back = read_csv_in_order(spark, out, df.schema).orderBy("row_pos").collect()
    assert [r["k"] for r in back] == list(range(500))
    assert [r["row_pos"] for r in back] == list(range(500))


def _visit_batch(spark, rows):
    return spark.createDataFrame(rows, "visit_id long, wait_min long, ingested_at timestamp_ntz")


def test_merge_keeps_latest_and_reruns_change_nothing(spark):
    table = SnapshotTable(spark, new_run_dir(spark, "test-merge"))
    first = _visit_batch(spark, [(1, 10, T0), (2, 20, T0), (2, 20, T0)])  # a repeated delivery
    later = _visit_batch(spark, [(2, 25, T0 + dt.timedelta(hours=1)), (3, 30, T0), (1, 99, T0 - dt.timedelta(hours=1))])
    assert merge_latest(table, first, ["visit_id"], ["ingested_at"]) == 1
    assert merge_latest(table, later, ["visit_id"], ["ingested_at"]) == 2
    assert merge_latest(table, later, ["visit_id"], ["ingested_at"]) is None
    got = sorted((r["visit_id"], r["wait_min"]) for r in table.read().collect())
    assert got == [(1, 10), (2, 25), (3, 30)]


def test_merge_order_and_batches_do_not_matter(spark):
    rows = [(i % 7, i, T0 + dt.timedelta(minutes=i)) for i in range(40)]
    whole = SnapshotTable(spark, new_run_dir(spark, "test-merge-whole"))
    merge_latest(whole, _visit_batch(spark, rows), ["visit_id"], ["ingested_at"])
    pieces = SnapshotTable(spark, new_run_dir(spark, "test-merge-pieces"))
    for chunk in (rows[30:], rows[:10], rows[10:30]):
        merge_latest(pieces, _visit_batch(spark, chunk), ["visit_id"], ["ingested_at"])
    assert sorted(whole.read().collect()) == sorted(pieces.read().collect())


def test_uncommitted_snapshot_is_invisible(spark):
    path = new_run_dir(spark, "test-restart")
    table = SnapshotTable(spark, path)
    table.commit(_visit_batch(spark, [(1, 10, T0)]))
    # A run that stopped after writing its snapshot but before logging it.
    _visit_batch(spark, [(9, 9, T0)]).write.parquet(f"{path}/snapshots/0000000002-{uuid.uuid4().hex}")
    assert [r["visit_id"] for r in table.read().collect()] == [1]
    table.commit(_visit_batch(spark, [(2, 20, T0)]))
    assert [r["visit_id"] for r in table.read().collect()] == [2]


def test_upsert_replaces_keys(spark):
    table = SnapshotTable(spark, new_run_dir(spark, "test-upsert"))
    schema = "service string, obs_day date, samples long"
    upsert(table, spark.createDataFrame([("a", dt.date(2025, 7, 1), 1), ("b", dt.date(2025, 7, 1), 2)], schema), ["service", "obs_day"])
    upsert(table, spark.createDataFrame([("a", dt.date(2025, 7, 1), 5), ("a", dt.date(2025, 7, 2), 6)], schema), ["service", "obs_day"])
    got = sorted(tuple(r) for r in table.read().collect())
    assert got == [("a", dt.date(2025, 7, 1), 5), ("a", dt.date(2025, 7, 2), 6), ("b", dt.date(2025, 7, 1), 2)]


def test_scan_binds_by_name_and_rejects_bad_types(spark):
    # Made-up samples with columns in another order, a narrower integer type and an extra column.
    good = spark.createDataFrame(
        [(T0, "h1", 5, "svc", 1, T0, 100, 3, "x")],
        "received_at timestamp_ntz, host string, errors int, service string, sample_id long, "
        "observed_at timestamp_ntz, requests long, total_latency_ms long, extra string",
    )
    out = checked_select(good, METRICS_SCHEMA)
    assert out.columns == [n for n, _ in METRICS_SCHEMA]
    assert out.first()["errors"] == 5 and dict(out.dtypes)["errors"] == "bigint"
    with pytest.raises(SchemaMismatch):
        checked_select(good.drop("requests"), METRICS_SCHEMA)
    with pytest.raises(SchemaMismatch):
        checked_select(good.withColumn("requests", F.lit("many")), METRICS_SCHEMA)


def test_scan_quarantines_invalid_samples(spark, tmp_path):
    # Made-up samples: one valid, one with more errors than requests, one with NULL latency.
    src = new_run_dir(spark, "test-scan-src")
    spark.createDataFrame(
        [(1, "svc", "h", T0, 10, 1, 50, T0), (2, "svc", "h", T0, 1, 5, 50, T0), (3, "svc", "h", T0, 1, 0, None, T0)],
        ", ".join(f"{n} {'timestamp_ntz' if t == 'timestamp' else t}" for n, t in METRICS_SCHEMA),
    ).write.parquet(src)
    quarantine = new_run_dir(spark, "test-scan-quarantine")
    samples = scan_metrics(spark, src, quarantine)
    assert samples.count() == 3
    assert sorted(r["sample_id"] for r in spark.read.parquet(quarantine).collect()) == [2, 3]


def test_partitioned_merge_rewrites_only_touched_partitions(spark):
    from pulsewatch.sources.tables import PartitionedTable

    path = new_run_dir(spark, "test-partitioned")
    table = PartitionedTable(spark, path, F.col("visit_id") % 3, ["visit_id"])
    merge_latest(table, _visit_batch(spark, [(i, i, T0) for i in range(9)]), ["visit_id"], ["ingested_at"])
    before = set(table.folders())
    later = _visit_batch(spark, [(4, 40, T0 + dt.timedelta(hours=1)), (7, 70, T0 + dt.timedelta(hours=1))])
    merge_latest(table, later, ["visit_id"], ["ingested_at"])
    after = set(table.folders())
    assert len(before) == 3 and len(after) == 3 and len(before & after) == 2  # only partition 1 changed
    got = sorted((r["visit_id"], r["wait_min"]) for r in table.read().collect())
    assert got == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 40), (5, 5), (6, 6), (7, 70), (8, 8)]
    assert merge_latest(table, later, ["visit_id"], ["ingested_at"]) is None


def test_partitioned_commit_can_empty_a_partition(spark):
    from pulsewatch.sources.tables import PartitionedTable

    table = PartitionedTable(spark, new_run_dir(spark, "test-empty"), F.col("g"), ["g"])
    rows = spark.createDataFrame([("0123", 1), ("b", 2)], "g string, v long")
    table.commit(rows)
    touched = table.partition_keys(rows.filter("g = '0123'"))
    table.commit(rows.filter("g = 'none'"), partitions=touched)
    assert [tuple(r) for r in table.read().collect()] == [("b", 2)]


def test_csv_scan_binds_by_header(spark, tmp_path):
    from pulsewatch.plans import services as S
    from pulsewatch.sources.scans import METRIC_COUNTERS, scan_csv

    # A made-up export with the columns in another order and an extra column.
    path = tmp_path / "metrics.csv"
    path.write_text("errors,note,total_latency_ms,requests\n1,a,3400,115\n12,b,9600,210\n0,c,0,0\n")
    samples = scan_csv(spark, str(path), METRIC_COUNTERS)
    assert samples.columns == ["requests", "errors", "total_latency_ms"]
    row = S.summarize(S.signals(samples, extended=True), extended=True).first()
    assert row["avg_requests"] == pytest.approx(325 / 3)
    assert math.isnan(row["avg_error_rate"]) and row["system_state"] == "DEGRADED"
    with pytest.raises(SchemaMismatch):
        scan_csv(spark, str(path), (("requests", "bigint"), ("hosts", "bigint")))


def test_a_damaged_log_is_an_error_and_a_missing_one_is_not(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "table"))
    assert table.current() is None
    (tmp_path / "table" / "commits").mkdir(parents=True)
    assert table.current() is None  # a first run that stopped before its log row
    (tmp_path / "table" / "commits" / "part-0.parquet").write_bytes(b"damaged for the test")
    with pytest.raises(Exception):
        table.commit(spark.range(1))
