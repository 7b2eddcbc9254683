"""Scalar operators on made-up values, including their edge cases."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from pulsewatch.functions import (
    alert_level,
    anomaly_color,
    bin_floor,
    canonical_text,
    decimal_text,
    guarded_ratio,
    ieee_ratio,
    parse_iso_datetime,
    round_half_even,
    severity_band,
    state_color,
)


def test_ieee_ratio_zero_division(spark):
    df = spark.createDataFrame([(3, 0), (-3, 0), (0, 0), (None, 2), (2, None), (1, 4)], "n long, d long")
    got = [r[0] for r in df.select(ieee_ratio(F.col("n"), F.col("d"))).collect()]
    assert got[0] == math.inf and got[1] == -math.inf and math.isnan(got[2])
    assert got[3] is None and got[4] is None and got[5] == 0.25


def test_guarded_ratio(spark):
    df = spark.createDataFrame([(10, 0), (10, -1), (10, None), (None, 2), (10, 4)], "n long, d long")
    got = [r[0] for r in df.select(guarded_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [None, None, None, None, 2.5]


def test_parse_iso_datetime(spark):
    values = [
        "junk", "2024-02-10", "2024/02/10 20:20", "  2024-02-10 20:20  ", "2024-02-10T20:20:05",
        "2025-13-40 25:61:00", "2025-02-29 10:00", "2024-02-10 20:20:05.25", "", None, "07/03/2025 10:00",
    ]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_iso_datetime(F.col("s"))).collect()]
    assert got[0] is None
    assert str(got[1]) == "2024-02-10 00:00:00"
    assert got[2] is None
    assert str(got[3]) == "2024-02-10 20:20:00"
    assert str(got[4]) == "2024-02-10 20:20:05"
    assert got[5] is None and got[6] is None
    assert str(got[7]) == "2024-02-10 20:20:05.250000"
    assert got[8] is None and got[9] is None and got[10] is None


def test_round_half_even_on_the_double(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [0.12, 1.01, 2.68, None]


def test_bin_floor(spark):
    df = spark.createDataFrame([(-5,), (9,), (10,), (-1,), (None,)], "x long")
    got = [r[0] for r in df.select(bin_floor(F.col("x"), 10)).collect()]
    assert got == [-10, 0, 10, -10, None]


def test_severity_bands_are_inclusive(spark):
    df = spark.createDataFrame([(119.99, 2.81), (120.0, 2.8), (138.0, 2.52), (137.99, 2.53)], "w double, s double")
    got = df.select(
        severity_band(F.col("w"), 120.0, higher_is_bad=True), severity_band(F.col("s"), 2.8, higher_is_bad=False)
    ).collect()
    assert [tuple(r) for r in got] == [("green", "green"), ("orange", "orange"), ("red", "red"), ("orange", "orange")]


def test_count_and_state_colours(spark):
    df = spark.createDataFrame([(0, "STABLE"), (1, "WARNING"), (2, "WARNING"), (3, "CRITICAL"), (4, "CRITICAL")], "c long, s string")
    got = df.select(anomaly_color(F.col("c")), state_color(F.col("s")), alert_level(F.col("c"))).collect()
    assert [tuple(r) for r in got] == [
        ("green", "green", 0), ("gold", "orange", 1), ("orange", "orange", 2), ("red", "red", 3), ("red", "red", 3),
    ]


def test_decimal_text_rounds_the_stored_double(spark):
    df = spark.createDataFrame([(120.25,), (0.35,), (2.675,), (1234.55,)], "x double")
    got = [tuple(r) for r in df.select(decimal_text(F.col("x"), 1), decimal_text(F.col("x"), 2)).collect()]
    assert got == [("120.2", "120.25"), ("0.3", "0.35"), ("2.7", "2.67"), ("1234.5", "1234.55")]


def test_canonical_text(spark):
    df = spark.createDataFrame([("Checkout-Svc",), ("checkout-svc ",), (None,)], "s string")
    assert [r[0] for r in df.select(canonical_text(F.col("s"))).collect()] == ["checkout-svc", "checkout-svc", None]
