"""Dashboard colour labels for signals, anomaly counts and health states."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def severity_band(
    col: Column,
    threshold: float,
    higher_is_bad: bool = True,
    high_red_factor: float = 1.15,
    low_red_factor: float = 0.9,
) -> Column:
    """'red', 'orange' or 'green' for a signal; both bands include their limit.

    High is bad: red at >= threshold * high_red_factor, orange at >= threshold.
    Low is bad: red at <= threshold * low_red_factor, orange at <= threshold.
    """
    if higher_is_bad:
        red = F.lit(float(threshold * high_red_factor))
        return F.when(col >= red, "red").when(col >= F.lit(float(threshold)), "orange").otherwise("green")
    red = F.lit(float(threshold * low_red_factor))
    return F.when(col <= red, "red").when(col <= F.lit(float(threshold)), "orange").otherwise("green")


def anomaly_color(count: Column) -> Column:
    """Count >= 3 red, 2 orange, 1 gold, otherwise green."""
    return F.when(count >= 3, "red").when(count == 2, "orange").when(count == 1, "gold").otherwise("green")


def state_color(state: Column) -> Column:
    """CRITICAL red, WARNING orange, anything else green."""
    return F.when(state == "CRITICAL", "red").when(state == "WARNING", "orange").otherwise("green")


def alert_level(count: Column, cap: int = 3) -> Column:
    """The anomaly count capped at ``cap``; NULL stays NULL."""
    return F.when(count.isNotNull(), F.least(count, F.lit(cap).cast("long")))
