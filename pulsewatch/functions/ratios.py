"""Ratios between two counters, with the three ways of treating a zero denominator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def ieee_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double with floating-point zero division.

    A positive number over zero is +Infinity, a negative one -Infinity and 0 / 0 is NaN;
    NULL on either side gives NULL. Spark's ANSI mode raises on ``x / 0``, so the zero
    case is written out instead of relying on the division.
    """
    n = num.cast("double")
    d = den.cast("double")
    return F.when(d == 0, n * F.lit(_INF)).otherwise(n / d)


def guarded_ratio(num: Column, den: Column) -> Column:
    """``num / den`` only where the denominator is positive; NULL for zero, negative or NULL."""
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def nonzero_ratio(num: Column, den: Column) -> Column:
    """``num / den`` where the denominator is not zero; NULL for zero or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
