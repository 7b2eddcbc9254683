"""Small scalar helpers: indicators, rounding, bins and text clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsewatch.functions.timeparse import trimmed


def indicator(cond: Column) -> Column:
    """1 where ``cond`` holds, 0 where it does not, NULL where it is NULL."""
    return cond.cast("long")


def round_half_even(col: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` places: the double ``x * 10^digits`` is rounded to the
    nearest integer, halves to even, then divided back (1.015 -> 1.01, 2.675 -> 2.68).

    ``F.round``/``F.bround`` work on the decimal text of the double and would give 1.02.
    """
    scale = float(10**digits)
    return F.rint(col.cast("double") * F.lit(scale)) / F.lit(scale)


def bin_floor(col: Column, width: int = 10) -> Column:
    """Lower edge of the fixed-width bin holding ``col``, by floor division (-5 -> -10)."""
    return (F.floor(col / F.lit(width)) * F.lit(width)).cast("long")


def trim_space(col: Column) -> Column:
    """Text with surrounding white space removed."""
    return trimmed(col)


def canonical_text(col: Column) -> Column:
    """Lower-cased text with surrounding white space removed, for labels typed by hand."""
    return F.lower(trim_space(col))


def decimal_text(col: Column, digits: int) -> Column:
    """A double as plain decimal text with ``digits`` places.

    The text is the decimal nearest to the stored double, exact ties to even, as Java's
    ``DecimalFormat`` computes it (120.25 -> '120.2'); grouping commas are removed.
    """
    return F.regexp_replace(F.format_number(col, digits), ",", "")
