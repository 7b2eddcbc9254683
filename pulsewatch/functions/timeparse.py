"""Parsing exported date-time text into ``timestamp_ntz``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: yyyy-MM-dd, optionally followed by a space or 'T' and HH:mm,
# HH:mm:ss or HH:mm:ss.fraction.
ISO_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"


# White space removed around text: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def trimmed(col: Column) -> Column:
    """The text with surrounding white space removed."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def parse_iso_datetime(col: Column, fmt: str | None = None) -> Column:
    """Parse date-time text into ``timestamp_ntz``; anything unreadable becomes NULL.

    Without ``fmt`` the trimmed text must match :data:`ISO_DATETIME_PATTERN` and be a real
    calendar time (month 13, day 40 or hour 25 give NULL). A date alone means midnight and
    missing seconds are zero. With ``fmt`` the text is parsed by that datetime pattern.
    """
    s = trimmed(col)
    if fmt is not None:
        return F.try_to_timestamp(s, F.lit(fmt)).cast("timestamp_ntz")
    return F.when(s.rlike(ISO_DATETIME_PATTERN), s.try_cast("timestamp_ntz"))


def utc_instant(clock: Column) -> Column:
    """The instant at which a UTC clock shows ``clock`` (``timestamp_ntz``).

    Uses ``clock`` once: filters repeat the expression behind a column for every use of it.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_seconds((clock - epoch).cast("decimal(20,6)"))


def utc_wall_clock(instant: Column) -> Column:
    """What a UTC clock shows at ``instant``, as ``timestamp_ntz``."""
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def hour_start(clock: Column) -> Column:
    """``clock`` (``timestamp_ntz``) at its last full hour, in any session time zone."""
    return clock - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(clock), F.date_part(F.lit("SECONDS"), clock))


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` (both ``timestamp_ntz``) as a double."""
    return (end - start).cast("decimal(20,6)").cast("double")
