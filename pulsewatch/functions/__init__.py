"""Column expressions: ratios, time parsing, indicators, rounding, bins, rules and colours.

Every function here returns a ``Column`` built only from ``pyspark.sql.functions``,
so it runs inside the JVM under whole-stage code generation.
"""

from pulsewatch.functions.ratios import guarded_ratio, ieee_ratio, nonzero_ratio
from pulsewatch.functions.timeparse import ISO_DATETIME_PATTERN, parse_iso_datetime
from pulsewatch.functions.scalars import (
    bin_floor,
    canonical_text,
    decimal_text,
    indicator,
    round_half_even,
    trim_space,
)
from pulsewatch.functions.rules import Rule, anomaly_count, classify, rule_flags, rule_reasons
from pulsewatch.functions.severity import alert_level, anomaly_color, severity_band, state_color

__all__ = [
    "ISO_DATETIME_PATTERN",
    "Rule",
    "alert_level",
    "anomaly_color",
    "anomaly_count",
    "bin_floor",
    "canonical_text",
    "classify",
    "decimal_text",
    "guarded_ratio",
    "ieee_ratio",
    "indicator",
    "nonzero_ratio",
    "parse_iso_datetime",
    "round_half_even",
    "rule_flags",
    "rule_reasons",
    "severity_band",
    "state_color",
    "trim_space",
]
