"""Emergency-department visit monitoring: scoring, assessment, series and dashboard data.

The recipe is observations -> derived signals -> threshold anomalies -> summary -> health
state. Visits are ordered by visit time (NULL first, ties by ``visit_id``) either over the
whole network or per hospital (``by=("hospital_id",)``); every rolling signal is the mean
of the last 50 visits of that order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewatch.functions import (
    Rule,
    anomaly_color,
    anomaly_count,
    bin_floor,
    classify,
    decimal_text,
    indicator,
    parse_iso_datetime,
    round_half_even,
    rule_flags,
    rule_reasons,
    severity_band,
    state_color,
)
from pulsewatch.operators.alerts import alert_periods, alert_spans, latest_row, stride_sample
from pulsewatch.operators.sequence import (
    BLK,
    POS,
    RollingSpec,
    Sequenced,
    rolling,
    sequence_rows,
)

LWBS_OUTCOME = "Left Without Being Seen"

WAIT = "rolling_avg_wait_time"
SATISFACTION = "rolling_avg_satisfaction"
LWBS_RATE = "rolling_left_without_being_seen_rate"
NURSE = "rolling_avg_nurse_patient_ratio"
WAIT_STD = "rolling_std_wait_time"
SIGNALS = (WAIT, SATISFACTION, LWBS_RATE, NURSE)

# Default rules of the visit monitor: rolling wait above 120 minutes, satisfaction below
# 2.5, left-without-being-seen rate above 0.08, nurse-to-patient ratio below 3.0.
VISIT_RULES = (
    Rule("wait_time", WAIT, ">", 120.0),
    Rule("satisfaction", SATISFACTION, "<", 2.5),
    Rule("lwbs", LWBS_RATE, ">", 0.08),
    Rule("staffing", NURSE, "<", 3.0),
)
FLAGS = tuple(r.flag for r in VISIT_RULES)

SERIES_COLUMNS = ("visit_id", "visit_datetime", *SIGNALS, "anomaly_count", "system_state_row")

ASSESSMENT_COLUMNS = (
    "avg_total_wait_time",
    "avg_patient_satisfaction",
    "avg_nurse_patient_ratio",
    "avg_left_without_being_seen_rate",
    "high_wait_rate",
    "avg_rolling_wait_time",
    "avg_rolling_satisfaction",
    "avg_rolling_lwbs_rate",
    "avg_rolling_nurse_patient_ratio",
    "max_anomaly_count",
    "avg_anomaly_count",
    "system_state",
)


@dataclass(frozen=True)
class VisitMonitorConfig:
    """Parameters of the visit monitor; the defaults are the standard preset."""

    window: int = 50
    min_samples: int = 10
    high_wait_minutes: float = 180.0
    rules: tuple[Rule, ...] = VISIT_RULES
    row_critical_count: int = 3
    row_warning_count: int = 1
    summary_critical_max: int = 2
    summary_warning_mean: float = 1.0
    summary_wait_limit: float = 120.0
    summary_nurse_limit: float = 3.0
    round_digits: int = 2
    wait_band: float = 120.0
    satisfaction_warning: float = 2.8
    satisfaction_critical: float = 2.5
    bin_width: int = 10
    timeline_parts: int = 8


DEFAULT = VisitMonitorConfig()


def prepare_visits(raw: DataFrame) -> DataFrame:
    """The columns the monitor reads, plus ``visit_datetime`` parsed from ``visit_date``."""
    return raw.select(
        "visit_id",
        "hospital_id",
        "visit_date",
        "outcome",
        "wait_min",
        "satisfaction",
        "nurse_ratio",
    ).withColumn("visit_datetime", parse_iso_datetime(F.col("visit_date")))


def indicator_flags(config: VisitMonitorConfig = DEFAULT) -> dict[str, Column]:
    return {
        "left_without_being_seen_flag": indicator(F.col("outcome") == F.lit(LWBS_OUTCOME)),
        "high_wait_flag": indicator(F.col("wait_min") > F.lit(config.high_wait_minutes)),
    }


def row_state(count: Column, config: VisitMonitorConfig = DEFAULT) -> Column:
    """Row health: CRITICAL at >= 3 anomalies, WARNING at >= 1, otherwise (NULL too) STABLE."""
    return classify(
        [(count >= config.row_critical_count, "CRITICAL"), (count >= config.row_warning_count, "WARNING")],
        "STABLE",
    )


def order_keys(by: Sequence[str]) -> list[str]:
    return [*by, "visit_datetime", "visit_id"]


def score_visits(
    raw: DataFrame,
    by: Sequence[str] = (),
    config: VisitMonitorConfig = DEFAULT,
    with_std: bool = False,
) -> Sequenced:
    """Score every distinct visit: flags, rolling signals, rule flags, count and row state.

    Copies (equal ``visit_id``) count once. Frames hold the visit and the 49 before it in
    the order of :func:`order_keys`, never crossing ``by`` groups.
    """
    visits = prepare_visits(raw).withColumns(indicator_flags(config)).drop("visit_date", "outcome")  # no text is sorted
    seq = sequence_rows(visits, order_keys(by), lookback=config.window - 1)
    specs = [
        RollingSpec(WAIT, "wait_min"),
        RollingSpec(SATISFACTION, "satisfaction"),
        RollingSpec(LWBS_RATE, "left_without_being_seen_flag"),
        RollingSpec(NURSE, "nurse_ratio"),
    ]
    if with_std:
        specs.append(RollingSpec(WAIT_STD, "wait_min", "std"))
    seq = rolling(seq, specs, by=by, size=config.window, min_samples=config.min_samples)
    flags = rule_flags(config.rules)
    scored = (
        seq.df.withColumns(flags)
        .withColumn("anomaly_count", anomaly_count([r.flag for r in config.rules]))
        .withColumn("system_state_row", row_state(F.col("anomaly_count"), config))
    )
    return seq.with_df(scored)


def anomaly_reasons_column(config: VisitMonitorConfig = DEFAULT) -> Column:
    return rule_reasons(config.rules)


def summary_state(config: VisitMonitorConfig = DEFAULT) -> Column:
    """Summary verdict: CRITICAL if the max count is >= 2 or the mean rolling wait is above
    120 while the mean rolling nurse ratio is below 3.0; WARNING if the mean count is >= 1."""
    critical = (F.col("max_anomaly_count") >= config.summary_critical_max) | (
        (F.col("avg_rolling_wait_time") > F.lit(config.summary_wait_limit))
        & (F.col("avg_rolling_nurse_patient_ratio") < F.lit(config.summary_nurse_limit))
    )
    warning = F.col("avg_anomaly_count") >= F.lit(config.summary_warning_mean)
    return classify([(critical, "CRITICAL"), (warning, "WARNING")], "STABLE")


def summarize_visits(
    scored: DataFrame,
    by: Sequence[str] = (),
    config: VisitMonitorConfig = DEFAULT,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """The twelve assessment columns over scored visits, per ``by`` group (one row if none)."""
    aggs = [
        *extra,
        F.avg("wait_min").alias("avg_total_wait_time"),
        F.avg("satisfaction").alias("avg_patient_satisfaction"),
        F.avg("nurse_ratio").alias("avg_nurse_patient_ratio"),
        F.avg("left_without_being_seen_flag").alias("avg_left_without_being_seen_rate"),
        F.avg("high_wait_flag").alias("high_wait_rate"),
        F.avg(WAIT).alias("avg_rolling_wait_time"),
        F.avg(SATISFACTION).alias("avg_rolling_satisfaction"),
        F.avg(LWBS_RATE).alias("avg_rolling_lwbs_rate"),
        F.avg(NURSE).alias("avg_rolling_nurse_patient_ratio"),
        F.max("anomaly_count").alias("max_anomaly_count"),
        F.avg("anomaly_count").alias("avg_anomaly_count"),
    ]
    grouped = scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)
    return grouped.withColumn("system_state", summary_state(config))


def monitoring_series(scored: Sequenced, by: Sequence[str] = (), config: VisitMonitorConfig = DEFAULT) -> Sequenced:
    """Fully scored rows only (no NULL among the series columns), signals rounded.

    Flags and states were computed before rounding, so a wait of 120.004 stays an anomaly
    though it shows as 120.0. ``POS`` keeps the scoring order.
    """
    complete = None
    for c in SERIES_COLUMNS:
        cond = F.col(c).isNotNull()
        complete = cond if complete is None else complete & cond
    rounded = {c: round_half_even(F.col(c), config.round_digits) for c in SIGNALS}
    df = scored.df.filter(complete).withColumns(rounded)
    return scored.with_df(df.select(*by, *SERIES_COLUMNS, POS, BLK))


def series_output(series: Sequenced, by: Sequence[str] = ()) -> DataFrame:
    return series.df.select(*by, *SERIES_COLUMNS)


def latest_series_row(series: Sequenced, by: Sequence[str] = ()) -> DataFrame:
    return latest_row(series.df.select(*by, *SERIES_COLUMNS), ["visit_datetime", "visit_id"], by)


def current_status(latest: DataFrame, config: VisitMonitorConfig = DEFAULT) -> Column:
    return row_state(F.col("anomaly_count"), config)


def with_colors(df: DataFrame, config: VisitMonitorConfig = DEFAULT) -> DataFrame:
    return df.withColumns(
        {
            "wait_color": severity_band(F.col(WAIT), config.wait_band, higher_is_bad=True),
            "satisfaction_color": severity_band(F.col(SATISFACTION), config.satisfaction_warning, higher_is_bad=False),
            "anomaly_color": anomaly_color(F.col("anomaly_count")),
        }
    )


def kpi_cards(latest: DataFrame, by: Sequence[str] = (), config: VisitMonitorConfig = DEFAULT) -> DataFrame:
    """Four KPI records per latest row: wait, satisfaction, anomaly level and state."""
    state = current_status(latest, config)
    colored = with_colors(latest, config).withColumn("_state", state)
    wait_limit = f"{config.wait_band:g}"
    sat_text = f"Warn: {config.satisfaction_warning:g} | Crit: {config.satisfaction_critical:g}"
    cards = F.array(
        F.struct(
            F.lit(1).cast("long").alias("kpi"),
            F.lit("Rolling Wait Time").alias("title"),
            F.col(WAIT).alias("kpi_value"),
            F.concat(decimal_text(F.col(WAIT), 1), F.lit(" min")).alias("value_text"),
            F.lit(f"Threshold: {wait_limit}").alias("subtitle"),
            F.col("wait_color").alias("color"),
        ),
        F.struct(
            F.lit(2).cast("long").alias("kpi"),
            F.lit("Rolling Satisfaction").alias("title"),
            F.col(SATISFACTION).alias("kpi_value"),
            decimal_text(F.col(SATISFACTION), 2).alias("value_text"),
            F.lit(sat_text).alias("subtitle"),
            F.col("satisfaction_color").alias("color"),
        ),
        F.struct(
            F.lit(3).cast("long").alias("kpi"),
            F.lit("Current Anomaly Level").alias("title"),
            F.col("anomaly_count").cast("double").alias("kpi_value"),
            F.col("anomaly_count").cast("string").alias("value_text"),
            F.lit("Combined active signals").alias("subtitle"),
            F.col("anomaly_color").alias("color"),
        ),
        F.struct(
            F.lit(4).cast("long").alias("kpi"),
            F.lit("System State").alias("title"),
            F.lit(None).cast("double").alias("kpi_value"),
            F.col("_state").alias("value_text"),
            F.lit("Current overall status").alias("subtitle"),
            state_color(F.col("_state")).alias("color"),
        ),
    )
    return colored.select(*by, F.inline(cards))


def span_tiers(config: VisitMonitorConfig = DEFAULT) -> dict[str, Column]:
    """The dashboard's alert tiers on rounded signals: wait above 120, satisfaction below
    2.8 (warning) and below 2.5 (critical)."""
    return {
        "wait": F.col(WAIT) > F.lit(config.wait_band),
        "satisfaction_warning": F.col(SATISFACTION) < F.lit(config.satisfaction_warning),
        "satisfaction_critical": F.col(SATISFACTION) < F.lit(config.satisfaction_critical),
    }


def wait_spans(series: Sequenced, by: Sequence[str] = (), config: VisitMonitorConfig = DEFAULT) -> DataFrame:
    tiers = {"wait": span_tiers(config)["wait"]}
    return alert_spans(series, tiers, "visit_datetime", "visit_id", by).drop("tier")


def satisfaction_spans(series: Sequenced, by: Sequence[str] = (), config: VisitMonitorConfig = DEFAULT) -> DataFrame:
    t = span_tiers(config)
    tiers = {"warning": t["satisfaction_warning"], "critical": t["satisfaction_critical"]}
    return alert_spans(series, tiers, "visit_datetime", "visit_id", by)


def periods(series: Sequenced, by: Sequence[str] = (), config: VisitMonitorConfig = DEFAULT) -> DataFrame:
    out = alert_periods(series, span_tiers(config), "visit_datetime", "visit_id", by)
    return out.select(*by, "tier", "first_visit_id", "last_visit_id", "period_start", "period_end", "spans")


def timeline(series: Sequenced, config: VisitMonitorConfig = DEFAULT) -> DataFrame:
    sampled = stride_sample(series, config.timeline_parts)
    return sampled.select(
        "row_pos",
        "visit_id",
        "visit_datetime",
        F.date_format("visit_datetime", "yyyy-MM-dd").alias("date_label"),
    )


def wait_profile(visits: DataFrame, by: Sequence[str] = (), config: VisitMonitorConfig = DEFAULT) -> DataFrame:
    """Mean raw satisfaction per fixed-width wait bin; empty bins are absent."""
    return (
        visits.withColumn("wait_time_bin", bin_floor(F.col("wait_min"), config.bin_width))
        .groupBy(*by, "wait_time_bin")
        .agg(F.count(F.lit(1)).alias("visits"), F.avg("satisfaction").alias("avg_patient_satisfaction"))
    )
