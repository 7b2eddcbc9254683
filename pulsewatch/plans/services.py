"""Service-metrics monitoring: per-sample ratios, anomaly rules and STABLE/DEGRADED verdicts.

Each sample counts requests, errors and summed latency over one interval. The verdict is
a mean of per-sample ratios, not a ratio of sums, and anomalous samples stay in it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewatch.functions import Rule, canonical_text, classify, guarded_ratio, ieee_ratio, nonzero_ratio, rule_reasons
from pulsewatch.operators.sequence import RollingSpec, Sequenced, rolling, sequence_rows

# Default rules of the service monitor: error rate above 0.05, latency per request above
# 40 ms. Both are strict; NaN (an idle 0 / 0 sample) counts as above any limit.
SERVICE_RULES = (
    Rule("error_rate", "error_rate", ">", 0.05),
    Rule("latency", "avg_latency_ms", ">", 40.0),
)


@dataclass(frozen=True)
class ServiceMonitorConfig:
    rules: tuple[Rule, ...] = SERVICE_RULES
    window: int = 50
    min_samples: int = 10


DEFAULT = ServiceMonitorConfig()


def distinct_samples(raw: DataFrame) -> DataFrame:
    """One row per ``sample_id``; re-delivered copies are identical and count once."""
    return raw.dropDuplicates(["sample_id"])


def with_service_name(df: DataFrame) -> DataFrame:
    """``service`` lower-cased with surrounding white space removed."""
    return df.withColumn("service", canonical_text(F.col("service")))


def signals(df: DataFrame, extended: bool = False) -> DataFrame:
    """Per-sample ratios with floating-point zero division (x / 0 is Infinity, 0 / 0 NaN)."""
    cols = {
        "error_rate": ieee_ratio(F.col("errors"), F.col("requests")),
        "avg_latency_ms": ieee_ratio(F.col("total_latency_ms"), F.col("requests")),
    }
    if extended:
        cols["requests_per_error"] = guarded_ratio(F.col("requests"), F.col("errors"))
    return df.withColumns(cols)


def broken_any(config: ServiceMonitorConfig = DEFAULT) -> Column:
    cond = None
    for r in config.rules:
        cond = r.broken() if cond is None else cond | r.broken()
    return F.coalesce(cond, F.lit(False))


def anomaly_reasons(config: ServiceMonitorConfig = DEFAULT) -> Column:
    return rule_reasons(config.rules)


# Column of the summary that holds the mean of each per-sample signal.
SUMMARY_COLUMNS = {"error_rate": "avg_error_rate", "avg_latency_ms": "avg_latency_ms"}


def verdict(config: ServiceMonitorConfig = DEFAULT) -> Column:
    """DEGRADED if the mean error rate or mean latency breaks its rule; NULL breaks nothing."""
    broken = None
    for r in config.rules:
        cond = r.broken(F.col(SUMMARY_COLUMNS[r.column]))
        broken = cond if broken is None else broken | cond
    return classify([(broken, "DEGRADED")], "STABLE")


def summarize(
    samples: DataFrame,
    by: Sequence[str] = (),
    extended: bool = False,
    count_samples: bool = False,
    config: ServiceMonitorConfig = DEFAULT,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Means of counters and per-sample ratios, per group, with the verdict; ``extra``
    aggregates come first."""
    aggs = list(extra)
    if count_samples:
        aggs.append(F.count(F.lit(1)).alias("samples"))
    aggs += [
        F.avg("requests").alias("avg_requests"),
        F.avg("errors").alias("avg_errors"),
        F.avg("error_rate").alias("avg_error_rate"),
        F.avg("avg_latency_ms").alias("avg_latency_ms"),
    ]
    if extended:
        aggs.append(F.avg("requests_per_error").alias("avg_requests_per_error"))
    grouped = samples.groupBy(*by).agg(*aggs) if by else samples.agg(*aggs)
    return grouped.withColumn("system_state", verdict(config))


def rolling_signals(raw: DataFrame, by: str, config: ServiceMonitorConfig = DEFAULT) -> Sequenced:
    """Rolling 50-sample error rate and latency per ``by`` column (ordered by observed_at, then
    sample_id). Ratios are NULL where requests are 0 or NULL."""
    samples = raw.select("sample_id", by, "observed_at", "requests", "errors", "total_latency_ms").withColumns(
        {
            "_error_rate": nonzero_ratio(F.col("errors"), F.col("requests")),
            "_latency": nonzero_ratio(F.col("total_latency_ms"), F.col("requests")),
        }
    )
    seq = sequence_rows(samples.drop("requests", "errors", "total_latency_ms"), [by, "observed_at", "sample_id"], lookback=config.window - 1)
    specs = [RollingSpec("rolling_error_rate", "_error_rate"), RollingSpec("rolling_latency_ms", "_latency")]
    return rolling(seq, specs, by=(by,), size=config.window, min_samples=config.min_samples)


def rolling_flags(config: ServiceMonitorConfig = DEFAULT) -> dict[str, Column]:
    """Which rules the rolling signals break."""
    limits = {r.name: r for r in config.rules}
    return {
        "error_rate_anomaly": limits["error_rate"].broken(F.col("rolling_error_rate")),
        "latency_anomaly": limits["latency"].broken(F.col("rolling_latency_ms")),
    }


def rolling_host_signals(raw: DataFrame, config: ServiceMonitorConfig = DEFAULT) -> Sequenced:
    """Rolling signals per host with threshold flags."""
    seq = rolling_signals(raw, "host", config)
    return seq.with_df(seq.df.withColumns(rolling_flags(config)))


def rolling_service_states(raw: DataFrame, config: ServiceMonitorConfig = DEFAULT) -> Sequenced:
    """Rolling signals per service, over all its hosts, with the state that they mean."""
    seq = rolling_signals(with_service_name(raw), "service", config)
    error_rate, latency = rolling_flags(config).values()
    return seq.with_df(seq.df.withColumn("system_state", classify([(error_rate | latency, "DEGRADED")], "STABLE")))
