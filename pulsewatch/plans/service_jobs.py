"""Service-metrics jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds ``service_metrics.parquet``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.functions import nonzero_ratio
from pulsewatch.functions.timeparse import hour_start, seconds_between
from pulsewatch.operators import stats
from pulsewatch.operators.sequence import carry, next_values, pin, prefix_counts, running_sum, runs, sequence_rows
from pulsewatch.plans import quality
from pulsewatch.plans import services as S
from pulsewatch.session import new_run_dir
from pulsewatch.sources.merge import merge_latest, upsert
from pulsewatch.sources.scans import scan_metrics
from pulsewatch.sources.tables import PartitionedTable, SnapshotTable, read_table
from pulsewatch.sources.text_tables import write_csv


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_metrics")


def _samples(spark: SparkSession, data_dir: str, extended: bool = False) -> DataFrame:
    return S.signals(S.distinct_samples(_metrics(spark, data_dir)), extended)


def service_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall verdict from the means of counters and per-sample ratios."""
    return S.summarize(_samples(spark, data_dir))


def service_assessment_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assessment plus the mean of requests per error (no effect on the verdict)."""
    return S.summarize(_samples(spark, data_dir, extended=True), extended=True)


def service_assessment_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = S.with_service_name(_samples(spark, data_dir, extended=True))
    return S.summarize(samples, by=("service",), extended=True, count_samples=True)


def service_assessment_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per reporting host; each host belongs to one service."""
    samples = S.with_service_name(_samples(spark, data_dir))
    out = S.summarize(samples, by=("host",), count_samples=True, extra=[F.min("service").alias("service")])
    return out.select(
        "host", "service", "samples", "avg_requests", "avg_errors", "avg_error_rate", "avg_latency_ms", "system_state"
    )


def service_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per service and calendar day of ``observed_at``."""
    samples = S.with_service_name(_samples(spark, data_dir)).withColumn("obs_day", F.to_date("observed_at"))
    return S.summarize(samples, by=("service", "obs_day"), count_samples=True)


def service_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = S.with_service_name(_samples(spark, data_dir, extended=True))
    return samples.select("sample_id", "service", "host", "observed_at", "error_rate", "avg_latency_ms", "requests_per_error")


def service_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples breaking the error-rate or the latency rule."""
    samples = S.with_service_name(_samples(spark, data_dir))
    return samples.filter(S.broken_any()).select(
        "sample_id", "service", "host", "observed_at", "requests", "errors", "total_latency_ms", "error_rate", "avg_latency_ms"
    )


def service_anomaly_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = _samples(spark, data_dir).filter(S.broken_any())
    reasons = S.anomaly_reasons()
    return samples.select("sample_id", reasons.alias("reasons"), F.size(reasons).cast("long").alias("anomaly_count"))


def service_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly requests per service, with samples and reporting hosts."""
    samples = S.with_service_name(S.distinct_samples(_metrics(spark, data_dir)))
    hourly = samples.withColumn("obs_hour", hour_start(F.col("observed_at")))
    return hourly.groupBy("service", "obs_hour").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct("host").alias("hosts"),
        F.coalesce(F.sum("requests"), F.lit(0)).cast("long").alias("requests"),
    ).withColumn("requests_per_minute", F.col("requests") / F.lit(60.0))


DRIFT_SPLIT = dt.datetime(2025, 10, 1)


def service_drift(spark: SparkSession, data_dir: str, split: dt.datetime = DRIFT_SPLIT, rel_limit: float = 0.2) -> DataFrame:
    """Baseline-versus-current means per service of requests, error rate and latency."""
    samples = S.with_service_name(S.distinct_samples(_metrics(spark, data_dir))).withColumns(
        {
            "error_rate": nonzero_ratio(F.col("errors"), F.col("requests")),
            "avg_latency_ms": nonzero_ratio(F.col("total_latency_ms"), F.col("requests")),
        }
    )
    out = stats.drift(samples, "observed_at", split, ["requests", "error_rate", "avg_latency_ms"], ("service",), rel_limit)
    return out.select("service", "metric", "baseline_mean", "current_mean", "difference", "relative_change", "drifted")


def service_rolling_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    seq = S.rolling_host_signals(_metrics(spark, data_dir))
    return seq.df.select(
        "sample_id", "host", "observed_at", "rolling_error_rate", "rolling_latency_ms", "error_rate_anomaly", "latency_anomaly"
    )


def service_rolling_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling health of every service over all its hosts, with the bounds of its alert periods.

    A DEGRADED sample lasts until the service's next sample; a service's last sample opens no span.
    Adjacent spans are one alert period, named after its first sample; other rows have no alert.
    """
    seq = next_values(pin(S.rolling_service_states(_metrics(spark, data_dir))), ["service", "sample_id", "observed_at"])
    alerting = (F.col("system_state") == "DEGRADED") & F.coalesce(F.col("_next.service") == F.col("service"), F.lit(False))
    seq = runs(seq, ~alerting, ["sample_id", "observed_at"])
    seq = carry(seq, {"_end": F.when(~alerting, F.col("observed_at"))}, backward=True)
    return seq.df.select(
        "sample_id",
        "service",
        "observed_at",
        "rolling_error_rate",
        "rolling_latency_ms",
        "system_state",
        F.when(alerting, F.col("_first.sample_id")).alias("alert_id"),
        F.when(alerting, F.col("_first.observed_at")).alias("alert_start"),
        F.when(alerting, F.col("_end")).alias("alert_end"),
    )


def service_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert periods of any services that share a moment, directly or through others, joined into incidents.

    Starts and ends of all periods are put into one order by time, starts first. A running count tells how many
    periods are open; where none is left, an incident has ended.
    """
    alerts = service_rolling_assessment(spark, data_dir).filter("alert_id IS NOT NULL")
    errors = S.distinct_samples(_metrics(spark, data_dir)).select("sample_id", "errors")
    periods = alerts.join(errors, "sample_id").groupBy("service", "alert_id", "alert_start", "alert_end").agg(F.sum("errors").alias("errors"))
    moment = lambda at, is_end: F.struct(F.col(at).alias("at"), F.lit(is_end).alias("is_end"), F.lit(-1 if is_end else 1).cast("long").alias("change"))
    moments = periods.select("service", "alert_id", "errors", F.inline(F.array(moment("alert_start", False), moment("alert_end", True))))
    seq = running_sum(sequence_rows(moments, ["at", "is_end", "alert_id"], dedupe=False), "change", "alerts_open")
    begun = F.when(~F.col("is_end"), F.struct("at", "service"))
    incidents = prefix_counts(seq, {"incident": F.col("alerts_open") == 0}).df.groupBy("incident").agg(
        F.min("at").alias("incident_start"),
        F.max("at").alias("incident_end"),
        F.min(begun).alias("first"),
        F.array_sort(F.collect_set("service")).alias("services"),
        F.count(begun).alias("alert_periods"),
        F.coalesce(F.sum(F.when(~F.col("is_end"), F.col("errors"))), F.lit(0)).alias("failed_requests"),
    )
    return incidents.select(
        "incident_start", "incident_end", F.col("first.service").alias("first_service"), "services", "alert_periods", "failed_requests"
    )


def edge_origin_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every anomalous edge sample, the services whose latest rolling state was DEGRADED.

    Edge samples and states are put into one order by time, in which every service's state is carried on to
    the samples after it. Each service is a column there, so the platform must have no more than hundreds.
    """
    edge = S.signals(S.distinct_samples(read_table(spark, data_dir, "edge_metrics"))).filter(S.broken_any())
    states = S.rolling_service_states(_metrics(spark, data_dir)).df.select("observed_at", "sample_id", "service", "system_state")
    states = states.checkpoint()
    names = sorted(r[0] for r in states.select("service").distinct().collect())
    both = states.withColumn("is_edge", F.lit(False)).unionByName(
        edge.select("observed_at", "sample_id", "host", F.lit(True).alias("is_edge")), allowMissingColumns=True
    )
    seq = sequence_rows(both, ["observed_at", "is_edge", "sample_id"])
    seq = carry(seq, {f"_s{i}": F.when(F.col("service") == name, F.col("system_state")) for i, name in enumerate(names)})
    degraded = [F.when(F.col(f"_s{i}") == "DEGRADED", F.lit(name)) for i, name in enumerate(names)]
    listed = F.filter(F.array(*degraded), lambda x: x.isNotNull()) if names else F.array().cast("array<string>")
    return seq.df.filter("is_edge").select("sample_id", "host", "observed_at", listed.alias("degraded_services"))


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of latency per request, per service."""
    samples = S.with_service_name(S.distinct_samples(_metrics(spark, data_dir)))
    valid = samples.filter((F.col("requests") > 0) & F.col("total_latency_ms").isNotNull())
    latency = F.col("total_latency_ms").cast("double") / F.col("requests").cast("double")
    q = F.percentile_approx(latency, [0.5, 0.95, 0.99], stats.QUANTILE_ACCURACY)
    return valid.groupBy("service").agg(F.count(F.lit(1)).alias("samples"), q.alias("_q")).select(
        "service",
        "samples",
        F.col("_q")[0].alias("p50_latency_ms"),
        F.col("_q")[1].alias("p95_latency_ms"),
        F.col("_q")[2].alias("p99_latency_ms"),
    )


def metrics_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts per service."""
    return quality.metrics_quality(_metrics(spark, data_dir))


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered, distinct and anomalous records of visits and metric samples, in one row."""
    return quality.run_counts(read_table(spark, data_dir, "ed_visits"), _metrics(spark, data_dir))


# --- outputs, scans and curated tables -----------------------------------------------


def service_assessment_written(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute the service assessment and write it, headed, to ``out_dir``."""
    out_dir = out_dir or new_run_dir(spark, "service_assessment")
    assessment = service_assessment(spark, data_dir).checkpoint(eager=True)
    write_csv(assessment, out_dir, single_file=True)
    return assessment


def service_assessment_extended_written(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "service_assessment_extended")
    assessment = service_assessment_extended(spark, data_dir).checkpoint(eager=True)
    write_csv(assessment, out_dir, single_file=True)
    return assessment


def service_monitoring_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole service monitoring run: writes every output below ``out_dir`` and returns one row per service.

    Samples are freed of repeated deliveries once; each output is the job of the same name over them. A row
    tells a service's verdict, its anomalous samples, its alert periods and the metrics that drifted.
    """
    out_dir = out_dir or new_run_dir(spark, "service_monitoring_run")
    own = new_run_dir(spark, "service_monitoring_samples")
    S.distinct_samples(_metrics(spark, data_dir)).write.parquet(f"{own}/service_metrics.parquet")
    tables = {}
    for job in (service_signals, service_anomaly_reasons, service_rolling_assessment, service_drift):
        table = SnapshotTable(spark, f"{out_dir}/{job.__name__}")
        table.commit(job(spark, own))
        tables[job.__name__] = table.read()
    assessment = service_assessment_by_service(spark, own).checkpoint()
    write_csv(assessment, f"{out_dir}/service_assessment_by_service", single_file=True)
    parts = [
        assessment.select("service", "samples", "system_state"),
        service_anomalies(spark, own).groupBy("service").agg(F.count("*").alias("anomalous_samples")),
        tables["service_rolling_assessment"].groupBy("service").agg(F.count_distinct("alert_id").alias("alert_periods")),
        tables["service_drift"].filter("drifted").groupBy("service").agg(F.array_sort(F.collect_set("metric")).alias("drifted_metrics")),
    ]
    # one row per service in each part; grouping, unlike a join, also brings together samples without a service
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return every.groupBy("service").agg(
        F.max("samples").alias("samples"),
        F.coalesce(F.max("anomalous_samples"), F.lit(0)).alias("anomalous_samples"),
        F.coalesce(F.max("alert_periods"), F.lit(0)).alias("alert_periods"),
        F.coalesce(F.max("drifted_metrics"), F.array().cast("array<string>")).alias("drifted_metrics"),
        F.max("system_state").alias("system_state"),
    )


def service_days_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Daily service verdicts: one row per service and day, so the table grows with the
    calendar, not with the samples, and each upsert commits a whole new snapshot."""
    return SnapshotTable(spark, path)


def curated_metrics_table(spark: SparkSession, path: str) -> PartitionedTable:
    """One report per host and interval, partitioned by the interval's day: deliveries,
    which carry recent samples, rewrite only the days they touch."""
    return PartitionedTable(spark, path, F.to_date("observed_at"), ["host", "observed_at"])


def service_assessment_daily(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Daily verdict per service, upserted into a table keyed by service and day."""
    table = service_days_table(spark, table_dir or new_run_dir(spark, "service_assessment_daily"))
    upsert(table, service_daily_rows(spark, data_dir), ["service", "obs_day"])
    return table.read()


def metrics_scan(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Schema-checked distinct samples; invalid samples are also written to quarantine."""
    quarantine_dir = quarantine_dir or new_run_dir(spark, "metrics_scan_quarantine")
    return scan_metrics(spark, f"{data_dir.rstrip('/')}/service_metrics.parquet", quarantine_dir)


def metrics_interval_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge samples into a table keeping one report per host and interval: the latest
    received, ties by the greatest sample_id."""
    table = curated_metrics_table(spark, table_dir or new_run_dir(spark, "metrics_curated"))
    merge_latest(table, _metrics(spark, data_dir), ["host", "observed_at"], ["received_at", "sample_id"])
    return table.read()


# Spacing factor: a silence longer than this many usual spacings is a reporting gap.
GAP_FACTOR = 1.5


def report_steps(samples: DataFrame) -> DataFrame:
    """Each host's consecutive distinct report times, ``_seconds`` apart."""
    seq = sequence_rows(samples.select("host", "observed_at").dropDuplicates(), ["host", "observed_at"], dedupe=False)
    seq = next_values(seq, ["host", "observed_at"], out="_next")
    return seq.df.filter(F.col("_next.host") == F.col("host")).select(
        "host",
        F.col("observed_at").alias("gap_start"),
        F.col("_next.observed_at").alias("gap_end"),
        seconds_between(F.col("observed_at"), F.col("_next.observed_at")).cast("long").alias("_seconds"),
    )


def usual_spacing(steps: DataFrame) -> DataFrame:
    """Each host's most common step, the shortest if several are equally common."""
    counts = steps.groupBy("host", "_seconds").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy("host").agg(F.max_by("_seconds", F.struct(F.col("_n"), -F.col("_seconds"))).alias("spacing_seconds"))


def host_reporting_gaps(spark: SparkSession, data_dir: str, factor: float = GAP_FACTOR) -> DataFrame:
    """Where a host stopped reporting for longer than its usual spacing.

    Each host reports at a regular spacing of its own. A host's spacing is its most common
    interval between consecutive distinct report times (ties: the shortest). A gap is a pair
    of consecutive report times further apart than ``factor`` spacings; ``missed_reports`` is
    the interval over the spacing, rounded, minus one. Reports repeated for the same minute
    count once. Consecutive times come from the distributed per-host order, so one host with
    most of the rows still splits across tasks.
    """
    steps = report_steps(_metrics(spark, data_dir))
    spacing = usual_spacing(steps)
    return (
        steps.join(spacing, "host")
        .filter(F.col("_seconds") > F.lit(factor) * F.col("spacing_seconds"))
        .select(
            "host",
            "gap_start",
            "gap_end",
            F.col("spacing_seconds").cast("long").alias("spacing_seconds"),
            (F.round(F.col("_seconds") / F.col("spacing_seconds")) - 1).cast("long").alias("missed_reports"),
        )
    )


def host_failure_state(spark: SparkSession, data_dir: str, factor: float = GAP_FACTOR) -> DataFrame:
    """Current state of every host of both fleets: FAILURE when it has been silent for longer than
    ``factor`` of its usual spacings, otherwise the verdict over all its samples."""
    fleets = [S.distinct_samples(read_table(spark, data_dir, name)) for name in ("service_metrics", "edge_metrics")]
    samples = fleets[0].unionByName(fleets[1])
    latest = samples.agg(F.max("observed_at")).first()[0]
    judged = S.summarize(S.signals(samples), by=("host",), extra=[F.max("observed_at").alias("last_report_at")])
    silent = seconds_between(F.col("last_report_at"), F.lit(latest).cast("timestamp_ntz"))
    hosts = judged.join(usual_spacing(report_steps(samples)), "host", "left").withColumn("silent_seconds", silent)
    failed = F.col("silent_seconds") > factor * F.col("spacing_seconds")
    return hosts.select(
        "host",
        "last_report_at",
        F.col("spacing_seconds").cast("double").alias("spacing_seconds"),
        "silent_seconds",
        F.when(failed, "FAILURE").otherwise(F.col("system_state")).alias("system_state"),
    )


def service_request_drops(spark: SparkSession, data_dir: str, drop_limit: float = 0.5) -> DataFrame:
    """Hours in which a service handled less than ``drop_limit`` of its usual requests per sample:
    the mean over the same clock hour of the seven days before."""
    samples = S.with_service_name(S.distinct_samples(_metrics(spark, data_dir))).filter("requests IS NOT NULL")
    hours = samples.groupBy("service", hour_start(F.col("observed_at")).alias("obs_hour")).agg(
        F.sum("requests").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    later = F.explode(F.transform(F.sequence(F.lit(1), F.lit(7)), lambda d: F.col("obs_hour") + F.make_dt_interval(d)))
    usual = hours.select("service", later.alias("obs_hour"), "_sum", "_n").groupBy("service", "obs_hour")
    usual = usual.agg((F.sum("_sum") / F.sum("_n")).alias("usual_requests"))
    both = hours.join(usual, ["service", "obs_hour"]).withColumn("avg_requests", F.col("_sum") / F.col("_n"))
    return both.filter(F.col("avg_requests") < drop_limit * F.col("usual_requests")).select(
        "service", "obs_hour", "avg_requests", "usual_requests"
    )
