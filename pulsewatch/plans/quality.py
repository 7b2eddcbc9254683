"""Data-quality reports and run counts for the monitored tables.

Copies share their key, so grouping by the key first yields each record once together
with how often it was delivered; the per-hospital or per-service counts are then a
second, small aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch.functions import canonical_text, parse_iso_datetime
from pulsewatch.plans import services as S
from pulsewatch.plans import visits as V

# Outcome labels written exactly as the export defines them.
CANONICAL_OUTCOMES = ("Discharged", "Admitted", "Transferred", "Left Without Being Seen")


def _once_with_copies(raw: DataFrame, key: str) -> DataFrame:
    rest = [c for c in raw.columns if c != key]
    return raw.groupBy(key).agg(F.count(F.lit(1)).alias("_copies"), *[F.any_value(c).alias(c) for c in rest])


def visit_quality(raw: DataFrame) -> DataFrame:
    """Per hospital: deliveries, distinct visits, repeated rows and counts of dirty values."""
    visits = _once_with_copies(raw, "visit_id").withColumn("visit_datetime", parse_iso_datetime(F.col("visit_date")))
    late = F.col("ingested_at") > F.col("visit_datetime") + F.expr("INTERVAL 24 HOURS")
    odd_outcome = F.col("outcome").isNotNull() & ~F.col("outcome").isin(*CANONICAL_OUTCOMES)
    out = visits.groupBy("hospital_id").agg(
        F.sum("_copies").cast("long").alias("delivered_rows"),
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("visit_datetime").isNull()).alias("unparsed_dates"),
        F.count_if(F.col("wait_min").isNull()).alias("null_wait"),
        F.count_if(F.col("wait_min") < 0).alias("negative_wait"),
        F.count_if(F.col("satisfaction").isNull()).alias("null_satisfaction"),
        F.count_if(F.col("outcome").isNull()).alias("null_outcome"),
        F.count_if(odd_outcome).alias("noncanonical_outcome"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_visits"),
    )
    return out.select(
        "hospital_id",
        "delivered_rows",
        "visits",
        (F.col("delivered_rows") - F.col("visits")).alias("repeated_rows"),
        "unparsed_dates",
        "null_wait",
        "negative_wait",
        "null_satisfaction",
        "null_outcome",
        "noncanonical_outcome",
        "late_visits",
    )


def metrics_quality(raw: DataFrame) -> DataFrame:
    """Per service: deliveries, distinct samples, repeats, conflicting reports, dirty counters."""
    samples = _once_with_copies(raw, "sample_id").withColumn("service", canonical_text(F.col("service")))
    conflicts = (
        samples.groupBy("service", "host", "observed_at")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .groupBy("service")
        .agg(F.count(F.lit(1)).alias("conflicting_intervals"))
    )
    late = F.col("received_at") > F.col("observed_at") + F.expr("INTERVAL 1 HOURS")
    counts = samples.groupBy("service").agg(
        F.sum("_copies").cast("long").alias("delivered_rows"),
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("requests") == 0).alias("idle_samples"),
        F.count_if(F.col("requests").isNull()).alias("null_requests"),
        F.count_if(F.col("errors").isNull()).alias("null_errors"),
        F.count_if(F.col("total_latency_ms").isNull()).alias("null_latency"),
        F.count_if(F.col("errors") > F.col("requests")).alias("errors_above_requests"),
        F.count_if(F.col("total_latency_ms") < 0).alias("negative_latency"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_samples"),
    )
    return counts.join(conflicts, "service", "left").select(
        "service",
        "delivered_rows",
        "samples",
        (F.col("delivered_rows") - F.col("samples")).alias("repeated_rows"),
        F.coalesce(F.col("conflicting_intervals"), F.lit(0)).cast("long").alias("conflicting_intervals"),
        "idle_samples",
        "null_requests",
        "null_errors",
        "null_latency",
        "errors_above_requests",
        "negative_latency",
        "late_samples",
    )


RUN_COUNT_COLUMNS = ("visit_rows", "visits", "anomalous_visits", "metric_rows", "samples", "anomalous_samples")


def run_counts(visits_raw: DataFrame, metrics_raw: DataFrame) -> DataFrame:
    """One row of counts: delivered, distinct and anomalous records of both tables."""
    scored = V.score_visits(visits_raw).df
    samples = S.signals(S.distinct_samples(metrics_raw))
    parts = [
        visits_raw.agg(F.count(F.lit(1)).alias("n")).select(F.lit("visit_rows").alias("name"), "n"),
        scored.agg(
            F.count(F.lit(1)).alias("visits"), F.count_if(F.col("anomaly_count") > 0).alias("anomalous_visits")
        ).select(F.inline(F.array(
            F.struct(F.lit("visits").alias("name"), F.col("visits").alias("n")),
            F.struct(F.lit("anomalous_visits").alias("name"), F.col("anomalous_visits").alias("n")),
        ))),
        metrics_raw.agg(F.count(F.lit(1)).alias("n")).select(F.lit("metric_rows").alias("name"), "n"),
        samples.agg(
            F.count(F.lit(1)).alias("samples"), F.count_if(S.broken_any()).alias("anomalous_samples")
        ).select(F.inline(F.array(
            F.struct(F.lit("samples").alias("name"), F.col("samples").alias("n")),
            F.struct(F.lit("anomalous_samples").alias("name"), F.col("anomalous_samples").alias("n")),
        ))),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    wide = stacked.groupBy().pivot("name", list(RUN_COUNT_COLUMNS)).agg(F.first("n"))
    return wide.select(*[F.col(c).cast("long").alias(c) for c in RUN_COUNT_COLUMNS])
