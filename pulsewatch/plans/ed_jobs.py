"""Emergency-department jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds ``ed_visits.parquet`` and ``hospitals.parquet``. Jobs that write
outputs put them in a new folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from pulsewatch.functions import alert_level, anomaly_color, parse_iso_datetime, state_color, trim_space
from pulsewatch.functions.timeparse import seconds_between
from pulsewatch.operators import stats
from pulsewatch.operators.sequence import POS, RollingSpec, number_rows, pin, rolling, sequence_rows
from pulsewatch.plans import quality
from pulsewatch.plans import visits as V
from pulsewatch.session import new_run_dir
from pulsewatch.sources.merge import merge_latest, upsert
from pulsewatch.sources.scans import scan_visits
from pulsewatch.sources.merge import Table
from pulsewatch.sources.tables import PartitionedTable, SnapshotTable, hash_bucket, read_table
from pulsewatch.sources.text_tables import read_csv, read_csv_in_order, write_csv, write_ordered_csv

HOSPITAL = ("hospital_id",)


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ed_visits")


def _series(spark: SparkSession, data_dir: str, by=(), pinned: bool = False):
    """The monitoring series; ``pinned`` writes it once for operators that read it in
    several branches (row, next row, per-block counts), so the rolling window runs once."""
    scored = V.score_visits(_visits(spark, data_dir), by=by)
    series = V.monitoring_series(scored, by=by)
    return pin(series) if pinned else series


# --- scoring -------------------------------------------------------------------------


def scored_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct visit with its flags, rolling signals, rule flags, count and row state."""
    scored = V.score_visits(_visits(spark, data_dir))
    return scored.df.select(
        "visit_id",
        "visit_datetime",
        "wait_min",
        "satisfaction",
        "nurse_ratio",
        "left_without_being_seen_flag",
        "high_wait_flag",
        *V.SIGNALS,
        *V.FLAGS,
        "anomaly_count",
        "system_state_row",
    )


def visit_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall ED verdict over all visits in one global order."""
    scored = V.score_visits(_visits(spark, data_dir))
    return V.summarize_visits(scored.df).select(*V.ASSESSMENT_COLUMNS)


def parse_visit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw visit date text, its parsed timestamp and whether it could be read."""
    visits = _visits(spark, data_dir).select("visit_id", "visit_date").dropDuplicates(["visit_id"])
    parsed = visits.withColumn("visit_datetime", parse_iso_datetime(F.col("visit_date")))
    return parsed.withColumn("parsed", F.col("visit_datetime").isNotNull())


def visit_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit's 0-based position in the global order all rolling signals use."""
    visits = V.prepare_visits(_visits(spark, data_dir)).select("visit_id", "visit_datetime")
    numbered, _ = number_rows(visits, V.order_keys(()))
    return numbered.select("visit_id", "visit_datetime", F.col(POS).alias("row_pos"))


def rolling_wait_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 50-visit sample standard deviation of wait time."""
    visits = V.prepare_visits(_visits(spark, data_dir)).select("visit_id", "visit_datetime", "wait_min")
    seq = sequence_rows(visits, V.order_keys(()), lookback=V.DEFAULT.window - 1)
    seq = rolling(seq, [RollingSpec(V.WAIT_STD, "wait_min", "std")], size=V.DEFAULT.window, min_samples=V.DEFAULT.min_samples)
    return seq.df.select("visit_id", V.WAIT_STD)


def anomalous_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits breaking at least one rule, with flags and row state."""
    scored = V.score_visits(_visits(spark, data_dir))
    return scored.df.filter(F.col("anomaly_count") > 0).select(
        "visit_id", "visit_datetime", *V.FLAGS, "anomaly_count", "system_state_row"
    )


def anomaly_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each anomalous visit, the names of the rules it breaks."""
    scored = V.score_visits(_visits(spark, data_dir))
    return scored.df.filter(F.col("anomaly_count") > 0).select(
        "visit_id", "anomaly_count", V.anomaly_reasons_column().alias("reasons")
    )


# --- monitoring series and dashboard -------------------------------------------------


def visit_monitoring_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded rolling series, one row per fully scored visit."""
    return V.series_output(_series(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = V.latest_series_row(_series(spark, data_dir))
    return latest.select("visit_id", "visit_datetime", V.WAIT, V.SATISFACTION, "anomaly_count")


def current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = V.latest_series_row(_series(spark, data_dir))
    return latest.select(
        "visit_id", "visit_datetime", "anomaly_count", V.row_state(F.col("anomaly_count")).alias("current_status")
    )


def severity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    series = V.series_output(_series(spark, data_dir))
    return V.with_colors(series).select("visit_id", "wait_color", "satisfaction_color")


def anomaly_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    series = V.series_output(_series(spark, data_dir))
    return series.select("visit_id", anomaly_color(F.col("anomaly_count")).alias("anomaly_color"))


def state_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    series = V.series_output(_series(spark, data_dir))
    return series.select("visit_id", state_color(F.col("system_state_row")).alias("state_color"))


def alert_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    series = V.series_output(_series(spark, data_dir))
    return series.select("visit_id", alert_level(F.col("anomaly_count")).alias("alert_level"))


def kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = V.latest_series_row(_series(spark, data_dir))
    return V.kpi_cards(latest)


def alert_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.wait_spans(_series(spark, data_dir, pinned=True)).select("visit_id", "span_start", "span_end")


def tiered_alert_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.satisfaction_spans(_series(spark, data_dir, pinned=True)).select("visit_id", "tier", "span_start", "span_end")


def alert_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.periods(_series(spark, data_dir, pinned=True))


def timeline_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.timeline(_series(spark, data_dir, pinned=True))


# --- profiles ------------------------------------------------------------------------


def _distinct_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _visits(spark, data_dir).dropDuplicates(["visit_id"])


def wait_satisfaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean satisfaction per 10-minute wait bin, with the bin's rank (NULL bin first)."""
    profile = V.wait_profile(_distinct_visits(spark, data_dir))
    # One row per bin: a small table, ranked in one task.
    rank = F.row_number().over(Window.orderBy(F.col("wait_time_bin").asc_nulls_first()))
    return profile.withColumn("bin_rank", rank.cast("long")).select(
        "wait_time_bin", "visits", "avg_patient_satisfaction", "bin_rank"
    )


def wait_profile_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = V.wait_profile(_distinct_visits(spark, data_dir), by=HOSPITAL)
    return profile.select("hospital_id", "wait_time_bin", "visits", "avg_patient_satisfaction")


def wait_satisfaction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line and correlation of satisfaction against wait, per hospital."""
    pairs = _distinct_visits(spark, data_dir).filter(F.col("wait_min").isNotNull() & F.col("satisfaction").isNotNull())
    return stats.linear_fit(pairs, "wait_min", "satisfaction", HOSPITAL).select(
        "hospital_id", "pairs", "slope", "intercept", "correlation"
    )


def wait_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of wait per hospital."""
    waits = _distinct_visits(spark, data_dir).filter(F.col("wait_min").isNotNull())
    q = F.percentile_approx("wait_min", [0.5, 0.9, 0.99], stats.QUANTILE_ACCURACY)
    return waits.groupBy("hospital_id").agg(F.count(F.lit(1)).alias("visits"), q.alias("_q")).select(
        "hospital_id",
        "visits",
        F.col("_q")[0].cast("long").alias("p50_wait"),
        F.col("_q")[1].cast("long").alias("p90_wait"),
        F.col("_q")[2].cast("long").alias("p99_wait"),
    )


def distinct_patients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patients per hospital and day (HyperLogLog++)."""
    visits = _distinct_visits(spark, data_dir).withColumn("visit_datetime", parse_iso_datetime(F.col("visit_date")))
    return (
        visits.filter(F.col("visit_datetime").isNotNull())
        .withColumn("visit_day", F.to_date("visit_datetime"))
        .groupBy("hospital_id", "visit_day")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.approx_count_distinct("patient_id", stats.DISTINCT_RSD).alias("patients"),
        )
    )


DRIFT_SPLIT = dt.datetime(2025, 10, 1)


def visit_drift_by_hospital(
    spark: SparkSession, data_dir: str, split: dt.datetime = DRIFT_SPLIT, rel_limit: float = 0.2
) -> DataFrame:
    """Baseline-versus-current means per hospital and measure, flagged beyond a relative limit."""
    visits = V.prepare_visits(_distinct_visits(spark, data_dir)).filter(F.col("visit_datetime").isNotNull())
    visits = visits.withColumn("lwbs_rate", V.indicator_flags()["left_without_being_seen_flag"])
    out = stats.drift(visits, "visit_datetime", split, ["wait_min", "satisfaction", "nurse_ratio", "lwbs_rate"], HOSPITAL, rel_limit)
    return out.select("hospital_id", "metric", "baseline_mean", "current_mean", "difference", "relative_change", "drifted")


# --- per-hospital monitoring ---------------------------------------------------------


def visit_assessment_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = V.score_visits(_visits(spark, data_dir), by=HOSPITAL)
    out = V.summarize_visits(scored.df, by=HOSPITAL, extra=[F.count(F.lit(1)).alias("visits")])
    return out.select("hospital_id", "visits", *V.ASSESSMENT_COLUMNS)


def visit_series_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.series_output(_series(spark, data_dir, HOSPITAL), HOSPITAL)


def latest_status_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = V.latest_series_row(_series(spark, data_dir, HOSPITAL), HOSPITAL)
    return latest.select(
        "hospital_id",
        "visit_id",
        "visit_datetime",
        V.WAIT,
        V.SATISFACTION,
        "anomaly_count",
        V.row_state(F.col("anomaly_count")).alias("current_status"),
    )


def kpi_cards_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = V.latest_series_row(_series(spark, data_dir, HOSPITAL), HOSPITAL)
    return V.kpi_cards(latest, HOSPITAL)


def alert_periods_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.periods(_series(spark, data_dir, HOSPITAL, pinned=True), HOSPITAL)


def visit_alert_periods_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes each hospital spent in wait-time alert periods on each day it has series rows or alerts."""
    series = _series(spark, data_dir, HOSPITAL, pinned=True)
    days = series.df.select("hospital_id", F.to_date("visit_datetime").alias("alert_day"), F.lit(0.0).alias("minutes"))
    periods = V.periods(series, HOSPITAL).filter(F.col("tier") == "wait")
    day = F.explode(F.sequence(F.to_date("period_start"), F.to_date("period_end"))).alias("alert_day")
    midnight = F.col("alert_day").cast("timestamp_ntz")
    start, end = F.greatest("period_start", midnight), F.least("period_end", midnight + F.make_dt_interval(F.lit(1)))
    cut = periods.select("hospital_id", "period_start", "period_end", day).filter(start < end)
    cut = cut.select("hospital_id", "alert_day", (seconds_between(start, end) / 60).alias("minutes"))
    return days.unionByName(cut).groupBy("hospital_id", "alert_day").agg(F.sum("minutes").alias("alert_minutes"))


def hospital_alert_ranking(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The hospitals that spent longest in wait-time alert periods (a top-k report)."""
    periods = V.periods(_series(spark, data_dir, HOSPITAL, pinned=True), HOSPITAL).filter(F.col("tier") == "wait")
    micros = F.timestamp_diff("MICROSECOND", F.col("period_start"), F.col("period_end"))
    per_hospital = periods.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("periods"), (F.sum(micros) / F.lit(1e6)).alias("alert_seconds")
    )
    hospitals = read_table(spark, data_dir, "hospitals").select("hospital_id", trim_space(F.col("hospital_name")).alias("hospital_name"))
    ranked = per_hospital.orderBy(F.col("alert_seconds").desc(), F.col("hospital_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("alert_seconds").desc(), F.col("hospital_id").asc()))
    return ranked.join(hospitals, "hospital_id", "left").select(
        rank.cast("long").alias("alert_rank"), "hospital_id", "hospital_name", "periods", "alert_seconds"
    )


def state_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitals per summary state, with zero rows for states no hospital has."""
    per_hospital = visit_assessment_by_hospital(spark, data_dir)
    states = spark.createDataFrame([("STABLE",), ("WARNING",), ("CRITICAL",)], "system_state string")
    counts = per_hospital.groupBy("system_state").agg(F.count(F.lit(1)).alias("hospitals"))
    return states.join(counts, "system_state", "left").select(
        "system_state", F.coalesce(F.col("hospitals"), F.lit(0)).cast("long").alias("hospitals")
    )


def region_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per region over visits scored per hospital."""
    scored = V.score_visits(_visits(spark, data_dir), by=HOSPITAL).df
    hospitals = read_table(spark, data_dir, "hospitals").select("hospital_id", "region")
    # The registry is one row per hospital and does not grow with the visits.
    with_region = scored.join(F.broadcast(hospitals), "hospital_id", "left")
    extra = [F.count_distinct("hospital_id").alias("hospitals"), F.count(F.lit(1)).alias("visits")]
    out = V.summarize_visits(with_region, by=("region",), extra=extra)
    return out.select("region", "hospitals", "visits", *V.ASSESSMENT_COLUMNS)




def visit_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts per hospital."""
    return quality.visit_quality(_visits(spark, data_dir))


# --- outputs, scans and curated tables -----------------------------------------------

ASSESSMENT_SCHEMA = StructType(
    [StructField(c, DoubleType()) for c in V.ASSESSMENT_COLUMNS[:9]]
    + [
        StructField("max_anomaly_count", LongType()),
        StructField("avg_anomaly_count", DoubleType()),
        StructField("system_state", StringType()),
    ]
)

SERIES_SCHEMA = StructType(
    [
        StructField("visit_id", LongType()),
        StructField("visit_datetime", TimestampNTZType()),
        *[StructField(c, DoubleType()) for c in V.SIGNALS],
        StructField("anomaly_count", LongType()),
        StructField("system_state_row", StringType()),
    ]
)


def visit_assessment_written(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute the ED assessment and write it, headed, to ``out_dir`` (replacing earlier
    output); returns the assessment that was written."""
    out_dir = out_dir or new_run_dir(spark, "visit_assessment")
    assessment = visit_assessment(spark, data_dir).checkpoint(eager=True)
    write_csv(assessment, out_dir, single_file=True)
    return assessment


def visit_monitoring_series_written(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute the monitoring series, write it headed and in time order to ``out_dir``
    (replacing earlier output), and return the series that was written."""
    out_dir = out_dir or new_run_dir(spark, "visit_monitoring_series")
    series = V.series_output(_series(spark, data_dir, pinned=True))
    write_ordered_csv(series, out_dir, ["visit_datetime", "visit_id"])
    return series


def assessment_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ED assessment as a headed text table and return what reads back."""
    out_dir = out_dir or new_run_dir(spark, "assessment_sink")
    write_csv(visit_assessment(spark, data_dir), out_dir, single_file=True)
    return read_csv(spark, out_dir, ASSESSMENT_SCHEMA)


def series_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the monitoring series in series order and return it read back, with its
    0-based read position."""
    out_dir = out_dir or new_run_dir(spark, "series_sink")
    write_ordered_csv(V.series_output(_series(spark, data_dir)), out_dir, ["visit_datetime", "visit_id"])
    return read_csv_in_order(spark, out_dir, SERIES_SCHEMA)


def visit_monitoring_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole monitoring run on one scoring: writes the assessment, the series, the binned
    profile, the KPI table, the alert periods and the timeline sample below ``out_dir``, and
    returns the assessment."""
    out_dir = out_dir or new_run_dir(spark, "visit_monitoring_run")
    outputs = monitoring_outputs(_visits(spark, data_dir))
    write_csv(outputs["assessment"], f"{out_dir}/assessment", single_file=True)
    write_ordered_csv(outputs["series"], f"{out_dir}/series", ["visit_datetime", "visit_id"])
    write_ordered_csv(outputs["profile"], f"{out_dir}/wait_profile", ["bin_rank"])
    write_csv(outputs["kpi_table"], f"{out_dir}/kpi_table", single_file=True)
    write_csv(outputs["alert_periods"], f"{out_dir}/alert_periods")
    write_ordered_csv(outputs["timeline_sample"], f"{out_dir}/timeline_sample", ["row_pos"])
    return outputs["assessment"]


def monitoring_outputs(raw: DataFrame) -> dict[str, DataFrame]:
    """All outputs of a monitoring run from one pinned scoring of ``raw``."""
    scored = pin(V.score_visits(raw))
    series = pin(V.monitoring_series(scored))
    profile = V.wait_profile(scored.df)
    rank = F.row_number().over(Window.orderBy(F.col("wait_time_bin").asc_nulls_first()))
    return {
        "assessment": V.summarize_visits(scored.df).select(*V.ASSESSMENT_COLUMNS).checkpoint(eager=True),
        "series": V.series_output(series),
        "profile": profile.withColumn("bin_rank", rank.cast("long")).select(
            "wait_time_bin", "visits", "avg_patient_satisfaction", "bin_rank"
        ),
        "kpi_table": V.kpi_cards(V.latest_series_row(series)),
        "alert_periods": V.periods(series),
        "timeline_sample": V.timeline(series),
    }


def visit_scan(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Schema-checked visits with ``visit_datetime``; unreadable dates also go to quarantine."""
    quarantine_dir = quarantine_dir or new_run_dir(spark, "visit_scan_quarantine")
    return scan_visits(spark, f"{data_dir.rstrip('/')}/ed_visits.parquet", quarantine_dir)


def visit_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the delivered visits into a curated table keyed by visit_id (latest ingested_at
    wins) and return the table."""
    table = curated_visits_table(spark, table_dir or new_run_dir(spark, "visits_curated"))
    merge_latest(table, _visits(spark, data_dir), ["visit_id"], ["ingested_at"])
    return table.read()


def curated_visits_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Curated visits, one row per visit_id, in hash buckets of visit_id: a delivery rewrites
    only the buckets it touches."""
    return PartitionedTable(spark, path, hash_bucket("visit_id"), ["visit_id"])


def hospital_days_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Daily hospital verdicts: one row per hospital and day, so the table grows with the
    calendar, not with the visits, and each refresh commits a whole new snapshot."""
    return SnapshotTable(spark, path)


def refresh_hospital_days(curated: DataFrame, delivered: DataFrame, table: Table) -> int:
    """Recompute and replace the (hospital, day) rows that newly delivered visits affect.

    A visit changes the frames of the visits after it in its hospital's order, so every day
    from its own day on is recomputed; a visit without a readable time sorts first and
    affects all of its hospital's days. Scoring always runs over the whole history.
    """
    daily = daily_assessment_rows(curated)
    new = V.prepare_visits(delivered).groupBy("hospital_id").agg(
        F.min(F.coalesce(F.to_date("visit_datetime"), F.lit("0001-01-01").cast("date"))).alias("_from")
    )
    affected = daily.join(F.broadcast(new), "hospital_id").filter(F.col("visit_day") >= F.col("_from")).drop("_from")
    return upsert(table, affected, ["hospital_id", "visit_day"])


def daily_assessment_rows(raw: DataFrame) -> DataFrame:
    scored = V.score_visits(raw, by=HOSPITAL).df
    dated = scored.filter(F.col("visit_datetime").isNotNull()).withColumn("visit_day", F.to_date("visit_datetime"))
    out = V.summarize_visits(dated, by=("hospital_id", "visit_day"), extra=[F.count(F.lit(1)).alias("visits")])
    return out.select("hospital_id", "visit_day", "visits", *V.ASSESSMENT_COLUMNS)


def hospital_daily_assessment(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Daily verdict per hospital, upserted into a history table keyed by hospital and day."""
    table = hospital_days_table(spark, table_dir or new_run_dir(spark, "hospital_daily_assessment"))
    visits = _visits(spark, data_dir)
    refresh_hospital_days(visits, visits, table)
    return table.read()
