"""How patients move through the emergency departments: waiting, leaving unseen, coming back.

Each job takes (spark, data_dir) and returns a DataFrame; ``data_dir`` holds ``ed_visits.parquet``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.functions import parse_iso_datetime
from pulsewatch.functions.timeparse import seconds_between
from pulsewatch.operators.alerts import alert_periods
from pulsewatch.operators.sequence import carry, next_values, pin, running_sum, runs, sequence_rows
from pulsewatch.plans import ed_jobs
from pulsewatch.plans.visits import LWBS_OUTCOME, WAIT, monitoring_series, score_visits
from pulsewatch.session import new_run_dir
from pulsewatch.sources.tables import SnapshotTable, read_table

#: A longer wait is a recording error.
LONGEST_WAIT = 1440
#: Hours within which a patient who comes back belongs to the same episode.
RETURN_HOURS = 72
#: Limits of the rolling wait, in minutes, that a review compares.
WAIT_LIMITS = (60.0, 80.0, 100.0, 120.0, 140.0, 160.0, 180.0)
#: What the jobs of the whole review read of a visit.
RUN_COLUMNS = ("visit_id", "hospital_id", "patient_id", "visit_date", "urgency", "outcome", "wait_min", "satisfaction", "nurse_ratio")


def _distinct(spark: SparkSession, data_dir: str, distinct: bool) -> DataFrame:
    """Each visit once; with ``distinct`` the table already holds no copies, so none are looked for."""
    visits = read_table(spark, data_dir, "ed_visits")
    return visits if distinct else visits.dropDuplicates(["visit_id"])


def _visits(spark: SparkSession, data_dir: str, *columns: str, distinct: bool = False) -> DataFrame:
    """Distinct visits with a readable ``visit_datetime``."""
    visits = _distinct(spark, data_dir, distinct)
    return visits.select("visit_id", parse_iso_datetime(F.col("visit_date")).alias("visit_datetime"), *columns).filter("visit_datetime IS NOT NULL")


def _left_unseen() -> Column:
    return F.col("outcome") == F.lit(LWBS_OUTCOME)


def alert_impact_by_hospital(spark: SparkSession, data_dir: str, distinct: bool = False) -> DataFrame:
    """Waits, satisfaction, staffing and patients leaving unseen during each hospital's wait-time alerts
    and outside them.

    Visits and alert periods are put into one order by hospital and time, in which a period's end is carried
    on to the visits after its start; no hospital's visits are compared to all its periods.
    """
    periods = ed_jobs.alert_periods_by_hospital(spark, data_dir).filter("tier = 'wait' AND period_start < period_end")
    periods = periods.select("hospital_id", F.col("period_start").alias("at"), F.lit(False).alias("is_visit"), F.col("first_visit_id").alias("id"), "period_end")
    visits = _visits(spark, data_dir, "hospital_id", "wait_min", "satisfaction", "nurse_ratio", _left_unseen().cast("int").alias("left_unseen"), distinct=distinct)
    visits = visits.withColumnsRenamed({"visit_datetime": "at", "visit_id": "id"}).withColumn("is_visit", F.lit(True))
    seq = sequence_rows(visits.unionByName(periods, allowMissingColumns=True), ["hospital_id", "at", "is_visit", "id"])
    seq = carry(seq, {"alert": F.when(~F.col("is_visit"), F.struct("hospital_id", "period_end"))})
    inside = (F.col("alert.hospital_id") == F.col("hospital_id")) & (F.col("at") < F.col("alert.period_end"))
    judged = seq.df.filter("is_visit").withColumn("in_alert", F.coalesce(inside, F.lit(False)))
    return judged.groupBy("hospital_id", "in_alert").agg(
        F.count("*").alias("visits"),
        F.avg("wait_min").alias("avg_wait_min"),
        F.avg("satisfaction").alias("avg_satisfaction"),
        F.avg("nurse_ratio").alias("avg_nurse_ratio"),
        F.avg("left_unseen").alias("lwbs_rate"),
    )


def alert_limit_review(spark: SparkSession, data_dir: str, limits: Sequence[float] = WAIT_LIMITS) -> DataFrame:
    """What each limit of the rolling wait would have meant for every hospital: alert periods, their minutes, and
    how many of the patients who left unseen came during one.

    One pass over the monitoring series finds the periods of all limits. Patients and periods are then put into
    one order by hospital and time, in which each limit's latest period is carried on to the patients after it.
    """
    by = ("hospital_id",)
    series = pin(monitoring_series(score_visits(read_table(spark, data_dir, "ed_visits"), by), by))
    tiers = {str(i): F.col(WAIT) > F.lit(float(limit)) for i, limit in enumerate(limits)}
    periods = alert_periods(series, tiers, "visit_datetime", "visit_id", by).checkpoint()
    starts = periods.filter("period_start < period_end").select("hospital_id", "tier", "period_end", F.col("period_start").alias("at"), F.col("first_visit_id").alias("id"))
    left = _visits(spark, data_dir, "hospital_id", "outcome").filter(_left_unseen())
    left = left.select("hospital_id", F.lit("").alias("tier"), F.col("visit_datetime").alias("at"), F.col("visit_id").alias("id"))
    both = starts.withColumn("is_visit", F.lit(False)).unionByName(left.withColumn("is_visit", F.lit(True)), allowMissingColumns=True)
    seq = sequence_rows(both, ["hospital_id", "at", "is_visit", "tier", "id"])
    seq = carry(seq, {f"alert{i}": F.when(F.col("tier") == i, F.struct("hospital_id", "period_end")) for i in tiers})
    inside = [F.when((F.col(f"alert{i}.hospital_id") == F.col("hospital_id")) & (F.col("at") < F.col(f"alert{i}.period_end")), F.lit(i)) for i in tiers]
    micros = F.timestamp_diff("MICROSECOND", F.col("period_start"), F.col("period_end"))
    parts = [
        series.df.select("hospital_id").distinct().select("hospital_id", F.explode(F.array(*map(F.lit, tiers))).alias("tier")),
        periods.select("hospital_id", "tier", F.lit(1).alias("period"), micros.alias("micros")),
        seq.df.filter("is_visit").select("hospital_id", F.explode(F.array_compact(F.array(*inside))).alias("tier"), F.lit(1).alias("caught")),
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    limit = F.element_at(F.array(*[F.lit(float(x)) for x in limits]), F.col("tier").cast("int") + 1)
    return every.groupBy("hospital_id", limit.alias("wait_limit")).agg(
        F.count("period").alias("alert_periods"),
        (F.coalesce(F.sum("micros"), F.lit(0)) / 60e6).alias("alert_minutes"),
        F.count("caught").alias("lwbs_in_alert"),
    )


def patients_waiting_peak(spark: SparkSession, data_dir: str, distinct: bool = False) -> DataFrame:
    """Most patients waiting at once in each hospital on each day on which somebody waited, when that was
    first so, and the minutes that all patients waited on that day.

    A running sum over arrivals and departures counts who is waiting. Since everybody who arrives leaves,
    each hospital starts at 0 again, so one order serves all hospitals.
    """
    waits = _visits(spark, data_dir, "hospital_id", "wait_min", distinct=distinct).filter(F.col("wait_min").between(1, LONGEST_WAIT))
    waits = waits.withColumn("leaves", F.col("visit_datetime") + F.make_dt_interval(mins=F.col("wait_min").cast("int")))
    midnight = (F.to_date("visit_datetime") + 1).cast("timestamp_ntz")
    over = F.col("leaves") > midnight  # waits last a day at most, so they pass one midnight
    step = lambda at, change: F.struct(at.alias("at"), F.lit(change).cast("bigint").alias("change"))
    steps = F.filter(F.array(step(F.col("visit_datetime"), 1), step(F.col("leaves"), -1), F.when(over, step(midnight, 0))), lambda x: x.isNotNull())
    moments = waits.select("hospital_id", F.inline(steps)).groupBy("hospital_id", "at").agg(F.sum("change").alias("change"))
    waiting = running_sum(sequence_rows(moments, ["hospital_id", "at"], dedupe=False), "change", "waiting").df.filter("waiting > 0")
    by_day = waiting.groupBy("hospital_id", F.to_date("at").alias("waiting_day"), "waiting").agg(F.min("at").alias("at"))
    peaks = by_day.groupBy("hospital_id", "waiting_day").agg(F.max("waiting").alias("peak_waiting"), F.max_by("at", "waiting").alias("peak_at"))
    part = lambda start, end: F.struct(F.to_date(start).alias("waiting_day"), F.timestamp_diff("MICROSECOND", start, end).alias("micros"))
    parts = F.array(part(F.col("visit_datetime"), F.least("leaves", midnight)), F.when(over, part(midnight, F.col("leaves"))))
    spent = waits.select("hospital_id", F.inline(F.filter(parts, lambda x: x.isNotNull())))
    spent = spent.groupBy("hospital_id", "waiting_day").agg((F.sum("micros") / 60e6).alias("waiting_minutes"))
    return peaks.join(spent, ["hospital_id", "waiting_day"])


def left_unseen_curve(spark: SparkSession, data_dir: str, distinct: bool = False) -> DataFrame:
    """The chance of having left unseen by each minute waited, per urgency, if nobody were seen before.

    This is the Kaplan-Meier estimate: patients who are seen count as waiting until then. Visits are first
    counted by minute, so the ordered steps work on one row per minute that occurs.
    """
    visits = _distinct(spark, data_dir, distinct).filter("outcome IS NOT NULL AND wait_min >= 0")
    minutes = visits.groupBy("urgency", "wait_min").agg(F.count("*").alias("visits"), F.count_if(_left_unseen()).alias("left_unseen"))
    longer = Window.partitionBy("urgency").orderBy(F.desc("wait_min")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.partitionBy("urgency").orderBy("wait_min").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = minutes.withColumn("at_risk", F.sum("visits").over(longer))
    stayed = F.when(F.col("left_unseen") == F.col("at_risk"), F.lit(-math.inf)).otherwise(F.log1p(-F.col("left_unseen") / F.col("at_risk")))
    return at_risk.select("urgency", "wait_min", "at_risk", "left_unseen", (-F.expm1(F.sum(stayed).over(shorter))).alias("chance_left"))


def return_visit_episodes(spark: SparkSession, data_dir: str, hours: int = RETURN_HOURS, distinct: bool = False) -> DataFrame:
    """Runs of a patient's visits, at any hospital, each at most ``hours`` after the one before it.

    Runs are found in one order over all patients, so a patient with very many visits still spreads over
    tasks. ``returned_after_leaving`` tells whether the patient had left unseen before coming back.
    """
    visits = _visits(spark, data_dir, "patient_id", "hospital_id", _left_unseen().alias("left_unseen"), distinct=distinct)
    cols = ["patient_id", "visit_id", "hospital_id", "visit_datetime"]
    seq = next_values(sequence_rows(visits, ["patient_id", "visit_datetime", "visit_id"]), cols)
    soon = seconds_between(F.col("visit_datetime"), F.col("_next.visit_datetime")) <= hours * 3600
    last = ~F.coalesce((F.col("_next.patient_id") == F.col("patient_id")) & soon, F.lit(False))
    seq = runs(seq.with_df(seq.df.withColumn("last", last)), F.col("last"), cols)
    episodes = seq.df.groupBy("_first").agg(
        F.max("visit_datetime").alias("episode_end"),
        F.count("*").alias("visits"),
        F.count_distinct("hospital_id").alias("hospitals"),
        F.coalesce(F.bool_or(F.col("left_unseen") & ~F.col("last")), F.lit(False)).alias("returned_after_leaving"),
    )
    return episodes.filter("visits > 1").select(
        "_first.patient_id",
        F.col("_first.visit_id").alias("first_visit_id"),
        F.col("_first.hospital_id").alias("first_hospital_id"),
        F.col("_first.visit_datetime").alias("episode_start"),
        "episode_end",
        "visits",
        "hospitals",
        "returned_after_leaving",
    )


def level_starts(values: np.ndarray) -> list[int]:
    """Where to cut ``values`` into runs so that the squared distances from the runs' means, plus a penalty for
    each run, add up to the least. Of equal totals that with the fewest runs, then the earliest cuts, counts.

    The penalty is 3 ln(n) times half the mean squared step between neighbours, an estimate of the noise.
    """
    n = len(values)
    penalty = 3 * math.log(n) * float(np.mean(np.diff(values) ** 2)) / 2 if n > 1 else 0.0
    shifted = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (shifted, shifted**2))
    slack = 1e-9 * (1 + squares[-1])
    best, count, after = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = np.maximum(spread, 0) + penalty + best[ends]
        equal = ends[total <= total.min() + slack]
        after[i] = equal[np.argmin(count[equal])]
        best[i], count[i] = total[after[i] - i - 1], count[after[i]] + 1
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(after[at])
    return starts


def wait_change_points(spark: SparkSession, data_dir: str, distinct: bool = False) -> DataFrame:
    """Periods in which each hospital's daily median wait kept one level.

    A hospital has one value a day, so what a task sees of it grows with the calendar, not with the visits.
    """
    visits = _visits(spark, data_dir, "hospital_id", "wait_min", distinct=distinct).filter("wait_min IS NOT NULL")
    days = visits.groupBy("hospital_id", F.to_date("visit_datetime").alias("day")).agg(F.median("wait_min").alias("wait"))

    def levels(hospital: pd.DataFrame) -> pd.DataFrame:
        hospital = hospital.sort_values("day", ignore_index=True)
        starts = level_starts(hospital["wait"].to_numpy())
        runs_ = [hospital.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(hospital)])]
        rows = [(r["hospital_id"].iloc[0], r["day"].iloc[0], r["day"].iloc[-1], len(r), r["wait"].mean()) for r in runs_]
        return pd.DataFrame(rows, columns=["hospital_id", "level_start", "level_end", "days", "wait_level"])

    return days.groupBy("hospital_id").applyInPandas(levels, "hospital_id bigint, level_start date, level_end date, days bigint, wait_level double")


def patient_flow_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole patient-flow review: writes every output below ``out_dir`` and returns one row per hospital.

    Visits are freed of repeated deliveries once, with the columns that the jobs read; each output is the job
    of the same name over them. Running again replaces the outputs.
    """
    out_dir = out_dir or new_run_dir(spark, "patient_flow_run")
    own = new_run_dir(spark, "patient_flow_visits")
    _distinct(spark, data_dir, False).select(*RUN_COLUMNS).write.parquet(f"{own}/ed_visits.parquet")
    tables = {}
    for job in (patients_waiting_peak, return_visit_episodes, left_unseen_curve, wait_change_points, alert_impact_by_hospital):
        table = SnapshotTable(spark, f"{out_dir}/{job.__name__}")
        table.commit(job(spark, own, distinct=True))
        tables[job.__name__] = table.read()
    counts = {
        "visits": read_table(spark, own, "ed_visits").groupBy("hospital_id").agg(F.count("*").alias("visits"), F.count_if(_left_unseen()).alias("left_unseen")),
        "peak_waiting": tables["patients_waiting_peak"].groupBy("hospital_id").agg(F.max("peak_waiting").alias("peak_waiting")),
        "return_episodes": tables["return_visit_episodes"].groupBy(F.col("first_hospital_id").alias("hospital_id")).agg(F.count("*").alias("return_episodes")),
        "wait_levels": tables["wait_change_points"].groupBy("hospital_id").agg(F.count("*").alias("wait_levels")),
    }
    every = reduce(lambda a, b: a.join(b, "hospital_id", "left"), counts.values())
    return every.select("hospital_id", "visits", "left_unseen", *[F.coalesce(c, F.lit(0)).alias(c) for c in list(counts)[1:]])
