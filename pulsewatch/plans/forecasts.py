"""What emergency departments have to expect: arrivals of the coming week, and patients who may leave unseen.

Each job takes (spark, data_dir) and returns a DataFrame; ``data_dir`` holds ``ed_visits.parquet``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.functions import parse_iso_datetime
from pulsewatch.functions.timeparse import seconds_between
from pulsewatch.plans.visits import LWBS_OUTCOME
from pulsewatch.sources.tables import read_table

FORECAST_START = dt.datetime(2025, 12, 25)
#: Weeks before the forecast that count, and weeks for which the network's weekly profile counts beside them.
RECENT_WEEKS, PROFILE_WEEKS = 8, 4
WEEK_HOURS = 168

RISK_SPLIT = dt.datetime(2025, 10, 1)
URGENCIES = ("Low", "Medium", "High", "Critical")
#: What is known of a patient at triage.
AT_TRIAGE = ("urgency", "triage_min", "nurse_ratio", "arrival_hour")


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    visits = read_table(spark, data_dir, "ed_visits").dropDuplicates(["visit_id"])
    return visits.withColumn("visit_datetime", parse_iso_datetime(F.col("visit_date"))).filter("visit_datetime IS NOT NULL")


def arrival_forecast(spark: SparkSession, data_dir: str, start: dt.datetime = FORECAST_START) -> DataFrame:
    """Expected visits of every hospital in each of the 168 hours from ``start`` on, learned from earlier visits.

    An hour's forecast is the mean of the same hour in the recent weeks. Small hospitals have few visits in any
    one hour, so some further weeks are added in which a hospital's visits spread over the week as the whole
    network's do. A hospital without recent visits is expected to have none.
    """
    at = F.lit(start).cast("timestamp_ntz")
    age = F.ceil(seconds_between(F.col("visit_datetime"), at) / 3600)  # 1 for the last hour before the start
    slots = (
        _visits(spark, data_dir).filter(F.col("visit_datetime") < at).select("hospital_id", age.alias("age"))
        .groupBy("hospital_id", F.pmod(-F.col("age"), F.lit(WEEK_HOURS)).alias("slot"))
        .agg(F.count_if(F.col("age") <= RECENT_WEEKS * WEEK_HOURS).alias("visits"), F.max("age").alias("oldest"))
        .checkpoint()  # at most 168 rows for a hospital
    )
    total, oldest = slots.agg(F.sum("visits"), F.max("oldest")).first()
    weeks = min(RECENT_WEEKS, max(1.0, (oldest or 0) / WEEK_HOURS))
    hospitals = slots.groupBy("hospital_id").agg(F.sum("visits").alias("own")).withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(WEEK_HOURS - 1).cast("long"))))
    network = slots.groupBy("slot").agg((F.sum("visits") / F.lit(max(total or 0, 1))).alias("share"))
    every = hospitals.join(slots.select("hospital_id", "slot", "visits"), ["hospital_id", "slot"], "left").join(network, "slot", "left").na.fill(0)
    usual = F.col("own") / F.lit(weeks) * F.col("share")
    expected = (F.col("visits") + PROFILE_WEEKS * usual) / F.lit(weeks + PROFILE_WEEKS)
    return every.select("hospital_id", (at + F.make_dt_interval(hours=F.col("slot").cast("int"))).alias("hour_start"), expected.alias("expected_visits"))


def _features() -> Column:
    """Numbers for the model; what is missing counts as its usual value, with a mark for triage times."""
    triage = F.when(F.col("triage_min") >= 0, F.log1p("triage_min"))
    angle = F.coalesce("arrival_hour", F.lit(0)) * (3.141592653589793 / 12)
    numbers = [F.coalesce(triage, F.lit(0.0)), triage.isNull(), F.coalesce(F.col("nurse_ratio") <= 1, F.lit(False)), F.sin(angle), F.cos(angle)]
    return array_to_vector(F.array(*[x.cast("double") for x in [*numbers, *[F.col("urgency").eqNullSafe(u) for u in URGENCIES]]]))


def left_unseen_risk(spark: SparkSession, data_dir: str, split: dt.datetime = RISK_SPLIT) -> DataFrame:
    """The chance that each patient from ``split`` on leaves without being seen, as known at triage.

    A logistic regression learns from all earlier visits with an outcome. They are first counted by what is known
    at triage, so that each step of the fit reads one row per combination instead of one per visit. The outcome, wait and
    satisfaction of a scored visit are not used. Without visits to learn from there are no rows.
    """
    visits = _visits(spark, data_dir).withColumn("arrival_hour", F.hour("visit_datetime"))
    at = F.lit(split).cast("timestamp_ntz")
    left = (F.col("outcome") == LWBS_OUTCOME).cast("double").alias("left_unseen")
    known = visits.filter((F.col("visit_datetime") < at) & F.col("outcome").isNotNull()).groupBy(*AT_TRIAGE, left)
    known = known.agg(F.count("*").cast("double").alias("visits")).select("left_unseen", "visits", _features().alias("features")).checkpoint()
    scored = visits.filter(F.col("visit_datetime") >= at).select("visit_id", "hospital_id", _features().alias("features"))
    if known.isEmpty():
        return scored.select("visit_id", "hospital_id", F.lit(0.0).alias("risk")).limit(0)
    model = LogisticRegression(labelCol="left_unseen", weightCol="visits", regParam=1e-4).fit(known)
    return model.transform(scored).select("visit_id", "hospital_id", vector_to_array("probability")[1].alias("risk"))
