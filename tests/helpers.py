"""Builders for small made-up inputs used across the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

VISIT_COLUMNS = "visit_id long, hospital_id long, visit_date string, outcome string, wait_min long, satisfaction long, nurse_ratio long"
BASE_TIME = dt.datetime(2024, 1, 1)
LWBS = "Left Without Being Seen"


def make_visits(spark: SparkSession, n: int, change=None, hospital=1) -> DataFrame:
    """Made-up visit rows: row i is visit i at 2024-01-01 plus i hours; unless ``change(i)``
    says otherwise a visit is healthy (wait 60, satisfaction 4, nurse ratio 4, discharged)."""
    rows = []
    for i in range(n):
        v = {"wait_min": 60, "satisfaction": 4, "nurse_ratio": 4, "outcome": "Discharged"}
        if change is not None:
            v.update(change(i))
        when = (BASE_TIME + dt.timedelta(hours=i)).strftime("%Y-%m-%d %H:%M:%S")
        rows.append((i, hospital, v.get("visit_date", when), v["outcome"], v["wait_min"], v["satisfaction"], v["nurse_ratio"]))
    return spark.createDataFrame(rows, VISIT_COLUMNS)
