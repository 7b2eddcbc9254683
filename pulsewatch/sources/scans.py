"""Schema-checked scans of the monitored tables, with quarantine of unusable records.

Columns bind by name, never by position. A required column that is missing, or whose
type cannot be widened to the declared one, fails the run before any data is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewatch.functions import parse_iso_datetime

VISIT_SCHEMA = (
    ("visit_id", "bigint"),
    ("hospital_id", "bigint"),
    ("patient_id", "bigint"),
    ("visit_date", "string"),
    ("urgency", "string"),
    ("outcome", "string"),
    ("wait_min", "bigint"),
    ("satisfaction", "bigint"),
    ("nurse_ratio", "bigint"),
    ("triage_min", "bigint"),
    ("chief_complaint", "string"),
    ("ingested_at", "timestamp"),
)

METRICS_SCHEMA = (
    ("sample_id", "bigint"),
    ("service", "string"),
    ("host", "string"),
    ("observed_at", "timestamp"),
    ("requests", "bigint"),
    ("errors", "bigint"),
    ("total_latency_ms", "bigint"),
    ("received_at", "timestamp"),
)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TIMES = (T.TimestampType, T.TimestampNTZType)


class SchemaMismatch(ValueError):
    """A required column is missing or has a type that cannot be read as declared."""


def _compatible(actual: T.DataType, declared: str) -> bool:
    if declared == "bigint":
        return isinstance(actual, _INTEGRAL)
    if declared == "string":
        return isinstance(actual, T.StringType)
    if declared == "timestamp":
        return isinstance(actual, _TIMES)
    return actual.simpleString() == declared


def _target(declared: str) -> str:
    return "timestamp_ntz" if declared == "timestamp" else declared


def checked_select(df: DataFrame, schema: tuple[tuple[str, str], ...]) -> DataFrame:
    """Select the declared columns by name, widened to their declared types."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, declared in schema:
        if name not in fields:
            problems.append(f"{name}: missing")
        elif not _compatible(fields[name], declared):
            problems.append(f"{name}: {fields[name].simpleString()} cannot be read as {declared}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[F.col(n).cast(_target(t)).alias(n) for n, t in schema])


def scan_visits(spark: SparkSession, path: str, quarantine_dir: str | None = None) -> DataFrame:
    """Distinct visits with ``visit_datetime``; unreadable visit dates are also written,
    with their raw text, to ``quarantine_dir``."""
    visits = checked_select(spark.read.parquet(path), VISIT_SCHEMA).dropDuplicates(["visit_id"])
    visits = visits.withColumn("visit_datetime", parse_iso_datetime(F.col("visit_date")))
    if quarantine_dir is not None:
        visits.filter(F.col("visit_datetime").isNull()).write.mode("errorifexists").parquet(quarantine_dir)
    return visits


def invalid_sample() -> F.Column:
    """A sample is invalid with a NULL counter, more errors than requests or negative latency."""
    return (
        F.col("requests").isNull()
        | F.col("errors").isNull()
        | F.col("total_latency_ms").isNull()
        | (F.col("errors") > F.col("requests"))
        | (F.col("total_latency_ms") < 0)
    )


def scan_metrics(spark: SparkSession, path: str, quarantine_dir: str | None = None) -> DataFrame:
    """Distinct samples; invalid ones stay and are also written to ``quarantine_dir``."""
    samples = checked_select(spark.read.parquet(path), METRICS_SCHEMA).dropDuplicates(["sample_id"])
    if quarantine_dir is not None:
        samples.filter(invalid_sample()).write.mode("errorifexists").parquet(quarantine_dir)
    return samples


def scan_csv(spark: SparkSession, path: str, schema: tuple[tuple[str, str], ...]) -> DataFrame:
    """Headed CSV observations bound by header name and cast to the declared types.

    Every field is read as text first, so a reordered or extra column cannot shift values
    into the wrong column; a declared column missing from the header fails the run. A value
    that is not a number where a number is declared fails too (ANSI casts).
    """
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    missing = [n for n, _ in schema if n not in raw.columns]
    if missing:
        raise SchemaMismatch("; ".join(f"{n}: missing" for n in missing))
    return raw.select(*[F.col(n).cast(_target(t)).alias(n) for n, t in schema])


# The three counters of a plain metrics export: one interval per row.
METRIC_COUNTERS = (("requests", "bigint"), ("errors", "bigint"), ("total_latency_ms", "bigint"))
