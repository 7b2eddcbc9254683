"""Headed CSV outputs that replace earlier output and read back with their types.

Each write is a new snapshot of a :class:`SnapshotTable`, so "replacing" an output never
deletes anything and a reader never sees a half-written folder. Doubles are written in
their shortest round-trip form, NaN and infinities by name, and timestamps with
microseconds, so reading back by column name gives bit-identical values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsewatch.operators.sequence import POS, number_rows
from pulsewatch.sources.tables import SnapshotTable

CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}


def csv_table(spark: SparkSession, path: str) -> SnapshotTable:
    return SnapshotTable(spark, path, fmt="csv", options=CSV_OPTIONS)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write ``df`` with a header as the next snapshot at ``path``; returns its version.

    ``single_file`` writes one part (for one-row assessments); other outputs keep their
    partitions, so a large series is written in parallel.
    """
    out = df.coalesce(1) if single_file else df
    return csv_table(df.sparkSession, path).commit(out)


def write_ordered_csv(df: DataFrame, path: str, order_by: list[str]) -> int:
    """Write rows sorted by ``order_by``: part files in name order hold consecutive ranges."""
    return csv_table(df.sparkSession, path).commit(df.orderBy(*order_by))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The newest snapshot at ``path``, columns bound by header name and cast to ``schema``."""
    raw = csv_table(spark, path).read()
    if raw is None:
        return None
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"columns missing from {path}: {missing}")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv_in_order(spark: SparkSession, path: str, schema: StructType, pos_col: str = "row_pos") -> DataFrame | None:
    """Read back with ``pos_col`` = 0-based position taking files in name order and rows in
    file order (file, then split offset, then order of reading within the split)."""
    cur = csv_table(spark, path).current()
    if cur is None:
        return None
    raw = spark.read.options(**CSV_OPTIONS).csv(cur[1])
    tagged = raw.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    numbered, _ = number_rows(tagged, ["_file", "_split", "_seq"], dedupe=False)
    return numbered.select(F.col(POS).alias(pos_col), *[f.name for f in schema.fields])
