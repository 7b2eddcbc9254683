"""Intermediate tables written to the folder all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewatch.session import new_run_dir


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps then read it instead of computing it again, a lost executor costs only its
    own tasks, and Spark knows the table's real size when it plans a join.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(taken: list[str], wish: str) -> str:
    """``wish``, with underscores in front until no column in ``taken`` has that name."""
    lowered = {name.lower() for name in taken}
    while wish.lower() in lowered:
        wish = "_" + wish
    return wish


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` chosen by the hash of ``key``; all of them if there are fewer.

    Only for fitting models: the same rows are chosen however the table is laid out.
    """
    buckets = -(-df.count() // rows)
    return df.filter(F.pmod(F.xxhash64(key), F.lit(buckets)) == 0) if buckets > 1 else df


def likely_in(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be in ``ids`` (id): all that are, and few others.

    The ids set bits in a map of 2 MB at most, which is why it can be broadcast whatever their
    number. Filtering by it first keeps most rows out of a join that has to shuffle.
    """
    bit = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 24))
    marks = ids.select(F.pmod(F.xxhash64("id"), F.lit(1 << 24)).alias("bit"))
    maps = marks.groupBy(F.bitmap_bucket_number("bit").alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_map"))
    place = F.bitmap_bit_position(bit).cast("int")
    byte = F.conv(F.hex(F.expr("substring(_map, _place div 8 + 1, 1)")), 16, 10).cast("int")
    joined = df.withColumns({"_bucket": F.bitmap_bucket_number(bit), "_place": place}).join(F.broadcast(written(maps, "id-bits")), "_bucket")
    return joined.withColumn("_byte", byte).filter(F.expr("shiftright(_byte, _place % 8) & 1 = 1")).select(df.columns)
