"""Keyed merges into curated snapshot tables.

A merge combines the current snapshot with a delivery, keeps one row per key and commits
the result as the next snapshot. Rerunning a delivery changes nothing (no commit), and a
run that stops before its commit leaves the previous snapshot in force, so restarting
neither loses nor doubles rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch.sources.tables import PartitionedTable, SnapshotTable

Table = SnapshotTable | PartitionedTable


def _current(table: Table, rows: DataFrame) -> DataFrame | None:
    """The table's rows that ``rows`` can affect: all of them, or the touched partitions."""
    if isinstance(table, PartitionedTable):
        return table.read(table.partition_keys(rows))
    return table.read()


_SRC = "_from_table"


def merge_latest(
    table: Table, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str], partitions: list[str] | None = None
) -> int | None:
    """Keep, per key, the row greatest in ``order_by``; on a tie the row already in the
    table stays. Returns the new version, or None when the delivery changed nothing.

    With a :class:`PartitionedTable` only the partitions the delivery touches are read and
    rewritten. Where versions of a key can lie in different partitions, ``partitions`` must name
    all that hold one."""
    current = _current(table, batch) if partitions is None else table.read(partitions)
    cols = batch.columns
    incoming = batch.select(*cols, F.lit(0).alias(_SRC))
    rows = incoming if current is None else current.select(*cols, F.lit(1).alias(_SRC)).unionByName(incoming)
    rank = F.struct(*[F.col(c) for c in order_by], F.col(_SRC))
    winners = rows.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols], F.col(_SRC)), rank).alias("_w"))
    # Read twice (the change probe, then the commit); kept once, recomputed if lost.
    winners = winners.select("_w.*").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if current is not None and winners.filter(F.col(_SRC) == 0).limit(1).count() == 0:
            return None
        rows = winners.select(*cols)
        return table.commit(rows) if partitions is None else table.commit(rows, partitions=partitions)
    finally:
        winners.unpersist()


def upsert(table: Table, rows: DataFrame, keys: Sequence[str]) -> int:
    """Replace the table's rows whose keys appear in ``rows`` and add the new keys.

    ``rows`` is read twice (its partitions, then its values), so it is pinned once first."""
    rows = rows.checkpoint(eager=True)
    current = _current(table, rows)
    merged = rows if current is None else current.join(rows.select(*keys), list(keys), "left_anti").unionByName(rows)
    return table.commit(merged.select(*rows.columns))
