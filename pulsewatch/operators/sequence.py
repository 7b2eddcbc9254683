"""Row-ordered operations over one global order, without sending all rows to one task.

A ``Window.orderBy(...)`` with no partition key plans as a single partition, and a window
partitioned by a skewed key (one hospital, one host) puts that key in one task. Here rows
are instead:

1. range-partitioned on the order keys, which splits any key, however hot, because the
   keys end in a unique tie-breaker; copies are dropped in the same partitions;
2. written once, sorted, as Parquet below the shared folder, then numbered: the row
   counts of the written files (one small row per file) give each file's offset, and the
   position is that offset plus the row's index within its file;
3. cut into blocks of ``block_rows`` consecutive positions. A frame that looks back
   ``lookback`` rows is served by copying each block's last ``lookback`` rows into the
   next block; windows then run per block, and only each row's home copy is kept.

Prefix counts and the next row across block edges use one small table per block (one row
per block, a proven bound), joined back by broadcast when that bound is small.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.session import new_run_dir, shuffle_partitions

POS = "_pos"
BLK = "_blk"

MIN_BLOCK_ROWS = 1_024
MAX_BLOCK_ROWS = 4_000_000
# Small tables of at most this many rows are broadcast; larger ones use a shuffle join.
BROADCAST_ROW_LIMIT = 500_000

_FILE = "_ordered_file"
_LOCAL = "_local"


@dataclass(frozen=True)
class Sequenced:
    """Rows numbered 0..rows-1 in ``POS`` and assigned to blocks in ``BLK``.

    ``df`` is hash-partitioned by ``BLK``; with ``lookback`` > 0 it also holds the copied
    tail rows of the previous block (see :func:`home_rows`).
    """

    df: DataFrame
    rows: int
    block_rows: int
    lookback: int = 0

    @property
    def num_blocks(self) -> int:
        return max(1, math.ceil(self.rows / self.block_rows))

    def with_df(self, df: DataFrame) -> Sequenced:
        return replace(self, df=df)


def attach(df: DataFrame, small: DataFrame, on: str | list[str], bound_rows: int, how: str = "inner") -> DataFrame:
    """Join a table of at most ``bound_rows`` rows, broadcasting it when the bound is small."""
    if bound_rows <= BROADCAST_ROW_LIMIT:
        small = F.broadcast(small)
    return df.join(small, on, how)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    dedupe: bool = True,
    partitions: int | None = None,
    work_dir: str | None = None,
) -> tuple[DataFrame, int]:
    """Give every row its 0-based position ``POS`` in the order of ``keys``.

    All keys sort ascending with NULLs first; the last key must make rows unique. With
    ``dedupe`` rows equal in all keys count once (exact copies share all keys). The ranged,
    sorted rows are written once as Parquet below the shared folder (cutting the lineage);
    a row's position is its file's offset plus its ``_metadata.row_index``, which does not
    depend on how a later read splits the files. Returns the numbered rows and the count.
    """
    spark = df.sparkSession
    n_parts = partitions or shuffle_partitions(spark)
    order = [F.col(k).asc_nulls_first() for k in keys]
    ranged = df.repartitionByRange(n_parts, *order)
    if dedupe:
        # Grouping on all range keys is satisfied by the range partitioning: no extra shuffle.
        ranged = ranged.dropDuplicates(list(keys))
    path = work_dir or new_run_dir(spark, "ordered")
    ranged.sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)

    written = spark.read.parquet(path)
    file = F.col("_metadata.file_name")
    # One row per written file (at most a few per range partition): a proven small bound.
    counts = written.groupBy(file.alias(_FILE)).count().collect()
    offsets, total = [], 0
    for name, n in sorted(counts, key=lambda row: [int(x) for x in re.search(r"part-(\d+).*-c(\d+)\.", row[0]).groups()]):
        offsets.append((name, total))
        total += n
    offset_table = spark.createDataFrame(offsets, f"{_FILE} string, _offset long")
    tagged = written.select("*", file.alias(_FILE), F.col("_metadata.row_index").alias(_LOCAL))
    numbered = (
        attach(tagged, offset_table, _FILE, len(offsets))
        .withColumn(POS, (F.col("_offset") + F.col(_LOCAL)).cast("long"))
        .drop(_FILE, _LOCAL, "_offset")
    )
    return numbered, total


def choose_block_rows(spark, rows: int, lookback: int, block_rows: int | None = None) -> int:
    """Block size: about two blocks per shuffle partition, within fixed bounds."""
    if block_rows is not None:
        if block_rows < max(1, lookback):
            raise ValueError("block_rows must be at least the lookback")
        return block_rows
    target = math.ceil(rows / (2 * shuffle_partitions(spark))) if rows else 0
    size = max(target, MIN_BLOCK_ROWS, 4 * lookback)
    return max(min(size, MAX_BLOCK_ROWS), lookback, 1)


def sequence_rows(
    df: DataFrame,
    keys: Sequence[str],
    lookback: int = 0,
    dedupe: bool = True,
    block_rows: int | None = None,
) -> Sequenced:
    """Number rows in key order and cut them into blocks ready for row frames."""
    numbered, rows = number_rows(df, keys, dedupe=dedupe)
    size = choose_block_rows(df.sparkSession, rows, lookback, block_rows)
    home = F.floor(F.col(POS) / F.lit(size)).cast("long")
    if lookback > 0:
        tail = (F.col(POS) % F.lit(size)) >= F.lit(size - lookback)
        blocks = F.when(tail, F.array(home, home + 1)).otherwise(F.array(home))
        out = numbered.withColumn(BLK, F.explode(blocks))
    else:
        out = numbered.withColumn(BLK, home)
    return Sequenced(out.repartition(BLK), rows, size, lookback)


def home_rows(seq: Sequenced) -> Sequenced:
    """Drop the tail copies, keeping each row once in its own block."""
    if seq.lookback == 0:
        return seq
    home = F.col(BLK) == F.floor(F.col(POS) / F.lit(seq.block_rows))
    return replace(seq, df=seq.df.filter(home), lookback=0)


@dataclass(frozen=True)
class RollingSpec:
    """``stat`` ('mean' or 'std', sample) of ``source`` over the frame, named ``name``."""

    name: str
    source: str
    stat: str = "mean"


_STATS = {"mean": F.avg, "std": F.stddev_samp}


_INTEGRAL = ("tinyint", "smallint", "int", "bigint", "boolean")


def rolling(
    seq: Sequenced,
    specs: Sequence[RollingSpec],
    by: Sequence[str] = (),
    size: int = 50,
    min_samples: int = 10,
) -> Sequenced:
    """Statistics over each row and the ``size - 1`` rows before it in the same ``by`` group.

    A NULL value occupies its slot but is not a sample; a statistic is NULL while the frame
    holds fewer than ``min_samples`` non-NULL values. Returns home rows only.

    Means of integer columns use running sums: the frame's sum and count are the running
    totals minus those ``size`` rows earlier, which is exact for integers and costs O(1) per
    row. Other statistics use a sliding frame, which re-aggregates the whole frame per row.
    """
    if seq.lookback < size - 1:
        raise ValueError(f"sequence was built with lookback {seq.lookback}; need {size - 1}")
    types = dict(seq.df.dtypes)
    order = Window.partitionBy(BLK, *by).orderBy(POS)
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    sliding = order.rowsBetween(-(size - 1), 0)
    totals, cols = {}, {}
    for i, spec in enumerate(specs):
        if spec.stat not in _STATS:
            raise ValueError(f"unknown rolling statistic {spec.stat!r}")
        src = F.col(spec.source)
        if spec.stat == "mean" and types.get(spec.source) in _INTEGRAL:
            value = src.cast("long")
            totals[f"_rs{i}"] = F.sum(F.coalesce(value, F.lit(0).cast("long"))).over(running)
            totals[f"_rc{i}"] = F.count(value).over(running)
            total = F.col(f"_rs{i}") - F.coalesce(F.lag(f"_rs{i}", size).over(order), F.lit(0).cast("long"))
            n = F.col(f"_rc{i}") - F.coalesce(F.lag(f"_rc{i}", size).over(order), F.lit(0).cast("long"))
            cols[spec.name] = F.when(n >= F.lit(min_samples), total.cast("double") / n.cast("double"))
        else:
            enough = F.count(src).over(sliding) >= F.lit(min_samples)
            cols[spec.name] = F.when(enough, _STATS[spec.stat](src).over(sliding))
    df = seq.df.withColumns(totals).withColumns(cols).drop(*totals)
    return home_rows(seq.with_df(df))


def prefix_counts(seq: Sequenced, flags: Mapping[str, Column], total_prefix: str = "_total_") -> Sequenced:
    """For each named flag, the number of earlier rows (in ``POS`` order) where it holds.

    Also adds ``<total_prefix><name>``, the flag's count over all rows. NULL flags count 0.
    """
    names = list(flags)
    base = seq.df.withColumns({f"_f_{n}": F.coalesce(c.cast("long"), F.lit(0)) for n, c in flags.items()})
    before = Window.partitionBy(BLK).orderBy(POS).rowsBetween(Window.unboundedPreceding, -1)
    local = {f"_l_{n}": F.coalesce(F.sum(f"_f_{n}").over(before), F.lit(0)) for n in names}
    per_block = base.groupBy(BLK).agg(*[F.sum(f"_f_{n}").alias(f"_b_{n}") for n in names])
    earlier = Window.orderBy(BLK).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = per_block.select(
        BLK,
        *[F.coalesce(F.sum(f"_b_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}") for n in names],
        *[F.sum(f"_b_{n}").over(everything).alias(f"{total_prefix}{n}") for n in names],
    )
    out = attach(base.withColumns(local), offsets, BLK, seq.num_blocks)
    out = out.withColumns({n: (F.col(f"_o_{n}") + F.col(f"_l_{n}")).cast("long") for n in names})
    out = out.withColumns({f"{total_prefix}{n}": F.col(f"{total_prefix}{n}").cast("long") for n in names})
    drop = [f"_{p}_{n}" for n in names for p in ("f", "l", "o")]
    return seq.with_df(out.drop(*drop))


def next_values(seq: Sequenced, cols: Sequence[str], out: str = "_next") -> Sequenced:
    """Struct ``out`` holding ``cols`` of the next row in ``POS`` order; NULL for the last row."""
    packed = F.struct(*[F.col(c) for c in cols])
    within = Window.partitionBy(BLK).orderBy(POS)
    firsts = seq.df.groupBy(BLK).agg(F.min_by(packed, F.col(POS)).alias("_first"))
    following = firsts.select(BLK, F.lead("_first").over(Window.orderBy(BLK)).alias("_after"))
    df = seq.df.withColumn(out, F.lead(packed).over(within))
    df = attach(df, following, BLK, seq.num_blocks, how="left")
    df = df.withColumn(out, F.coalesce(F.col(out), F.col("_after"))).drop("_after")
    return seq.with_df(df)


def carry(seq: Sequenced, values: Mapping[str, Column], backward: bool = False) -> Sequenced:
    """For each named value, the last one that is not NULL among the rows before each row.

    With ``backward`` it is the first one among the rows after it. Within a block this is a running
    window; what blocks hand on comes from a table with one row per block. Values cross groups: put the
    group into the value (as a struct) and compare, where they must not.
    """
    sort = (lambda c: F.col(c).desc()) if backward else (lambda c: F.col(c).asc())
    before = Window.partitionBy(BLK).orderBy(sort(POS)).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy(sort(BLK)).rowsBetween(Window.unboundedPreceding, -1)
    base = seq.df.withColumns({f"_v_{n}": c for n, c in values.items()})
    pick = F.min_by if backward else F.max_by
    ends = base.groupBy(BLK).agg(*[pick(f"_v_{n}", F.when(F.col(f"_v_{n}").isNotNull(), F.col(POS))).alias(f"_e_{n}") for n in values])
    handed = ends.select(BLK, *[F.last(f"_e_{n}", ignorenulls=True).over(earlier).alias(f"_h_{n}") for n in values])
    local = base.withColumns({f"_l_{n}": F.last(f"_v_{n}", ignorenulls=True).over(before) for n in values})
    out = attach(local, handed, BLK, seq.num_blocks, how="left")
    out = out.withColumns({n: F.coalesce(f"_l_{n}", f"_h_{n}") for n in values})
    return seq.with_df(out.drop(*[f"_{p}_{n}" for n in values for p in "vlh"]))


def running_sum(seq: Sequenced, value: str, out: str) -> Sequenced:
    """The sum of the whole-number column ``value`` over each row and all rows before it; NULL counts 0."""
    so_far = Window.partitionBy(BLK).orderBy(POS).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy(BLK).rowsBetween(Window.unboundedPreceding, -1)
    sums = seq.df.groupBy(BLK).agg(F.sum(value).alias("_s"))
    handed = sums.select(BLK, F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_h"))
    df = attach(seq.df.withColumn(out, F.coalesce(F.sum(value).over(so_far), F.lit(0))), handed, BLK, seq.num_blocks)
    return seq.with_df(df.withColumn(out, F.col(out) + F.col("_h")).drop("_h"))


def runs(seq: Sequenced, last: Column, cols: Sequence[str], following: str = "_next", out: str = "_first") -> Sequenced:
    """Struct ``out`` holding ``cols`` of the first row of each row's run.

    ``last`` marks rows after which a new run begins; ``following`` is the struct of the next row that
    :func:`next_values` adds, with ``cols`` in it.
    """
    own = F.struct(*[F.col(c) for c in cols])
    begins = F.when(last, F.struct(*[F.col(f"{following}.{c}") for c in cols])).when(F.col(POS) == 0, own)
    seq = carry(seq, {out: begins})
    return seq.with_df(seq.df.withColumn(out, F.coalesce(F.col(out), own)))


def pin(seq: Sequenced) -> Sequenced:
    """Write the rows to the checkpoint folder once, so several outputs read one result."""
    return seq.with_df(seq.df.checkpoint(eager=True))
