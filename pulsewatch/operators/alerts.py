"""Dashboard operators over an ordered series: latest row, alert spans, periods, samples.

All of them take a :class:`~pulsewatch.operators.sequence.Sequenced` series whose ``POS``
follows the series order, so the next row and runs of adjacent rows are found per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.operators.sequence import BLK, POS, Sequenced, attach, next_values, prefix_counts

_NEXT = "_next"


def latest_row(df: DataFrame, order_cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """The last row in the order of ``order_cols`` (per ``by`` group); empty input, no row.

    Without groups this plans as a top-1 per partition and one merge; with groups it is a
    ``max_by`` aggregate, which combines partially before the shuffle.
    """
    if not by:
        return df.orderBy(*[F.col(c).desc_nulls_last() for c in order_cols]).limit(1)
    rest = [c for c in df.columns if c not in by]
    key = F.struct(*[F.col(c) for c in order_cols])
    return df.groupBy(*by).agg(F.max_by(F.struct(*rest), key).alias("_last")).select(*by, "_last.*")


def _with_next(seq: Sequenced, time_col: str, by: Sequence[str]) -> tuple[Sequenced, Column]:
    seq = next_values(seq, [time_col, *by], out=_NEXT)
    has_next = F.col(_NEXT).isNotNull()
    for g in by:
        has_next = has_next & F.col(f"{_NEXT}.{g}").eqNullSafe(F.col(g))
    return seq, has_next


def alert_spans(
    seq: Sequenced,
    tiers: Mapping[str, Column],
    time_col: str,
    id_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """One span per row and met tier, from the row's time to the next row's time.

    The last row (of its ``by`` group) opens no span; equal times give zero-length spans.
    Tiers are independent, so a row can open several spans.
    """
    seq, has_next = _with_next(seq, time_col, by)
    met = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in tiers.items()]), lambda x: x.isNotNull())
    return (
        seq.df.filter(has_next)
        .select(*by, id_col, time_col, F.col(f"{_NEXT}.{time_col}").alias("span_end"), F.explode(met).alias("tier"))
        .select(*by, id_col, "tier", F.col(time_col).alias("span_start"), "span_end")
    )


def alert_periods(
    seq: Sequenced,
    tiers: Mapping[str, Column],
    time_col: str,
    id_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Runs of adjacent span rows merged into one period per tier (gaps and islands).

    A row is a span row of a tier when it meets the tier and has a next row in its group.
    Within a tier, a row's series position minus the number of earlier span rows of that
    tier is constant along a run of adjacent span rows, so it keys the period.

    Everything comes from one pass over the blocks plus small tables with a row per block
    (its first row, the group and tier conditions of its last row, its row and tier counts)
    and per block and group (the tier conditions of each group's last row). A group's last
    row opens no span, except a block's last row when the next block starts in its group.
    """
    names = list(tiers)
    group = F.struct(*[F.col(g) for g in by]) if by else F.lit(0)
    conds = {f"_c{i}": F.coalesce(tiers[n], F.lit(False)) for i, n in enumerate(names)}
    base = seq.df.withColumns(conds).withColumn("_g", group)

    per_block = base.groupBy(BLK).agg(
        F.min_by(F.struct(F.col(time_col).alias("t"), F.col("_g").alias("g")), F.col(POS)).alias("_first"),
        F.max_by(F.struct(F.col("_g").alias("g"), *[F.col(c).alias(c) for c in conds]), F.col(POS)).alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c)).alias(f"_k{c}") for c in conds],
    )
    # The last row of every group in a block opens no span, except the block's last row
    # when the next block continues its group; one row per block and group.
    group_ends = (
        base.groupBy(BLK, "_g")
        .agg(F.max_by(F.struct(*[F.col(c).alias(c) for c in conds]), F.col(POS)).alias("_gl"))
        .groupBy(BLK)
        .agg(*[F.sum(F.col(f"_gl.{c}").cast("long")).alias(f"_e{c}") for c in conds])
    )
    per_block = attach(per_block, group_ends, BLK, seq.num_blocks)
    blocks = Window.orderBy(BLK)
    earlier = blocks.rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.withColumn("_after", F.lead("_first").over(blocks))
    last_opens = F.col("_after").isNotNull() & F.col("_after.g").eqNullSafe(F.col("_last.g"))
    per_block = per_block.withColumns(
        {
            f"_s{c}": F.col(f"_k{c}") - F.col(f"_e{c}") + F.when(F.col(f"_last.{c}") & last_opens, 1).otherwise(0)
            for c in conds
        }
    )
    small = per_block.select(
        BLK,
        "_after",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_o_sp"),
        *[F.coalesce(F.sum(f"_s{c}").over(earlier), F.lit(0)).alias(f"_o{c}") for c in conds],
    )

    within = Window.partitionBy(BLK).orderBy(POS)
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    nxt = F.lead(F.struct(F.col(time_col).alias("t"), F.col("_g").alias("g"))).over(within)
    rows = attach(base.withColumn("_nx", nxt), small, BLK, seq.num_blocks, how="left")
    rows = rows.withColumn("_nx", F.coalesce(F.col("_nx"), F.col("_after")))
    has_next = F.col("_nx").isNotNull() & F.col("_nx.g").eqNullSafe(F.col("_g"))
    rows = rows.withColumns({f"_f{c}": F.col(c) & has_next for c in conds})
    rows = rows.withColumns(
        {
            "_sp": F.col("_o_sp") + F.count(F.lit(1)).over(before),
            **{
                f"_t{c}": F.col(f"_o{c}") + F.coalesce(F.sum(F.col(f"_f{c}").cast("long")).over(before), F.lit(0))
                for c in conds
            },
        }
    )
    per_tier = F.array(
        *[
            F.when(
                F.col(f"_f{c}"),
                F.struct(F.lit(name).alias("tier"), (F.col("_sp") - F.col(f"_t{c}")).alias("_island")),
            )
            for c, name in zip(conds, names)
        ]
    )
    spans = rows.select(
        *by,
        id_col,
        POS,
        F.col(time_col).alias("_start"),
        F.col("_nx.t").alias("_end"),
        F.explode(F.filter(per_tier, lambda x: x.isNotNull())).alias("_t"),
    ).select(*by, id_col, POS, "_start", "_end", "_t.tier", "_t._island")
    return spans.groupBy(*by, "tier", "_island").agg(
        F.min_by(id_col, POS).alias("first_visit_id"),
        F.max_by(id_col, POS).alias("last_visit_id"),
        F.min_by("_start", POS).alias("period_start"),
        F.max_by("_end", POS).alias("period_end"),
        F.count(F.lit(1)).alias("spans"),
    ).drop("_island")


def stride_sample(seq: Sequenced, parts: int = 8) -> DataFrame:
    """Rows whose 0-based position p has p mod k = 0, k = max(1, n // parts); adds ``row_pos``."""
    counted = prefix_counts(seq, {"_sp": F.lit(True)}).df
    k = F.greatest(F.lit(1).cast("long"), F.floor(F.col("_total__sp") / F.lit(parts)).cast("long"))
    return counted.filter((F.col("_sp") % k) == 0).withColumn("row_pos", F.col("_sp"))
