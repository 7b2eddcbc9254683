"""Mix sources to target weights by temperature.

Each source's share of all words is raised to an exponent between 0 (all sources equal) and
1 (as they are). The exponent is found by bisection, and the weights are met by repeating
whole blocks of documents, in another random order on every pass over a source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.llm.storage import written

#: Blocks per source. A source's share is met to within half a block.
BLOCKS = 64
#: How far the mixture's entropy moves from the sources' own towards that of equal sources.
EVENNESS = 0.5
#: No source is repeated more often than this.
MAX_REPEATS = 1.5
POINTS = 16
WORD = r"[^\x20\x09-\x0D]+"


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int")


def block_sizes(docs: DataFrame, text: str, source: str, key: str) -> DataFrame:
    """Words per source and block; a NULL text has none."""
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0))
    return docs.groupBy(F.col(source).alias("source"), _block(F.col(key)).alias("block")).agg(F.sum(words).cast("double").alias("words"))


def _spread(sources: DataFrame, exponents: list[float], budget: float | None) -> dict[float, tuple[float, float]]:
    """For each exponent the entropy of the weights and the most repeats of any source."""
    a, p = F.col("a"), F.col("share")
    grid = sources.select("words", "share", F.explode(F.lit(exponents)).alias("a"))
    sums = grid.groupBy("a").agg(
        F.sum(F.pow(p, a)).alias("z"),
        F.sum(F.pow(p, a) * a * F.log(p)).alias("e"),
        F.max(F.pow(p, a) / F.col("words")).alias("most"),
        F.min(F.pow(p, a) / F.col("words")).alias("least"),
    )
    return {
        r["a"]: (math.log(r["z"]) - r["e"] / r["z"], r["most"] / r["least"] if budget is None else budget * r["most"] / r["z"])
        for r in sums.collect()
    }


def bisect_exponent(sources: DataFrame, evenness: float, max_repeats: float, budget: float | None = None) -> float:
    """The largest exponent that reaches the target entropy, or the smallest one above it that
    keeps within the repetition limit.

    ``sources`` has ``words`` and ``share`` per source; each round tests a grid of exponents in
    one small aggregation, so the sources never leave Spark.
    """
    ends = _spread(sources, [0.0, 1.0], budget)
    if not ends:
        return 1.0
    target = ends[1.0][0] + evenness * (ends[0.0][0] - ends[1.0][0])

    def highest(holds) -> float:
        low, high = 0.0, 1.0
        while high - low > 1e-5:
            points = [low + (high - low) * i / POINTS for i in range(1, POINTS)]
            seen = _spread(sources, points, budget)
            good = [x for x in points if holds(*seen[x])]
            low, high = max(good, default=low), min((x for x in points if x not in good), default=high)
        return low

    even = 1.0 if ends[1.0][0] >= target else highest(lambda entropy, _: entropy >= target)
    if ends[0.0][1] <= max_repeats:
        return even
    within = highest(lambda _, repeats: repeats > max_repeats) + 1e-5
    return min(1.0, max(even, within))


def plan(sizes: DataFrame, evenness: float = EVENNESS, max_repeats: float = MAX_REPEATS, budget: float | None = None) -> DataFrame:
    """The passes of every (source, block): ``start`` and ``width`` in reading order from 0 to 1.

    ``budget`` is the number of words wanted; by default the fewest at which no source loses a
    document. Sources without a word are passed once.
    """
    totals = sizes.groupBy("source").agg(F.sum("words").alias("words"))
    filled = totals.filter("words > 0")
    all_words = filled.agg(F.sum("words")).first()[0] or 1.0
    sources = filled.withColumn("share", F.col("words") / all_words)
    exponent = bisect_exponent(sources, evenness, max_repeats, budget)
    raw = F.pow(F.col("share"), F.lit(exponent)) / F.col("words")
    ends = sources.agg(F.min(raw), F.sum(raw * F.col("words"))).first()
    scale = (1 / ends[0] if budget is None else budget / ends[1]) if ends[0] else 1.0
    repeats = sources.select("source", F.col("words").alias("total"), F.round(raw * scale, 9).alias("repeats"))
    s, r = sizes.alias("s"), repeats.alias("r")
    both = s.join(r, F.col("s.source").eqNullSafe(F.col("r.source")), "left").select(
        "s.*", F.coalesce("r.total", F.lit(0.0)).alias("total"), F.coalesce("r.repeats", F.lit(1.0)).alias("repeats")
    )
    passes = both.withColumn("pass", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("repeats") - 1, F.lit(0)).cast("int"))))
    shuffled = Window.partitionBy("source", "pass").orderBy(F.xxhash64("source", "pass", "block"), "block")
    share = F.when(F.col("total") > 0, F.col("words") / F.col("total")).otherwise(F.lit(1 / BLOCKS))
    placed = passes.withColumn("width", share).withColumn(
        "before", F.sum("width").over(shuffled.rowsBetween(Window.unboundedPreceding, 0)) - F.col("width")
    )
    used = placed.filter(F.col("pass") + F.col("before") + F.col("width") / 2 <= F.col("repeats") + 1e-9)
    used = used.withColumn("covered", F.sum("width").over(Window.partitionBy("source")))
    at = lambda x: x / F.col("covered")
    return used.groupBy("source", "block").agg(
        F.sort_array(
            F.collect_list(F.struct("pass", at(F.col("pass") + F.col("before")).alias("start"), at(F.col("width")).alias("width")))
        ).alias("passes")
    )


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", **targets) -> DataFrame:
    """Every document as often as its source's weight asks for, in ``doc`` (its original columns),
    with ``pass`` (0, 1, ...) and ``position``: rows read in its order hold the target weights
    throughout. ``targets`` are those of :func:`plan`. NULL sources form one source.
    """
    passes = written(plan(written(block_sizes(docs, text, source, key), "mixing-sizes"), **targets), "mixing-plan").alias("p")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col(source).alias("source"),
        _block(F.col(key)).alias("block"),
        (F.pmod(F.xxhash64(F.col(key), F.lit(1)), F.lit(1 << 30)) / (1 << 30)).alias("within"),
    ).alias("d")
    joined = rows.join(passes, F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.block") == F.col("p.block")))
    each = joined.select("doc", "within", F.explode("p.passes").alias("x"))
    return each.select("doc", F.col("x.pass").alias("pass"), (F.col("x.start") + F.col("within") * F.col("x.width")).alias("position"))


def mixed(docs: DataFrame) -> DataFrame:
    """The mixture's documents with their columns unchanged."""
    return mix(docs).select("doc.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixture of ``documents``: one row per pass of a document, with its reading position."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix(docs).select("doc.doc_id", "doc.source", "pass", "position")
