"""Quality rules whose limits adapt to each language and source.

Every text is measured once. The measures of each (language, source) group are summed up in
mergeable quantile sketches: counts per logarithmic bucket, which merge by addition in any
order. A document is rejected when a measure lies far above what is usual in its group.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.llm.storage import let, written

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MEASURES = ("symbol_share", "dup_line_share", "repeat_share", "word_length")
#: A limit is the group's median plus this many distances from there to a higher quantile.
FENCE = 12.0
#: That quantile for each measure: texts up to it are usual. Repeats, absent from most texts, need a higher one.
UPPER = {"symbol_share": 0.75, "dup_line_share": 0.9, "repeat_share": 0.9, "word_length": 0.75}
#: A limit is at least so far above the median, for groups in which nearly all texts measure the same.
GUARD = {"symbol_share": 0.03, "dup_line_share": 0.35, "repeat_share": 0.15, "word_length": 0.5}
#: Relative error of the sketches' quantiles; it must be small beside the differences between quantiles of word lengths.
PRECISION = 0.002
#: The language's quantiles count as much as this many documents of the group itself.
PRIOR_DOCS = 100
MIN_WORDS = 50


def _repeated_words(words: Column) -> Column:
    """Words covered by 3-word windows that occur twice or more."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(
            ordered,
            lambda s: F.filter(s, lambda e, i: (e["h"] == F.get(s, i - 1)["h"]) | (e["h"] == F.get(s, i + 1)["h"])),
        )
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda e: F.array(e["i"], e["i"] + 1, e["i"] + 2)))))

    windows = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))
        ),
    )
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def text_measures(text: Column) -> Column:
    """Counts over one whole text as a struct; a NULL text has no words.

    ``n_repeat_words`` compares windows by 64-bit hash.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_words = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    by_lines = let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")
        ),
    )
    return F.struct(by_words.alias("words"), by_lines.alias("lines"), F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))


def measured(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """One row per document: ``lang``, ``source``, the counts, ``base_failed`` and the measures
    that have adaptive limits; ``doc`` holds the original columns untouched."""
    m = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col(lang).alias("lang"),
        F.col(source).alias("source"),
        text_measures(F.col(text)).alias("m"),
    )
    m = m.select("doc", "lang", "source", "m.words.*", "m.lines.*", "m.n_symbols")
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return m.select(
        "*",
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        share("word_chars", "n_words").alias("word_length"),
    )


def sketches(rows: DataFrame) -> DataFrame:
    """Documents per language, source, measure and bucket, of those that no basic rule rejects. Sketches merge
    by adding counts."""
    growth = (1 + PRECISION) / (1 - PRECISION)
    bucket = lambda v: F.when(v > 1e-6, F.ceil(F.log(v) / F.log(F.lit(growth)))).cast("int")
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), bucket(F.col(m)).alias("bucket")) for m in MEASURES]))
    return rows.filter(~F.col("base_failed")).select("lang", "source", each.alias("e")).groupBy("lang", "source", "e.measure", "e.bucket").agg(F.count("*").alias("n"))


def _by_measure(values: dict[str, float], measure: Column) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), measure)


def quantiles(sketch: DataFrame, by: list[str]) -> DataFrame:
    """Median and upper quantile of every measure for each group in ``by``."""
    growth = (1 + PRECISION) / (1 - PRECISION)
    merged = sketch.groupBy(*by, "measure", "bucket").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*by, "measure")
    placed = merged.select(
        *by,
        "measure",
        F.sum("n").over(group).alias("total"),
        F.sum("n").over(group.orderBy(F.col("bucket").asc_nulls_first())).alias("upto"),
        F.coalesce(2 * F.pow(F.lit(growth), F.col("bucket")) / (growth + 1), F.lit(0.0)).alias("value"),
    )
    at = lambda q: F.min(F.when(F.col("upto") >= q * F.col("total"), F.col("value")))
    upper = _by_measure(UPPER, F.col("measure"))
    return placed.groupBy(*by, "measure").agg(F.max("total").alias("total"), at(F.lit(0.5)).alias("middle"), at(upper).alias("upper"))


def limits(sketch: DataFrame) -> DataFrame:
    """One row per language and source with the highest usual value of every measure.

    The fewer documents a group has, the closer its quantiles are drawn to those of its language.
    """
    own = quantiles(sketch, ["lang", "source"]).alias("own")
    wide = quantiles(sketch, ["lang"]).alias("wide")
    both = own.join(wide, F.col("own.lang").eqNullSafe(F.col("wide.lang")) & (F.col("own.measure") == F.col("wide.measure")))
    weight = F.col("own.total") / (F.col("own.total") + PRIOR_DOCS)
    drawn = lambda c: weight * F.col(f"own.{c}") + (1 - weight) * F.col(f"wide.{c}")
    limit = drawn("middle") + F.greatest(FENCE * (drawn("upper") - drawn("middle")), _by_measure(GUARD, F.col("own.measure")))
    return (
        both.select("own.lang", "own.source", "own.measure", limit.alias("limit"))
        .groupBy("lang", "source")
        .agg(*[F.max(F.when(F.col("measure") == m, F.col("limit"))).alias(f"max_{m}") for m in MEASURES])
    )


def judged(rows: DataFrame, group_limits: DataFrame) -> DataFrame:
    """``rows`` with ``kept``: no basic rule is broken and no measure exceeds its group's limit."""
    g = group_limits.alias("g")
    joined = rows.alias("r").join(
        g, F.col("r.lang").eqNullSafe(F.col("g.lang")) & F.col("r.source").eqNullSafe(F.col("g.source")), "left"
    )
    usual = reduce(and_, [F.col(f"r.{m}") <= F.col(f"g.max_{m}") for m in MEASURES])
    return joined.select("r.*", *[f"g.max_{m}" for m in MEASURES], (~F.col("base_failed") & usual).alias("kept"))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Measure every document, derive its group's limits and decide whether it is kept.

    Returns ``doc`` (a struct of the original columns, so none can clash), the counts, the
    measures, their limits, ``base_failed`` and ``kept``. Texts that are NULL or have under 50
    words fail; NULL languages and sources form groups of their own. A group in which every text breaks
    a basic rule has no limits.
    """
    rows = written(measured(docs, text, lang, source), "quality-measures")
    return judged(rows, written(limits(sketches(rows)), "quality-limits"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return judge(docs).filter("kept").select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every row of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    slim = docs.select("doc_id", "text", "lang", "source")
    rows = written(measured(slim, "text", "lang", "source").withColumn("doc", F.struct("doc.doc_id")), "quality-measures")
    return judged(rows, written(limits(sketches(rows)), "quality-limits")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *MEASURES, *[f"max_{m}" for m in MEASURES],
    )
