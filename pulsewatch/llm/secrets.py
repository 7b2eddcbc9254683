"""Find credentials in texts: fixed formats, and random-looking strings told from identifiers.

Two first-order Markov models over characters, one of random strings and one of ordinary
words and identifiers, are counted from labelled samples. A string is reported when its mean
log-likelihood ratio per character pair is high enough.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm.storage import bounded_sample, let

_KEY = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]+"
#: Formats in the order in which spans with the same start are listed.
FORMATS = {"assign": _KEY + _VALUE, "access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}"}
MIN_VALUE = 12
#: Strings that the models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SIDE = len(ALPHABET) + 1
#: A string is random when its mean log-likelihood ratio per pair of characters exceeds this.
MIN_RATIO = 0.8
#: Weight of a character's overall chance, in pairs counted.
BACKOFF = 5.0
#: Documents whose strings are counted as labelled samples.
SAMPLE_DOCS = 20_000
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def running(values: Column, combine) -> Column:
    """``values`` combined from the first up to each one, in steps that reach twice as far each time."""
    steps = F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    reach = F.transform(F.sequence(F.lit(0), steps), lambda k: F.pow(F.lit(2.0), k).cast("int"))
    step = lambda acc, far: F.transform(acc, lambda x, i: F.when(i >= far, combine(F.get(acc, i - far), x)).otherwise(x))
    return F.aggregate(reach, values, step)


def _matches(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """All matches of ``pattern`` as (start, rank, end, kind, value), counted in code points.

    The lengths of the matches and of the pieces between them add up to the positions.
    """

    def place(x: Column) -> Column:
        lengths = F.transform(x["found"], lambda value, i: F.length(F.get(x["gaps"], i)) + F.length(value))
        return let(
            running(lengths, lambda a, b: a + b),
            lambda ends: F.transform(
                x["found"],
                lambda value, i: F.struct(
                    (F.get(ends, i) - F.length(value)).alias("start"), F.lit(rank).alias("rank"), F.get(ends, i).alias("end"),
                    F.lit(kind).alias("kind"), value.alias("value"),
                ),
            ),
        )

    found = let(
        F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")), place
    )
    return F.when(text.rlike(pattern), found).otherwise(F.from_json(F.lit("[]"), SPANS))


def format_spans(text: Column) -> Column:
    """Spans of the fixed formats, in order of start and then format."""
    value = lambda span: F.regexp_extract(span["value"], f"^{_KEY}({_VALUE})$", 1)
    kinds = [_matches(text, pattern, kind, rank) for rank, (kind, pattern) in enumerate(FORMATS.items())]
    kinds[0] = F.filter(kinds[0], lambda span: F.length(value(span)) >= MIN_VALUE)
    return F.sort_array(F.concat(*kinds))


def pair_counts(samples: DataFrame) -> DataFrame:
    """Character pairs of labelled ``samples`` (value, random): at most 2 * 68 * 68 rows."""
    pairs = samples.select("random", F.explode(_pairs(F.col("value"))).alias("pair"))
    return pairs.groupBy("random", "pair").agg(F.count("*").alias("n"))


def _pairs(value: Column) -> Column:
    """Each pair of neighbouring characters as one number; other characters count as one."""
    codes = F.transform(F.split(value, ""), lambda c: F.position(c, F.lit(ALPHABET)))
    return let(codes, lambda x: F.transform(F.slice(x, 2, F.greatest(F.size(x) - 1, F.lit(0))), lambda c, i: F.get(x, i) * SIDE + c))


def log_ratios(samples: DataFrame) -> list[float]:
    """For every character pair, how much likelier it is in random strings than in identifiers.

    The random model is half what the samples show and half an even spread, so that strings in
    an alphabet the samples lack still count as random.
    """
    counts = {True: [0] * SIDE * SIDE, False: [0] * SIDE * SIDE}
    for row in pair_counts(samples).collect():
        counts[row["random"]][row["pair"]] = row["n"]

    def chance(kind: bool, first: int, second: int) -> float:
        """Chance of ``second`` after ``first``; after rare characters mostly its overall chance."""
        row = rows[kind][first]
        return (counts[kind][first * SIDE + second] + BACKOFF * overall[kind][second]) / (row + BACKOFF)

    rows = {kind: [sum(n[i * SIDE : (i + 1) * SIDE]) for i in range(SIDE)] for kind, n in counts.items()}
    overall = {kind: [(sum(n[i::SIDE]) + 0.5) / (sum(n) + 0.5 * SIDE) for i in range(SIDE)] for kind, n in counts.items()}
    return [
        math.log((chance(True, a, b) + 1 / SIDE) / 2) - math.log(chance(False, a, b)) for a in range(SIDE) for b in range(SIDE)
    ]


def labelled_strings(docs: DataFrame, text: str = "text") -> DataFrame:
    """Samples from the texts themselves: values in fixed formats are random strings; words and
    identifiers of 8 or more characters without a digit are ordinary."""
    t = F.coalesce(F.col(text), F.lit(""))
    secret = F.transform(format_spans(t), lambda s: F.regexp_extract(s["value"], f"({_VALUE})$", 1))
    without = t
    for pattern in FORMATS.values():
        without = F.regexp_replace(without, pattern, " ")
    plain = F.regexp_extract_all(without, F.lit(r"(?<![A-Za-z0-9+/=_-])[A-Za-z_-]{8,}(?![A-Za-z0-9+/=_-])"), F.lit(0))
    return docs.select(F.explode(secret).alias("value"), F.lit(True).alias("random")).unionAll(
        docs.select(F.explode(plain).alias("value"), F.lit(False).alias("random"))
    )


def random_spans(text: Column, ratios: list[float]) -> Column:
    """Candidate strings that the models find random."""
    table = F.lit(ratios)
    mean = lambda v: let(_pairs(v), lambda p: F.aggregate(p, F.lit(0.0), lambda a, x: a + F.get(table, x)) / F.size(p))
    return F.filter(_matches(text, CANDIDATE, "random", len(FORMATS)), lambda s: mean(s["value"]) > MIN_RATIO)


def _apart(spans: Column) -> Column:
    """``spans``, ordered, without the random strings that overlap a fixed format.

    A string overlaps one that starts before it if the furthest end so far lies behind its start, and one
    that starts after it if the nearest start to come lies before its end.
    """
    fixed = lambda s: s["rank"] < len(FORMATS)
    reached = running(F.transform(spans, lambda s: F.when(fixed(s), s["end"]).otherwise(0)), F.greatest)
    backwards = F.transform(F.reverse(spans), lambda s: F.when(fixed(s), s["start"]).otherwise(2**31 - 1))
    coming = F.reverse(running(backwards, F.least))
    free = lambda x: lambda s, i: fixed(s) | ((F.get(x["reached"], i) <= s["start"]) & (F.get(x["coming"], i) >= s["end"]))
    return let(F.struct(reached.alias("reached"), coming.alias("coming")), lambda x: F.filter(spans, free(x)))


def secret_spans(text: Column, ratios: list[float]) -> Column:
    """All spans as (start, rank, end, kind, value), ordered; random strings that overlap a fixed
    format are left to it. A NULL text has none."""
    text = F.coalesce(text, F.lit(""))
    both = lambda base: F.struct(base.alias("base"), let(F.sort_array(F.concat(base, random_spans(text, ratios))), _apart).alias("all"))
    return let(format_spans(text), both)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every row of ``documents``: counts per format, a digest of their spans and the
    list of all spans (kind:start:end in code points, end exclusive)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    ratios = log_ratios(labelled_strings(bounded_sample(docs, "doc_id", SAMPLE_DOCS)))
    found = docs.select("doc_id", secret_spans(F.col("text"), ratios).alias("s"))
    count = lambda kind: F.size(F.filter("s.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in FORMATS],
        F.sha2(_listed(F.col("s.base")).cast("binary"), 256).alias("base_sha256"), _listed(F.col("s.all")).alias("spans"),
    )
