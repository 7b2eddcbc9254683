"""Phrases whose words occur together far more often than apart.

Counts are kept as stripes: for each prefix, a counter of the words that follow it. Stripes of
different texts are merged element by element, which gives how often each phrase occurs, how often
its prefix does, and how far a longer phrase covers it. Frequent phrases consist of frequent shorter
ones, so passes that count hashed words, pairs and triples leave few phrases to keep as text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.llm.keyfilter import key_filter, passes
from pulsewatch.llm.storage import written
from pulsewatch.llm.wordarrays import Words, blocks, merged_counts, mix, text_buffers, words_of

#: Phrases have at most this many words and occur at least so often.
LONGEST, LEAST = 4, 30
#: A phrase is dropped if a longer one has at least this percentage of its occurrences.
COVERED = 80
#: Phrases reported for each language.
BEST = 2_000
UNKNOWN = "und"

_BREAKS = np.zeros(256, bool)
_BREAKS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_WORD = ~_BREAKS
_WORD[[ord(" "), ord("\t")]] = False
_GOLD = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a key that are counted: enough to tell a trillion phrases apart. The upper ones are its group, the lower ones fit an int.
_COUNTED, _LOWER = np.uint64((1 << 40) - 1), 26
#: Different keys that a task adds up before it hands them on.
_HELD = 4_000_000


class Phrases:
    """The words of some texts, each with a ``key`` of its language and word, and whether the ``next``
    word follows in the same piece of text."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        self.languages = [UNKNOWN if value is None else value for value in languages.to_pylist()]
        self.raw, self.ends = text_buffers(texts)
        self.words: Words = words_of(texts, lower=True, word_bytes=_WORD)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.words.offsets))
        own = np.array([xxhash.xxh3_64_intdigest(value) for value in self.languages], np.uint64)
        self.key = mix(self.words.hashes + own[self.text])
        piece = np.cumsum(_BREAKS[self.raw])[self.words.starts] if len(self.text) else self.text
        self.next = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])

    def likely(self, filters: Sequence[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For phrases of one word, two and so on: where one starts that may be frequent, and all keys.

        ``filters`` know the frequent phrases of each length; the last phrases are one word longer.
        """
        good, key = np.ones(len(self.key), bool), self.key
        for filter_ in filters:
            good = good & passes(key, filter_)
            yield good, key
            good = good[:-1] & good[1:]
            if len(key) == len(self.key):
                good &= self.next
            key = mix(key[:-1] * _GOLD + self.key[len(self.key) - len(key) + 1 :])
        yield good, key

    def shown(self, first: np.ndarray, size: int) -> Iterator[tuple[str, str, str]]:
        """Language, all but the last word, and the last word of the phrases that start at ``first``."""
        outside = np.flatnonzero(~_WORD[self.raw])
        last = first + size - 1
        near = np.append(outside, len(self.raw))[np.searchsorted(outside, self.words.starts[last])]
        stops = np.minimum(near, self.ends[1:][self.text[last]])
        data = self.raw.tobytes()
        for text, start, stop in zip(self.text[first].tolist(), self.words.starts[first].tolist(), stops.tolist()):
            words = data[start:stop].lower().decode().replace("\t", " ").split(" ")
            *prefix, word = filter(None, words)
            yield self.languages[text], " ".join(prefix), word


def _grouped(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row per group of sorted ``keys``, which takes half the space of a row per key."""
    groups = keys >> np.uint64(_LOWER)
    own, first = np.unique(groups, return_index=True)
    offsets = np.append(first, len(keys)).astype(np.int32)
    lower = (keys & np.uint64((1 << _LOWER) - 1)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (lower, counts)]
    return pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), *lists], ["group", "lower", "n"])


def frequent_keys(docs: DataFrame, filters: Sequence[np.ndarray] = ()) -> np.ndarray:
    """A filter that passes the keys of all frequent phrases one word longer than those ``filters`` know, and few others."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        waiting = 0
        for batch in batches:
            for start, end in blocks(batch.column(0)):
                found = Phrases(*(column.slice(start, end - start) for column in batch.columns))
                *_, (good, key) = found.likely(filters)
                held.append(np.unique(key[good] & _COUNTED, return_counts=True))
                waiting += len(held[-1][0])
                if waiting > _HELD:
                    held = [merged_counts(*zip(*held))]
                    waiting = len(held[0][0])
                    if waiting > _HELD // 2:
                        yield _grouped(*held[0])
                        held, waiting = [], 0
        if held:
            yield _grouped(*merged_counts(*zip(*held)))

    groups = docs.mapInArrow(rows, "group bigint, lower array<int>, n array<bigint>").repartition("group")
    # Rows are already dealt out by group, so counting the keys of each group needs no other shuffle.
    counts = groups.select("group", F.inline(F.arrays_zip("lower", "n"))).groupBy("group", "lower").agg(F.sum("n").alias("n"))
    key = F.shiftleft("group", _LOWER) + F.col("lower")
    return key_filter(counts.filter(F.col("n") >= LEAST).select(key.alias("key")))


def stripes(docs: DataFrame) -> DataFrame:
    """(lang, prefix, next, n): for each prefix of up to three words the words that follow it.

    ``docs`` has (text, lang). All phrases that occur ``LEAST`` times or more are there with their
    exact counts. In the empty prefix's stripe an empty ``next`` stands for all rarer words, so that the stripe
    adds up to all words of the language.
    """
    filters: list[np.ndarray] = []
    while len(filters) < LONGEST - 1:
        filters.append(frequent_keys(docs, filters))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in blocks(batch.column(0)):
                found = Phrases(*(column.slice(start, end - start) for column in batch.columns))
                out: dict[tuple[str, str], tuple[list[str], list[int]]] = {}
                for size, (good, key) in enumerate(found.likely(filters), 1):
                    if size == 1:
                        rare = np.bincount(found.text[~good], minlength=end - start)
                        for text in np.flatnonzero(rare).tolist():
                            following, counts = out.setdefault((found.languages[text], ""), ([], []))
                            following.append("")
                            counts.append(int(rare[text]))
                    at = np.flatnonzero(good)
                    _, first, n = np.unique(key[at], return_index=True, return_counts=True)
                    for (language, prefix, word), count in zip(found.shown(at[first], size), n.tolist()):
                        following, counts = out.setdefault((language, prefix), ([], []))
                        following.append(word)
                        counts.append(count)
                columns = [[k[0] for k in out], [k[1] for k in out], [v[0] for v in out.values()], [v[1] for v in out.values()]]
                kinds = [pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "prefix", "next", "n"])

    own = docs.mapInArrow(rows, "lang string, prefix string, next array<string>, n array<bigint>")
    each = own.select("lang", "prefix", F.explode(F.arrays_zip("next", "n")).alias("x"))
    merged = each.groupBy("lang", "prefix", F.col("x.next").alias("next")).agg(F.sum("x.n").alias("n"))
    return merged.filter((F.col("n") >= LEAST) | (F.col("prefix") == ""))


def collocations(docs: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two to four words for each language of ``docs`` (text, lang).

    Texts are cut into pieces at line ends and ``.,;:!?``; a phrase lies within a piece, and A-Z count as
    a-z. NULL texts are empty, a NULL language is ``und``. ``a`` counts the phrase; of all ways to cut it in two, the
    one with the lowest ``score``, 2000000 * a / (l + r) rounded down, counts, the earliest of equals; ``l`` and ``r``
    count its two parts, ``n`` all words of the language. Equal scores rank by ``a``, then by the phrase's bytes.
    """
    entries = written(stripes(docs), "stripes")
    total = entries.filter("prefix = ''").groupBy("lang").agg(F.sum("n").alias("n"))
    words = F.split(F.ltrim(F.concat_ws(" ", "prefix", "next")), " ")
    counted = entries.filter((F.col("next") != "") & (F.col("n") >= LEAST)).select("lang", words.alias("words"), F.col("n").alias("a"))
    size = F.size("words")
    # Any longer phrase that covers another enough holds one that is a single word longer and does so too.
    inner = F.explode(F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1))).alias("words")
    covers = counted.filter(size > 2).select("lang", inner, F.col("a").alias("cover")).groupBy("lang", "words").agg(F.max("cover").alias("cover"))
    kept = counted.filter(size > 1).join(covers, ["lang", "words"], "left")
    kept = kept.filter(F.coalesce(100 * F.col("cover").cast("decimal(20,0)") < COVERED * F.col("a").cast("decimal(20,0)"), F.lit(True)))
    cuts = kept.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("words", F.lit(1), F.col("k")), "rest": F.slice("words", F.col("k") + 1, size - F.col("k"))})
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counted.select("lang", F.col("words").alias(part), F.col("a").alias(count)), ["lang", part])
    score = F.expr("2000000 * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    found = cuts.groupBy("lang", F.array_join("words", " ").alias("phrase"), "a").agg(lowest)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of every language in ``documents``."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet").select("text", "lang"))
