"""Passages that an earlier document already has, found by compacting a De Bruijn graph of words.

Every window of 13 words is an edge from its first 12 words to its last 12. Edges found more than
once form paths; where none branches off or joins, a path is compacted to its first edge, the place
where its source document has it, and its length. Documents then only look up the first edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.llm.keyfilter import key_filter, passes
from pulsewatch.llm.storage import written
from pulsewatch.llm.wordarrays import blocks, mix, text_buffers, words_of

#: Words of a window, and of the runs one of which represents it in the first count.
WINDOW, ANCHOR = 13, 4
#: Paths with at least this share of all look-ups, of which there can be only so many, are broadcast.
HOT_SHARE = 1 / 1000

_ODD = np.cumprod(np.full(WINDOW, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
_HALF = np.uint64(0xFFFFFFFF)
_TURN = np.uint64(0xD6E8FEB86659FD93)


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        total += hashes[k : k + len(total)] * _ODD[k]
    return mix(total)


class Windows:
    """All windows of some texts: the ``text`` they are in, the word ``at`` which they start there, and ``edge``,
    a hash of their words."""

    def __init__(self, texts: pa.Array):
        words = words_of(texts)
        self.hashes = words.hashes
        text = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
        self.start = np.flatnonzero(text[WINDOW - 1 :] == text[: len(text) - WINDOW + 1]) if len(text) >= WINDOW else np.zeros(0, np.int64)
        self.text = text[self.start]
        self.at = self.start - words.offsets[self.text]
        self.all_edges = _runs(self.hashes, WINDOW) if len(text) >= WINDOW else self.hashes[:0]
        self.edge = self.all_edges[self.start]

    def anchors(self) -> np.ndarray:
        """For each window the smallest hash of its short runs; equal windows have equal anchors."""
        if not len(self.start):
            return self.edge
        least = _runs(self.hashes, ANCHOR)
        span, whole = 1, WINDOW - ANCHOR + 1
        while span < whole:
            step = min(span, whole - span)
            least, span = np.minimum(least[:-step], least[step:]), span + step
        return least[self.start]

    def before(self) -> np.ndarray:
        """Half of the hash of the edge before each one, -1 at the start of a text."""
        return np.where(self.at > 0, (self.all_edges[self.start - 1] & _HALF).astype(np.int64), -1)

    def check(self, rows: np.ndarray) -> np.ndarray:
        """A second hash of the windows ``rows``, so that no two different ones are taken for the same."""
        second = np.zeros(len(rows), np.uint64)
        for k in range(WINDOW):
            second += mix(self.hashes[self.start[rows] + k] ^ _TURN) * _ODD[k]
        return (mix(second) >> np.uint64(32)).astype(np.int64)


def shared_anchors(docs: DataFrame) -> np.ndarray:
    """A filter that passes the anchors found in more than one row of ``docs`` (id, own, text)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in blocks(batch.column(2)):
                found = Windows(batch.column(2).slice(start, end - start))
                keys = (found.anchors() & _HALF).astype(np.int64)
                order = np.argsort(keys, kind="stable")
                keys, text = keys[order], found.text[order]
                first = np.flatnonzero(np.diff(keys, prepend=-1))
                several = text[first] != text[np.append(first[1:], len(text))[: len(first)] - 1]
                yield pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array(1 + several.astype(np.int32))], ["key", "n"])

    counts = docs.mapInArrow(rows, "key bigint, n int").groupBy("key").agg(F.sum("n").alias("n"))
    return key_filter(counts.filter("n > 1"))


def edges(docs: DataFrame, anchors: np.ndarray | None = None, heads: np.ndarray | None = None) -> DataFrame:
    """(edge, check, id, own, at, before): the windows of ``docs`` (id, own, text) whose anchor or edge a filter passes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in blocks(batch.column(2)):
                found = Windows(batch.column(2).slice(start, end - start))
                pick = np.flatnonzero(passes(found.edge, heads) if anchors is None else passes(found.anchors() & _HALF, anchors))
                place = pa.array(start + found.text[pick])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found.edge[pick].view(np.int64)),
                        pa.array(found.check(pick)),
                        batch.column(0).take(place),
                        batch.column(1).take(place),
                        pa.array(found.at[pick]),
                        pa.array(found.before()[pick]),
                    ],
                    ["edge", "check", "id", "own", "at", "before"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(rows, f"edge bigint, check bigint, id {kind}, own bigint, at bigint, before bigint")


def compacted_paths(docs: DataFrame) -> DataFrame:
    """(edge, check, source, windows, n): the paths of windows that occur more than once in ``docs``.

    ``edge`` and ``check`` are those of a path's first window, ``source`` is the smallest id that has it, and ``n`` how often
    it occurs. An edge continues the path of the edge before it in the source if it never follows another one
    and both occur equally often, because then neither is ever found without the other.
    """
    found = edges(docs, anchors=shared_anchors(docs)).groupBy("edge", "check").agg(
        F.count("*").alias("n"),
        F.min("id").alias("source"),
        F.min_by("at", "id").alias("at"),
        F.min("before").alias("before"),
        F.max("before").alias("other"),
    )
    in_source = Window.partitionBy("source").orderBy("at", "edge", "check")
    last = F.lag(F.struct("at", "n", "edge")).over(in_source)
    found = written(found.filter("n > 1"), "repeated-windows").withColumn("last", last)
    follows = (F.col("before") == F.col("other")) & (F.col("last.edge").bitwiseAND(F.lit(int(_HALF))) == F.col("before"))
    follows = follows & (F.col("last.at") == F.col("at") - 1) & (F.col("last.n") == F.col("n"))
    path = F.sum(F.when(follows, 0).otherwise(1)).over(in_source)
    first = F.min_by(F.struct("edge", "check", "n"), "at").alias("first")
    return found.withColumn("path", path).groupBy("source", "path").agg(F.count("*").alias("windows"), first).select("first.*", "source", "windows")


def later_copies(docs: DataFrame) -> DataFrame:
    """(id, own, source): the rows of ``docs`` (id, own, text) whose whole text a row with a smaller id, ``source``, has too."""
    texts = written(docs.select("id", "own", F.md5("text").alias("digest")), "texts")
    first = texts.groupBy("digest").agg(F.min("id").alias("source"), F.max("id").alias("last")).filter("source < last")
    return written(texts.join(first, "digest").filter("source < id").select("id", "own", "source").distinct(), "copies")


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, own, start, end, source): runs of words that the document ``source``, with a smaller id, has too.

    ``start`` and ``end`` (exclusive) count words from 0, and ``own`` is a hash of the text, which tells rows with equal ids apart.
    Every window of 13 words that starts in a document with a smaller id lies in such a run. A copy of a
    whole text is a single run without an ``end``, whatever its length. Rows without an id take no part.
    """
    docs = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("own"), F.col(text).alias("text")).filter("id IS NOT NULL")
    copies = later_copies(docs)
    docs = docs.join(copies, ["id", "own"], "left_anti")  # what a copy has, its source has under a smaller id
    paths = written(compacted_paths(docs), "paths")
    total = paths.agg(F.sum("n")).first()[0] or 0
    places = written(edges(docs, heads=key_filter(paths.select(F.col("edge").alias("key")))).drop("before"), "path-starts")
    # At most 1 / HOT_SHARE paths can have so many of the look-ups.
    hot = F.broadcast(paths.filter(F.col("n") >= F.lit(max(2.0, total * HOT_SHARE))))
    known = places.join(hot, ["edge", "check"])
    others = places.join(hot, ["edge", "check"], "left_anti").join(paths, ["edge", "check"])
    end = F.col("at") + F.col("windows") + WINDOW - 1
    found = known.unionByName(others).filter("source < id").select("id", "own", F.col("at").alias("start"), end.alias("end"), "source")
    return found.unionByName(copies.withColumns({"start": F.lit(0).cast("bigint"), "end": F.lit(None).cast("bigint")}))


def _without(batch: pa.RecordBatch, text: int, runs: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Words, removed words and remaining text of each row; ``runs`` lists the [start, end] to remove."""
    counts, removed, kept = [], [], []
    for start, end in blocks(batch.column(text)):
        texts = batch.column(text).slice(start, end - start)
        raw, offsets = text_buffers(texts)
        data, words = raw.tobytes(), words_of(texts)
        for i, spans in enumerate(batch.column(runs).slice(start, end - start).to_pylist()):
            own = data[offsets[i] : offsets[i + 1]].split()
            stays = np.ones(len(own), bool)
            for first, last in (spans or ()) if len(own) >= WINDOW else ():
                stays[first:last] = False
            counts.append(int(words.offsets[i + 1] - words.offsets[i]))
            removed.append(len(own) - int(stays.sum()))
            kept.append(b" ".join(own if stays.all() else [own[k] for k in np.flatnonzero(stays)]).decode())
    return pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_words, n_removed, kept) for every row: the words left once each passage of 13 words or more
    that a document with a smaller id has, too, is removed; ``kept`` joins them by single spaces.

    All passages are judged on the whole input. NULL texts have no words, and rows without an id lose none.
    """
    passages = written(repeated_passages(docs, key, text), "passages")
    spans = written(passages.groupBy("id", "own").agg(F.collect_set(F.array("start", "end")).alias("runs")), "passages")
    own = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("own"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *_without(batch, 1, 2)], [key, "n_words", "n_removed", "kept"])

    joined = own.join(spans, ["id", "own"], "left").select("id", "text", "runs")
    return joined.mapInArrow(rows, f"`{key}` {kind}, n_words bigint, n_removed bigint, kept string")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    found = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
