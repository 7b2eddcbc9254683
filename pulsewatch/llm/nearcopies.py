"""Classes of near-duplicate texts by weighted Jaccard similarity of their 5-word shingles.

Every text gets a BagMinHash signature: for each shingle, Poisson processes over blocks of
its count (1, 2, 3-4, 5-8, ...) drop points on the registers until no point can be earlier
than what the registers hold. Texts that agree on a band of registers are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.llm.components import components
from pulsewatch.llm.storage import likely_in, written
from pulsewatch.llm.wordarrays import blocks, mix, shingles_of, words_of

SHINGLE = 5
SIMILARITY = 0.8
#: Bands of registers. A pair at the required similarity shares none with a chance of 0.0002.
BANDS, ROWS = 16, 4
REGISTERS = BANDS * ROWS
#: All remaining pairs are compared as soon as there are no more than this per text.
PAIRS_PER_TEXT = 2
#: Texts of a band are compared to one of them again while that leaves at most this share of the pairs.
WORTHWHILE = 0.25
#: Bands that more texts share are compared in blocks of two parts, each of about this many texts.
CROWD, PART = 32, 128
#: Shingles that are compared at once in a block.
COLUMNS = 4096

_GOLD, _TURN = np.uint64(0x9E3779B97F4A7C15), 0xC2B2AE3D27D4EB4F


def counted(shingles: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, shingle) as one number, text in the upper 16 bits, and how often each occurs."""
    keys = np.sort((owner.astype(np.uint64) << np.uint64(48)) | (shingles >> np.uint64(16)))
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ np.uint64(1)))
    return keys[first], np.diff(np.append(first, len(keys)))


def bag_signatures(keys: np.ndarray, counts: np.ndarray, texts: int, registers: int = REGISTERS) -> np.ndarray:
    """Signatures (texts, registers) of multisets as :func:`counted` returns them. Two registers
    agree with the probability of the multisets' weighted Jaccard similarity."""
    owner = (keys >> np.uint64(48)).astype(np.int64)
    shingle = keys & np.uint64((1 << 48) - 1)
    parts, low, level = [(owner, mix(shingle * _GOLD), np.zeros(len(keys)), np.ones(len(keys)), counts)], 1, 1
    while (more := counts > low).any():
        n = int(more.sum())
        parts.append((owner[more], mix(shingle[more] * _GOLD + np.uint64(level)), np.full(n, low), np.full(n, low), counts[more]))
        low, level = 2 * low, level + 1
    owner, seed, low, rate, weight = (np.concatenate(x) for x in zip(*parts))
    first = np.full(texts * registers, np.inf)
    time, turn = np.zeros(len(owner)), 0
    while len(owner):
        turn += 1
        draw = mix(seed + np.uint64(turn * _TURN & 0xFFFFFFFFFFFFFFFF))
        time = time - np.log(((draw >> np.uint64(11)) + 0.5) / float(1 << 53)) / rate
        where = mix(draw)
        inside = low + (where >> np.uint64(32)) / float(1 << 32) * rate < weight
        at = owner * registers + (where & np.uint64(0xFFFFFFFF)).astype(np.int64) % registers
        np.minimum.at(first, at[inside], time[inside])
        open_ = time < first.reshape(texts, registers).max(1)[owner]
        owner, seed, low, rate, weight, time = (x[open_] for x in (owner, seed, low, rate, weight, time))
    return first.reshape(texts, registers)


def signed_rows(texts: pa.Array) -> tuple[list[bytes | None], list[np.ndarray | None]]:
    """For each text a digest of its words in order and its band keys; None for texts without words."""
    digests, bands = [], []
    for start, end in blocks(texts):
        for at in range(start, end, 1 << 16):
            part = texts[at : min(end, at + (1 << 16))]
            words = words_of(part)
            keys, counts = counted(*shingles_of(words, SHINGLE))
            signature = mix(bag_signatures(keys, counts, len(part)).view(np.uint64)).reshape(len(part), BANDS, ROWS)
            band = np.zeros((len(part), BANDS), np.uint64)
            for row in range(ROWS):
                band = mix(band + signature[:, :, row])
            for i, row in enumerate(band.view(np.int64)):
                own = words.hashes[words.offsets[i] : words.offsets[i + 1]]
                digests.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                bands.append(row if len(own) else None)
    return digests, bands


def signed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(id, words, bands) of every text that has an id and a word."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, bands = signed_rows(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["id", "words", "bands"]
            )

    kind = docs.schema[key].dataType.simpleString()
    picked = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).filter("id IS NOT NULL")
    return picked.mapInArrow(rows, f"id {kind}, words binary, bands array<bigint>").filter("words IS NOT NULL")


def overlaps(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each pair of texts."""
    out = np.zeros(len(left))
    for start, end in blocks(left):
        for at in range(start, end, 256):
            stop = min(end, at + 256)
            a, n = counted(*shingles_of(words_of(left[at:stop]), SHINGLE))
            b, m = counted(*shingles_of(words_of(right[at:stop]), SHINGLE))
            _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
            total = lambda keys, weights: np.bincount((keys >> np.uint64(48)).astype(np.int64), weights, stop - at)
            common = total(a[i], np.minimum(n[i], m[j]))
            out[at:stop] = common / np.maximum(total(a, n) + total(b, m) - common, 1)
    return out


def similar_pairs(pairs: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are similar enough, compared over their whole length."""
    pairs = written(pairs.distinct(), "near-candidates")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    texts = likely_in(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), "id", ids)
    texts = written(texts.dropDuplicates(["id"]), "near-texts")
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b"
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = pa.array(overlaps(batch.column(2), batch.column(3)) >= SIMILARITY)
            yield batch.select([0, 1]).filter(good)

    kind = pairs.schema["a"].dataType.simpleString()
    return both.select("a", "b", "left", "right").mapInArrow(rows, f"a {kind}, b {kind}")


def _elements(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block of texts its start, and every shingle with the text it is in; a shingle's
    repetitions in a text count as shingles of their own."""
    for start, end in blocks(texts):
        for at in range(start, end, 1 << 16):
            keys, counts = counted(*shingles_of(words_of(texts[at : min(end, at + (1 << 16))]), SHINGLE))
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            keys = np.repeat(keys, counts)
            yield at, mix((keys & np.uint64((1 << 48) - 1)) * _GOLD + nth.astype(np.uint64)), (keys >> np.uint64(48)).astype(np.int64)


def _similar(elements: np.ndarray, owner: np.ndarray, left: np.ndarray, right: np.ndarray, texts: int) -> np.ndarray:
    """Which of the texts ``left`` are similar enough to which of ``right``, as a boolean matrix."""
    sizes = np.bincount(owner, minlength=texts)
    order = np.argsort(elements)
    fresh = np.diff(elements[order], prepend=elements[order[:1]]) != 0
    column = np.cumsum(fresh)
    shared = np.bincount(column) > 1
    row, column = owner[order][shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    common = np.zeros((len(left), len(right)))
    for first in range(0, int(shared.sum()), COLUMNS):
        start, end = np.searchsorted(column, [first, first + COLUMNS])
        has = np.zeros((texts, COLUMNS), np.float32)
        has[row[start:end], column[start:end] - first] = 1
        common += has[left] @ has[right].T
    return common / np.maximum(sizes[left][:, None] + sizes[right] - common, 1) >= SIMILARITY


def joined_block(block: pa.Table) -> pa.Table:
    """Links (a, b) that join up all similar texts of a block, at most one per text.

    A block has the texts of two parts, ``i`` and ``j``, of a crowded band; each text of one is
    compared to each of the other."""
    part, texts = block["part"].to_numpy(), block["text"].combine_chunks()
    found = [(elements, at + owner) for at, elements, owner in _elements(texts)]
    left, right = (np.flatnonzero(part == block[side][0].as_py()) for side in "ij")
    similar = _similar(*(np.concatenate(x) for x in zip(*found)), left, right, len(part))
    label, before = np.arange(len(part)), None
    while before is None or (label != before).any():
        before = label.copy()
        label[left] = np.minimum(label[left], np.where(similar, label[right], len(part)).min(1))
        label[right] = np.minimum(label[right], np.where(similar, label[left][:, None], len(part)).min(0))
    moved = np.flatnonzero(label != np.arange(len(part)))
    ids = block["id"].combine_chunks()
    return pa.table({"a": ids.take(pa.array(moved)), "b": ids.take(pa.array(label[moved]))})


def crowded_links(crowded: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """Links (a, b) between groups for bands that many texts share.

    ``crowded`` has (band, value, id, of, members, main, main_members); ``main`` is the largest group of
    the band. The texts of a band are cut into parts of about ``PART`` texts, and parts are compared two
    at a time, each pair of parts in a task of its own. Parts of the main group are not compared to
    each other, since their texts are linked already.
    """
    parts = lambda n: F.ceil(n / F.lit(PART)).cast("int")
    cut = crowded.select("*", parts(F.col("members") - F.col("main_members")).alias("others"), parts(F.col("main_members")).alias("mains"))
    spread = lambda n: F.pmod(F.xxhash64("id"), F.greatest(F.col(n), F.lit(1))).cast("int")
    inside = F.col("of") == F.col("main")
    cut = cut.withColumn("part", F.when(inside, F.col("others") + spread("mains")).otherwise(spread("others")))
    with_ = F.explode(F.sequence(F.lit(0), F.when(inside, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1))
    pieces = cut.select("band", "value", "id", "part", with_.alias("with"))
    pieces = pieces.select("band", "value", "id", "part", F.least("part", "with").alias("i"), F.greatest("part", "with").alias("j"))
    texts = likely_in(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), "id", crowded.select("id").distinct())
    kind = docs.schema[key].dataType.simpleString()
    whole = pieces.join(written(texts.dropDuplicates(["id"]), "near-texts"), "id")
    return whole.groupBy("band", "value", "i", "j").applyInArrow(joined_block, f"a {kind}, b {kind}")


def linked_texts(texts: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """(node, component) of all texts that are linked to another; ``texts`` has (id, bands), one
    row per distinct text.

    Texts sharing a band are first compared to the one of them that shares bands with most texts. That
    is the likeliest original of a group of copies, so most groups join up at once, however large.
    Texts that still share a band across groups are then all compared: pair by pair in bands of few
    texts, and block by block in crowded ones.
    """
    buckets = texts.select("id", F.posexplode("bands").alias("band", "value"))
    crowded = buckets.groupBy("band", "value").agg(F.count("*").alias("n")).filter("n > 1")
    buckets = buckets.join(crowded, ["band", "value"]).withColumn("partners", F.sum("n").over(Window.partitionBy("id")))
    buckets = written(buckets.drop("n"), "near-buckets")
    few, before, turn = PAIRS_PER_TEXT * texts.count(), float("inf"), 0
    links, groups = None, None
    while True:
        own = buckets if groups is None else buckets.join(groups.withColumnRenamed("node", "id"), "id", "left")
        own = own.withColumn("of", F.col("id") if groups is None else F.coalesce("component", "id"))
        first = F.col("partners") if groups is None else F.lit(0)
        own = own.select("band", "value", "id", "of", F.struct(first.alias("first"), F.xxhash64("id", F.lit(turn)).alias("h"), "id", "of").alias("rank"))
        sizes = own.groupBy("band", "value", "of").agg(F.count("*").alias("n"), F.max("rank").alias("centre"))
        mixed = sizes.groupBy("band", "value").agg(
            F.count("*").alias("groups"),
            ((F.pow(F.sum("n"), F.lit(2)) - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"),
            F.max("centre").alias("centre"),
            F.sum("n").alias("members"),
            F.max_by("of", "n").alias("main"),
            F.max("n").alias("main_members"),
        )
        mixed = written(mixed.filter("groups > 1"), "near-mixed")
        left, most = mixed.agg(F.sum("pairs"), F.max("members")).first()
        if not left:
            break
        inside = own.join(mixed, ["band", "value"])
        last = left <= few or left > WORTHWHILE * before
        if last:
            inside = written(inside.select("band", "value", "id", "of", "members", "main", "main_members"), "near-inside")
            a, b = (inside.filter(F.col("members") <= CROWD).alias(side) for side in "ab")
            pairs = a.join(b, ["band", "value"]).filter("a.of < b.of").select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
        else:
            pairs = inside.filter("of <> centre.of").select(F.col("centre.id").alias("a"), F.col("id").alias("b"))
        found = written(similar_pairs(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), docs, key, text), "near-links")
        if last and most > CROWD:
            found = found.unionAll(written(crowded_links(inside.filter(F.col("members") > CROWD), docs, key, text), "near-links"))
        links = found if links is None else links.unionAll(found)
        groups = written(components(links), "near-groups")
        if last:
            break
        before, turn = left, turn + 1
    return groups if groups is not None else texts.select(F.col("id").alias("node"), F.col("id").alias("component")).limit(0)


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, class_id) for every row of ``docs``; a class is named after its smallest id.

    Texts with the same words, or linked by a chain of pairs with similarity 0.8 or more, share a
    class. A text under five words is one shingle. Texts without a word are alone in their
    class; rows without an id have none.
    """
    rows = written(signed(docs, key, text), "near-signed")
    texts = written(rows.groupBy("words").agg(F.min(F.struct("id", "bands")).alias("x")).select("words", "x.*"), "near-distinct")
    groups = linked_texts(texts.select("id", "bands"), docs, key, text)
    classes = texts.select("words", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
    classes = written(classes.select("words", F.coalesce("component", "id").alias("class_id")), "near-classes")
    found = rows.select("id", "words").join(classes, "words").groupBy("id").agg(F.min("class_id").alias("class_id"))
    return docs.select(F.col(key).alias("id")).join(written(found, "near-found"), "id", "left").select(
        "id", F.coalesce("class_id", "id").alias("class_id")
    )


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class, that with the smallest id; columns are unchanged."""
    surplus = written(near_copies(docs, key, text).filter("id <> class_id").select(F.col("id").alias(key)), "near-surplus")
    return docs.join(surplus, key, "left_anti").select(docs.columns)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every row of ``documents``, with the number of its documents."""
    found = written(near_copies(spark.read.parquet(f"{data_dir}/documents.parquet")), "near-result")
    sizes = written(found.groupBy("class_id").agg(F.count("*").alias("class_size")), "near-sizes")
    return found.join(sizes, "class_id", "left").select(F.col("id").alias("doc_id"), "class_id", "class_size")
