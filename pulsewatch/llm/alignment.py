"""Which tokens of one tokeniser stand for which tokens of another.

Both tokenisers cut the same bytes. Wherever tokens of both end, the text can be cut without
splitting a token; between two such cuts lies a group, whose tokens are linked with each other.
The cuts are found by divide and conquer: a common end near the middle of a stretch halves it,
and a stretch without any common end is a group.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.llm.bytepairs import SPLIT, read_ranks
from pulsewatch.llm.storage import written
from pulsewatch.llm.wordarrays import blocks

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: Bytes of text whose distinct links are counted together before they meet those of other texts.
PART_BYTES = 16_000_000


class Tokeniser(NamedTuple):
    """``encode`` turns texts into ids that cover a space and the text; ``raw`` has each id's bytes."""

    encode: Callable[[list[str]], Sequence[Sequence[int]]]
    raw: list[bytes]


def byte_level(ranks: dict[bytes, int]) -> Tokeniser:
    """A byte-level BPE tokeniser; strings of special tokens are plain text."""
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    raw = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        raw[rank] = token
    return Tokeniser(lambda texts: [encoding.encode_to_numpy(" " + text) for text in texts], raw)


def word_pieces(model: bytes) -> Tokeniser:
    """A piece tokiniser, which adds the space itself and shows spaces as U+2581."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    raw = [
        bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(pieces.id_to_piece(list(range(len(pieces)))))
    ]
    return Tokeniser(lambda texts: pieces.encode(texts, num_threads=1), raw)


def shared_ends(a: np.ndarray, b: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places in ``a`` whose value also occurs in ``b``; both hold increasing offsets.

    ``starts`` are places at which stretches begin that are searched on their own. All stretches of
    a depth are halved at once. Around a stretch's middle, 1, 3, 7, ... ends are looked up by bisection
    until one is common; that nearest to the middle cuts the stretch.
    """
    found = []
    low, high = starts, np.append(starts[1:], len(a))
    reach = np.zeros(len(low), np.int64)
    while len(low):
        middle = (low + high) // 2
        first, last = np.maximum(low, middle - reach), np.minimum(high, middle + reach + 1)
        size = last - first
        stretch = np.repeat(np.arange(len(low)), size)
        at = np.arange(len(stretch)) + np.repeat(first - (np.cumsum(size) - size), size)
        near = np.minimum(np.searchsorted(b, a[at]), len(b) - 1)
        distance = np.where(b[near] == a[at], 2 * np.abs(at - middle[stretch]) + (at > middle[stretch]), np.iinfo(np.int64).max)
        best = np.minimum.reduceat(distance, np.cumsum(size) - size)
        hit = best < np.iinfo(np.int64).max
        cut = (middle + np.where(best % 2, 1, -1) * (best // 2))[hit]
        found.append(cut)
        open_ = ~hit & (size < high - low)
        low, high, reach = (
            np.concatenate([low[hit], cut + 1, low[open_]]),
            np.concatenate([cut, high[hit], high[open_]]),
            np.concatenate([np.zeros(2 * len(cut), np.int64), 2 * reach[open_] + 1]),
        )
        order = np.flatnonzero(low < high)
        order = order[np.argsort(low[order], kind="stable")]  # neighbours in the text are looked up together
        low, high, reach = low[order], high[order], reach[order]
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)


def _spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sizes 2, 3: the owners 0 0 1 1 1 and the places 0 1 0 1 2."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _decimals(top: int) -> np.ndarray:
    """The digits of 0..top, one row each, padded with zero bytes."""
    width = len(str(top))
    return np.array([str(i).encode().ljust(width, b"\0") for i in range(top + 1)], f"S{width}").view(np.uint8).reshape(top + 1, width)


class Aligned(NamedTuple):
    """The alignment of some texts; ``*_ids`` hold all their tokens, ``*_sizes`` those of each group,
    ``groups`` the number of groups of each text."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    groups: np.ndarray


class Aligner:
    """Aligns texts; one for each task."""

    def __init__(self, a: Tokeniser, b: Tokeniser):
        self.a, self.b = a, b
        self.lengths = [np.array([len(raw) for raw in t.raw], np.int64) for t in (a, b)]
        self.digits = [_decimals(len(t.raw)) for t in (a, b)]

    def align(self, texts: list[str | None]) -> Aligned:
        """Align whole texts. Those that are NULL or empty, or that a tokeniser changes, have no tokens."""
        filled = [text or "" for text in texts]
        a_ids, b_ids = self.a.encode(filled), self.b.encode(filled)
        for i, text in enumerate(filled):  # byte-level tokens always join to their text; pieces may not
            if not text or b"".join(map(self.b.raw.__getitem__, b_ids[i])) != b" " + text.encode():
                a_ids[i], b_ids[i] = a_ids[i][:0], []
        counts = [np.array([len(row) for row in own], np.int64) for own in (a_ids, b_ids)]
        flat = [np.concatenate(a_ids).astype(np.int64), np.fromiter(chain.from_iterable(b_ids), np.int64, counts[1].sum())]
        a_ends, b_ends = (np.cumsum(size[own]) for size, own in zip(self.lengths, flat))
        starts = (np.cumsum(counts[0]) - counts[0])[counts[0] > 0]
        cuts = shared_ends(a_ends, b_ends, starts) if len(starts) else starts
        a_stops, b_stops = cuts + 1, np.searchsorted(b_ends, a_ends[cuts]) + 1
        return Aligned(
            *flat, np.diff(a_stops, prepend=0), np.diff(b_stops, prepend=0), np.diff(np.searchsorted(a_stops, np.cumsum(counts[0]), "right"), prepend=0)
        )

    def as_text(self, found: Aligned) -> pa.Array:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        sizes = found.a_sizes + found.b_sizes
        group, place = _spread(sizes)
        is_b = place >= found.a_sizes[group]
        width = max(d.shape[1] for d in self.digits)
        out = np.zeros((len(group), width + 1), np.uint8)
        for digits, ids, rows in zip(self.digits, (found.a_ids, found.b_ids), (~is_b, is_b)):
            out[rows, : digits.shape[1]] = digits[ids]
        out[:, width] = ord(",")
        out[place == found.a_sizes[group] - 1, width] = ord("|")
        out[np.cumsum(sizes) - 1, width] = ord(";")
        tokens = np.cumsum(sizes)[np.cumsum(found.groups)[found.groups > 0] - 1]
        out[tokens - 1, width] = 0  # nothing follows a text's last group
        ends = np.cumsum((out != 0).sum(1))
        offsets = np.zeros(len(found.groups) + 1, np.int64)
        offsets[1:][found.groups > 0] = ends[tokens - 1]
        return pa.LargeStringArray.from_buffers(len(found.groups), pa.py_buffer(np.maximum.accumulate(offsets)), pa.py_buffer(out[out != 0]))

    def links(self, found: Aligned) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, a_id * number of b ids + b_id, occurrences) of each text's distinct links, in order.

        Ids that repeat within a group are counted before they are paired, so that a long group of
        few different tokens stays small.
        """
        n = len(self.b.raw)
        single = found.a_sizes * found.b_sizes == 1
        text = np.repeat(np.arange(len(found.groups)), found.groups)
        sides = []
        for ids, sizes, top in ((found.a_ids, found.a_sizes, len(self.a.raw)), (found.b_ids, found.b_sizes, n)):
            owner = np.repeat(np.arange(len(sizes)), sizes)
            alone = single[owner]
            keys, times = np.unique(owner[~alone] * top + ids[~alone], return_counts=True)
            group = keys // top
            sides.append((ids[alone], keys % top, times, np.searchsorted(group, np.arange(len(sizes) + 1))))
        (a_alone, a_many, a_times, a_at), (b_alone, b_many, b_times, b_at) = sides
        group, place = _spread(np.diff(a_at) * np.diff(b_at))
        wide = np.diff(b_at)[group]
        i, j = a_at[group] + place // wide, b_at[group] + place % wide
        pairs = np.concatenate([a_alone * n + b_alone, a_many[i] * n + b_many[j]])
        times = np.concatenate([np.ones(len(a_alone), np.int64), a_times[i] * b_times[j]])
        owner = np.concatenate([text[single], text[group]])
        top = len(self.a.raw) * n
        keys = owner * top + pairs
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        total = np.add.reduceat(times[order], first) if len(first) else times
        return keys[first] // top, keys[first] % top, total


def aligned(docs: DataFrame, ranks: dict[bytes, int], model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align two tokenisations of every text, A by byte-level ``ranks`` and B by the piece ``model``.

    Returns one row per row of ``docs``: its ``key``, the numbers of tokens, groups and links (``n_a``,
    ``n_b``, ``n_groups``, ``n_links``), ``groups`` as ``a1,a2|b1;a3|b2,b3``, its distinct ``links``
    (``a * number of B's ids + b``), how often each occurs (``times``), and ``part``, which numbers stretches of
    the table. Texts that are NULL or empty, or that a tokeniser does not reproduce byte by byte, have no
    tokens: zeros, an empty text and empty lists.
    """
    names = [key, "part", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level(ranks), word_pieces(model))
        part, room = TaskContext.get().partitionId() << 32, PART_BYTES
        for batch in batches:
            for start, end in blocks(batch.column(1)):
                texts = batch.column(1).slice(start, end - start)
                found = aligner.align(texts.to_pylist())
                owner, links, times = aligner.links(found)
                group_text = np.repeat(np.arange(len(texts)), found.groups)
                total = lambda values: np.diff(np.append(0, np.cumsum(values))[np.append(0, np.cumsum(found.groups))])
                offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, end - start),
                        pa.array(np.full(len(texts), part)),
                        pa.array(total(found.a_sizes)),
                        pa.array(total(found.b_sizes)),
                        pa.array(np.bincount(group_text, minlength=len(texts)).astype(np.int64)),
                        pa.array(total(found.a_sizes * found.b_sizes)),
                        aligner.as_text(found).cast(pa.string()),
                        pa.ListArray.from_arrays(offsets, links),
                        pa.ListArray.from_arrays(offsets, times.astype(np.int32)),
                    ],
                    names,
                )
                room -= texts.nbytes
                if room < 0:
                    part, room = part + 1, PART_BYTES

    counts = "part bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, {counts}, groups string, links array<bigint>, times array<int>"
    return docs.select(key, text).mapInArrow(rows, schema)


def link_strengths(links: DataFrame, b_ids: int) -> DataFrame:
    """(part, link, count, is_best) from the links of :func:`aligned`, written to a table.

    ``count`` is the number of documents that hold the link, ``is_best`` whether none of the same A id
    has more. Each part's documents are counted first, so a link found everywhere is as few rows as others.
    """
    own = written(links.select("part", F.explode("links").alias("link")).groupBy("part", "link").agg(F.count("*").alias("n")), "links")
    counts = own.groupBy("link").agg(F.sum("n").alias("count"))
    # An A id has at most as many links as B has ids.
    same = Window.partitionBy(F.floor(F.col("link") / b_ids))
    return own.join(counts.withColumn("is_best", F.col("count") == F.max("count").over(same)), "link").select("part", "link", "count", "is_best")


def strongest(documents: pa.Table, strengths: pa.Table, key: str) -> pa.Table:
    """Per document of one part the occurrences of best links and the counts of all links, summed."""
    order = np.argsort(strengths["link"].to_numpy())
    known, count, best = (strengths[name].to_numpy()[order] for name in ("link", "count", "is_best"))
    links = documents["links"].combine_chunks()
    offsets = links.offsets.to_numpy()
    at = np.searchsorted(known, links.values.to_numpy()[offsets[0] : offsets[-1]])
    times = documents["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
    total = lambda values: np.diff(np.append(0, np.cumsum(values))[offsets - offsets[0]])
    columns = {name: documents[name] for name in (key, "n_a", "n_b", "n_groups", "n_links")}
    return pa.table(columns | {"n_best": total(times * best[at]), "count_sum": total(times * count[at]), "digest": documents["digest"]})


def token_links(docs: DataFrame, ranks: dict[bytes, int], model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The counts of :func:`aligned` for every row, with ``n_best``, ``count_sum`` and ``digest``.

    ``n_best`` counts the links that are their A id's most common one in the corpus, ties included;
    ``count_sum`` adds up how many documents hold each link. ``digest`` is the SHA-256 of ``groups``, or empty
    without tokens. A document is a row: rows that repeat count again.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("digest")
    found = written(aligned(docs, ranks, model, key, text).select("*", digest).drop("groups"), "aligned")
    strengths = link_strengths(found, len(word_pieces(model).raw))

    def judged(documents: pa.Table, known: pa.Table) -> pa.Table:
        return strongest(documents, known, key)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, digest string"
    return found.groupBy("part").cogroup(strengths.groupBy("part")).applyInArrow(judged, schema)


def document_token_links(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokeniser correspond in every document.

    ``folder`` holds the tokenisers' files and defaults to the environment variable TOKENIZER_DIR.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, PIECE_FILE), "rb") as file:
        model = file.read()
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    links = token_links(documents, read_ranks(os.path.join(folder, BYTE_LEVEL_FILE)), model)
    return links.withColumnRenamed("digest", "groups_sha256")
