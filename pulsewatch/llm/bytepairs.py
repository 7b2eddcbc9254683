"""Byte-level byte-pair encoding of whole texts and decoding back to their bytes.

A text is split into pieces (words, numbers, punctuation, white space). A piece that is itself
a token is found by one probe of a minimal perfect hash over the vocabulary; any other piece
is merged from its bytes, lowest rank first, on a linked list driven by a heap.
"""

import base64
import heapq
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from pulsewatch.llm.wordarrays import blocks

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Letters and digits assigned after Unicode 16, which the rank files' splitter treats as symbols.
NEW_LETTERS = (
    r"\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    r"\U00011db0-\U00011ddb\U00011df1\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2\U00016ff3"
    r"\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191"
    r"\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    r"\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5"
    r"\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e"
    r"\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
NEW_DIGITS = r"\U00011de0-\U00011de9\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ff4-\U00016ff6"
#: Resolved pieces a worker remembers before it forgets the older ones; results do not depend on it.
REMEMBERED = 250_000
MASK = (1 << 64) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """A minimal perfect hash: n keys in n slots, found with one displacement per bucket.

    Crowded buckets are placed first, each with the smallest displacement that sends all its
    keys to free slots; buckets with one key take the slots that are left.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.size = len(ranks)
        self.buckets = max(1, self.size // 3)
        self.shift = [0] * self.buckets
        self.keys: list[bytes | None] = [None] * self.size
        self.values = [0] * self.size
        grouped: dict[int, list[bytes]] = {}
        for key in ranks:
            grouped.setdefault(xxhash.xxh3_64_intdigest(key) % self.buckets, []).append(key)
        alone = []
        for bucket, keys in sorted(grouped.items(), key=lambda item: -len(item[1])):
            if len(keys) == 1:
                alone.append((bucket, keys[0]))
                continue
            hashes = [xxhash.xxh3_64_intdigest(key) for key in keys]
            shift = 0
            while True:
                slots = {self._slot(h, shift) for h in hashes}
                if len(slots) == len(keys) and all(self.keys[s] is None for s in slots):
                    break
                shift += 1
            self.shift[bucket] = shift
            for key, h in zip(keys, hashes):
                self._put(self._slot(h, shift), key, ranks[key])
        free = (s for s in range(self.size) if self.keys[s] is None)
        for (bucket, key), slot in zip(alone, list(free)):
            self.shift[bucket] = -slot - 1
            self._put(slot, key, ranks[key])

    def _slot(self, h: int, shift: int) -> int:
        h = ((h ^ (shift * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93) & MASK
        return (h >> 20) % self.size

    def _put(self, slot: int, key: bytes, value: int) -> None:
        self.keys[slot], self.values[slot] = key, value

    def get(self, key: bytes) -> int | None:
        if not self.size:
            return None
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shift[h % self.buckets]
        slot = -shift - 1 if shift < 0 else self._slot(h, shift)
        return self.values[slot] if self.keys[slot] == key else None


def merge_bytes(piece: bytes, rank_of) -> list[int]:
    """Merge neighbours with the lowest-ranked joint token, leftmost first, until none is left."""
    n = len(piece)
    end = list(range(1, n + 1))  # where the part that starts here ends; 0 once it was merged away
    before = list(range(-1, n))
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle == n or end[middle] != stop:
            continue  # one of the two parts has changed since
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (rank := rank_of(piece[i : end[stop]])) is not None:
                heapq.heappush(heap, (rank, i, end[stop]))
        if i and (rank := rank_of(piece[before[i] : stop])) is not None:
            heapq.heappush(heap, (rank, before[i], stop))
    ids, i = [], 0
    while i < n:
        ids.append(rank_of(piece[i : end[i]]))
        i = end[i]
    return ids


class Encoder(dict):
    """Piece -> packed ids. Pieces are remembered in two halves: once the newer one is full, it becomes
    the older one, from which only pieces that occur again are kept."""

    def __init__(self, ranks: dict[bytes, int], whole: PerfectHash):
        super().__init__()
        self.table = whole
        self.older: dict[str, bytes] = {}
        self.rank_of = ranks.get
        self.token = [b""] * (max(ranks.values(), default=-1) + 1)
        for raw, rank in ranks.items():
            self.token[rank] = raw
        self.split = regex.compile(SPLIT)
        self.new = regex.compile(f"[{NEW_LETTERS}{NEW_DIGITS}]")
        letters, digits = rf"[\p{{L}}--[{NEW_LETTERS}]]", rf"[\p{{N}}--[{NEW_DIGITS}]]"
        self.careful = regex.compile(
            "(?V1)" + SPLIT.replace(r"[^\s\p{L}\p{N}]", rf"[^\s{letters}{digits}]").replace(r" ?\p{L}", f" ?{letters}").replace(r" ?\p{N}", f" ?{digits}")
        )

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            raw = piece.encode()
            whole = self.table.get(raw)
            packed = array("i", merge_bytes(raw, self.rank_of) if whole is None else (whole,)).tobytes()
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[piece] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        split = self.split if text.isascii() or not self.new.search(text) else self.careful
        return np.frombuffer(b"".join(map(self.__getitem__, split.findall(text))), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token.__getitem__, ids.tolist()))


def encoded(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", decode: bool = False) -> DataFrame:
    """``docs`` with the token ids of each text in ``ids`` (``array<int>``) and, with ``decode``, the bytes
    that these ids stand for in ``decoded``. Columns that had those names are replaced.

    NULL and empty texts have no tokens. ``ranks`` must hold all 256 single bytes, so that every
    text can be encoded.
    """
    docs = docs.drop("ids", "decoded")
    names = [*docs.columns, "ids", *["decoded"] * decode]
    place, whole = docs.columns.index(text), PerfectHash(ranks)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks, whole)
        for batch in batches:
            for start, end in blocks(batch.column(place)):
                part = batch.slice(start, end - start)
                ids = [encoder.encode(value.as_py() or "") for value in part.column(place)]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                columns = [*part.columns, pa.ListArray.from_arrays(offsets, np.concatenate(ids))]
                if decode:
                    columns.append(pa.array([encoder.decode(x) for x in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = StructType([*docs.schema, StructField("ids", ArrayType(IntegerType()))])
    return docs.mapInArrow(rows, schema.add("decoded", BinaryType()) if decode else schema)


def tokenised_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and bytes.

    One row per row of ``documents``, in which NULL texts are empty. ``ids_sha256`` is over the
    decimal ids joined by commas. ``ranks_path`` defaults to the multilingual rank file in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encoded(documents, ranks, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
