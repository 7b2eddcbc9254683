"""Words of a whole batch of texts as numpy arrays, without a Python object per word.

A word is a run of bytes other than space and the control characters 9 to 13. Words are
represented by 64-bit hashes of their bytes; equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
IS_WORD = np.ones(256, bool)
IS_WORD[[32, 9, 10, 11, 12, 13]] = False
BLOCK_BYTES = 2_000_000


class Words(NamedTuple):
    """All words of consecutive texts: ``hashes`` in reading order; text i has the words
    ``offsets[i]:offsets[i + 1]``. ``starts`` are their places in the texts' joined bytes."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_PLAIN = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_LOWER = _PLAIN.copy()
_LOWER[65:91] = _PLAIN[97:123]


def _powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), BASE, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets of each; NULL counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    off = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[off[0] : off[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, off - off[0]


def words_of(texts: pa.Array, lower: bool = False, word_bytes: np.ndarray = IS_WORD) -> Words:
    """Hash every word of every text; ``lower`` treats A-Z as a-z, and ``word_bytes`` says of each
    byte whether it belongs to words."""
    raw, off = text_buffers(texts)
    word = word_bytes[raw]
    first = word.copy()
    first[1:] &= ~word[:-1]
    heads = off[:-1][off[:-1] < len(raw)]
    first[heads] = word[heads]  # a text's first byte never continues the text before it
    starts = np.flatnonzero(first)
    offsets = np.searchsorted(starts, off)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), offsets, starts)
    packed = np.cumsum(word, dtype=np.int64)[starts] - 1  # where each word starts among the word bytes
    kept = raw[word]
    lengths = np.diff(np.append(packed, len(kept)))
    place = np.arange(len(kept)) - np.repeat(packed, lengths)
    values = (_LOWER if lower else _PLAIN)[kept] * _powers(int(lengths.max()))[place]
    return Words(mix(np.add.reduceat(values, packed) + lengths.astype(np.uint64)), offsets, starts)


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of every run of ``size`` words; a shorter text with a word has
    one shingle, all its words."""
    h, off = words.hashes, words.offsets
    counts = np.diff(off)
    weights = _powers(size + 1)[1:]
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), n)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + off[:-1][owner]
    out = np.zeros(len(owner), np.uint64)
    last = off[1:][owner]
    for k in range(size):
        at = start + k
        inside = at < last
        out[inside] += h[at[inside]] * weights[k]
    return mix(out), owner


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``most`` bytes, one text at least, so that the
    arrays of a block stay small however large a batch is."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(size)])
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(total, total[at] + most, "right")) - 1)
        yield at, min(end, len(texts))
        at = end


def merged_counts(keys: Sequence[np.ndarray], counts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different ``keys`` in order, each with the sum of its ``counts``."""
    own, where = np.unique(np.concatenate(keys), return_inverse=True)
    return own, np.bincount(where, np.concatenate(counts), len(own)).astype(np.int64)
