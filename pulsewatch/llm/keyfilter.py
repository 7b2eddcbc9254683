"""Filters for hashed keys: small enough to send with every task, whatever the number of keys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter, 8 MB in all. A full filter passes every key, which costs time but no results.
FILTER_BITS = 1 << 26


def key_filter(keys: DataFrame) -> np.ndarray:
    """A filter that passes all of ``keys`` (key bigint) and, while they are few, hardly any others."""
    bit = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    marks = keys.select(F.shiftright(bit, 15).alias("block"), bit.bitwiseAND(F.lit(32767)).alias("bit"))
    out = np.zeros((FILTER_BITS >> 15, 4096), np.uint8)
    for row in marks.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        out[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def passes(keys: np.ndarray, filter_: np.ndarray) -> np.ndarray:
    """Which of ``keys`` (uint64) the filter passes."""
    bit = keys & np.uint64(FILTER_BITS - 1)
    return (filter_[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
