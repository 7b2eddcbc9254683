"""Passages of earlier documents against a plain search of every window."""

from __future__ import annotations

import hashlib
import os
import re

from pulsewatch.llm import repeats
from tests.llm.conftest import prose


def plain(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    words = [(key, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for key, text in rows]
    first: dict[tuple, int] = {}
    for key, own in words:
        for i in range(len(own) - 12) if key is not None else ():
            window = tuple(own[i : i + 13])
            first[window] = min(first.get(window, key), key)
    out = []
    for key, own in words:
        gone = {i + k for i in range(len(own) - 12) if key is not None and first[tuple(own[i : i + 13])] < key for k in range(13)}
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        out.append((key, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def digests(found) -> list[tuple]:
    return sorted(((r[0], r[1], r[2], hashlib.sha256(r[3].encode()).hexdigest()) for r in found.collect()), key=str)


def test_removed_words_match_a_plain_search(spark, odd_docs):
    shared, other = prose(50, 60), prose(51, 13)
    extra = [
        (20, f"{prose(20, 15)} {shared} {prose(21, 9)}"), (21, f"{shared}\n{other}"), (22, f"{other} {prose(22, 5)} {other} x {shared}"),
        (23, " ".join(shared.split()[10:40])), (24, " ".join(shared.split()[5:17])), (25, prose(1)[:200]), (26, shared + " " + shared), (27, "la " * 40), (28, "la " * 30 + "x"),
        (29, shared.upper()), (21, prose(60)), (None, shared), (30, " ".join(reversed(shared.split()))), *[(100 + i, f"{prose(100 + i, i)} {other} {shared}") for i in range(40)],
    ]
    docs = odd_docs.select("doc_id", "text").unionAll(spark.createDataFrame(extra, "doc_id long, text string")).repartition(3)
    rows = [tuple(r) for r in docs.collect()]
    got = digests(repeats.without_repeats(docs))
    assert got == plain(rows)
    assert sum(r[2] for r in got) > 2000


def test_repeats_of_the_registered_table(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in repeats.document_repeats(spark, data_dir).collect()), key=str) == plain(rows)


def test_long_repeats_are_compacted_to_their_starts(spark):
    text = prose(5, 500)
    docs = spark.createDataFrame([(i, text, 0) for i in range(50)], "id long, text string, own long").select("id", "own", "text")
    assert [tuple(r)[2:] for r in repeats.compacted_paths(docs).collect()] == [(50, 0, 488)]


def test_no_documents(odd_docs):
    assert repeats.without_repeats(odd_docs.limit(0)).count() == 0
