"""Phrases against plain counting of every phrase."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

from pulsewatch.llm import collocations
from tests.llm.conftest import prose


def plain(rows: list[tuple[str | None, str | None]], best: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    total: Counter = Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + m]) for m in (1, 2, 3, 4) for i in range(len(words) - m + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        covered = {p[i : i + m] for p, b in candidates.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if 100 * b >= 80 * f[p[i : i + m]]}
        found = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_phrases_match_plain_counting(spark, odd_docs):
    rows = [(r["text"], r["lang"]) for r in odd_docs.collect()]
    rows += [(f"In the End, {prose(i, 30)} new\tYork  City is big! the the the\x0bthe end of née {'x ' * (i % 3)}", ("en", None, "de")[i % 3]) for i in range(400)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    got = sorted(tuple(r) for r in collocations.collocations(docs, best=8).collect())
    want = plain(rows, 8)
    assert len(want) > 20 and got == want


def test_phrases_of_the_registered_table(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("text", "lang").collect()]
    got = sorted(tuple(r) for r in collocations.document_collocations(spark, data_dir).collect())
    assert got and got == plain(rows, collocations.BEST)


def test_no_documents(odd_docs):
    assert collocations.collocations(odd_docs.select("text", "lang").limit(0)).count() == 0
