"""Find licence notices in texts and name their family.

A notice may stand where most of its word pairs lie close together. A logistic regression over
word pairs and words, trained on varied copies of known notices and on ordinary paragraphs, then
names the family of that place. Its threshold is set on held-out samples, so that ordinary
paragraphs stay unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm.storage import bounded_sample
from pulsewatch.llm.wordarrays import blocks, mix, text_buffers, words_of

#: Notices by family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
    ],
    "lgpl": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ],
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
    ],
    "mpl": [
        "Licensed under the Mozilla Public License, Version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "bsd": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-nc-sa": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc-nd": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
}
#: Notices of licences that belong to no family: of each pair, the first is trained on as unknown and the second
#: is held out for the threshold.
OTHERS = [
    ("Licensed under the Eclipse Public License, Version 2.0.", "Licensed under the European Union Public Licence, Version 1.2."),
    ("Released under the Boost Software License.", "Released under the Artistic License."),
    ("Released under the zlib License.", "Released under the PostgreSQL License."),
    ("This work is licensed under the SIL Open Font License, version 1.1.", "This work is licensed under the GNU Free Documentation License, version 1.3."),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.", "This file is subject to the terms of the Common Development and Distribution License."),
]
FAMILIES = list(NOTICES)
#: Share of a notice's word pairs that its place in a text must hold, and how much longer than the
#: notice the place may be.
SHARED, LONGER = 0.6, 1.5
#: Ordinary paragraphs the classifier is trained on, and the documents they come from.
SAMPLE_PARAGRAPHS, SAMPLE_DOCS = 4_000, 2_000
#: Longer paragraphs are read in overlapping stretches of this many words.
STRETCH = 60

_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Stretches(NamedTuple):
    """Features (hashes of words and word pairs) of stretches; both arrays run in parallel."""

    feature: np.ndarray
    stretch: np.ndarray
    text: np.ndarray  # of each stretch
    heads: np.ndarray  # first word of each stretch, and the number of words
    words: np.ndarray  # hashes
    line: np.ndarray  # of each word, within its text


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(3) + words[1:])


def stretches(texts: pa.Array, shift: int = 0) -> Stretches:
    """Cut texts at lines without a word, and long paragraphs after 60 words, counted from ``shift``."""
    raw, off = text_buffers(texts)
    words = words_of(texts, lower=True, word_bytes=_ALNUM)
    n = len(words.hashes)
    ends = np.flatnonzero(raw == 10)
    line = np.searchsorted(ends, words.starts)
    text = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    new = np.ones(n, bool)
    new[1:] = (line[1:] > line[:-1] + 1) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    place = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
    new |= (place + shift) % STRETCH == 0
    stretch = np.cumsum(new) - 1
    joined = stretch[1:] == stretch[:-1]
    pairs = _pairs(words.hashes)[joined] if n else words.hashes
    heads = np.flatnonzero(new)
    before = np.searchsorted(ends, off[:-1])
    return Stretches(
        np.concatenate([words.hashes, pairs]), np.concatenate([stretch, stretch[1:][joined]]),
        text[heads], np.append(heads, n), words.hashes, line - before[text],
    )


class Notice(NamedTuple):
    text: int
    family: int
    begin: int  # first word
    end: int
    pairs: int  # word pairs that it shares with the known notice


class Classifier(NamedTuple):
    features: np.ndarray  # sorted hashes
    weights: np.ndarray  # (features + 1, families + 1); the last row is the bias, the last class is ordinary
    threshold: float
    pairs: np.ndarray  # (notices, features): which word pairs each notice has
    family: np.ndarray

    def presence(self, found: Stretches) -> tuple[np.ndarray, np.ndarray]:
        """Stretches with a known feature, and which features each has."""
        at = np.minimum(np.searchsorted(self.features, found.feature), len(self.features) - 1)
        hit = self.features[at] == found.feature
        has_pair = np.zeros(len(found.text), bool)
        has_pair[found.stretch[hit & self.pairs.any(0)[at]]] = True
        hit &= has_pair[found.stretch]
        rows, where = np.unique(found.stretch[hit], return_inverse=True)
        x = np.zeros((len(rows), len(self.features) + 1), np.float32)
        x[where, at[hit]] = 1
        x[:, -1] = 1
        return rows, x

    def families(self, x: np.ndarray) -> np.ndarray:
        """Family number of each row, -1 for unknown."""
        p = _softmax(x @ self.weights)[:, :-1]
        best = p.argmax(1)
        own, other = self.compared(x, best)
        return np.where((p.max(1) >= self.threshold) & (own >= SHARED) & (own >= other), best, -1)

    def compared(self, x: np.ndarray, family: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest share that each row has of a notice of its ``family``, and of any other notice."""
        shared = (x[:, :-1] @ self.pairs.T) / self.pairs.sum(1)
        mine = self.family[None, :] == family[:, None]
        return np.where(mine, shared, 0).max(1, initial=0), np.where(mine, 0, shared).max(1, initial=0)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Feature number of each hash, -1 for unknown."""
        at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        return np.where(self.features[at] == hashes, at, -1)

    def places(self, pairs: np.ndarray, notice: int) -> Iterator[tuple[int, int]]:
        """First word and end of each place that holds most of a notice, given a stretch's word pairs."""
        wanted = self.pairs[notice].sum()
        at = np.flatnonzero((pairs >= 0) & (self.pairs[notice][pairs] > 0))
        while len(at) >= SHARED * wanted:
            inside = [at[(at >= begin) & (at < begin + LONGER * wanted + 1)] for begin in at]
            held = [len(np.unique(pairs[x])) for x in inside]
            most = max(held)
            if most < SHARED * wanted:
                return
            best = inside[len(held) - 1 - held[::-1].index(most)]  # the last such start leaves out stray pairs before the notice
            yield int(best[0]), int(best[-1]) + 2
            at = at[(at < best[0]) | (at > best[-1])]

    def notices(self, found: Stretches) -> Iterator[Notice]:
        """The notices in each stretch."""
        rows, x = self.presence(found)
        likely = (x[:, :-1] @ self.pairs.T) / self.pairs.sum(1) >= SHARED
        for row in np.flatnonzero(likely.any(1)):
            head, end = found.heads[rows[row]], found.heads[rows[row] + 1]
            words = found.words[head:end]
            single, double = self.numbers(words), self.numbers(_pairs(words))
            spans = sorted({span for notice in np.flatnonzero(likely[row]) for span in self.places(double, notice)})
            own = np.zeros((len(spans), x.shape[1]), np.float32)
            own[:, -1] = 1
            for features, (a, b) in zip(own, spans):
                present = np.concatenate([single[a:b], double[a : b - 1]])
                features[present[present >= 0]] = 1
            families = self.families(own)
            held = np.where(self.family[None, :] == families[:, None], own[:, :-1] @ self.pairs.T, 0).max(1, initial=0)
            for family, pairs, (a, b) in zip(families, held, spans):
                if family >= 0:
                    yield Notice(int(found.text[rows[row]]), int(family), int(head + a), int(head + b), int(pairs))


def merged(notices: list[Notice]) -> list[Notice]:
    """The notices by place, each once: overlapping finds of one family are made one, and of two families the
    find that holds more of its notice stays."""
    out: list[Notice] = []
    for notice in sorted(notices, key=lambda n: (n.begin, n.end)):
        while out and notice.begin < out[-1].end:
            last = out[-1]
            if last.family == notice.family:
                notice = notice._replace(begin=last.begin, end=max(last.end, notice.end), pairs=max(last.pairs, notice.pairs))
            elif last.pairs >= notice.pairs:
                break
            out.pop()
        else:
            out.append(notice)
    return out


def _softmax(z: np.ndarray) -> np.ndarray:
    p = np.exp(z - z.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def varied(notices: list[str], copies: int = 60) -> list[str]:
    """The notices, each followed by copies with a few words left out or swapped for others, version numbers
    more often than the rest."""
    rng = np.random.default_rng(0)
    texts = []
    for notice in notices:
        texts.append(notice)
        for _ in range(copies):
            words = np.array(notice.split(), object)
            words[rng.random(len(words)) < np.where([any(map(str.isdigit, w)) for w in words], 0.4, 0.08)] = "other"
            texts.append(" ".join(words[rng.random(len(words)) > 0.08]))
    return texts


def train(ordinary: list[str], turns: int = 300) -> Classifier:
    """Fit on varied notices, ``ordinary`` paragraphs and other licences. A fifth of the samples and all copies of
    the licences held out set the threshold. Copies that have lost what tells their family from another are left out."""
    notices = [(number, text) for number, group in enumerate(NOTICES.values()) for text in group]
    known = stretches(pa.array([text for _, text in notices]))
    features = np.unique(known.feature)
    words = np.unique(words_of(pa.array([text for _, text in notices]), lower=True, word_bytes=_ALNUM).hashes)
    pairs = np.zeros((len(notices), len(features)), np.float32)
    pairs[known.text[known.stretch], np.searchsorted(features, known.feature)] = 1
    pairs[:, np.isin(features, words)] = 0
    blank = Classifier(features, np.zeros((len(features) + 1, len(FAMILIES) + 1), np.float32), 0.5, pairs, np.array([n for n, _ in notices]))
    texts = varied([text for _, text in notices])
    labels = np.repeat([number for number, _ in notices], len(texts) // len(notices)).tolist()
    unseen = varied([second for _, second in OTHERS])
    rng = np.random.default_rng(1)
    # fragments of notices are ordinary too: a few of their words in a row say nothing
    scraps = [" ".join(rng.permutation(text.split())[:4]) for text in texts[::3]]
    samples = pa.array([*texts, *(" ".join(t.split()) for t in ordinary), *scraps, *varied([first for first, _ in OTHERS]), *unseen], pa.string())
    labels = np.array(labels + [len(FAMILIES)] * (len(samples) - len(labels)))
    found = stretches(samples)
    rows, x = blank.presence(found)
    sample = found.text[rows]
    own, other = blank.compared(x, labels[sample])
    clear = (labels[sample] == len(FAMILIES)) | (own > other)
    sample, x = sample[clear], x[clear]
    y = labels[sample]
    held = (rng.random(len(x)) < 0.2) | (sample >= len(samples) - len(unseen))
    w, goal = np.zeros(blank.weights.shape), np.eye(len(FAMILIES) + 1)[y]
    for _ in range(turns):
        p = _softmax(x[~held] @ w)
        w -= 2.0 * (x[~held].T @ (p - goal[~held]) / max(1, (~held).sum()) + 1e-5 * w)
    p = _softmax(x[held] @ w)[:, :-1].max(1, initial=0)
    usual = p[y[held] == len(FAMILIES)]
    return blank._replace(weights=w.astype(np.float32), threshold=float(np.clip(usual.max(initial=0) if len(usual) else 0.5, 0.5, 0.9)))


def licence_notices(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, notices): every licence notice of each text as (paragraph, family), in order; ``paragraph``
    is the line on which the notice starts, counted from 0. A notice may run over several lines, but
    not over an empty one. NULL and empty texts have none."""
    lines = F.explode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("line")
    ordinary = bounded_sample(docs, key, SAMPLE_DOCS).select(lines).filter(~F.lower("line").rlike("licen[cs]e|permission|redistribut"))
    sample = ordinary.distinct().orderBy(F.xxhash64("line"), "line").limit(SAMPLE_PARAGRAPHS).collect()
    model = train([row["line"] for row in sample])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string())]))
        for batch in batches:
            listed: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for start, end in blocks(batch.column(1)):
                both = [stretches(batch.column(1)[start:end], shift) for shift in (0, STRETCH // 2)]
                for n in merged([notice for found in both for notice in model.notices(found)]):
                    listed[start + n.text].append({"paragraph": int(both[0].line[n.begin]), "family": FAMILIES[n.family]})
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(listed, kind)], ["id", "notices"])

    kind = docs.schema[key].dataType.simpleString()
    picked = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return picked.mapInArrow(rows, f"id {kind}, notices array<struct<paragraph:int,family:string>>")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families of every row of ``documents``, with the paragraphs of their notices."""
    found = licence_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
    listed = F.transform("notices", lambda n: F.concat_ws(":", n["family"], n["paragraph"]))
    return found.select(
        F.col("id").alias("doc_id"), F.size("notices").cast("long").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct("notices.family")), ",").alias("families"), F.array_join(listed, ",").alias("notices"),
    )
