"""Token alignment against a plain walk over both tokenisers' own output."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsewatch.llm import alignment
from pulsewatch.llm.bytepairs import read_ranks


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, alignment.PIECE_FILE), "rb") as file:
        return folder, read_ranks(os.path.join(folder, alignment.BYTE_LEVEL_FILE)), file.read()


def plain_groups(folder: str, model: bytes, text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups by walking along both lists of tokens."""
    if not text:
        return []
    tokeniser = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokeniser.encode_special_tokens = True
    symbols = {c: b for b, c in zip([*range(33, 127), *range(161, 173), *range(174, 256)], map(chr, [*range(33, 127), *range(161, 173), *range(174, 256)]))}
    symbols |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in symbols.values())}
    encoded = tokeniser.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(symbols[c] for c in tokeniser.id_to_token(i))) for i in encoded.ids]
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
    whole = (" " + text).encode()
    if any(b"".join(raw for _, raw in side) != whole for side in (a, b)):
        return []
    ends = [np.cumsum([len(raw) for _, raw in side]).tolist() for side in (a, b)]
    places = [{end: k for k, end in enumerate(side, 1)} for side in ends]
    groups, i, j = [], 0, 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        m, n = places[0][cut], places[1][cut]
        groups.append(([x for x, _ in a[i:m]], [x for x, _ in b[j:n]]))
        i, j = m, n
    return groups


def test_links_match_a_plain_walk(spark, odd_docs, files):
    folder, ranks, model = files
    extra = ["naïve <|endoftext|> </s> 東京タワー 12345\n\n\n  x", "a▁b is changed by the second tokeniser", "    " * 50, "ไทยภาษา" * 30, "the the the"]
    docs = odd_docs.select("doc_id", "text").unionAll(spark.createDataFrame(list(enumerate(extra, 100)), "doc_id long, text string")).repartition(3)
    texts = [(r["doc_id"], r["text"]) for r in docs.collect()]
    groups = {key: plain_groups(folder, model, text) for key, text in texts}
    links = {key: Counter((a, b) for one, two in found for a in one for b in two) for key, found in groups.items()}
    count = Counter(link for found in links.values() for link in found)
    top: dict[int, int] = {}
    for (a, _), n in count.items():
        top[a] = max(top.get(a, 0), n)
    rows = {r["doc_id"]: r for r in alignment.token_links(docs, ranks, model).collect()}
    assert len(rows) == len(texts)
    for key, found in groups.items():
        row, own = rows[key], links[key]
        shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        assert row["digest"] == (hashlib.sha256(shown.encode()).hexdigest() if found else "")
        assert (row["n_a"], row["n_b"], row["n_groups"]) == (sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found))
        assert row["n_links"] == sum(own.values())
        assert row["n_best"] == sum(n for link, n in own.items() if count[link] == top[link[0]])
        assert row["count_sum"] == sum(n * count[link] for link, n in own.items())
    assert rows[101]["n_a"] == 0 and rows[100]["n_a"] > 0


def test_no_documents(odd_docs, files):
    assert alignment.token_links(odd_docs.limit(0), *files[1:]).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60))), min_size=1, max_size=4))
def test_common_ends_are_all_found(texts):
    a, b, starts = [], [], []
    for i, (one, two) in enumerate(texts):
        starts.append(len(a))
        a += [100 * i + x for x in sorted(one | {61})]
        b += [100 * i + x for x in sorted(two | {61})]
    found = alignment.shared_ends(np.array(a), np.array(b), np.array(starts))
    assert [a[i] for i in found] == sorted(set(a) & set(b))
