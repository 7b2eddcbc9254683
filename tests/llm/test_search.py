"""Archives and vector search against brute force."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from pulsewatch.llm import archives, neighbours
from pulsewatch.llm.losertree import merge_runs

PAGES = "page_id long, url string, html string, captured_at string"


def test_merging_runs_keeps_order():
    rng = np.random.default_rng(0)
    for n in range(8):
        runs = [sorted(rng.integers(0, 50, rng.integers(0, 9)).tolist()) for _ in range(n)]
        assert list(merge_runs(runs, lambda x: x)) == sorted(sum(runs, []))


def test_archives_read_back(spark, tmp_path):
    big = "<p>é" * 400
    rows = [(1, "http://b.example.org/x", big), (2, "http://a.example.org/", "WARC/1.1\r\n\r\nsmall"), (3, "http://b.example.org/x", big), (4, None, None), (5, "nothing\r\n", "")]
    pages = spark.createDataFrame([(*row, "2024-01-01T00:00:00Z") for row in rows], PAGES)
    path = str(tmp_path / "archives")
    archives.write_archives(pages, path)
    found = archives.capture_index(spark, path, [(")", "2024-01-01T00:00:00Z", 0), ("org,example,b)/x", "2024-01-01T00:00:00Z", 2)]).orderBy("range", "position").collect()
    by_id = {r["page_id"]: r for r in found}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert by_id[page]["payload_digest"] == hashlib.sha1(payload).hexdigest() and by_id[page]["payload_bytes"] == len(payload)
    assert {i: (r["record_type"], r["refers_to"]) for i, r in by_id.items() if r["refers_to"]} == {1: ("revisit", 3)}
    assert [r["url_key"] for r in found] == sorted(r["url_key"] for r in found)


def test_captures_of_several_times_are_ordered_across_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "RANGE_CAPTURES", 20)
    rng = np.random.default_rng(2)
    # later ids were often captured earlier; a third of the pages share one payload, and some rows come twice
    rows = [(i, f"http://site.example/{rng.integers(4)}", "same " * 300 if i % 3 else f"own {i}", f"20{rng.integers(10, 30)}-05-01T00:00:00Z") for i in range(300)]
    rows += [rows[3], rows[4], (None, None, "same " * 300, None), (None, "http://site.example/1", None, "2015-05-01T00:00:00Z")]
    pages = spark.createDataFrame(rows, PAGES)
    path, limits = str(tmp_path / "archives"), archives.key_limits(pages)
    archives.write_archives(pages, path)
    found = archives.capture_index(spark, path, limits).orderBy("range", "position").collect()
    order = [(r["url_key"], r["captured_at"], -1 if r["page_id"] is None else r["page_id"]) for r in found]
    assert order == sorted(order) and len(order) == len(rows) and len({r["range"] for r in found}) > 5
    assert all((r["refers_to"] == 299) == (r["page_id"] is not None and r["page_id"] % 3 > 0 and r["page_id"] != 299) for r in found)


def test_no_pages(spark, tmp_path):
    pages, path = spark.createDataFrame([], PAGES), str(tmp_path / "archives")
    archives.write_archives(pages, path)
    assert archives.capture_index(spark, path, archives.key_limits(pages)).count() == 0


def test_nearest_vectors_reach_the_required_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 300)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16))
    x = centres[rng.integers(0, 12, 2400)] + rng.normal(size=(2400, 16)) * 0.4
    x[50:90] = x[50]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, F.col("vec_id") % 50 == 0).collect()
    hits = total = 0
    for q in range(0, 2400, 50):
        s = (x * x[q]).sum(1)
        s[q] = -np.inf
        want = np.lexsort((np.arange(2400), -s))[:20]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r[0] for r in own] == list(range(1, 21)) and all(abs(s[v] - score) < 1e-9 for _, v, score in own)
        hits, total = hits + len(set(want) & {v for _, v, _ in own}), total + 20
    assert hits / total >= 0.9


def test_queries_meet_a_small_share_of_clustered_vectors():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(300, 32))
    x = centres[rng.integers(0, 300, 50_000)] + rng.normal(size=(50_000, 32)) * 0.3
    model = neighbours.learn(x[:8_000], 13)
    part, queries = model.scores(x).argmax(1), x[::500]
    order, before = model.ordered(queries)
    visited = [set(row[low <= model.mass].tolist()) for row, low in zip(order, before)]
    near = np.argsort(-(queries @ x.T), axis=1)[:, 1:21]
    recall = np.mean([part[v] in own for own, row in zip(visited, near) for v in row])
    share = np.mean([np.isin(part, list(own)).mean() for own in visited])
    assert recall >= 0.9 and share < 1 / 3, (recall, share)


def test_no_vectors(spark):
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
