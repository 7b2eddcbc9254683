"""Nearest vectors by inner product with learned partitions.

The neighbour graph of a sample is cut into balanced parts, so that neighbours mostly share a
part. A small classifier learns which parts hold a vector's neighbours. It places every vector in
one part and sends every query to its most probable parts, where candidates are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.llm.storage import bounded_sample, written

NEAREST = 20
#: Vectors the partitions are learned from.
SAMPLE = 8_000
GRAPH = 12
PART_ROWS, MAX_PARTS = 4_000, 256
#: Share of the sample's true neighbours that the parts which queries visit must hold.
COVER = 0.97
#: Vectors and queries that are compared at once.
BLOCK = 4_096


class Partitions(NamedTuple):
    """A classifier with one hidden layer, and the probability that the parts a query visits must add up to."""

    layers: tuple[np.ndarray, ...]
    mass: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum(x @ w1 + b1, 0) @ w2 + b2

    def ordered(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's parts, most probable first, and the probability of those before each."""
        scores = self.scores(x)
        order = np.argsort(-scores, axis=1, kind="stable")
        p = np.exp(np.take_along_axis(scores, order, 1) - scores.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        return order, np.cumsum(p, 1) - p


def _nearest(x: np.ndarray, k: int) -> np.ndarray:
    out = np.empty((len(x), k), np.int64)
    for at in range(0, len(x), 1024):
        s = x[at : at + 1024] @ x.T
        s[np.arange(len(s)), at + np.arange(len(s))] = -np.inf
        out[at : at + 1024] = np.argpartition(-s, k - 1, axis=1)[:, :k]
    return out


def cut_graph(x: np.ndarray, near: np.ndarray, parts: int, turns: int = 15) -> np.ndarray:
    """Balanced parts of a neighbour graph: halve by the main direction, then let vectors move to
    the part of most of their neighbours while it has room."""
    own = np.zeros(len(x), np.int64)
    groups, made = [(np.arange(len(x)), parts)], 0
    while groups:
        rows, n = groups.pop()
        if n == 1 or len(rows) < 2:
            own[rows], made = made, made + 1
            continue
        centred = x[rows] - x[rows].mean(0)
        axis = np.linalg.svd(centred[:2000], full_matrices=False)[2][0]
        order = rows[np.argsort(centred @ axis, kind="stable")]
        cut = len(rows) * (n // 2) // n
        groups += [(order[:cut], n // 2), (order[cut:], n - n // 2)]
    room = int(1.1 * len(x) / parts) + 1
    for _ in range(turns):
        votes = np.zeros((len(x), parts))
        np.add.at(votes, (np.repeat(np.arange(len(x)), near.shape[1]), own[near].ravel()), 1)
        np.add.at(votes, (near.ravel(), np.repeat(own, near.shape[1])), 1)
        best = votes.argmax(1)
        gain = votes.max(1) - votes[np.arange(len(x)), own]
        sizes = np.bincount(own, minlength=parts)
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if sizes[best[i]] < room:
                sizes[own[i]] -= 1
                sizes[best[i]] += 1
                own[i] = best[i]
    return own


def learn(x: np.ndarray, parts: int, hidden: int = 128, epochs: int = 30) -> Partitions:
    """Cut the sample's neighbour graph and train the classifier on its vectors."""
    rng = np.random.default_rng(0)
    if parts < 2 or len(x) <= 2 * GRAPH:
        return Partitions((np.zeros((x.shape[1], 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)), 0.0)
    near = _nearest(x, GRAPH)
    own = cut_graph(x, near, parts)
    goal = np.zeros((len(x), parts))
    np.add.at(goal, (np.repeat(np.arange(len(x)), GRAPH), own[near].ravel()), 1 / GRAPH)
    goal = (goal + np.eye(parts)[own]) / 2
    held = rng.random(len(x)) < 0.1
    size = np.abs(x).mean() * np.sqrt(x.shape[1]) + 1e-12
    w = [rng.normal(size=(x.shape[1], hidden)) / size / np.sqrt(x.shape[1]), np.zeros(hidden), rng.normal(size=(hidden, parts)) / np.sqrt(hidden), np.zeros(parts)]
    m, v, step = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w], 0
    rows = np.flatnonzero(~held)
    for _ in range(epochs):
        for pick in np.array_split(rng.permutation(rows), max(1, len(rows) // 256)):
            h = np.maximum(x[pick] @ w[0] + w[1], 0)
            s = h @ w[2] + w[3]
            p = np.exp(s - s.max(1, keepdims=True))
            d = (p / p.sum(1, keepdims=True) - goal[pick]) / len(pick)
            back = (d @ w[2].T) * (h > 0)
            step += 1
            for q, g, a, b in zip(w, (x[pick].T @ back, back.sum(0), h.T @ d, d.sum(0)), m, v):
                a += 0.1 * (g - a)
                b += 0.01 * (g * g - b)
                q -= 0.005 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-9)
    model = Partitions(tuple(w), 1.0)
    placed = model.scores(x).argmax(1)
    test = np.flatnonzero(held)
    order, before = model.ordered(x[test])
    mass = np.empty_like(before)
    np.put_along_axis(mass, order, before, 1)
    needed = np.take_along_axis(mass, placed[near[test]], 1).ravel()
    return Partitions(tuple(w), float(np.quantile(needed, COVER)) if len(needed) else 1.0)


def usable(vector: Column) -> Column:
    """Vectors without NULL or non-finite components that are not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def routed(vectors: DataFrame, model: Partitions, size: int, mass: float = 0.0) -> DataFrame:
    """(id, vector, part) with each vector's most probable part and, for queries, those after it until
    their probabilities add up to more than ``mass``: a query that is easy to place visits few."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order, before = model.ordered(_matrix(batch.column(1), size))
                at, place = np.nonzero(before <= mass)
                parts = pa.array(order[at, place].astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)), parts], ["id", "vector", "part"])

    return vectors.mapInArrow(rows, "id bigint, vector array<double>, part int")


def best_in_block(queries: pa.Table, rows: pa.Table, size: int, nearest: int) -> pa.Table:
    """Each query's nearest rows of one block; equal vectors get equal scores, ties go to the smaller id."""
    names = ["query_id", "vec_id", "score"]
    found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
    if queries.num_rows and rows.num_rows:
        q, c = (_matrix(t.column("vector").combine_chunks(), size) for t in (queries, rows))
        ids = rows.column("id").to_numpy()
        scores = q @ c.T
        margin = 1e-9 * (np.abs(q).max() * np.abs(c).max() * size)
        k = min(nearest + 1, len(ids))  # one more, since a query may meet itself
        least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k] - margin
        for i, own in enumerate(queries.column("id").to_numpy()):
            near = np.flatnonzero((scores[i] >= least[i]) & (ids != own))
            exact = (c[near] * q[i]).sum(1)
            order = np.lexsort((ids[near], -exact))[:nearest]
            for out, values in zip(found, (np.full(len(order), own), ids[near][order], exact[order])):
                out.append(values)
    return pa.table([np.concatenate(x) for x in found], names)


def nearest(vectors: DataFrame, is_query: Column, id: str = "vec_id", vector: str = "embedding", count: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that ``is_query`` selects, its ``count`` nearest
    others by inner product.

    Vectors that are NULL, zero, or hold NULL or non-finite components take no part, nor do those
    whose length is not the table's most frequent one.
    """
    good = vectors.filter(usable(F.col(vector)))
    lengths = good.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths["size"] if lengths else 1
    plain = lambda df: df.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    good = good.filter(F.size(vector) == size)
    total = lengths["count"] if lengths else 0
    sample = plain(bounded_sample(good, id, SAMPLE)).toArrow()
    x = _matrix(sample.column("vector").combine_chunks(), size) if total else np.zeros((0, size))
    model = learn(x, min(MAX_PARTS, round(total / PART_ROWS)))
    rows = written(routed(plain(good), model, size), "nearest-rows")
    queries = written(routed(plain(good.filter(is_query)), model, size, model.mass), "nearest-queries")
    blocks = lambda df: df.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n"))
    grid = written(blocks(rows).withColumnRenamed("n", "r").join(blocks(queries).withColumnRenamed("n", "q"), "part"), "nearest-grid")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = queries.join(grid, "part").select("id", "vector", "part", own("q").alias("qb"), each("r").alias("rb"))
    right = rows.join(grid, "part").select("id", "vector", "part", each("q").alias("qb"), own("r").alias("rb"))

    def best(a: pa.Table, b: pa.Table) -> pa.Table:
        return best_in_block(a, b, size, count)

    keys = ["part", "qb", "rb"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(best, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every row whose vec_id is divisible by 20."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"), F.col("vec_id") % 20 == 0)
