"""Approximate nearest neighbours by stable projections, a kd-tree and a chi-square test.

Vectors are projected to a few dimensions with random normal weights. The normal law is
2-stable: the squared distance of two projections is their squared true distance times a
chi-square variable with one degree of freedom per dimension. Candidates are measured on the
original vectors in order of projected distance. Once the next one lies so far out that a
neighbour closer than the current k-th would project there with a probability of at most
`miss`, the search stops.

One kd-tree over the projections splits all rows into cells. A query first searches its own
cell, which tells how far its k-th neighbour is at most. It then visits only those other cells
whose bounding box the same test doesn't rule out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.session import ship_package

#: Rows per block, queries per visit and projected dimensions (even).
ROWS, QUERIES, DIMENSIONS = 4096, 16_384, 12
#: Most levels of the tree, and points per cell that it is fitted on. Larger cells are cut into blocks.
LEVELS, FIT = 11, 16


def chi_square_quantile(dimensions: int, p: float) -> float:
    """Value that a chi-square variable with an even number of degrees stays below with probability p."""
    below = lambda x: 1 - math.exp(-x / 2) * sum((x / 2) ** j / math.factorial(j) for j in range(dimensions // 2))
    low, high = 0.0, 1.0
    while below(high) < p:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < p else (low, middle)
    return high


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of lists of equal length as rows of a matrix."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def project(vectors: pa.Array) -> np.ndarray:
    """Projections of vectors of any length; vectors of one length share their random weights."""
    points, lengths = np.zeros((len(vectors), DIMENSIONS)), vectors.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        own = lengths == length
        points[own] = matrix(vectors.filter(pa.array(own))) @ np.random.default_rng(7).standard_normal((length, DIMENSIONS))
    return points


class CellTree:
    """Balanced kd-tree of `2 ** levels` cells, each node split at the median of its widest dimension."""

    def __init__(self, points: np.ndarray, levels: int):
        self.levels = levels
        self.widest, self.cut = np.zeros(2 ** levels - 1, np.int64), np.zeros(2 ** levels - 1)
        members = [np.arange(len(points))]
        for node in range(len(self.cut)):
            own = points[members[node]]
            if len(own):
                self.widest[node] = np.ptp(own, axis=0).argmax()
                self.cut[node] = np.median(own[:, self.widest[node]])
            above = own[:, self.widest[node]] > self.cut[node]
            members += [members[node][~above], members[node][above]]

    def cells(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for _ in range(self.levels):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.widest[node]] > self.cut[node])
        return node - len(self.cut)


class Block:
    """The vectors of one block, ready to be searched for up to `k` neighbours."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, points: np.ndarray, k: int, miss: float):
        # Of equal vectors, no more than the k + 1 smallest ids can matter to a query.
        packed = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
        same = np.unique(packed, return_inverse=True)[1]
        order = np.lexsort((ids, same))
        first = np.flatnonzero(np.diff(same[order], prepend=-1))
        copies = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
        kept = order[copies <= k]
        self.ids, self.vectors, self.points, self.k = ids[kept], vectors[kept], points[kept], k
        self.reach = chi_square_quantile(DIMENSIONS, 1 - miss)

    def search(self, own_id: int, query: np.ndarray, point: np.ndarray, bound: float = math.inf) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and distances of the nearest rows found within `bound`, and how many rows were measured."""
        gap = ((self.points - point) ** 2).sum(1)
        order = np.flatnonzero((gap <= self.reach * bound ** 2) & (self.ids != own_id))
        order = order[np.argsort(gap[order])]
        rows, distances, step = np.zeros(0, np.int64), np.zeros(0), 4 * self.k
        at = 0
        while at < len(order) and gap[order[at]] <= self.reach * bound ** 2:
            more = order[at:at + step]
            rows = np.append(rows, more)
            distances = np.append(distances, np.sqrt(((self.vectors[more] - query) ** 2).sum(axis=1)))
            best = np.lexsort((self.ids[rows], distances))[:self.k]
            rows, distances = rows[best], distances[best]
            if len(rows) == self.k:
                bound = min(bound, distances[-1])
            at += len(more)
            step *= 2
        return self.ids[rows], distances, at


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) whose vector is there, finite in all components and not zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
        & ~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 10, miss: float = 0.1) -> DataFrame:
    """The k nearest rows of `vectors` found for each row of `queries` (both `vec_id`, `embedding`).

    Returns `query_id`, `rank` (from 1), `vec_id` and `score`, the Euclidean distance of the
    original vectors; equal distances rank by id. Rows without an id and vectors that are
    null, zero, or hold a null or non-finite component take no part, as query or candidate.
    Rows with the query's id are never its neighbours, nor are vectors of another length.
    Repeated query rows count once. With fewer than k candidates all are returned.

    The tree is fitted on a sample of about `FIT` points per cell, at most `FIT * 2 ** LEVELS`; every row is indexed.
    """
    ship_package(vectors.sparkSession)

    @F.arrow_udf("array<double>")
    def projection(embeddings: pa.Array) -> pa.Array:
        points = project(embeddings)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(points) + 1) * DIMENSIONS, pa.int32()), pa.array(points.ravel()))

    rows = usable(vectors).withColumn("point", projection("embedding"))
    total = usable(vectors).count()
    levels = min(LEVELS, max(0, math.ceil(math.log2(max(total, 1) / ROWS))))
    every = total // (FIT << levels) + 1
    sample = rows.where(F.pmod(F.xxhash64("vec_id", F.lit("fit")), F.lit(every)) == 0).select("point").collect() if levels else []
    tree = CellTree(np.array([r["point"] for r in sample]).reshape(-1, DIMENSIONS), levels)

    @F.arrow_udf("int")
    def cell(points: pa.Array) -> pa.Array:
        return pa.array(tree.cells(matrix(points) if len(points) else np.zeros((0, DIMENSIONS))), pa.int32())

    rows = rows.withColumn("cell", cell("point"))
    # One row per cell: its size and the bounding box of its points.
    sides = [f(F.get("point", F.lit(i))).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(DIMENSIONS)]
    found = {r["cell"]: r for r in rows.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), *sides).collect()}
    blocks = [math.ceil(found[c]["n"] / ROWS) if c in found else 0 for c in range(2 ** levels)]
    low, high = (np.array([[found[c][f"{name}{i}"] if c in found else math.inf for i in range(DIMENSIONS)] for c in range(2 ** levels)]) for name in ("low", "high"))
    reach = chi_square_quantile(DIMENSIONS, 1 - miss)

    @F.arrow_udf("array<int>")
    def other_cells(points: pa.Array, own: pa.Array, bounds: pa.Array) -> pa.Array:
        allowed = []
        for point, cell, bound in zip(matrix(points) if len(points) else [], own.to_pylist(), bounds.to_pylist()):
            gap = (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(1)
            allowed.append([c for c in np.flatnonzero(gap <= reach * bound ** 2).tolist() if c != cell and blocks[c]])
        return pa.array(allowed, pa.list_(pa.int32()))

    in_cell = lambda c: F.element_at(F.lit(blocks), F.col(c) + 1)
    asked = usable(queries).distinct().withColumn("point", projection("embedding"))
    chunks = max(1, math.ceil(asked.count() / QUERIES))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    dealt = (rows.withColumn("block", F.pmod(F.xxhash64("vec_id", "embedding"), in_cell("cell")).cast("int"))
             .withColumn("length", F.size("embedding")).withColumn("chunk", numbers(F.lit(chunks))))
    # New names throughout: both sides may stem from one table.
    asked = asked.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"), F.col("point").alias("at"), cell("point").alias("own"),
                         F.size("embedding").alias("length"), F.xxhash64("embedding").alias("vector"))
    asked = asked.withColumn("chunk", F.pmod("vector", F.lit(chunks)).cast("int"))
    place = ["cell", "block", "length", "chunk"]

    def visit(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        parts = {"query_id": [np.zeros(0, np.int64)], "vector": [np.zeros(0, np.int64)], "vec_id": [np.zeros(0, np.int64)], "score": [np.zeros(0)]}
        if candidates.num_rows and queries.num_rows:
            block = Block(candidates["vec_id"].to_numpy(), matrix(candidates["embedding"]), matrix(candidates["point"]), k, miss)
            for own_id, vector, query, point, bound in zip(queries["query_id"].to_pylist(), queries["vector"].to_pylist(), matrix(queries["query"]),
                                                           matrix(queries["at"]), queries["bound"].to_pylist()):
                ids, scores, _ = block.search(own_id, query, point, bound)
                for name, values in (("query_id", np.full(len(ids), own_id)), ("vector", np.full(len(ids), vector)), ("vec_id", ids), ("score", scores)):
                    parts[name].append(values)
        return pa.table({name: np.concatenate(values) for name, values in parts.items()})

    def search(visits: DataFrame) -> DataFrame:
        visits = visits.where(in_cell("cell") > 0).withColumn("block", numbers(in_cell("cell")))
        return dealt.groupBy(*place).cogroup(visits.groupBy(*place)).applyInArrow(visit, "query_id long, vector long, vec_id long, score double")

    rank = F.row_number().over(Window.partitionBy("query_id", "vector").orderBy("score", "vec_id"))
    near = search(asked.withColumn("cell", F.col("own")).withColumn("bound", F.lit(math.inf))).withColumn("rank", rank).where(F.col("rank") <= k)
    if levels:
        bounds = near.where(F.col("rank") == k).select("query_id", "vector", F.col("score").alias("bound"))
        further = asked.join(bounds, ["query_id", "vector"], "left").withColumn("bound", F.coalesce("bound", F.lit(math.inf)))
        further = further.withColumn("cell", F.explode(other_cells("at", "own", "bound")))
        near = near.drop("rank").unionByName(search(further)).withColumn("rank", rank)
    return near.select("query_id", "rank", "vec_id", "score").where(F.col("rank") <= k)
