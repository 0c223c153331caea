"""Exact search for the vectors with the highest inner products.

With one more component that gives every vector the same norm, a higher inner product with a
query is a smaller distance.  The index keys vectors by their nearest pivot and their distance
from it, and keeps them in that order, so that it consists of annuli around pivots.  By the
triangle inequality an annulus holds nothing for a query whose own distance from the pivot is
further from the annulus than the query's best matches so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.llm.shared import checkpointed

#: Pivots, and vectors that give every query its first matches; drawn by id.
PIVOTS, FIRST_LOOK = 32, 2_000
#: Vectors in an annulus, and queries that pass over the index together.
ANNULUS, TOGETHER = 1_024, 8_192
#: The id and the score of a match not found yet.
NO_ID, NO_SCORE = 2**63 - 1, 1 - 2**63


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; missing components are zero."""
    out = np.zeros((len(column), width))
    sizes = np.diff(column.offsets.to_numpy())
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products, exact; beyond 64 bits the largest or smallest long."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, queries.shape[1])
    if largest < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    whole = lambda m: np.array([[int(x) for x in row] for row in m], object).reshape(m.shape)
    return np.clip(whole(queries) @ whole(vectors).T, NO_SCORE + 1, -NO_SCORE).astype(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's k highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


class Matches:
    """The best matches so far of a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, top: float, k: int):
        self.own, self.queries, self.top, self.k = ids, queries, top, k
        self.ids, self.scores = np.full((len(ids), k), NO_ID), np.full((len(ids), k), NO_SCORE)
        self.floor = np.full(len(ids), -np.inf)

    def reach(self) -> np.ndarray:
        """How far from each query a vector may be that is as good as its k-th best match."""
        least = np.maximum(self.floor, np.where(self.ids[:, -1] < NO_ID, self.scores[:, -1], -np.inf))
        square = (self.queries**2).sum(axis=1) + self.top - 2 * least
        return np.sqrt(np.maximum(square, 0)) * (1 + 1e-9) + 1e-3

    def add(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare some of the queries with a block of vectors."""
        scores = _products(self.queries[rows], vectors)
        others = np.broadcast_to(ids, scores.shape).copy()
        own = others == self.own[rows, None]
        scores[own], others[own] = NO_SCORE, NO_ID
        self.ids[rows], self.scores[rows] = _best(np.concatenate([self.ids[rows], others], 1), np.concatenate([self.scores[rows], scores], 1), self.k)


def _lifted(vectors: np.ndarray, top: float) -> np.ndarray:
    return np.column_stack([vectors, np.sqrt(np.maximum(top - (vectors**2).sum(axis=1), 0))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best vectors other than itself.

    Both tables have vec_id and vector (array<double> of whole numbers).  Ties go to the smaller
    vec_id.  Rows whose vector is null, or holds nulls or numbers that are not finite, take no
    part; a shorter vector counts as filled up with zeros.

    Queries pass over the index in blocks of bounded size, and each task keeps only k matches
    for each.
    """
    usable = F.expr("vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf') AND NOT isnan(x))")
    vectors, queries = (t.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).where(usable) for t in (vectors, queries))
    width, top = vectors.agg(F.max(F.size("vector")), F.max(F.expr("aggregate(vector, 0D, (s, x) -> s + x * x)"))).first()
    width = max(width or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    top = top or 0.0
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIRST_LOOK).toArrow().combine_chunks()
    look = _matrix(drawn["vector"].combine_chunks(), width) if len(drawn) else np.zeros((0, width))
    pivots = _lifted(look[:PIVOTS], top)
    context = vectors.sparkSession.sparkContext

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(_lifted(_matrix(batch["vector"], width), top), pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(away.argmin(axis=1)), pa.array(away.min(axis=1))], ["vec_id", "vector", "pivot", "distance"])

    index = vectors.mapInArrow(place, "vec_id long, vector array<double>, pivot long, distance double")
    keys = ("pivot", "distance", "vec_id")
    index = checkpointed(index.repartitionByRange(*keys).sortWithinPartitions(*keys))

    def search(block: pa.Table) -> DataFrame:
        ids, own = block["vec_id"].to_numpy(), _matrix(block["vector"].combine_chunks(), width)
        first = Matches(ids, own, top, k)
        if len(drawn):
            first.add(np.arange(len(ids)), drawn["vec_id"].to_numpy(), look)
        floor = np.where(first.ids[:, -1] < NO_ID, first.scores[:, -1], -np.inf)
        shared = context.broadcast((ids, own, floor, _distances(np.column_stack([own, np.zeros(len(own))]), pivots)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, own, floor, away = shared.value
            found = Matches(ids, own, top, k)
            found.floor = floor
            for batch in batches:
                pivot, distance = batch["pivot"].to_numpy(), batch["distance"].to_numpy()
                starts = np.flatnonzero(np.concatenate([[True], pivot[1:] != pivot[:-1]])[:len(pivot)])
                for start, end in zip(starts, [*starts[1:], len(pivot)]):
                    for a in range(start, end, ANNULUS):
                        b, centre = min(a + ANNULUS, end), away[:, pivot[a]]
                        gap = np.maximum(distance[a] - centre, centre - distance[b - 1])
                        rows = np.flatnonzero(gap <= found.reach())
                        for r in range(0, len(rows), ANNULUS):
                            found.add(rows[r:r + ANNULUS], batch["vec_id"].to_numpy()[a:b], _matrix(batch["vector"].slice(a, b - a), width))
            there = (found.ids < NO_ID) & (found.scores >= floor[:, None])
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, there.sum(axis=1))), pa.array(found.ids[there]), pa.array(found.scores[there])],
                                             ["query_id", "vec_id", "score"])

        return index.mapInArrow(run, "query_id long, vec_id long, score long")

    n = queries.count()
    blocks = max(1, -(-n // TOGETHER))
    block_of = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    found = search(queries.where(block_of == 0).toArrow())
    for i in range(1, blocks):
        found = found.union(search(queries.where(block_of == i).toArrow()))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
