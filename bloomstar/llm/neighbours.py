"""Exact nearest neighbours by blocks of small integers.

Vectors are gathered into blocks. Every block of queries meets every block of
vectors, and the products of their vectors, rounded to 8-bit integers, give all
distances of the tile at once. How far rounding moved each vector is known, so
each distance has a lower and an upper bound. Only pairs whose lower bound is
within reach of the query's nearest so far are worked out again from the
original numbers; a heap for each query keeps the nearest of those. As the
bounds always hold, no neighbour is lost.

The work grows with the number of queries times the number of vectors. Spark
deals out the tiles; a task holds two blocks and the heaps of a few blocks of
queries, whatever the size of the tables.

Vectors that are null, all zero, or hold null or non-finite entries take no
part, nor do rows without an id. Vectors shorter than the longest count as
filled up with zeros. Of rows that share an id, the one with the smallest vector
counts. Ties go to the smaller id. Without queries or vectors there are no rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bloomstar.llm.vectors import to_matrix, usable_vectors
from bloomstar.session import materialize

#: Vectors in a block, and queries in a block.
BLOCK, QUERY_BLOCK = 2048, 512

#: A task keeps the heaps of so many blocks of queries before it hands on what they hold.
OPEN_BLOCKS = 64

#: Sums of so many products of 8-bit integers are exact in single precision.
_EXACT_WIDTH = 1024

#: Pairs whose distance is worked out at once.
_PAIRS = 1 << 16


@dataclass
class Block:
    """Vectors with their ids, and the same vectors rounded: ``vectors`` is about ``codes`` times ``scale``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    norm: np.ndarray
    error: np.ndarray

    @classmethod
    def read(cls, ids: bytes, vectors: bytes, width: int) -> Block:
        numbers = np.frombuffer(ids, np.int64)
        single = len(vectors) == 4 * width * len(numbers)
        exact = np.frombuffer(vectors, np.float32 if single else np.float64).reshape(len(numbers), width).astype(np.float64)
        scale = np.abs(exact).max(axis=1) / 127
        codes = np.rint(exact / scale[:, None]).astype(np.int8)
        rounded = codes * scale[:, None]
        norm = (rounded**2).sum(axis=1)
        # The last term covers what double precision loses in the tile's distances.
        return cls(numbers, exact, codes, scale, norm, np.sqrt(((exact - rounded) ** 2).sum(axis=1)) + 1e-7 * np.sqrt(norm))


def _pack(ids: np.ndarray, vectors: np.ndarray, keep: int) -> tuple[bytes, bytes]:
    """A block as bytes, in single precision if that loses nothing, with the ``keep`` smallest ids of equal vectors."""
    order = np.argsort(ids)
    ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
    _, which = np.unique(vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_inverse=True)
    grouped = np.argsort(which, kind="stable")
    place = np.arange(len(ids)) - np.searchsorted(which[grouped], which[grouped])
    rows = np.sort(grouped[place < keep])
    single = vectors[rows].astype(np.float32)
    return ids[rows].tobytes(), (single if (single == vectors[rows]).all() else vectors[rows]).tobytes()


def to_blocks(rows: DataFrame, width: int, size: int, keep: int) -> DataFrame:
    """``rows`` (id, vector) as blocks of about ``size``; of equal vectors within a block, those with the ``keep`` smallest ids."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = np.zeros(0, np.int64), np.zeros((0, width))
        for batch in batches:
            ids = np.concatenate([ids, batch.column(0).to_numpy(zero_copy_only=False)])
            vectors = np.concatenate([vectors, to_matrix(batch.column(1), width)])
            while len(ids) >= size:
                yield row(ids[:size], vectors[:size])
                ids, vectors = ids[size:], vectors[size:]
        if len(ids):
            yield row(ids, vectors)

    def row(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        packed = _pack(ids, vectors, keep)
        return pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in packed], names=["ids", "vectors"])

    return rows.mapInArrow(pack, "ids binary, vectors binary")


class Nearest:
    """The ``k`` nearest vectors found so far for each query of a block."""

    def __init__(self, queries: Block, k: int) -> None:
        self.queries, self.k = queries, k
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        self.reach = np.full(len(queries.ids), np.inf)

    def add(self, found: Block) -> None:
        asked, k = self.queries, self.k
        product = sum(asked.codes[:, a : a + _EXACT_WIDTH].astype(np.float32) @ found.codes[:, a : a + _EXACT_WIDTH].T.astype(np.float32)
                      for a in range(0, asked.codes.shape[1], _EXACT_WIDTH)).astype(np.float64)
        about = np.sqrt(np.maximum(asked.norm[:, None] + found.norm - 2 * asked.scale[:, None] * found.scale * product, 0))
        error = asked.error[:, None] + found.error
        own = asked.ids[:, None] == found.ids
        upper = np.where(own, np.inf, about + error)
        reach = self.reach if len(found.ids) <= k else np.minimum(self.reach, np.partition(upper, k - 1, axis=1)[:, k - 1])
        query, other = np.nonzero(~(about - error > reach[:, None]) & ~own)
        for at in range(0, len(query), _PAIRS):
            self._merge(query[at : at + _PAIRS], other[at : at + _PAIRS], found)

    def _merge(self, query: np.ndarray, other: np.ndarray, found: Block) -> None:
        distance = np.sqrt(((self.queries.vectors[query] - found.vectors[other]) ** 2).sum(axis=1))
        within = distance <= self.reach[query]
        query, distance, ids = query[within], distance[within], found.ids[other[within]]
        order = np.lexsort((ids, distance, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        for i in order[place < self.k]:
            heap, pair = self.heaps[query[i]], (-float(distance[i]), -int(ids[i]))
            if len(heap) < self.k:
                heapq.heappush(heap, pair)
            else:
                heapq.heappushpop(heap, pair)
            if len(heap) == self.k:
                self.reach[query[i]] = -heap[0][0]

    def rows(self) -> pa.RecordBatch:
        flat = [(q, -i, -d) for q, heap in zip(self.queries.ids.tolist(), self.heaps) for d, i in heap]
        query, ids, distance = zip(*flat) if flat else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(ids, pa.int64()), pa.array(distance, pa.float64())], names=["query_id", "id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` at the smallest Euclidean distance, except itself.

    Both tables have the columns ``id`` (a whole number) and ``vector``. Returns
    query_id, rank (from 1), ``id`` and score, the distance in double
    precision; all vectors if there are fewer than ``k``.
    """

    def prepared(rows: DataFrame) -> DataFrame:
        rows = usable_vectors(rows, id, vector).where(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0))
        return rows.groupBy(F.col("id").cast("long").alias("id")).agg(F.min("vector").alias("vector"))

    width = max(usable_vectors(x, id, vector).agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0] for x in (vectors, queries))
    blocks = materialize(to_blocks(prepared(vectors), width, BLOCK, k + 1), "vector-blocks")
    asked = materialize(to_blocks(prepared(queries), width, QUERY_BLOCK, QUERY_BLOCK), "query-blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_blocks: dict[bytes, Nearest] = {}
        last, block = None, None
        for batch in batches:
            for query_ids, query_vectors, ids, numbers in zip(*(c.to_pylist() for c in batch.columns)):
                if query_ids not in open_blocks:
                    if len(open_blocks) == OPEN_BLOCKS:
                        yield from (x.rows() for x in open_blocks.values())
                        open_blocks.clear()
                    open_blocks[query_ids] = Nearest(Block.read(query_ids, query_vectors, width), k)
                if ids != last:
                    last, block = ids, Block.read(ids, numbers, width)
                open_blocks[query_ids].add(block)
        yield from (x.rows() for x in open_blocks.values())

    # Every block of the query set meets every block of vectors: a few large rows, dealt out evenly.
    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, blocks.count() // 16)
    tiles = blocks.repartition(tasks).crossJoin(asked.withColumnsRenamed({"ids": "query_ids", "vectors": "query_vectors"}))
    found = tiles.select("query_ids", "query_vectors", "ids", "vectors").mapInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id), "score")
