"""Whitening of embeddings with exact integer statistics.

Every entry becomes an integer, and the covariance is worked out from bits: a
batch's integers are shifted to zero and above and cut into bit planes, each
dimension's plane packed across rows into 64-bit words. The number of set bits
that two planes have in common, weighted by the planes' values, adds up to the
exact sum of products of two dimensions. Spark adds up the batches; the sums are
centred as integers, so the covariance is rounded once only, at the end.

Only sums by pair of dimensions reach the driver, never vectors.

Vectors that are null or hold null or non-finite entries are left out. Vectors
shorter than the longest count as filled up with zeros. The statistics count
each distinct vector once, however many rows have it; repeated rows give
repeated results. Without any usable vector there are no rows. Along a direction
in which the vectors do not differ, ``whitened`` is null. Entries must be below
2^53 once scaled; a deviation too large for 38 digits is null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomstar.llm.vectors import to_matrix, usable_vectors
from bloomstar.session import materialize

RESULT = "id {}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"

#: Batches of at most 2^14 rows with so many bits keep weighted counts below 2^63.
_SMALL_BITS = 24


def products_from_bits(shifted: np.ndarray, bits: int) -> np.ndarray:
    """Sums of products of every two columns of ``shifted``, integers from 0 to 2^bits - 1; the upper triangle only."""
    rows, width = shifted.shape
    padded = np.zeros((-(-rows // 64) * 64, width), np.uint64)
    padded[:rows] = shifted
    padded = np.ascontiguousarray(padded.T)
    planes = np.stack([np.packbits((padded >> np.uint64(b) & np.uint64(1)).astype(np.uint8), axis=1).view(np.uint64) for b in range(bits)], axis=1)
    weights = np.array([1 << b for b in range(bits)], dtype=np.int64 if bits <= _SMALL_BITS else object)
    out = np.zeros((width, width), dtype=object)
    for i in range(width):
        for b in range(bits):
            common = np.bitwise_count(planes[i:] & planes[i, b]).sum(axis=2, dtype=np.int64)
            out[i, i:] += (common.astype(weights.dtype) @ weights) * weights[b]
    return out


@dataclass
class Whitening:
    """What is needed to whiten a vector: ``n`` fitted vectors, their ``sums`` and the scaled directions."""

    n: int
    sums: list[int]
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.n for s in self.sums])
        return (x - mean) @ self.directions

    def deviations(self, x: np.ndarray) -> list[int]:
        """Sum over dimensions of (n * x - sums)^2, exactly."""
        largest = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums), default=0)
        exact = np.int64 if largest ** 2 * x.shape[1] < 1 << 63 else object
        away = x.astype(exact) * self.n - np.array(self.sums, dtype=exact)
        return (away * away).sum(axis=1).tolist()


def _scatter(fitted: DataFrame, width: int, low: int, high: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, sums by dimension and sums of products by pair of dimensions, all shifted by ``low``."""
    bits = max(1, (high - low).bit_length())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(width, object), np.zeros((width, width), object)
        for batch in batches:
            x = to_matrix(batch.column(0), width)
            for at in range(0, len(x), 1 << 14):
                shifted = (x[at : at + (1 << 14)] - low).astype(np.uint64)
                n, sums, products = n + len(shifted), sums + shifted.astype(object).sum(axis=0), products + products_from_bits(shifted, bits)
        i, j = np.triu_indices(width)
        # Row -1 holds the sums by dimension, and at -1, -1 is the number of vectors.
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([[-1], np.full(width, -1), i]), pa.int32()), pa.array(np.concatenate([[-1], np.arange(width), j]), pa.int32()),
            pa.array([Decimal(int(v)) for v in (n, *sums, *products[i, j])], pa.decimal128(38, 0))], names=["i", "j", "total"])

    rows = fitted.mapInArrow(add_up, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    total = {(r.i, r.j): int(r.total) for r in rows}
    products = np.zeros((width, width), dtype=object)
    for i in range(width):
        for j in range(i, width):
            products[i, j] = products[j, i] = total[i, j]
    return total[-1, -1], [total[-1, j] for j in range(width)], products


def _identity_error(fitted: DataFrame, width: int, fit: Whitening) -> float:
    """Largest difference between the whitened vectors' covariance and the identity, measured over all fitted vectors."""
    spread = np.flatnonzero(~np.isnan(fit.directions).any(axis=0))
    size = len(spread)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size + 1, size))
        for batch in batches:
            white = fit.apply(to_matrix(batch.column(0), width))[:, spread]
            sums[:size] += white.T @ white
            sums[size] += white.sum(axis=0)
        i, j = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(sums.ravel())], names=["i", "j", "total"])

    if not size:
        return 0.0
    sums = np.zeros((size + 1, size))
    for r in fitted.mapInArrow(add_up, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        sums[r.i, r.j] = r.total / fit.n
    return float(np.abs(sums[:size] - np.outer(sums[size], sums[size]) - np.eye(size)).max())


def whiten(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", scale: int = 256, components: int = 4) -> DataFrame:
    """Each vector along the main directions of all vectors, scaled to variance 1.

    Entries are multiplied by ``scale`` and rounded down first. One row for
    each vector and component (from 1, by falling variance): ``id``,
    component, n (distinct vectors), deviation (sum over dimensions of the
    squared n-fold distance from the mean), whitened, explained (the
    component's share of the variance) and identity_error (how far the whitened
    vectors' covariance is from the identity).
    """
    spark, schema = vectors.sparkSession, RESULT.format(vectors.schema[id].dataType.simpleString())
    rows = usable_vectors(vectors, id, vector).select("id", F.transform("vector", lambda c: F.floor(c * F.lit(float(scale)))).alias("x"))
    width, least, low, high = rows.agg(F.max(F.size("x")), F.min(F.size("x")), F.min(F.array_min("x")), F.max(F.array_max("x"))).first()
    if not width:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id)
    if least < width:
        low, high = min(low, 0), max(high, 0)
        rows = rows.withColumn("x", F.slice(F.concat("x", F.array_repeat(F.lit(0).cast("long"), width)), 1, width))
    fitted = materialize(rows.select("x").distinct(), "whitening")
    n, sums, products = _scatter(fitted, width, low, high)
    covariance = np.array([[(n * products[i, j] - sums[i] * sums[j]) / n**2 for j in range(width)] for i in range(width)])
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    scaled = np.where(values > trace * width * np.finfo(float).eps, values, np.nan)
    fit = Whitening(n, [s + n * low for s in sums], directions / np.sqrt(scaled), values / trace if trace else np.zeros(len(values)))
    fit.identity_error = _identity_error(fitted, width, fit)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(fit.explained)
        for batch in batches:
            x = to_matrix(batch.column(1), width)
            each = np.repeat(np.arange(len(x)), size)
            deviations = pa.array([Decimal(d) if d < 10**38 else None for d in fit.deviations(x)], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, size + 1), len(x)), pa.int32()), pa.array(np.full(len(each), fit.n)),
                deviations.take(pa.array(each)), pa.array(fit.apply(x).ravel(), from_pandas=True), pa.array(np.tile(fit.explained, len(x))),
                pa.array(np.full(len(each), fit.identity_error))], names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema).withColumnRenamed("id", id)
