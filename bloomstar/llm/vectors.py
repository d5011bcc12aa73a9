"""Vector columns: which vectors can be used, and their numbers as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (as doubles) of the rows whose vector is not null and has finite entries only."""

    def is_finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))

    return vectors.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("vector").isNotNull() & F.forall("vector", is_finite))


def to_matrix(column: pa.Array, width: int) -> np.ndarray:
    """A row for each list of ``column``; lists shorter than ``width`` are filled up with zeros."""
    values, sizes = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(column), width)
    out = np.zeros((len(column), width), values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out
