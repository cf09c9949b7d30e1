"""Embedding columns as matrices, shared by the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has a direction: not null, not zero, only finite components.

    Returns ``vec_id`` and ``vector`` (array of double).
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), F.col(column).cast("array<double>").alias("vector"))
            .where(finite & F.exists("vector", lambda x: x != 0)))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long vectors as a (rows, dimensions) matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros((0, 1))
    return np.ascontiguousarray(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(column), -1)


def directions(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, safe for very large and very small components."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True) if len(rows) else rows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows.  Each value depends on its own two rows alone, so equal
    vectors always get equal values."""
    return np.clip(np.einsum("ij,ij->i", directions(left), directions(right)), -1.0, 1.0)
