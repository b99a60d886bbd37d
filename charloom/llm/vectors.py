"""Embedding columns: which rows count, and their numbers as one matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id") -> tuple[DataFrame, int]:
    """The rows whose vector is whole, and the length of their vectors.

    Rows go whose key or vector is null, or whose vector holds a null, NaN or infinite
    component. All vectors must have one length: that of the row with the smallest
    key; others go too. An empty table has length 0."""
    finite = F.forall(F.col(vector).cast("array<double>"), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = vectors.where(F.col(key).isNotNull() & finite & (F.size(vector) > 0))
    first = whole.orderBy(key, vector).select(F.size(vector)).first()
    size = first[0] if first else 0
    return whole.where(F.size(vector) == size), size


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """The usable vectors of an Arrow list column as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
