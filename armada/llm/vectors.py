"""Vector columns: which rows can be used, and batches of them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True for vectors that are neither null nor empty and hold finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def usual_length(df: DataFrame, vector: str) -> int:
    """The length that most vectors have (of equally frequent ones the greatest), 0 without rows."""
    length = F.size(vector).alias("length")
    top = df.groupBy(length).count().orderBy(F.desc("count"), F.desc("length")).first()
    return top["length"] if top else 0


def matrix(column: pa.ChunkedArray | pa.ListArray, dtype=np.float64) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    rows = len(column)
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), dtype).reshape(rows, -1) if rows else np.empty((0, 0), dtype)
