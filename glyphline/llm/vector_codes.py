"""Vectors as whole numbers: each component times a scale, rounded down."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256


def whole_components(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of every component as a double; NULL where a component is NULL or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def component_range(vectors: DataFrame, codes: str = "codes") -> tuple[int, int, int, int]:
    """Rows, most components, and the least and the greatest component (0 without any)."""
    n, size, low, high = vectors.agg(F.count("*"), F.max(F.size(codes)), F.min(F.array_min(codes)),
                                     F.max(F.array_max(codes))).first()
    return n, size or 0, low or 0, high or 0


def code_matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """The vectors as rows of a table; shorter ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    table = np.zeros((len(column), size), np.int64)
    table[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return table
