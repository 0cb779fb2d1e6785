"""Columns of vectors as numpy matrices, for the operators that run on Arrow
batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def width_of(df: DataFrame, vector: str) -> int:
    """Length of the longest vector; 0 if there is none."""
    return df.agg(F.max(F.size(vector))).first()[0] or 0


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a vector of finite numbers, and those vectors in double
    precision.  Vectors shorter than ``width`` go on with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    usable = pc.is_valid(vectors).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    usable[row[~np.isfinite(values)]] = False
    if len(values) == len(sizes) * width:
        return usable, values.reshape(len(sizes), width)[usable]
    out = np.zeros((len(sizes), width))
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return usable, out[usable]
