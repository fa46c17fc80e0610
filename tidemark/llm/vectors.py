"""Vectors in a table's array column: choosing the usable ones and viewing them as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole-number components are kept within this size, so that sums of their squares fit 64 bits.
LARGEST = 1 << 28


def finite(vector: Column) -> Column:
    """True where a vector and all its components are there and finite; never null."""
    infinity = F.lit(float("inf"))
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinity))
    return F.coalesce(good & (F.size(vector) > 0), F.lit(False))


def usable(df: DataFrame, vector_col: str) -> tuple[DataFrame, int, int]:
    """Rows whose vector is finite, how many they are, and the length of the vectors.

    Vectors can only be held against others of their length: where a table
    mixes lengths, the greatest counts and the other vectors are left out.
    """
    good = df.where(finite(F.col(vector_col)))
    sizes = good.groupBy(F.size(vector_col).alias("length")).agg(F.count("*").alias("n"))
    last = sizes.orderBy(F.desc("length")).first()
    if last is None:
        return good, 0, 0
    return good.where(F.size(vector_col) == last["length"]), last["n"], last["length"]


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A list column without nulls as an array of a row for each vector."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dims)


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component, with x as double."""
    return np.clip(np.floor(vectors.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int64)
