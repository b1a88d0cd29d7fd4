"""Vectors of an Arrow column as integer coordinates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Coordinates stay within this bound, so that squared distances of 64 of them fit 64 bits.
LIMIT = 1 << 27


def usable(vector: str) -> Column:
    """Whether a vector has components, all finite and none null."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def finite_rows(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of the vectors with ``dims`` components, all finite and none null."""
    at = np.flatnonzero(pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False) == dims)
    values = column.take(pa.array(at)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(at), dims)
    finite = np.isfinite(values).all(axis=1)
    return at[finite], values[finite]


def grid(values: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component as 64-bit integers, held within ``LIMIT``."""
    return np.clip(np.floor(scale * values), -LIMIT, LIMIT).astype(np.int64)


def sums(groups: np.ndarray, points: np.ndarray, count: int) -> np.ndarray:
    """Component sums and, in the last column, size of each of ``count`` groups of up to 2**25 points."""
    totals = [np.bincount(groups, x, count) for x in points.T]  # in doubles, which hold sums of this size exactly
    return np.stack([*totals, np.bincount(groups, minlength=count)], axis=1).astype(np.int64)
